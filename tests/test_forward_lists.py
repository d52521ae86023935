"""Test that forward adjacency lists shuffle the raw edges once and deduplicate vertex pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import get_physical_plan
from trigauge.graph import graph_from_edges
from trigauge.operators.colouring import LOW_DEGREE_THRESHOLD
from trigauge.operators.triangles import build_forward_lists
from trigauge.plans.scratch import create_local_table


def skewed_edges() -> list[tuple[int, int]]:
    """Return random edges with reverses, self-loops, two hubs and a hot edge (a third of rows)."""
    rng = random.Random(4)
    edges = [(rng.randrange(-900, 900), rng.randrange(-900, 900)) for _ in range(5000)]
    edges += [(hub, rng.randrange(900)) for hub in (0, 2**62) for _ in range(300)]
    edges += [(dst, src) for src, dst in edges[::3]] + [(7, 7)] * 40
    edges += [(5, 6), (6, 5)] * (len(edges) // 4)
    return rng.sample(edges, len(edges))


@pytest.mark.usefixtures("either_size")
def test_pairs_are_deduplicated_oriented_and_sorted_by_rank(spark):
    edges = skewed_edges()
    degrees = Counter(vertex for edge in edges for vertex in edge)

    def rank(vertex: int) -> tuple[int, int]:
        return degrees[vertex] * (degrees[vertex] > LOW_DEGREE_THRESHOLD), vertex

    expected = defaultdict(set)
    for low, high in (sorted(edge, key=rank) for edge in edges if edge[0] != edge[1]):
        expected[low].add(high)
    forward_lists = build_forward_lists(
        graph_from_edges(create_local_table(spark, edges, "src long, dst long"))
    )
    actual = sorted((row.id, row.nbrs, row.length) for row in forward_lists.collect())
    assert actual == sorted(
        (v, sorted(nbrs, key=rank), len(nbrs)) for v, nbrs in expected.items()
    )


def test_edges_are_not_shuffled_by_pair(spark):
    graph = graph_from_edges(
        create_local_table(spark, skewed_edges(), "src long, dst long")
    )
    plan = re.sub(r"#\d+L?", "", get_physical_plan(build_forward_lists(graph)))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    # The list shuffle comes first, then the degree shuffle, which appears once per edge endpoint.
    assert shuffle_keys == ["graph_id, id, degree", "graph_id, id", "graph_id, id"]
