"""Test PageRank and connected components against reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, run_validated_query, collect_sorted_rows
from tests.samples import KEEP_VERTICES, MIXED_EDGES, make_graph, with_graph_id
from trigauge.operators.components import connected_components
from trigauge.operators.pagerank import pagerank
from trigauge.queries import fidelity as queries

ALL_VERTICES = brute_force.vertices(MIXED_EDGES)
RETAINED_VERTICES = ALL_VERTICES.intersection(KEEP_VERTICES)


def expected_component_rows(edges):
    labels = brute_force.components(edges, brute_force.vertices(edges))
    sizes = Counter((graph_id, label) for (graph_id, _), label in labels.items())
    return [
        (*vertex, label, sizes[vertex[0], label]) for vertex, label in labels.items()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_is_within_one_percent_of_reference(spark, odd_tables):
    ranks = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_validated_query(queries.pagerank, spark, odd_tables)
        )
    }
    assert ranks == pytest.approx(
        brute_force.pagerank(MIXED_EDGES, ALL_VERTICES), rel=0.01
    )


def test_subgraph_pagerank_returns_sample_and_rescaled_full_ranks(spark, odd_tables):
    rows = collect_sorted_rows(
        run_validated_query(queries.subgraph_pagerank, spark, odd_tables)
    )
    sample_ranks = brute_force.pagerank(
        brute_force.induced_edges(MIXED_EDGES, RETAINED_VERTICES), RETAINED_VERTICES
    )
    full_ranks = brute_force.pagerank(MIXED_EDGES, ALL_VERTICES)
    retained_mass = Counter()
    for vertex in RETAINED_VERTICES:
        retained_mass[vertex[0]] += full_ranks[vertex]
    rescaled = {
        vertex: full_ranks[vertex] / retained_mass[vertex[0]]
        for vertex in RETAINED_VERTICES
    }
    assert {row[:2]: row[2] for row in rows} == pytest.approx(sample_ranks, rel=0.01)
    assert {row[:2]: row[3] for row in rows} == pytest.approx(rescaled, rel=0.01)


def test_pagerank_rejects_non_convergent_damping_factor(messy):
    with pytest.raises(ValueError, match="damping"):
        pagerank(messy, damping=1.0)


def test_components_of_mixed_graphs(spark, odd_tables):
    actual = run_validated_query(queries.connected_components, spark, odd_tables)
    assert_rows_equal(collect_sorted_rows(actual), expected_component_rows(MIXED_EDGES))


@pytest.mark.usefixtures("as_if_large")
def test_contraction_converges_on_large_diameter_graph(spark):
    path_vertices = random.Random(5).sample(range(-500, 500), 1000)
    edges = MIXED_EDGES + with_graph_id(
        9, zip(path_vertices, path_vertices[1:], strict=False)
    )
    actual = connected_components(make_graph(spark, edges))
    assert_rows_equal(collect_sorted_rows(actual), expected_component_rows(edges))


def test_fragmentation_counts_connected_components_of_sample(spark, odd_tables):
    labels = brute_force.components(
        brute_force.induced_edges(MIXED_EDGES, RETAINED_VERTICES), RETAINED_VERTICES
    )
    expected = []
    for graph_id in {edge[0] for edge in MIXED_EDGES}:
        sizes = list(
            Counter(label for v, label in labels.items() if v[0] == graph_id).values()
        )
        expected.append(
            (graph_id, sum(sizes), len(sizes), max(sizes, default=0), sizes.count(1))
        )
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(queries.subgraph_components, spark, odd_tables)
        ),
        expected,
    )
