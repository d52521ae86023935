"""Check exact triangle counts against brute force, and estimates against theoretical results."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.samples import (
    MIXED_EDGES,
    clique,
    make_graph,
    with_graph_id,
    path,
    random_edges,
    wheel,
)
from trigauge.graph import graph_from_edges
from trigauge.operators import estimators
from trigauge.operators.triangles import (
    TriangleIndex,
    heavy_edges,
    triangle_count,
    triangles_per_vertex,
)
from trigauge.plans.scratch import create_local_table, materialize

GRAPH_IDS = sorted({edge[0] for edge in MIXED_EDGES})


def count_triangles_per_graph(edges):
    return Counter(triangle[0] for triangle in brute_force.triangles(edges))


def sample_by_pair(edges, ratio, seed, repeat=0):
    def draw(graph_id, *endpoints):
        return brute_force.uniform_draw(
            seed, "pair", graph_id, *sorted(endpoints), repeat
        )

    return [edge for edge in edges if draw(*edge) < ratio]


def test_triangle_counts_on_known_graphs(spark):
    star = [(0, leaf) for leaf in range(1, 100)]
    edge_lists = [clique(5), wheel(30), star, path(20), [(1, 1)]]
    graph = make_graph(
        spark,
        [e for g, pairs in enumerate(edge_lists) for e in with_graph_id(g, pairs)],
    )
    assert collect_sorted_rows(triangle_count(graph)) == [
        (0, 10),
        (1, 30),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    counts_by_vertex = {
        (g, vertex): count
        for g, vertex, count in collect_sorted_rows(triangles_per_vertex(graph))
    }
    assert [counts_by_vertex[v] for v in [(0, 3), (1, 0), (1, 5), (2, 0), (4, 1)]] == [
        6,
        30,
        2,
        0,
        0,
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), *[st.integers(-4, 4)] * 2),
        min_size=60,
        max_size=120,
    )
)
def test_lists_each_triangle_once_with_edge_labels(spark, edges):
    triangle_rows = collect_sorted_rows(
        TriangleIndex(make_graph(spark, edges), F.sum("copies")).triangles()
    )
    assert_rows_equal(
        [(row[0], *sorted(row[1:4])) for row in triangle_rows],
        brute_force.triangles(edges),
    )
    copies = brute_force.neighbors(edges, both_ways=True)
    for g, a, b, c, *labels in triangle_rows:
        assert labels == [copies[g, a][b], copies[g, a][c], copies[g, b][c]]


@pytest.mark.usefixtures("as_if_large")
def test_two_hubs_do_not_cause_quadratic_work(spark):
    # Enumerating the neighbour pairs of either hub would produce five billion rows.
    hub_edges_df = spark.range(2, 100_002).select(
        explode(lit([0, 1])).alias("src"), "id"
    )
    graph = graph_from_edges(
        hub_edges_df.union(spark.range(1).select("id", lit(1))), dst="id"
    )
    assert collect_sorted_rows(triangle_count(graph)) == [(0, 100_000)]


@pytest.mark.usefixtures("as_if_large")
def test_resolves_labels_in_adjacency_lists_split_across_blocks_and_shards(spark):
    graph = make_graph(spark, with_graph_id(0, clique(70)))
    triangle_rows = collect_sorted_rows(
        TriangleIndex(graph, F.max(col("src") * col("dst"))).triangles()
    )
    assert triangle_rows == [
        (0, a, b, c, a * b, a * c, b * c) for a, b, c in combinations(range(70), 3)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_adjacency_lists_are_exploded_after_shuffle(mixed):
    plan = get_physical_plan(TriangleIndex(mixed).triangles())
    post_shuffle_plan = plan[: plan.index("Exchange")]
    assert "slice(nbrs" in post_shuffle_plan and "posexplode(nbrs" in post_shuffle_plan
    assert "Sort" not in plan


def test_overlapping_triangle_pairs_match_brute_force(spark):
    edges = with_graph_id(0, random_edges(14, 70, seed=5))
    vertex_sets = [set(triangle[1:]) for triangle in brute_force.triangles(edges)]
    overlap_counts = Counter(len(x & y) for x, y in combinations(vertex_sets, 2))
    variance_df = estimators.sampling_variance(make_graph(spark, edges), [0.5])
    counts = collect_sorted_rows(variance_df, "triangles", "edge_pairs", "vertex_pairs")
    assert counts == [(len(vertex_sets), overlap_counts[2], overlap_counts[1])]


def test_vertex_estimates_are_unbiased_with_predicted_stddev(spark):
    num_trials = 400
    pairs = random_edges(16, 70, seed=6)
    graph = make_graph(
        spark, [edge for g in range(num_trials) for edge in with_graph_id(g, pairs)]
    )
    predicted = estimators.sampling_variance(
        make_graph(spark, with_graph_id(0, pairs)), [0.5]
    ).first()
    estimates = [
        e
        for (e,) in collect_sorted_rows(
            estimators.estimate_by_vertex_sample(graph), "estimate"
        )
    ]
    assert (
        abs(statistics.mean(estimates) - predicted.triangles)
        < 4 * predicted.vertex_sd / num_trials**0.5
    )
    assert statistics.stdev(estimates) == pytest.approx(predicted.vertex_sd, rel=0.25)


def test_edge_estimates_use_five_independent_samples(mixed):
    counts = [
        count_triangles_per_graph(sample_by_pair(MIXED_EDGES, 0.5, 3, repeat))
        for repeat in range(1, 6)
    ]
    counts_by_graph = {g: sorted(count[g] for count in counts) for g in GRAPH_IDS}
    expected = [
        (
            g,
            sample_counts,
            8.0 * statistics.mean(sample_counts),
            8 * statistics.stdev(sample_counts) / math.sqrt(5),
        )
        for g, sample_counts in counts_by_graph.items()
    ]
    assert_rows_equal(
        collect_sorted_rows(estimators.estimate_by_edge_samples(mixed, 0.5, 5, seed=3)),
        expected,
    )


def test_vertex_triangle_estimates_scale_sampled_counts(mixed):
    sampled_triangles = brute_force.triangles(sample_by_pair(MIXED_EDGES, 0.5, 3))
    counts_by_vertex = Counter(
        (g, vertex_id)
        for g, *vertex_ids in sampled_triangles
        for vertex_id in vertex_ids
    )
    expected = [
        (*vertex, 8 * counts_by_vertex[vertex])
        for vertex in brute_force.vertices(MIXED_EDGES)
    ]
    assert_rows_equal(
        collect_sorted_rows(estimators.estimate_vertex_triangles(mixed, seed=3)),
        expected,
    )


def test_sampling_ratio_adapts_to_graph_and_target_error(spark):
    # All triangles in the book graph share one edge, so edge sampling cannot estimate their count.
    edge_lists = [clique(60), wheel(8000), book_graph(3000), clique(5), path(9)]
    exact_counts = [math.comb(60, 3), 8000, 3000, 10, 0]
    graph = make_graph(
        spark,
        [e for g, pairs in enumerate(edge_lists) for e in with_graph_id(g, pairs)],
    )
    ratios = {}
    for target_error in (0.1, 0.02):
        rows = collect_sorted_rows(
            estimators.estimate_to_target_error(graph, target_error)
        )
        for (_, ratio, sample_count, estimate), exact_count in zip(
            rows, exact_counts, strict=True
        ):
            assert estimate == pytest.approx(sample_count / ratio**3)
            assert estimate == pytest.approx(exact_count, rel=target_error)
        ratios[target_error] = [row[1] for row in rows]
    assert ratios[0.1][2:] == [1.0, 1.0, 1.0]
    assert all(ratios[0.1][g] < ratios[0.02][g] for g in (0, 1))


def book_graph(num_triangles, first=0):
    """Return the edges of ``num_triangles`` triangles that share edge ``(first, first + 1)``."""
    shared_edge = (first, first + 1)
    return [shared_edge] + [
        (hub, first + offset)
        for hub in shared_edge
        for offset in range(2, num_triangles + 2)
    ]


@pytest.mark.usefixtures("either_size")
def test_heavy_edges_returns_edges_above_per_graph_limit(spark):
    edges = MIXED_EDGES + with_graph_id(
        7, book_graph(9) + book_graph(10, first=50) + [(0, 1)] * 30
    )
    limits = {0: 0.0, 1: 3.5, 2: 1.0, 5: 1.0, 7: 9.0, 99: 0.0}
    triangle_edges = (
        (g, *pair)
        for g, *vertex_ids in brute_force.triangles(edges)
        for pair in combinations(vertex_ids, 2)
    )
    expected = [
        (*e, n)
        for e, n in Counter(triangle_edges).items()
        if n > limits.get(e[0], math.inf)
    ]
    limits_df = create_local_table(
        spark, list(limits.items()), "graph_id long, limit double"
    )
    assert_rows_equal(
        collect_sorted_rows(heavy_edges(make_graph(spark, edges), limits_df)), expected
    )


def test_meets_target_error_with_moderately_heavy_edges(spark):
    # Random draws are keyed by graph ID, so twenty replicas give twenty independent trials.
    def make_edges_with_books(*book_sizes):
        book_edges = [
            pair
            for n, size in enumerate(book_sizes)
            for pair in book_graph(size, -10_000 * (n + 1))
        ]
        disjoint_offsets = range(0, 3 * (10_000 - sum(book_sizes)), 3)
        return book_edges + [
            (first + a, first + b) for first in disjoint_offsets for a, b in clique(3)
        ]

    edge_lists = [
        make_edges_with_books(4000),
        make_edges_with_books(900, 900, 900),
        make_edges_with_books(300),
    ]
    edges_df = make_graph(
        spark,
        [e for g, pairs in enumerate(edge_lists) for e in with_graph_id(g, pairs)],
    ).edges
    replica_ids = explode(sequence(col("graph_id") * 20, col("graph_id") * 20 + 19))
    graph = graph_from_edges(materialize(edges_df.withColumn("graph_id", replica_ids)))
    rows = collect_sorted_rows(estimators.estimate_to_target_error(graph))
    errors = [abs(estimate / 10_000 - 1) for *_, estimate in rows]
    assert len(errors) == 60 and max(errors) <= 0.25
    assert sum(error <= 0.1 for error in errors) >= 54
    assert all(ratio < 1 for _, ratio, *_ in rows[40:])


def test_estimate_to_target_error_does_not_index_entire_dense_graph(spark, monkeypatch):
    indexed_edge_counts = []
    original_init = TriangleIndex.__init__

    def record_edge_count(index, graph):
        indexed_edge_counts.append(graph.edges.count())
        original_init(index, graph)

    monkeypatch.setattr(TriangleIndex, "__init__", record_edge_count)
    estimators.estimate_to_target_error(
        make_graph(spark, with_graph_id(0, clique(200)))
    )
    assert sum(indexed_edge_counts) < 0.7 * len(clique(200))


def test_estimates_require_positive_ratio(messy):
    with pytest.raises(ValueError, match="ratio"):
        estimators.estimate_by_vertex_sample(messy, 0.0)
