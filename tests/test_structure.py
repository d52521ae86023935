"""Check the graph model, its basic views and subgraphs against hand-computed results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests import brute_force
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    MIXED_EDGES,
    make_graph,
    with_graph_id,
    random_edges,
    make_vertices_df,
)
from trigauge.graph import graph_from_edges
from trigauge.operators import profiles, structure, subgraphs
from trigauge.plans.scratch import create_local_table


def test_graph_from_edges_accepts_custom_column_names(spark):
    edges_df = create_local_table(
        spark, [(1, 2), (2, None), (2, 3)], "fan int, star int"
    )
    graph = graph_from_edges(edges_df, "fan", "star")
    assert collect_sorted_rows(graph.edges) == [(0, 1, 2, 1), (0, 2, 3, 1)]
    assert collect_sorted_rows(structure.num_vertices(graph)) == [(0, 3)]


@pytest.mark.parametrize("merged", [False, True])
def test_degrees_and_adjacency_lists_include_parallel_edges_and_self_loops(
    messy, merged
):
    graph = messy.materialize() if merged else messy
    assert [
        d for _, d in collect_sorted_rows(structure.degrees(graph), "id", "degree")
    ] == [4, 4, 5, 2, 1]
    out_neighbors = dict(
        collect_sorted_rows(structure.out_neighbors(graph), "id", "neighbors")
    )
    assert out_neighbors == {1: [2, 2], 2: [1, 3], 3: [1, 3, 4], 4: [5], 5: []}
    all_neighbors = dict(
        collect_sorted_rows(structure.all_neighbors(graph), "id", "neighbors")
    )
    assert all_neighbors == {
        1: [2, 2, 2, 3],
        2: [1, 1, 1, 3],
        3: [1, 2, 3, 3, 4],
        4: [3, 5],
        5: [4],
    }


def test_simplify_leaves_one_edge_per_pair(messy):
    edges = collect_sorted_rows(structure.simplify(messy).edges, "src", "dst", "copies")
    assert edges == [(1, 2, 1), (1, 3, 1), (2, 3, 1), (3, 4, 1), (4, 5, 1)]


def test_high_multiplicity_edge_is_exploded_across_partitions(spark):
    copies = 12 * structure.COPIES_PER_RUN + 1
    schema = "graph_id long, src long, dst long, copies long"
    exploded_df = structure.explode_edge_copies(
        create_local_table(spark, [(0, 1, 2, copies), (0, 2, 1, 2)], schema)
    )
    summary_df = (
        exploded_df.withColumn("task", spark_partition_id())
        .groupBy("src")
        .agg(
            count("*"),
            count_distinct("copy_no"),
            F.max("copy_no"),
            count_distinct("task"),
        )
    )
    skewed_stats, regular_stats = collect_sorted_rows(summary_df)
    assert skewed_stats[:4] == (1, copies, copies, copies - 1)
    assert skewed_stats[4] > 3
    assert regular_stats == (2, 2, 2, 1, 1)


def test_vertex_table_and_predicate_induce_same_subgraph(spark, messy):
    vertices_df = make_vertices_df(
        spark, [(0, 1), (0, 3), (0, 3), (0, 5), (0, 7), (0, None), (1, 2)]
    )
    expected = [(0, 1, None, 0), (0, 3, 1, 1), (0, 3, 3, 1), (0, 5, None, 0)]
    for vertex_filter in (vertices_df, lambda vertex: vertex % 2 == 1):
        subgraph = subgraphs.induced_subgraph(messy, vertex_filter)
        assert_rows_equal(
            collect_sorted_rows(structure.to_adjacency_rows(subgraph)), expected
        )


def test_reinduce_restores_edges_between_sampled_vertices(messy):
    sample = subgraphs.edge_subgraph(messy, "src = 2 AND dst = 1")
    assert sample.vertices.count() == 5
    assert collect_sorted_rows(
        structure.num_edges(subgraphs.reinduce(messy, sample))
    ) == [(0, 8)]
    endpoint_subgraph = subgraphs.reinduce(messy, subgraphs.drop_isolated(sample))
    assert collect_sorted_rows(endpoint_subgraph.distinct_edges()) == [
        (0, 1, 2, 2),
        (0, 2, 1, 1),
    ]


def test_approximate_properties_are_within_tolerance(spark):
    edges = MIXED_EDGES + with_graph_id(9, random_edges(3000, 40_000, seed=4))
    degrees = brute_force.degrees(edges)
    pair_counts = Counter(
        g for g, _ in {(g, frozenset((s, d))) for g, s, d in edges if s != d}
    )
    profile = collect_sorted_rows(
        profiles.approx_graph_properties(make_graph(spark, edges))
    )
    assert {row[0] for row in profile} == {edge[0] for edge in edges}
    for graph_id, num_edges, num_vertices, num_simple_edges, *quantiles in profile:
        graph_degrees = np.array([d for (g, _), d in degrees.items() if g == graph_id])
        assert (num_edges, num_vertices) == (
            graph_degrees.sum() // 2,
            len(graph_degrees),
        )
        assert num_simple_edges == pytest.approx(pair_counts[graph_id], rel=0.03)
        for probability, quantile in zip((0.5, 0.99), quantiles, strict=True):
            assert quantile in graph_degrees
            assert (graph_degrees < quantile).mean() <= probability + 0.005
            assert (graph_degrees <= quantile).mean() >= probability - 0.005
