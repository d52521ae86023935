"""Triangle search keeps shuffle volume and hash join build sides bounded at cluster parallelism."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests import brute_force
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    LONG_MAX,
    LONG_MIN,
    clique,
    make_graph,
    with_graph_id,
    random_edges,
    wheel,
)
from trigauge.graph import graph_from_edges
from trigauge.operators import colouring
from trigauge.operators.triangles import TriangleIndex, triangles_per_vertex


def complete_graph(spark, size):
    dst_col = explode(sequence(col("id") + 1, lit(size - 1))).alias("dst")
    return graph_from_edges(spark.range(size - 1).select("id", dst_col), src="id")


def count_ids_by_task(index):
    """Return the number of ids shuffled to each task on the probe side and on the build side."""
    totals = (
        side.groupBy("task").agg(F.sum(F.size("nbrs")))
        for side in index.shuffled_lists()
    )
    return [[num_ids for _, num_ids in side.collect()] for side in totals]


def dense_core_with_sparse_fringe():
    """Return edges where some low- and high-degree vertex ids collide with rank key values."""
    rng = random.Random(1)
    rank_key_ids = [2**63 - 2**56 + offset for offset in range(40)]
    vertex_ids = [
        LONG_MAX,
        LONG_MIN,
        *rank_key_ids,
        *(rng.getrandbits(64) + LONG_MIN for _ in range(258)),
    ]
    rng.shuffle(vertex_ids)
    pairs = [
        *rng.sample(clique(70), 2200),
        *random_edges(300, 1500, seed=2),
        *wheel(299),
    ]
    return with_graph_id(
        3, [(vertex_ids[a], vertex_ids[b]) for a, b in pairs]
    ) + with_graph_id(4, clique(6))


@pytest.mark.usefixtures("at_cluster_width")
def test_dense_graph_shuffle_scales_with_edges_not_wedges(spark):
    graph = complete_graph(spark, 800)
    num_edges = math.comb(800, 2)
    index = TriangleIndex(graph)
    probe_counts, build_counts = count_ids_by_task(index)
    assert sum(probe_counts) + sum(build_counts) <= 23 * num_edges
    assert len(probe_counts) == 200 and max(build_counts) < 5 * sum(build_counts) / 200
    assert collect_sorted_rows(index.counts()) == [(0, math.comb(800, 3))]
    labelled_counts = count_ids_by_task(TriangleIndex(graph, F.sum("copies")))
    assert sum(map(sum, labelled_counts)) == pytest.approx(
        sum(probe_counts) + sum(build_counts), rel=0.005
    )


@pytest.mark.usefixtures("at_cluster_width")
def test_sparse_graph_shuffle_is_bounded_by_wedges_with_or_without_labels(spark):
    graph = make_graph(spark, with_graph_id(0, random_edges(4000, 20_000, seed=3)))
    unlabelled_index = TriangleIndex(graph)
    out_degrees = Counter(
        a for (a,) in collect_sorted_rows(unlabelled_index.pairs(), "a")
    ).values()
    for index in (unlabelled_index, TriangleIndex(graph, F.sum("copies"))):
        probe_counts, build_counts = count_ids_by_task(index)
        assert sum(probe_counts) <= sum(
            math.comb(degree + 1, 2) - 1 for degree in out_degrees
        )
        assert sum(build_counts) <= 1.05 * sum(out_degrees)


@pytest.mark.usefixtures("as_if_large")
def test_build_side_stays_bounded_with_few_partitions_and_a_hub(spark, monkeypatch):
    monkeypatch.setattr(colouring, "ENTRIES_PER_TASK", 1000)
    graph = make_graph(spark, with_graph_id(0, clique(200) + wheel(30_000)))
    _, build_counts = count_ids_by_task(TriangleIndex(graph))
    assert len(build_counts) >= 79 and max(build_counts) < 3000


@pytest.mark.usefixtures("as_if_large")
def test_mixed_block_and_colour_partitioning_finds_each_triangle_once(spark):
    edges = dense_core_with_sparse_fringe()
    graph = make_graph(spark, edges)
    triangles = brute_force.triangles(edges)
    index = TriangleIndex(graph, F.sum("copies"))
    cells = [cell for (cell,) in collect_sorted_rows(index.shuffled_lists()[0], "cell")]
    assert min(cells) < 0 < max(cells)

    actual = collect_sorted_rows(index.triangles())
    multiplicity = brute_force.neighbors(edges, both_ways=True)
    assert sorted((row[0], *sorted(row[1:4])) for row in actual) == sorted(triangles)
    for g, a, b, c, *labels in actual:
        assert labels == [
            multiplicity[g, a][b],
            multiplicity[g, a][c],
            multiplicity[g, b][c],
        ]
    triangle_counts = Counter(
        (g, vertex) for g, *vertices in triangles for vertex in vertices
    )
    expected = [
        (*vertex, triangle_counts[vertex]) for vertex in brute_force.vertices(edges)
    ]
    assert_rows_equal(collect_sorted_rows(triangles_per_vertex(graph)), expected)
