"""Test that partition-local processing of small graphs matches the large-graph path and cleans up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import clique, make_graph, with_graph_id, random_edges, wheel
from trigauge.operators import home_triangles, reruns
from trigauge.operators.estimators import estimate_to_target_error
from trigauge.operators.triangles import triangle_count
from trigauge.plans.scratch import cache_eagerly, create_local_table, scratch_scope

MIXED_SIZE_EDGES = (
    with_graph_id(0, wheel(150) + random_edges(150, 500, seed=1) + [(0, 1)] * 40)
    + with_graph_id(1, clique(9) + [(3, 2), (4, 4)] * 3)
    + with_graph_id(2, random_edges(20, 90, seed=2))
)


@pytest.fixture
def both_sizes(spark, as_if_large):
    graph = make_graph(spark, MIXED_SIZE_EDGES)
    assert set(graph.homes.layout.large) == {0}
    return graph


@pytest.mark.parametrize("at_once", [1, 7, 10**6])
@pytest.mark.parametrize("pairs", [[], clique(12), wheel(20)])
def test_each_triangle_is_found_once_for_any_wedge_batch_size(
    monkeypatch, pairs, at_once
):
    monkeypatch.setattr(home_triangles, "_WEDGES_AT_ONCE", at_once)
    edge_indices = np.hstack(
        list(home_triangles._triangles(*np.array(pairs, int).reshape(-1, 2).T))
    )
    actual = [
        (0, *sorted({v for i in triangle for v in pairs[i]}))
        for triangle in edge_indices.T
    ]
    assert_rows_equal(actual, brute_force.triangles(with_graph_id(0, pairs)))


def test_scratch_scope_unpersists_only_its_own_caches(spark):
    df = spark.range(10)
    with scratch_scope(spark):
        outer = cache_eagerly(df)
        with scratch_scope(spark):
            inner = cache_eagerly(df)
        assert outer.storageLevel.useDisk and not inner.storageLevel.useDisk
    assert not outer.storageLevel.useDisk


def test_reruns_count_triangles_per_seed_across_multiple_bitmasks(
    both_sizes, monkeypatch
):
    monkeypatch.setattr(reruns, "MASK_BITS", 2)
    cells = [(0, "randomEdge", 0.7), (1, "random", 0.8), (2, "snowball", 0.9)]
    seeds = [5, 6, 2**40]
    cells_df = create_local_table(
        both_sizes.spark, cells, "graph_id long, method string, ratio double"
    )
    expected = []
    for graph_id, *setting in cells:
        graph_edges = [edge for edge in MIXED_SIZE_EDGES if edge[0] == graph_id]
        for run_number, seed in enumerate(seeds, 1):
            _, sample = brute_force.sample(graph_edges, *setting, seed)
            expected.append(
                (graph_id, len(brute_force.triangles(sample)), run_number, seed)
            )
    assert_rows_equal(
        collect_sorted_rows(reruns.rerun_triangle_counts(both_sizes, cells_df, seeds)),
        expected,
    )


def test_heavy_pair_search_is_limited_to_high_degree_vertices(monkeypatch):
    input_sizes = []
    find_triangles = home_triangles._triangles

    def record_input_size(src, dst):
        input_sizes.append(len(src))
        return find_triangles(src, dst)

    monkeypatch.setattr(home_triangles, "_triangles", record_input_size)
    book_graph = [(100, 101)] + [
        (hub, vertex) for hub in (100, 101) for vertex in range(102, 132)
    ]
    rows = [
        {"graph_id": 0, "src": a, "dst": b, "limit": 20}
        for a, b in clique(20) + book_graph
    ]
    (heavy_pairs,) = home_triangles._find_heavy_pairs_locally(
        pa.Table.from_pylist(rows)
    )
    assert list(zip(*heavy_pairs, strict=True)) == [(0, 100, 101, 30)]
    assert input_sizes == [len(book_graph)]


def test_estimate_to_target_error_counts_only_a_sample_of_dense_graph(
    spark, monkeypatch
):
    input_sizes = []
    count_by_mask = home_triangles.count_by_mask

    def record_input_size(pairs):
        input_sizes.append(pairs.count())
        return count_by_mask(pairs)

    monkeypatch.setattr(home_triangles, "count_by_mask", record_input_size)
    estimate_to_target_error(make_graph(spark, with_graph_id(0, clique(200))))
    assert 0 < sum(input_sizes) < 0.5 * len(clique(200))
