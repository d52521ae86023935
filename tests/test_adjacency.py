"""Tests for paginated adjacency lists and data skipping in lookups on a large store."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.samples import MIXED_EDGES, make_graph, make_vertices_df
from trigauge.jobs.adjacency import AdjacencyStore
from trigauge.operators import structure
from trigauge.plans.scratch import materialize
from trigauge.sources import skipping


def expected_pages(edges, size):
    for direction in ("out", "either"):
        adjacency = brute_force.neighbors(edges, both_ways=direction == "either")
        for graph_id, vertex in brute_force.vertices(edges):
            neighbors = sorted(adjacency[graph_id, vertex].elements())
            for page, start in enumerate(range(0, len(neighbors) or 1, size)):
                yield graph_id, direction, vertex, page, len(neighbors), neighbors[
                    start : start + size
                ]


@pytest.mark.usefixtures("as_if_large")
def test_pages_cover_full_adjacency_lists_and_support_lookups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(structure, "COPIES_PER_RUN", 5)
    edges = MIXED_EDGES + [(2, 0, 0)] * 100
    AdjacencyStore.build(make_graph(spark, edges), tmp_path, page_size=7)
    store = AdjacencyStore(spark, tmp_path)
    expected = list(expected_pages(edges, 7))
    assert_rows_equal(collect_sorted_rows(store.pages()), expected)

    hub_pages_df = store.pages_of(2, 0, "out")
    assert "EqualTo(vertex_hash," in get_physical_plan(hub_pages_df, "formatted")
    assert_rows_equal(
        collect_sorted_rows(hub_pages_df),
        [page for page in expected if page[:3] == (2, "out", 0)],
    )
    assert collect_sorted_rows(store.pages_of(2, -1)) == []
    lookup_keys = [(0, 5), (0, 5), (2, 0), (77, 1)]
    result_df = store.pages_at(make_vertices_df(spark, lookup_keys))
    assert_rows_equal(
        collect_sorted_rows(result_df),
        [page for page in expected if (page[0], page[2]) in lookup_keys],
    )


def test_batch_lookup_scans_small_fraction_of_large_store(spark, tmp_path, monkeypatch):
    size, num_vertices = 5_000_000, 500_000
    endpoint_cols = (col("id") % num_vertices).alias("id"), col("id").alias("nbr")
    adjacency_df = spark.range(size).select(
        lit(0).cast("long").alias("graph_id"), *endpoint_cols
    )
    writer = skipping.sort_by_vertex(adjacency_df, "nbr").write.options(
        **skipping.SMALL_PAGE_OPTIONS
    )
    writer.parquet(str(tmp_path / "sides"))
    rows_per_scan = []

    def record_rows_scanned(df):
        if any("/sides/" in file for file in df.inputFiles()):
            df.collect()
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            rows_per_scan.append(scan.metrics().apply("numOutputRows").value())
        return materialize(df)

    monkeypatch.setattr(skipping, "materialize", record_rows_scanned)
    monkeypatch.setattr(skipping, "_VERTICES_PER_SCAN", 600)
    lookup_ids = range(0, num_vertices, num_vertices // 1000)
    stored_df = spark.read.parquet(str(tmp_path / "sides"))
    result_df = skipping.lookup_vertex_rows(
        stored_df, make_vertices_df(spark, [(0, vertex) for vertex in lookup_ids])
    )
    assert collect_sorted_rows(result_df) == [
        (0, v, nbr) for v in lookup_ids for nbr in range(v, size, num_vertices)
    ]
    assert len(rows_per_scan) == 2 and sum(rows_per_scan) < 0.06 * size
