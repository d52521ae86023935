"""Check that broadcast and hash joins are used only when a table's uncompressed size is small."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, xxhash64

from tests.compare import get_physical_plan, collect_sorted_rows
from trigauge.plans.scratch import create_local_table, materialize, new_scratch_path
from trigauge.plans.sizes import (
    estimate_bytes,
    fits_broadcast,
    is_auto_broadcastable,
    estimate_uncompressed_bytes,
)
from trigauge.plans.skew import lookup
from trigauge.session import session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def count_spark_jobs(spark, action) -> int:
    job_group = new_scratch_path(spark, "jobs")
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_highly_compressed_table_uses_sort_merge_join(spark):
    columns = expr("id div 64").alias("graph_id"), (col("id") % 64).alias("id")
    lookup_df = materialize(spark.range(640_000, numPartitions=1).select(*columns))
    input_df = spark.range(500_000, 900_000).select(*columns)
    with session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: str(2 * estimate_bytes(lookup_df))}
    ):
        assert is_auto_broadcastable(lookup_df) and not fits_broadcast(lookup_df)
        count_df = lookup(input_df, lookup_df, ["graph_id", "id"]).agg(count("*"))
        assert collect_sorted_rows(count_df) == [(140_000,)]
        assert "SortMergeJoin" in get_physical_plan(
            count_df
        ) and "HashJoin" not in get_physical_plan(count_df)


def test_normally_compressed_table_uses_broadcast_join(spark):
    lookup_df = materialize(spark.range(50_000).select(xxhash64("id").alias("id")))
    with session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: str(2 * estimate_bytes(lookup_df))}
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup(spark.range(10**6), lookup_df, ["id"])
        )


def test_shuffled_hash_join_is_chosen_from_runtime_statistics(spark):
    lookup_df = materialize(spark.range(50_000).select(xxhash64("id").alias("id")))
    with session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: str(estimate_bytes(lookup_df) // 2)}
    ):
        joined_df = lookup(spark.range(10**6), lookup_df, ["id"])
        assert "HashJoin" not in get_physical_plan(joined_df)
        assert joined_df.collect() == []
        assert "ShuffledHashJoin" in get_physical_plan(joined_df)


def test_size_estimate_covers_primitive_nested_and_null_values(spark):
    schema = (
        "`a.b` int, text string, ids array<long>, words array<string>, "
        "pair struct<x: long, y: string>, counts map<string, long>"
    )
    populated_row = (
        1,
        "é" * 5,
        [1, 2, 3],
        ["ab", None],
        {"x": 1, "y": "abc"},
        [("k", 1)],
    )
    df = materialize(create_local_table(spark, [populated_row, (None,) * 6], schema))
    populated_row_bytes = 8 + 18 + 32 + 26 + 27 + 33
    null_row_bytes = 8 + 8 + 8 + 8 + 24 + 16
    assert estimate_uncompressed_bytes(df) >= estimate_bytes(df)
    replicated_df = materialize(
        df.select("*", explode(sequence(lit(1), lit(5000)))).drop("col")
    )
    assert estimate_uncompressed_bytes(replicated_df) == pytest.approx(
        5000 * (populated_row_bytes + null_row_bytes)
    )


def test_size_estimate_is_cached_until_table_grows(spark):
    path = new_scratch_path(spark, "growing")
    zeros_df = spark.range(100_000).select(lit(0).alias("x"))
    for num_appends in (1, 2):
        zeros_df.write.parquet(path, "append")
        df = spark.read.parquet(path)
        assert estimate_uncompressed_bytes(df) == pytest.approx(num_appends * 800_000)
    assert (
        count_spark_jobs(spark, lambda: estimate_uncompressed_bytes(df.filter("x = 0")))
        == 0
    )
