"""Test results and data distribution of salted joins, range-partitioned windows and scratch tables."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from trigauge.plans import ordered
from trigauge.plans.concurrency import run_concurrently
from trigauge.plans.scratch import (
    get_checkpoint_folder,
    create_local_table,
    materialize,
    scratch_scope,
)
from trigauge.plans.skew import SHARD_COL, HotKeys, lookup


@pytest.fixture
def skewed(spark):
    """Return 900 rows, with a third on hot key 0 and at most three on any other key."""
    key = when(col("id") < 300, 0).otherwise(col("id") % 200 + 1)
    return spark.range(900).select(key.alias("key"), "id")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, 150).select(
        col("id").alias("key"), (-col("id")).alias("x")
    )
    salted = lookup(skewed, lookup_df, ["key"], how)
    assert SHARD_COL in get_physical_plan(salted)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_salted_across_shards(skewed):
    salted = HotKeys(skewed.select("key")).scatter(skewed, ["key"])
    shard_counts = collect_sorted_rows(salted.groupBy("key", SHARD_COL).count())
    assert max(count for _, _, count in shard_counts) < 30
    assert {shard for key, shard, _ in shard_counts if key != 0} == {0}


def test_small_table_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(lookup(skewed, spark.range(5).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan
    assert SHARD_COL not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("known_hot", [False, True])
@pytest.mark.parametrize(
    ("fold", "plain"), [(ordered.SUM, sum), (ordered.MIN, min), (ordered.MAX, max)]
)
def test_running_aggregate_accumulates_across_range_partitions(
    spark, fold, plain, known_hot
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(40)]),
            position,
            rng.choice([None, rng.randrange(99)]),
        )
        for position in range(300)
    ]
    df = create_local_table(spark, rows, "key long, place long, value long")

    def aggregate_prefix(key, end):
        values = [
            v
            for k, position, v in rows
            if k == key and position < end and v is not None
        ]
        return plain(values) if values else None

    hot_keys = HotKeys(df.select("key")) if known_hot else None
    result = ordered.with_running_aggregate(
        df, ["key"], ["place"], col("value"), fold, hot_keys
    )
    assert_rows_equal(
        collect_sorted_rows(result),
        [
            (k, p, v, aggregate_prefix(k, p), aggregate_prefix(k, 300))
            for k, p, v in rows
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(2)
    groups = {
        0: [float(rng.randrange(50)) for _ in range(400)],
        1: [3.0],
        2: [1.0, 1.0, 8.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"low": 0.0, "middle": 0.5, "high": 0.9, "top": 1.0}
    df = create_local_table(spark, rows, "key long, value double")
    expected = [
        (k, *np.quantile(v, list(probabilities.values())).tolist())
        for k, v in groups.items()
    ]
    assert_rows_equal(
        collect_sorted_rows(
            ordered.exact_quantiles(df, ["key"], "value", probabilities)
        ),
        expected,
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark) as keep:
        (df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        inner_file = get_first_input_file(df)
        assert inner_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
        assert inner_file.exists()
        result = keep(df.filter("id > 0"))
    assert collect_sorted_rows(result) == [(1,), (2,)]
    assert not inner_file.exists()
    assert outer_file.exists()


def test_filter_prunes_partitions_of_materialized_table(spark):
    df = spark.range(30).select("id", (col("id") % 3).alias("step"))
    filtered = materialize(df, partition_by=["step"]).filter("step = 1")
    assert collect_sorted_rows(filtered) == [(n, 1) for n in range(1, 30, 3)]
    assert "PartitionFilters: [isnotnull(step" in get_physical_plan(filtered)
    assert (
        collect_sorted_rows(
            materialize(df.limit(0), partition_by=["step"]).filter("step = 1")
        )
        == []
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_uses_temp_checkpoint_dir_only_if_unconfigured(
    monkeypatch, tmp_path
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    assert checkpoint_dirs == [None]
    unconfigured_session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(get_checkpoint_folder(unconfigured_session)).parent == tmp_path


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (5, 1, 3)]) == [
        5,
        1,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
