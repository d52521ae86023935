"""Shared pytest fixtures: a session-scoped SparkSession and common test graphs and tables."""

from __future__ import annotations

import threading

import pytest

from tests import samples
from trigauge.plans.scratch import scratch_scope
from trigauge.plans.skew import SHARD_ROWS_SETTING
from trigauge.session import build_session
from trigauge.sources import task_files

EXECUTOR_LOSSES = 3
STAGES_BETWEEN_LOSSES = 8


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("trigauge tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: no auto-broadcast, no partition coalescing, a low skew threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        SHARD_ROWS_SETTING: "10",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def at_cluster_width(spark, as_if_large):
    """Extend :func:`as_if_large` with 200 shuffle partitions and partition coalescing enabled."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with and without :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["arrow", "hadoop_only"])
def either_file_system(request, monkeypatch):
    """Run a test with and without an Arrow file system client available to tasks."""
    if request.param == "hadoop_only":
        monkeypatch.setitem(task_files._ARROW_SCHEMES, "file", "unknown")


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks a few times per test."""
    sc = spark.sparkContext
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event, losses = threading.Event(), []

    def inject_executor_losses():
        seen_stage_ids = set()
        while len(losses) < EXECUTOR_LOSSES and not stop_event.wait(0.01):
            seen_stage_ids.update(sc.statusTracker().getActiveStageIds())
            if len(seen_stage_ids) >= STAGES_BETWEEN_LOSSES * (len(losses) + 1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                losses.append(len(seen_stage_ids))

    fault_injector = threading.Thread(target=inject_executor_losses)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
    assert losses


@pytest.fixture
def messy(spark):
    return samples.make_graph(spark, samples.MULTIGRAPH_EDGES)


@pytest.fixture
def mixed(spark):
    return samples.make_graph(spark, samples.MIXED_EDGES)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))
