"""Collect shuffle metrics for an action from the stage data in Spark's status store."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    result: Any
    rows: int
    bytes: int
    stages: int


def measure_shuffles(spark: SparkSession, action: Callable[[], Any]) -> ShuffleMetrics:
    """Run ``action`` and return its result with the total shuffle-write rows, bytes and stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    rows_per_stage = [stage.shuffleWriteRecords() for stage in stages]
    total_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    return ShuffleMetrics(
        result, sum(rows_per_stage), total_bytes, sum(map(bool, rows_per_stage))
    )
