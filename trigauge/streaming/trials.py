"""Streaming aggregations over the trials of a running sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from trigauge.analysis.calibration import calibrate
from trigauge.analysis.trials import clean_trials, is_complete, result_ratio
from trigauge.functions.times import utc_hour
from trigauge.grid import SETTING_KEY
from trigauge.plans.scratch import materialize
from trigauge.streaming.base import RunningTotals


class LiveCalibration(RunningTotals):
    """The calibration table, updated incrementally against a static table of exact counts."""

    def __init__(self, spark: SparkSession, path: str, counts: DataFrame):
        schema = "method string, ratio double, runs long, usable_trials long, rho double, rho_sd double"
        super().__init__(spark, path, schema, SETTING_KEY)
        exact_counts_df = counts.groupBy("graph_id").agg(
            F.max("exact_count").alias("exact_count")
        )
        self._counts = materialize(exact_counts_df)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return calibrate(
            result_ratio(clean_trials(stream_df).join(self._counts, "graph_id", "left"))
        )


class SweepProgress(RunningTotals):
    """Sweep progress metrics per UTC hour.

    Tracks ``runs, complete_runs, failed_runs``, distinct ``graphs`` and ``busy_seconds``.
    Late-arriving rows update the hour of their event time.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "hour_start timestamp, runs long, complete_runs long, failed_runs long, graphs long, "
            "busy_seconds double"
        )
        super().__init__(spark, path, schema, ["hour_start"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        complete = is_complete(stream_df)
        total_seconds = col("count_seconds") + col("sample_seconds")
        runs_df = stream_df.select(
            utc_hour("logged_at").alias("hour_start"),
            "graph_id",
            complete.alias("complete"),
            when(complete, total_seconds).otherwise(0.0).alias("seconds"),
        )
        # Streaming does not support distinct counts, so count deduplicated (hour, graph) rows.
        hourly_graphs_df = (
            runs_df.filter("complete").select("hour_start", "graph_id").dropDuplicates()
        )
        return (
            runs_df.unionByName(hourly_graphs_df, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                count("complete").alias("runs"),
                count_if("complete").alias("complete_runs"),
                count_if(col("graph_id").isNull()).alias("failed_runs"),
                count_if(col("complete").isNull()).alias("graphs"),
                F.sum("seconds").alias("busy_seconds"),
            )
        )
