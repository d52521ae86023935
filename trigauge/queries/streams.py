"""Streaming queries. Each processes all of ``edge_feed`` or ``trials`` into a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigauge.plans.scratch import new_scratch_path
from trigauge.queries.shared_sql import IS_COMPLETE, MEASURED_TRIALS_CTE, ADJACENCY_CTE
from trigauge.sources.tables import read_graphs, read_table, stream_table
from trigauge.streaming.edges import EdgeSample, EdgeStore, VertexDegrees
from trigauge.streaming.trials import LiveCalibration, SweepProgress
from trigauge.streaming.triangles import TriangleGrowth

_EDGE_EVENTS_CTE = "reports AS (SELECT DISTINCT * FROM edge_feed WHERE src IS NOT NULL AND dst IS NOT NULL)"


def stream_trial_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the calibration table as trials arrive."""
    exact_counts_df = read_table(spark, sf_dir, "exact_counts")
    job = LiveCalibration(
        spark, new_scratch_path(spark, "calibration"), exact_counts_df
    )
    return job.catch_up(stream_table(spark, sf_dir, "trials"))


STREAM_TRIAL_CALIBRATION_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT method, ratio, count(*) AS runs, count(result_ratio) AS usable_trials,
       avg(result_ratio) AS rho, stddev_samp(result_ratio) AS rho_sd
FROM measured GROUP BY ALL
"""


def stream_sweep_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate a running sweep by hour: runs, failures, distinct graphs and time spent."""
    job = SweepProgress(spark, new_scratch_path(spark, "progress"))
    return job.catch_up(stream_table(spark, sf_dir, "trials"))


STREAM_SWEEP_PROGRESS_SQL = f"""
SELECT to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, count(*) AS runs,
       count(*) FILTER (complete) AS complete_runs,
       count(*) FILTER (graph_id IS NULL) AS failed_runs,
       count(DISTINCT graph_id) FILTER (complete) AS graphs,
       sum(if(complete, count_seconds + sample_seconds, 0)) AS busy_seconds
FROM (SELECT *, {IS_COMPLETE} AS complete FROM trials) GROUP BY ALL
"""


def stream_merge_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each new edge event exactly once and return the updated corpus."""
    job = EdgeStore(spark, new_scratch_path(spark, "edges"))
    job.initialize(read_graphs(spark, sf_dir))
    return job.catch_up(stream_table(spark, sf_dir, "edge_feed"))


STREAM_MERGE_EDGES_SQL = f"""
WITH {_EDGE_EVENTS_CTE}
SELECT graph_id, src, dst, count(*) AS copies, count(feed_no) = count(*) AS is_new,
       max(seen_at) AS last_seen_at
FROM (FROM graph_edges UNION ALL BY NAME FROM reports) GROUP BY ALL
"""


def stream_vertex_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update vertex degrees for the endpoints of incoming edges."""
    job = VertexDegrees(spark, new_scratch_path(spark, "degrees"))
    job.initialize(read_graphs(spark, sf_dir))
    return job.catch_up(stream_table(spark, sf_dir, "edge_feed"))


STREAM_VERTEX_DEGREES_SQL = f"""
WITH {_EDGE_EVENTS_CTE}, {ADJACENCY_CTE},
added AS (
    SELECT graph_id, id, count(*) AS added_degree
    FROM (SELECT graph_id, unnest([src, dst]) AS id FROM reports) GROUP BY ALL
)
SELECT graph_id, id, coalesce(degree, 0) AS base_degree, added_degree,
       base_degree + added_degree AS degree
FROM added LEFT JOIN degrees USING (graph_id, id)
"""


def stream_edge_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample half of the incoming edges on ingest, so only the sample needs to be stored."""
    job = EdgeSample(spark, new_scratch_path(spark, "sample"), ratio=0.5)
    return job.catch_up(stream_table(spark, sf_dir, "edge_feed"))


def stream_triangle_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each graph's daily new-edge and exact triangle counts."""
    job = TriangleGrowth(spark, new_scratch_path(spark, "growth"))
    job.initialize(read_graphs(spark, sf_dir))
    return job.catch_up(stream_table(spark, sf_dir, "edge_feed"))


STREAM_TRIANGLE_GROWTH_SQL = f"""
WITH {_EDGE_EVENTS_CTE},
dated AS (
    SELECT graph_id, least(src, dst) AS a, greatest(src, dst) AS b, min(seen_day) AS seen_day
    FROM (
        SELECT *, DATE '-infinity' AS seen_day FROM graph_edges
        UNION ALL BY NAME
        SELECT *, make_timestamp(epoch_us(seen_at))::DATE AS seen_day FROM reports
    )
    WHERE src <> dst AND seen_day IS NOT NULL GROUP BY ALL
),
closed AS (
    SELECT x.graph_id, greatest(x.seen_day, y.seen_day, z.seen_day) AS seen_day, count(*) AS found
    FROM dated x
    JOIN dated y ON y.graph_id = x.graph_id AND y.a = x.b
    JOIN dated z ON z.graph_id = x.graph_id AND z.a = x.a AND z.b = y.b
    GROUP BY 1, 2
)
SELECT graph_id, seen_day, new_edges, coalesce(found, 0) AS new_triangles,
       sum(new_triangles) OVER (PARTITION BY graph_id ORDER BY seen_day)::BIGINT AS total_triangles
FROM (SELECT graph_id, seen_day, count(*) AS new_edges FROM dated GROUP BY ALL)
LEFT JOIN closed USING (graph_id, seen_day)
QUALIFY isfinite(seen_day)
"""
