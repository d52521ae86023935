"""Sweep monitoring and archive maintenance queries: progress, failures and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigauge.analysis import health
from trigauge.analysis.trials import latest_full_times
from trigauge.jobs.loading import CurrentResults
from trigauge.plans.scratch import new_scratch_path
from trigauge.queries.shared_sql import (
    GRID_METHODS,
    IS_COMPLETE,
    LOGGED_EXPORTS_CTE,
    LOGGED_PROPERTIES_CTE,
    LOGGED_TRIALS_CTE,
    MEASURED_TRIALS_CTE,
    METHOD_ORDER,
    GRID_RATIOS_CTE,
)
from trigauge.sources.logs import EXPORT_LOG, GRAPH_PROPERTIES, TRIAL_LOG
from trigauge.sources.tables import read_result_lines, read_table


def merge_trial_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the trial log in ``result_lines`` into the archive's current results."""
    results = CurrentResults(spark, new_scratch_path(spark, "results"))
    results.merge(read_table(spark, sf_dir, "trials"), order="trial_no")
    logged_trials_df = TRIAL_LOG.well_formed(read_result_lines(spark, sf_dir, "trials"))
    return results.merge(logged_trials_df, order="line_no")


MERGE_TRIAL_LOG_SQL = f"""
WITH {MEASURED_TRIALS_CTE}, {LOGGED_TRIALS_CTE},
versions AS (
    SELECT *, trial_no AS line_no, false AS incoming FROM complete
    UNION ALL BY NAME SELECT *, true AS incoming FROM logged_trials
)
SELECT graph_id, method, ratio, result, count_seconds, sample_seconds,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER cell THEN 'inserted' ELSE 'updated' END AS action
FROM versions
WINDOW cell AS (PARTITION BY graph_id, method, ratio)
QUALIFY row_number() OVER (cell ORDER BY incoming DESC, line_no DESC) = 1
"""


def pending_count_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pending grid cells of an interrupted counting sweep, with their run order."""
    properties_df = read_table(spark, sf_dir, "graph_properties")
    return health.pending_cells(read_table(spark, sf_dir, "trials"), properties_df)


PENDING_COUNT_CELLS_SQL = f"""
WITH {MEASURED_TRIALS_CTE}, {GRID_RATIOS_CTE},
graphs AS (SELECT graph_id FROM graph_properties UNION SELECT graph_id FROM trials),
pending AS (
    SELECT graph_id, ratio, unnest({GRID_METHODS}) AS method
    FROM graphs, ratios WHERE graph_id IS NOT NULL
    EXCEPT SELECT graph_id, ratio, method FROM complete
)
SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY ratio, {METHOD_ORDER})::INT AS run_order
FROM pending
"""


def export_sweep_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each graph's export sweep progress, time spent and resume point."""
    return health.export_progress(
        EXPORT_LOG.well_formed(read_result_lines(spark, sf_dir, "exports")),
        GRAPH_PROPERTIES.well_formed(read_result_lines(spark, sf_dir, "properties")),
    )


EXPORT_SWEEP_PROGRESS_SQL = f"""
WITH {LOGGED_EXPORTS_CTE}, {LOGGED_PROPERTIES_CTE}, {GRID_RATIOS_CTE},
graphs AS (SELECT graph_id FROM logged_exports UNION SELECT graph_id FROM logged_properties),
cells AS (
    SELECT graph_id, ratio, method, count(line_no) AS runs
    FROM (SELECT *, unnest(['random', 'randomEdge', 'randomWalk']) AS method FROM graphs, ratios)
    LEFT JOIN logged_exports USING (graph_id, ratio, method) GROUP BY ALL
)
SELECT graph_id, count(*) FILTER (runs > 0) AS done_cells,
       (sum(runs) - done_cells)::BIGINT AS repeat_runs,
       (SELECT coalesce(sum(seconds), 0) FROM logged_exports e WHERE e.graph_id = cells.graph_id)
           AS spent_seconds,
       min(ratio) FILTER (runs = 0) AS next_ratio,
       first(method ORDER BY ratio, {METHOD_ORDER}) FILTER (runs = 0) AS next_method
FROM cells GROUP BY graph_id
"""


def last_graph_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first trial for the highest graph id, as an indicator of sweep progress."""
    return health.last_graph_trial(read_table(spark, sf_dir, "trials"))


LAST_GRAPH_TRIAL_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT trial_no, graph_id, method, ratio, result, count_seconds FROM complete
WHERE method IN {GRID_METHODS} ORDER BY graph_id DESC, {METHOD_ORDER}, trial_no LIMIT 1
"""


def failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of consecutive failed runs in the archive, with the previous and next graph."""
    return health.failure_streaks(read_table(spark, sf_dir, "trials"))


FAILURE_STREAKS_SQL = """
WITH neighbors AS (
    SELECT *, count(graph_id) OVER w AS streak,
           lag(graph_id) OVER w AS previous_graph, lead(graph_id) OVER w AS next_graph
    FROM trials WINDOW w AS (ORDER BY trial_no)
)
SELECT min(trial_no) AS first_trial_no, max(trial_no) AS last_trial_no, count(*) AS failures,
       min(logged_at) AS started_at, max(logged_at) AS ended_at,
       max(previous_graph) AS graph_before, max(next_graph) AS graph_after
FROM neighbors WHERE graph_id IS NULL GROUP BY streak
"""


def audit_trials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag archived trials that cannot be scored or would distort calibration, with the reason."""
    return health.audit_trials(
        read_table(spark, sf_dir, "trials"),
        read_table(spark, sf_dir, "exact_counts"),
        latest_full_times(read_table(spark, sf_dir, "full_runtimes")),
    )


AUDIT_TRIALS_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT trial_no, 'incomplete' AS problem, graph_id FROM trials WHERE NOT {IS_COMPLETE}
UNION ALL SELECT trial_no, 'no_exact_count', graph_id FROM measured WHERE exact_count IS NULL
UNION ALL SELECT trial_no, 'exceeds_exact_count', graph_id FROM measured WHERE result > exact_count
UNION ALL SELECT trial_no, 'no_full_time', graph_id FROM measured
    WHERE coalesce(full_seconds, 0) <= 0
UNION ALL SELECT trial_no, 'repeated_cell', graph_id FROM measured
    QUALIFY row_number() OVER (PARTITION BY graph_id, method, ratio ORDER BY trial_no) > 1
"""


def run_time_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each setting's runtime breakdown and how often it is faster than a full-graph count."""
    full_times_df = latest_full_times(read_table(spark, sf_dir, "full_runtimes"))
    return health.run_time_profile(read_table(spark, sf_dir, "trials"), full_times_df)


RUN_TIME_PROFILE_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT method, ratio, count(*) AS runs, avg(count_seconds) AS mean_count_seconds,
       avg(sample_seconds) AS mean_sample_seconds,
       sum(sample_seconds) / nullif(sum(count_seconds + sample_seconds), 0) AS sampling_share,
       count(full_seconds) AS timed_runs,
       count(*) FILTER (count_seconds + sample_seconds < full_seconds) AS faster_runs
FROM measured GROUP BY ALL
"""
