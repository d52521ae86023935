"""Queries that select sampling settings by the error and cost of the archived ``trials``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigauge.analysis import scoring
from trigauge.plans.scratch import new_scratch_path
from trigauge.queries.calibration import read_measured_trials
from trigauge.queries.shared_sql import (
    GRID_METHODS,
    MEASURED_TRIALS_CTE,
    METHOD_ORDER,
    GRID_RATIOS_CTE,
)
from trigauge.sources.store import write_table
from trigauge.sources.tables import read_table


def best_setting_by_lambda(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each graph's lowest-loss method and ratio for each of the three time weights."""
    scored_df = scoring.score_trials(read_measured_trials(spark, sf_dir, timed=True))
    return scoring.best_by_time_weight(scored_df)


BEST_SETTING_BY_LAMBDA_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT graph_id, time_weight, trial_no, method, ratio, error + time_weight * cost_ratio AS loss
FROM scored, (SELECT unnest([1, 0.1, 0.01])::DOUBLE AS time_weight)
WHERE loss IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY graph_id, time_weight ORDER BY loss, {METHOD_ORDER}, trial_no
) = 1
"""


def setting_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare settings across graphs by mean, median and p90 relative error, and by mean cost."""
    return scoring.setting_leaderboard(read_measured_trials(spark, sf_dir, timed=True))


SETTING_LEADERBOARD_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT method, ratio, count(relative_error) AS scored_trials, avg(relative_error) AS mean_error,
       quantile_cont(relative_error, 0.5) AS median_error,
       quantile_cont(relative_error, 0.9) AS p90_error, avg(cost_ratio) AS mean_cost
FROM scored GROUP BY ALL
"""


def error_cost_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trials on each graph's Pareto frontier of error and counting time."""
    return scoring.error_cost_frontier(read_measured_trials(spark, sf_dir))


ERROR_COST_FRONTIER_SQL = f"""
WITH {MEASURED_TRIALS_CTE},
points AS MATERIALIZED (
    SELECT trial_no, graph_id, method, ratio,
           if(error < 1e-9 * exact_count, 0, error) AS error, count_seconds
    FROM scored WHERE error IS NOT NULL
)
SELECT * FROM points p
WHERE NOT EXISTS (
    FROM points o
    WHERE o.graph_id = p.graph_id AND o.error <= p.error AND o.count_seconds <= p.count_seconds
      AND (o.error < p.error OR o.count_seconds < p.count_seconds)
)
"""


def cheapest_accurate_setting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each graph's fastest trial (sampling plus counting) with at most 5% relative error."""
    return scoring.cheapest_accurate_trial(
        read_measured_trials(spark, sf_dir, timed=True), 0.05
    )


CHEAPEST_ACCURATE_SETTING_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT graph_id, trial_no, method, ratio, relative_error,
       count_seconds + sample_seconds AS total_seconds,
       full_seconds / nullif(total_seconds, 0) AS speedup
FROM scored WHERE relative_error <= 0.05
QUALIFY row_number() OVER (PARTITION BY graph_id ORDER BY total_seconds, trial_no) = 1
"""


def label_graph_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each graph's properties labelled with its best setting, for use as training data."""
    labelled_df = scoring.label_with_best_setting(
        read_table(spark, sf_dir, "graph_properties"),
        read_measured_trials(spark, sf_dir, timed=True),
    )
    return write_table(labelled_df, new_scratch_path(spark, "labelled"))


LABEL_GRAPH_PROPERTIES_SQL = f"""
WITH {MEASURED_TRIALS_CTE}, {GRID_RATIOS_CTE},
best AS (
    SELECT graph_id, method AS best_method, ratio AS best_ratio FROM scored
    WHERE method IN {GRID_METHODS} AND ratio IN (FROM ratios) AND error + cost_ratio IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY graph_id ORDER BY error + cost_ratio, {METHOD_ORDER}, trial_no
    ) = 1
)
SELECT * FROM graph_properties LEFT JOIN best USING (graph_id)
"""
