"""Calibration queries: triangle retention per sampling setting, from the archived ``trials``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigauge.analysis import calibration, scoring, trials
from trigauge.grid import CELL_KEY, COUNT_GRID
from trigauge.plans.scratch import new_scratch_path
from trigauge.queries.shared_sql import (
    GRID_METHODS,
    LOGGED_TRIALS_CTE,
    MEASURED_TRIALS_CTE,
    GRID_RATIOS_CTE,
)
from trigauge.sources.logs import TRIAL_LOG
from trigauge.sources.store import write_table
from trigauge.sources.tables import read_result_lines, read_table


def read_measured_trials(
    spark: SparkSession, sf_dir: str, timed: bool = False
) -> DataFrame:
    """Read complete trials with exact count and retention, plus full-graph runtime if ``timed``."""
    full_times_df = (
        trials.latest_full_times(read_table(spark, sf_dir, "full_runtimes"))
        if timed
        else None
    )
    exact_counts_df = read_table(spark, sf_dir, "exact_counts")
    return trials.measure_trials(
        read_table(spark, sf_dir, "trials"), exact_counts_df, full_times_df
    )


def select_trials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete trials for the counting grid's four methods and nine ratios."""
    trials_df = read_table(spark, sf_dir, "trials")
    return trials.union_complete_trials(
        [trials_df], COUNT_GRID.methods, COUNT_GRID.ratios
    ).drop("logged_at")


SELECT_TRIALS_SQL = f"""
WITH {MEASURED_TRIALS_CTE}, {GRID_RATIOS_CTE}
SELECT * EXCLUDE (logged_at) FROM complete
WHERE method IN {GRID_METHODS} AND ratio IN (FROM ratios)
"""


def trial_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trial's triangle count and counting time relative to the full-graph baseline."""
    with_cost_df = scoring.cost_ratio(read_measured_trials(spark, sf_dir, timed=True))
    return with_cost_df.select(
        "trial_no",
        *CELL_KEY,
        "exact_count",
        "full_seconds",
        "result_ratio",
        "cost_ratio",
    )


TRIAL_BASELINES_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT trial_no, graph_id, method, ratio, exact_count, full_seconds, result_ratio, cost_ratio
FROM measured
"""


def retention_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curve of triangle retention against sampling ratio for each graph and method."""
    return calibration.retention_curves(read_measured_trials(spark, sf_dir))


RETENTION_CURVES_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT graph_id, method, list(ratio ORDER BY ratio, trial_no) AS ratios,
       list(result_ratio ORDER BY ratio, trial_no) AS result_ratios
FROM measured GROUP BY ALL
"""


def calibrate_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the calibration table: retention mean, stddev and theoretical value per setting."""
    calibration_df = calibration.calibrate(read_measured_trials(spark, sf_dir)).drop(
        "runs"
    )
    return write_table(
        calibration.theoretical_retention(calibration_df),
        new_scratch_path(spark, "calibration"),
    )


CALIBRATE_RETENTION_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT method, ratio, count(result_ratio) AS usable_trials, avg(result_ratio) AS rho,
       stddev_samp(result_ratio) AS rho_sd, if(method = 'random', ratio ^ 3, NULL) AS ratio_cubed
FROM measured GROUP BY method, ratio
"""


def estimate_new_trials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate triangle counts for the trials in ``result_lines``, calibrated on the archive only."""
    logged_trials_df = TRIAL_LOG.well_formed(read_result_lines(spark, sf_dir, "trials"))
    calibration_df = calibration.calibrate(read_measured_trials(spark, sf_dir))
    estimates_df = calibration.estimate_triangles(
        calibration.attach_rho(logged_trials_df, calibration_df)
    )
    return estimates_df.select("line_no", *CELL_KEY, "result", "rho", "estimate")


ESTIMATE_NEW_TRIALS_SQL = f"""
WITH {MEASURED_TRIALS_CTE}, {LOGGED_TRIALS_CTE}
SELECT line_no, graph_id, method, ratio, result, rho, result / nullif(rho, 0) AS estimate
FROM logged_trials LEFT JOIN calibration USING (method, ratio)
"""


def held_out_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trial's estimate and error using leave-one-graph-out calibration."""
    held_out_df = calibration.held_out_estimates(read_measured_trials(spark, sf_dir))
    scored_df = scoring.estimation_error(held_out_df)
    return scored_df.select("trial_no", *CELL_KEY, "rho_others", "estimate", "error")


HELD_OUT_ESTIMATES_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT trial_no, graph_id, method, ratio, rho_others, result / nullif(rho_others, 0) AS estimate,
       abs(estimate - exact_count) AS error
FROM (
    SELECT *, (SELECT avg(o.result_ratio) FROM measured o
               WHERE o.method = t.method AND o.ratio = t.ratio AND o.graph_id <> t.graph_id
              ) AS rho_others
    FROM measured t
)
"""


def calibrate_by_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate retention per graph family and report the bias of the global calibration."""
    properties_df = read_table(spark, sf_dir, "graph_properties")
    return calibration.calibrate_by_family(
        read_measured_trials(spark, sf_dir), properties_df
    )


CALIBRATE_BY_FAMILY_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT coalesce(nullif(lower(trim(family, ' ')), ''), 'unknown') AS family, method, ratio,
       count(*) AS usable_trials, avg(result_ratio) AS rho,
       avg(result_ratio) / nullif(max(scored.rho), 0) AS bias
FROM scored LEFT JOIN graph_properties USING (graph_id)
WHERE result_ratio IS NOT NULL GROUP BY 1, 2, 3
"""


def fit_retention_exponent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law to the sampled counts per graph and method, and extrapolate to ratio 1."""
    complete_trials_df = trials.clean_trials(read_table(spark, sf_dir, "trials"))
    return calibration.fit_retention_exponent(complete_trials_df)


FIT_RETENTION_EXPONENT_SQL = f"""
WITH {MEASURED_TRIALS_CTE}
SELECT graph_id, method, count(*) AS points, regr_slope(ln(result), ln(ratio)) AS exponent,
       exp(regr_intercept(ln(result), ln(ratio))) AS count_at_one
FROM complete WHERE result > 0 AND ratio > 0 GROUP BY ALL HAVING count(DISTINCT ratio) > 1
"""


def retention_property_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate graph properties with triangle retention for each setting."""
    properties_df = read_table(spark, sf_dir, "graph_properties")
    return calibration.retention_property_correlation(
        read_measured_trials(spark, sf_dir), properties_df
    )


RETENTION_PROPERTY_CORRELATION_SQL = f"""
WITH {MEASURED_TRIALS_CTE},
points AS (
    SELECT method, ratio, result_ratio AS y,
           unnest(['edges_per_vertex', 'multiplicity', 'hub_share', 'sink_share']) AS property,
           unnest([num_edges / nullif(num_vertices, 0), num_edges / nullif(simple_edges, 0),
                   max_degree / nullif(num_edges, 0), sinks / nullif(num_vertices, 0)]) AS x
    FROM measured LEFT JOIN graph_properties USING (graph_id)
)
SELECT method, ratio, property, count(x + y) AS pairs,
       if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1
          AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(x, y), NULL) AS correlation
FROM points GROUP BY ALL
"""
