"""Score trials and select each graph's best setting from a study's trial, count and runtime files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trigauge.analysis.calibration import calibrate, theoretical_retention
from trigauge.analysis.scoring import LOSSES, best_config, score_trials, scored_set
from trigauge.analysis.trials import latest_full_times, measure_trials, select_trials
from trigauge.grid import CELL_KEY, COUNT_GRID, Grid
from trigauge.plans.concurrency import run_concurrently
from trigauge.plans.scratch import materialize
from trigauge.sources import logs


def score_trial_files(
    spark: SparkSession,
    trial_log: str,
    counts: str,
    runtimes: str,
    output: str,
    *,
    grid: Grid = COUNT_GRID,
) -> DataFrame:
    """Calibrate each setting in ``grid`` and score every logged trial for its methods.

    Writes two CSVs: ``<output>/calibration``, with the mean and standard deviation of each
    setting's retention, and ``<output>/scored``. Returns the scored set with each trial's
    ``line_no``. Trials whose ratio is not in the grid are retained with null error and losses.
    """
    measured = measure_trial_files(spark, trial_log, counts, runtimes, grid.methods)
    calibration = calibrate(measured.filter(grid.holds()))
    scored = materialize(
        scored_set(score_trials(measured, calibration), keep=["line_no"])
    )
    logs.write_csv(theoretical_retention(calibration), f"{output}/calibration")
    logs.write_scored_set(scored, f"{output}/scored")
    return scored


def best_settings_from_files(
    spark: SparkSession,
    trial_log: str,
    counts: str,
    runtimes: str,
    *,
    loss: str = LOSSES[0],
    grid: Grid = COUNT_GRID,
) -> DataFrame:
    """Return the method, ratio, ``line_no`` and ``loss`` of each graph's lowest-loss trial."""
    if loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}; choose from {', '.join(LOSSES)}")
    measured = measure_trial_files(spark, trial_log, counts, runtimes, grid.methods)
    scored = score_trials(measured, calibrate(measured.filter(grid.holds())))
    return best_config(scored.select(*CELL_KEY, "line_no", loss), loss, order="line_no")


def measure_trial_files(
    spark: SparkSession,
    trial_log: str,
    counts: str,
    runtimes: str,
    methods: Sequence[str],
) -> DataFrame:
    """Read the trials for ``methods``, join each graph's latest baselines and compute retention.

    Failure entries and malformed lines are dropped.
    """
    trials, exact_counts, runtime_log = run_concurrently(
        spark,
        [
            lambda: logs.read_trial_log(spark, trial_log),
            lambda: logs.read_exact_counts(spark, counts),
            lambda: logs.read_runtime_log(spark, runtimes),
        ],
    )
    baseline_times = latest_full_times(runtime_log, order="line_no", seconds="seconds")
    return materialize(
        measure_trials(select_trials(trials, methods), exact_counts, baseline_times)
    )
