"""Health reports for a sweep and its log: progress, failures, data quality and run times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from trigauge.analysis.trials import (
    attach_baselines,
    clean_trials,
    is_complete,
    select_trials,
)
from trigauge.grid import (
    CELL_KEY,
    COUNT_GRID,
    EXPORT_GRID,
    SETTING_KEY,
    Grid,
    method_rank,
    settings_array,
)
from trigauge.plans.ordered import MAX, with_running_aggregate
from trigauge.plans.skew import lookup, materialize_unless_small


def pending_cells(
    trials: DataFrame, graphs: DataFrame, grid: Grid = COUNT_GRID
) -> DataFrame:
    """Return the grid cells without a complete trial, numbered per graph in ``run_order``.

    The sweep covers every graph that appears in ``graphs`` or ``trials``.
    """
    completed_positions = trials.select(
        "graph_id", when(is_complete(trials), grid.position()).alias("done")
    )
    pending = (
        completed_positions.unionByName(
            graphs.select("graph_id"), allowMissingColumns=True
        )
        .dropna(subset="graph_id")
        .groupBy("graph_id")
        .agg(_pending_positions(grid).alias("left"))
        .select("graph_id", posexplode("left").alias("index", "position"))
        .withColumn("setting", get(settings_array(grid.settings), col("position")))
    )
    run_order = (col("index") + 1).alias("run_order")
    return pending.select("graph_id", "setting.ratio", "setting.method", run_order)


def export_progress(
    exports: DataFrame, graphs: DataFrame, grid: Grid = EXPORT_GRID
) -> DataFrame:
    """Report progress, time spent and the next setting per graph in ``exports`` or ``graphs``."""
    progress_by_graph = (
        exports.select("graph_id", grid.position().alias("done"), "seconds")
        .unionByName(graphs.select("graph_id"), allowMissingColumns=True)
        .groupBy("graph_id")
        .agg(
            _pending_positions(grid).alias("left"),
            count("done").alias("runs"),
            coalesce(F.sum("seconds"), lit(0.0)).alias("spent_seconds"),
        )
    )
    done_cells = (len(grid.settings) - size("left")).cast("long")
    next_setting = get(settings_array(grid.settings), get("left", 0))
    return progress_by_graph.select(
        "graph_id",
        done_cells.alias("done_cells"),
        (col("runs") - done_cells).alias("repeat_runs"),
        "spent_seconds",
        next_setting["ratio"].alias("next_ratio"),
        next_setting["method"].alias("next_method"),
    )


def last_graph_trial(trials: DataFrame, grid: Grid = COUNT_GRID) -> DataFrame:
    """Return the first complete trial of the highest graph ID, if any, to show sweep progress."""
    candidates = select_trials(clean_trials(trials), methods=grid.methods)
    first_trial = candidates.orderBy(desc("graph_id"), method_rank(), "trial_no").limit(
        1
    )
    return first_trial.select("trial_no", *CELL_KEY, "result", "count_seconds")


def failure_streaks(trials: DataFrame) -> DataFrame:
    """Return streaks of consecutive failed runs, with the graphs logged just before and after.

    Failure lines have no graph ID, so only the adjacent rows indicate what failed. Grouping by the
    last preceding row with a graph ID puts each streak together with the row that ends it.
    """
    is_failed = col("graph_id").isNull()
    log = trials.select("trial_no", "graph_id", "logged_at")
    with_previous_graph = with_running_aggregate(
        log, [], ["trial_no"], when(~is_failed, struct("trial_no", "graph_id")), MAX
    )
    failed_trial_no = when(is_failed, col("trial_no"))
    failed_at = when(is_failed, col("logged_at"))
    return (
        with_previous_graph.groupBy(col("before.trial_no").alias("after_trial"))
        .agg(
            F.min(failed_trial_no).alias("first_trial_no"),
            F.max(failed_trial_no).alias("last_trial_no"),
            count(failed_trial_no).alias("failures"),
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("ended_at"),
            F.max("before.graph_id").alias("graph_before"),
            F.max("graph_id").alias("graph_after"),
        )
        .filter(col("failures") > 0)
        .drop("after_trial")
    )


def audit_trials(trials: DataFrame, counts: DataFrame, times: DataFrame) -> DataFrame:
    """Return one row per trial and ``problem`` that prevents scoring or distorts calibration.

    Incomplete trials are flagged only as ``incomplete``.
    """
    complete_trials = clean_trials(trials)
    duplicate_cells = (
        complete_trials.groupBy(*CELL_KEY)
        .agg(F.min("trial_no").alias("first_no"), count("*").alias("runs"))
        .filter(col("runs") > 1)
    )
    problem_conditions = {
        "no_exact_count": col("exact_count").isNull(),
        "exceeds_exact_count": col("result") > col("exact_count"),
        "no_full_time": col("full_seconds").isNull() | (col("full_seconds") <= 0),
        "repeated_cell": col("trial_no") > col("first_no"),
    }
    problem = explode(
        array(
            *(when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    flagged_trials = (
        attach_baselines(
            lookup(
                complete_trials,
                materialize_unless_small(duplicate_cells),
                CELL_KEY,
                "left",
            ),
            counts,
            times,
        )
        .select("trial_no", problem.alias("problem"), "graph_id")
        .dropna(subset="problem")
    )
    incomplete_trials = trials.filter(~is_complete(trials)).withColumn(
        "problem", lit("incomplete")
    )
    return flagged_trials.unionByName(incomplete_trials.select(*flagged_trials.columns))


def run_time_profile(trials: DataFrame, times: DataFrame) -> DataFrame:
    """Summarize each setting's run times and how often it is faster than a full-graph count."""
    total_seconds = col("count_seconds") + col("sample_seconds")
    return (
        attach_baselines(clean_trials(trials), times=times)
        .groupBy(*SETTING_KEY)
        .agg(
            count("*").alias("runs"),
            avg("count_seconds").alias("mean_count_seconds"),
            avg("sample_seconds").alias("mean_sample_seconds"),
            try_divide(F.sum("sample_seconds"), F.sum(total_seconds)).alias(
                "sampling_share"
            ),
            count("full_seconds").alias("timed_runs"),
            count_if(total_seconds < col("full_seconds")).alias("faster_runs"),
        )
    )


def _pending_positions(grid: Grid) -> Column:
    """Aggregate the positions missing from ``done`` into a sorted array, bounded by grid size."""
    all_positions = sequence(lit(0), lit(len(grid.settings) - 1))
    return sort_array(array_except(all_positions, collect_set("done")))
