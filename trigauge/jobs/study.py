"""End-to-end studies that find the best sampling setting for each graph."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from trigauge.analysis.calibration import calibrate, theoretical_retention
from trigauge.analysis.scoring import best_config, score_trials
from trigauge.analysis.trials import result_ratio
from trigauge.graph import Graph
from trigauge.grid import (
    CELL_KEY,
    COUNT_GRID,
    DEFAULT_SEED,
    METHODS,
    RANDOM_VERTEX,
    Grid,
    Setting,
    settings_array,
)
from trigauge.jobs.baselines import compute_exact_baseline
from trigauge.jobs.counting import count_sweep
from trigauge.jobs.resume import GRAPHS_PER_BATCH, settings_of
from trigauge.operators.sweeps import sweep_triangle_counts, sweep_work
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.sources.edge_lists import OK
from trigauge.sources.store import Table, write_table

logger = logging.getLogger(__name__)

# Vertex sampling at ratio 1 returns the full graph, so the exact count is just another grid cell.
_WHOLE_GRAPH_SETTING = Setting(RANDOM_VERTEX, 1.0)

_TRIAL_SCHEMA = "graph_id long, method string, ratio double, seed long, sampled_edges long, result long"


def sampling_study(
    corpus: Graph,
    output: str,
    *,
    methods: Sequence[str] = COUNT_GRID.methods,
    ratios: Sequence[float] = COUNT_GRID.ratios,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Calibrate and score a sampling grid against exact counts, flagging each graph's ``best`` cell.

    Writes the ``trials``, ``calibration``, ``scored`` and ``best`` tables under ``output``, which
    must not be shared between corpora. A rerun computes only the missing cells. Cost is the
    fraction of edges sampled rather than runtime, so results are deterministic for a given seed.
    """
    grid = Grid(methods, ratios)
    trials = _count_missing_cells(corpus, f"{output}/trials", grid, seed)
    baselines = trials.filter(_is_whole_graph()).select(
        "graph_id",
        col("sampled_edges").alias("full_edges"),
        col("result").alias("exact_count"),
    )
    measured = result_ratio(trials.filter(grid.holds()).join(baselines, "graph_id"))
    return _score_and_write(measured, output, cost="sampled_edges", full="full_edges")


def work_study(
    corpus: Graph,
    output: str,
    *,
    methods: Sequence[str] = METHODS,
    ratios: Sequence[float] = COUNT_GRID.ratios,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a study that uses the triangle-counting ``work`` metric as the cost of each trial.

    Work is deterministic, like the fraction of edges sampled. Like runtime, it reflects that a
    sample around hubs is more expensive to count than others of the same size. Writes the
    ``cells``, ``graphs`` (with each graph's ``full_work``), ``calibration``, ``scored`` and
    ``best`` tables under ``output``.
    """
    grid = Grid(methods, ratios)
    counts = sweep_work(corpus, _with_whole_graph(grid), seed)
    baseline_cols = col("work").alias("full_work"), col("result").alias("exact_count")
    baselines = counts.filter(_is_whole_graph()).select("graph_id", *baseline_cols)
    baselines = write_table(baselines, f"{output}/graphs")
    trials = write_table(counts.filter(grid.holds()), f"{output}/cells")
    return _score_and_write(
        result_ratio(trials.join(baselines, "graph_id")), output, "work", "full_work"
    )


def timed_study(
    spark: SparkSession,
    corpus: str,
    output: str,
    *,
    graph_ids: Iterable[int] | None = None,
    methods: Sequence[str] = COUNT_GRID.methods,
    ratios: Sequence[float] = COUNT_GRID.ratios,
    seed: int = DEFAULT_SEED,
    graphs_per_batch: int = GRAPHS_PER_BATCH,
    time_each: bool = False,
) -> DataFrame:
    """Run a study on edge-list files that uses counting time as the cost of each trial.

    Runs :func:`compute_exact_baseline` and :func:`count_sweep`, which write the scoring inputs
    ``log``, ``counts`` and ``runtimes`` under ``output``, then writes the ``calibration``,
    ``scored``, ``best`` and ``totals`` tables there. Files that fail to load are recorded in the
    log and excluded from the result. ``timing`` is ``own`` if every trial and graph runs
    individually. Otherwise it is ``split``, and counting time is allocated to trials by edge
    count and measured work.
    """
    graph_ids = None if graph_ids is None else list(graph_ids)
    batch_options = {"graph_ids": graph_ids, "graphs_per_batch": graphs_per_batch}
    sweep_options = {
        "methods": methods,
        "ratios": ratios,
        "seed": seed,
        "time_each": time_each,
    }
    trials = count_sweep(
        spark, corpus, output, **batch_options, **sweep_options, split_by_work=True
    )
    trials = trials.filter(col("status") == OK)
    baselines = compute_exact_baseline(spark, corpus, output, **batch_options).select(
        "graph_id", "exact_count", col("seconds").alias("full_seconds")
    )
    phases = ("sample_seconds", "count_seconds", "full_seconds")
    all_runs = trials.unionByName(baselines, allowMissingColumns=True)
    totals = write_table(
        all_runs.agg(*(F.sum(p).alias(p) for p in phases)), f"{output}/totals"
    )
    logger.info("seconds in all: %s", totals.first().asDict())

    timing = lit("own" if time_each and graphs_per_batch == 1 else "split")
    measured = result_ratio(trials.drop("status", "cause").join(baselines, "graph_id"))
    return _score_and_write(
        measured.withColumn("timing", timing), output, "count_seconds", "full_seconds"
    )


def _with_whole_graph(grid: Grid) -> list[Setting]:
    return list(dict.fromkeys([*grid.settings, _WHOLE_GRAPH_SETTING]))


def _is_whole_graph() -> Column:
    return Grid([_WHOLE_GRAPH_SETTING.method], [_WHOLE_GRAPH_SETTING.ratio]).holds()


def _score_and_write(
    measured: DataFrame, output: str, cost: str, full: str
) -> DataFrame:
    """Write the calibration, scores and best settings; return the scores with a ``best`` flag."""
    calibration = write_table(
        theoretical_retention(calibrate(measured)), f"{output}/calibration"
    )
    scored = write_table(
        score_trials(measured, calibration, cost, full), f"{output}/scored"
    )
    best = write_table(best_config(scored), f"{output}/best")
    best_flags = best.select(*CELL_KEY, lit(True).alias("best"))
    return scored.join(best_flags, CELL_KEY, "left").fillna(False, subset="best")


def _count_missing_cells(corpus: Graph, path: str, grid: Grid, seed: int) -> DataFrame:
    spark = corpus.spark
    table = Table(spark, path, _TRIAL_SCHEMA)
    settings = _with_whole_graph(grid)

    def read_trials() -> DataFrame:
        return table.read().filter(col("seed") == seed).drop("seed")

    with scratch_scope(spark):
        cells = corpus.ids.select("graph_id", inline(settings_array(settings)))
        missing = materialize(cells.join(read_trials(), CELL_KEY, "left_anti"))
        if not missing.isEmpty():
            if table.current():
                corpus = corpus.only(missing.select("graph_id").distinct())
            counts = sweep_triangle_counts(corpus, settings_of(missing), seed)
            table.append(
                counts.join(missing, CELL_KEY, "left_semi").withColumn(
                    "seed", lit(seed)
                )
            )
    return read_trials()
