"""Sample graphs, count the samples' triangles and record the trials."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trigauge.graph import Graph
from trigauge.grid import CELL_KEY, COUNT_GRID, DEFAULT_SEED, Grid, Setting
from trigauge.jobs.resume import (
    GRAPHS_PER_BATCH,
    catch_up_log,
    record_pending_work,
    settings_of,
)
from trigauge.jobs.timing import Stopwatch, counting_effort, in_hundredths, split_times
from trigauge.operators.sweeps import sample_sets
from trigauge.plans.scratch import scratch_scope
from trigauge.sources.edge_lists import Corpus
from trigauge.sources.logs import append_failures, append_trial_log
from trigauge.sources.store import KeyedTable

logger = logging.getLogger(__name__)

_RECORD_SCHEMA = (
    "graph_id long, method string, ratio double, seed long, status string, cause string, "
    "sampled_vertices long, sampled_edges long, result long, "
    "count_seconds double, sample_seconds double"
)
_TIMES = ("count_seconds", "sample_seconds")


def run_trials(
    graph: Graph,
    settings: Sequence[Setting],
    seed: int = DEFAULT_SEED,
    with_work: bool = False,
) -> DataFrame:
    """Run one trial per cell and return its sample size, triangle count (``result``) and timings.

    Samples are materialized before counting is timed, so lazy evaluation is not attributed to the
    wrong phase. All trials in a call run together and report the same timings. To time a single
    setting, use :func:`run_trial` on one graph. ``with_work`` adds each trial's ``work`` metric,
    which is computed outside the timed section.
    """
    with scratch_scope(graph.spark) as persist_result:
        timer = Stopwatch()
        sample_groups = sample_sets(graph, settings, seed)
        for samples in sample_groups:
            samples.draw_edges()
        sample_seconds = timer.lap()
        counts = persist_result(
            reduce(
                DataFrame.unionByName, (samples.counts() for samples in sample_groups)
            )
        )
        timings = {
            "count_seconds": lit(timer.lap()),
            "sample_seconds": lit(sample_seconds),
        }
        if with_work:
            work_metrics = reduce(
                DataFrame.unionByName, (samples.work() for samples in sample_groups)
            )
            counts = persist_result(counts.join(work_metrics, CELL_KEY))
    return counts.withColumns(timings)


def run_trial(
    graph: Graph, method: str, ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Call :func:`run_trials` with a single setting."""
    return run_trials(graph, [Setting(method, ratio)], seed)


def sample_and_count(
    spark: SparkSession,
    corpus: str,
    log_path: str,
    *,
    methods: Sequence[str],
    ratio: float,
    graph_ids: Iterable[int] | None = None,
    seed: int = DEFAULT_SEED,
    canonical: bool = False,
) -> DataFrame:
    """Run a trial per edge-list file and method, append them to the trial log and return them.

    If a file fails to load, its trials are logged as failures and the cause is stored in the
    log's ``failure_table``. If the run itself fails, all its trials are logged as failures and the
    exception is re-raised. ``canonical`` first orients each edge toward the higher vertex id. Exact
    counts are unaffected, but walks along out-edges then move only toward higher ids.
    """
    grid = Grid(methods, [ratio])
    source = Corpus(spark, corpus)
    graph_ids = None if graph_ids is None else list(graph_ids)
    try:
        files = source.read(graph_ids)
        files.report_failures(log_path)
        results = run_trials(files.graph(canonical), grid.settings, seed)
    except Exception:
        logger.exception("the run failed, and its trials are logged as failures")
        append_failures(
            spark, source.ids(graph_ids).count() * len(grid.settings), log_path
        )
        raise
    results = results.withColumns({name: in_hundredths(name) for name in _TIMES})
    trials = grid.cells(files.status).join(results, CELL_KEY, "left")
    append_trial_log(trials, log_path)
    return trials


def count_sweep(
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
    split_by_work: bool = False,
) -> DataFrame:
    """Run a trial for every pending grid cell and return both new and existing trials.

    Trials are stored in the table ``<output>/trials``, one record per cell and seed, and appended
    to the trial log ``<output>/log``. The whole grid runs in one pass, with timings allocated to
    cells by sampled edge count. ``split_by_work`` adds a pass to measure each cell's counting cost,
    so samples containing hubs are allocated more of the counting time. ``time_each`` runs settings
    sequentially on the same parsed files, which is much slower but times each setting directly.
    """
    grid = Grid(methods, ratios)
    records = sweep_trials(spark, output)
    seed_column = {"seed": lit(seed).cast("long")}

    def run_timed_pass(graph: Graph, settings: Sequence[Setting]) -> DataFrame:
        trials = run_trials(graph, settings, seed, with_work=split_by_work)
        if not split_by_work:
            return split_times(trials, "sampled_edges", *_TIMES)
        trials = split_times(trials, "sampled_edges", "sample_seconds")
        return split_times(trials, counting_effort(), "count_seconds")

    def run_pending_trials(graph: Graph, pending: DataFrame) -> DataFrame:
        settings = settings_of(pending)
        passes = [[setting] for setting in settings] if time_each else [settings]
        return reduce(
            DataFrame.unionByName, (run_timed_pass(graph, p) for p in passes)
        ).withColumns(seed_column)

    trials = record_pending_work(
        Corpus(spark, corpus),
        graph_ids,
        records,
        units=lambda graphs: grid.cells(graphs).withColumns(seed_column),
        work=run_pending_trials,
        graphs_per_batch=graphs_per_batch,
    )
    catch_up_log(records, f"{output}/log", append_trial_log)
    return trials


def sweep_trials(spark: SparkSession, output: str) -> KeyedTable:
    """Return the trials table that :func:`count_sweep` writes under ``output``."""
    return KeyedTable(spark, f"{output}/trials", _RECORD_SCHEMA, [*CELL_KEY, "seed"])
