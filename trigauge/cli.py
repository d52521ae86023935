"""CLI entry point: ``python -m trigauge <command>`` or ``spark-submit trigauge/__main__.py``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trigauge.analysis.scoring import LOSSES
from trigauge.analysis.trials import clean_trials
from trigauge.grid import (
    CELL_KEY,
    COUNT_GRID,
    DEFAULT_SEED,
    EXPORT_GRID,
    METHODS,
    Grid,
    validate_ratio,
)
from trigauge.jobs import baselines, counting, exporting, loading, scoring, study
from trigauge.jobs.adjacency import DIRECTIONS, PAGE_SIZE, AdjacencyStore
from trigauge.jobs.auditing import audit_samples
from trigauge.jobs.confirming import RERUNS, confirm_best_settings
from trigauge.jobs.deliveries import count_delivery
from trigauge.jobs.estimating import Recommender
from trigauge.jobs.publishing import consolidate_trial_log, publish_sweep
from trigauge.jobs.resume import GRAPHS_PER_BATCH
from trigauge.learning.pooling import PooledCalibration
from trigauge.operators.components import connected_components
from trigauge.operators.estimators import estimate_to_target_error
from trigauge.operators.pagerank import pagerank
from trigauge.plans.ordered import last_row_per_group
from trigauge.session import build_session
from trigauge.sources.edge_lists import OK, Corpus, EdgeListError, read_graph_corpus
from trigauge.sources.logs import HeaderError, read_graph_properties, read_trial_log
from trigauge.sources.properties import PropertyFile
from trigauge.sources.store import write_table

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show its first rows. Return 1 if an input failed to load, else 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = options.run(build_session(f"trigauge {options.command}"), options)
    except (EdgeListError, HeaderError, FileNotFoundError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
    result.show(options.show, truncate=60)
    failure_conditions = {
        "status": col("status") != OK,
        "action": col("action") == loading.REJECTED,
    }
    applicable_conditions = (
        condition
        for col_name, condition in failure_conditions.items()
        if col_name in result.columns
    )
    return int(
        any(
            not result.filter(condition).isEmpty()
            for condition in applicable_conditions
        )
    )


def _count(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sample edge-list files, count the samples' triangles and append to the trial log."""
    kwargs = _select_options(
        options, "methods", "ratio", "graph_ids", "seed", "canonical"
    )
    return counting.sample_and_count(spark, options.corpus, options.output, **kwargs)


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sample edge-list files and save the samples as edge lists."""
    kwargs = _select_options(options, "method", "ratio", "graph_ids", "seed")
    export = exporting.sample_and_export(
        spark, options.corpus, options.output, **kwargs
    )
    print(f"Samples are in {export.folder}")
    return export.status


def _count_sweep(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count sampled triangles over a grid of methods and ratios."""
    kwargs = _select_options(
        options, "graph_ids", "methods", "ratios", "seed", "graphs_per_batch"
    )
    return counting.count_sweep(
        spark, options.corpus, options.output, time_each=options.time_each, **kwargs
    )


def _export_sweep(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save samples over a grid of methods and ratios."""
    kwargs = _select_options(
        options, "graph_ids", "methods", "ratios", "seed", "graphs_per_batch"
    )
    return exporting.export_sweep(spark, options.corpus, options.output, **kwargs)


def _baseline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count triangles exactly, and write the count and run-time files."""
    kwargs = _select_options(options, "graph_ids", "graphs_per_batch")
    return baselines.compute_exact_baseline(
        spark, options.corpus, options.output, **kwargs
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate edge-list files and report the first error in each invalid file."""
    return write_table(
        Corpus(spark, options.corpus).read(options.graph_ids).status, options.output
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert edge-list files into a stored corpus, fully replacing previous versions."""
    return loading.StoredCorpus(spark, options.output).refresh(
        options.corpus, options.graph_ids
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load edge-list files into a table, quarantining malformed lines."""
    kwargs = _select_options(options, "graph_ids", "strict")
    return loading.ingest_edge_lists(spark, options.corpus, options.output, **kwargs)


def _properties(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the property table of a corpus."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    return baselines.describe_graphs(graph, options.output)


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the whole study, and show each graph's best setting."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    kwargs = _select_options(options, "methods", "ratios", "seed")
    best_settings = study.sampling_study(graph, options.output, **kwargs).filter("best")
    return best_settings.select(
        *CELL_KEY, "exact_count", "estimate", "cost_ratio", "lam_1"
    )


def _estimate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate each graph's triangle count to within a target relative error."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    estimates = estimate_to_target_error(graph, options.target_error, options.seed)
    return write_table(estimates, options.output)


def _pagerank(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the PageRank of every vertex."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    return write_table(pagerank(graph), options.output)


def _components(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the connected component of every vertex."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    return write_table(connected_components(graph), options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Calibrate on a trial log, and write every trial's error, cost and losses."""
    paths = _select_options(options, "trial_log", "counts", "runtimes", "output")
    return scoring.score_trial_files(spark, **paths)


def _best(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write each graph's best method and ratio in a trial log."""
    kwargs = _select_options(options, "trial_log", "counts", "runtimes", "loss")
    return write_table(
        scoring.best_settings_from_files(spark, **kwargs), options.output
    )


def _learn(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a model on a study's files to recommend settings for new graphs."""
    paths = _select_options(options, "trial_log", "counts", "runtimes")
    measured = scoring.measure_trial_files(spark, **paths, methods=COUNT_GRID.methods)
    properties = read_graph_properties(spark, options.properties)
    recommender = Recommender.learn(properties, measured, order="line_no")
    recommender.save(options.output)
    return recommender.calibration


def _recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate each graph's triangle count with the setting that a trained model recommends."""
    recommender = Recommender.load(spark, options.model)
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    return write_table(recommender.estimate(graph, options.seed), options.output)


def _timed_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a study with counting time as the cost, and show each graph's best setting."""
    kwargs = _select_options(
        options, "graph_ids", "methods", "ratios", "seed", "graphs_per_batch"
    )
    scored = study.timed_study(
        spark, options.corpus, options.output, time_each=options.time_each, **kwargs
    )
    return scored.filter("best").select(
        *CELL_KEY, "exact_count", "estimate", "cost_ratio", "lam_1"
    )


def _recover(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count triangles in delivered graphs that have no count yet, and record failure reasons."""
    kwargs = _select_options(options, "graph_ids", "graphs_per_batch")
    attempts = count_delivery(spark, options.corpus, options.output, **kwargs)
    return last_row_per_group(attempts, ["graph_id"], ["attempt"])


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check saved samples for unexpected and missing edges, and count their triangles."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    return audit_samples(options.samples, graph, options.output)


def _pool(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Calibrate on a study's files, and write one estimate and interval per graph in a new log."""
    paths = _select_options(options, "trial_log", "counts", "runtimes")
    pooled_calibration = PooledCalibration.fit(
        scoring.measure_trial_files(spark, **paths, methods=METHODS)
    )
    new_trials = clean_trials(read_trial_log(spark, options.new_log))
    return write_table(pooled_calibration.estimate(new_trials), options.output)


def _import_properties(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store a property CSV with any columns as a typed table."""
    return write_table(PropertyFile(spark, options.properties).table(), options.output)


def _work_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a study with the work of counting as the cost, and show each graph's best setting."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    kwargs = _select_options(options, "methods", "ratios", "seed")
    best_settings = study.work_study(graph, options.output, **kwargs).filter("best")
    return best_settings.select(
        *CELL_KEY, "exact_count", "estimate", "cost_ratio", "lam_1"
    )


def _confirm(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rerun each graph's best setting in a study with fresh draws, and compare the errors."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    return confirm_best_settings(
        graph, **_select_options(options, "study", "output", "reruns", "seed")
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save a grid of samples as plain text, each at <graph>/<ratio>/<method>/graph."""
    kwargs = _select_options(
        options, "graph_ids", "methods", "ratios", "seed", "graphs_per_batch"
    )
    return publish_sweep(spark, options.corpus, options.output, **kwargs)


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Consolidate a trial log and its appended records into one new plain-text file."""
    lines = consolidate_trial_log(spark, options.trial_log, options.output)
    return lines.groupBy(col("status").alias("lines")).count()


def _adjacency(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store every vertex's adjacency lists in pages of bounded size."""
    graph = read_graph_corpus(spark, options.corpus, options.graph_ids)
    kwargs = _select_options(options, "directions", "page_size")
    return AdjacencyStore.build(graph, options.output, **kwargs).pages()


def _select_options(options: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(options, name) for name in names}


def _parse_ratio(text: str) -> float:
    try:
        validate_ratio(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trigauge",
        description="Sample graphs, count their triangles and compare samplers.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            allow_abbrev=False,
        )
        command.add_argument("output", help="the path to write to")
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.set_defaults(run=handler)
        return command

    corpus_args, log_args, seed_args, batch_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    corpus_args.add_argument(
        "corpus", help="an edge-list file, or a folder of them named by index"
    )
    corpus_args.add_argument(
        "--graphs",
        dest="graph_ids",
        type=int,
        nargs="+",
        metavar="INDEX",
        help="default: all",
    )
    log_args.add_argument("trial_log", help="the trial log")
    log_args.add_argument("counts", help="the CSV of exact counts")
    log_args.add_argument("runtimes", help="the log of whole-graph run times")
    seed_args.add_argument("--seed", type=int, default=DEFAULT_SEED)
    batch_args.add_argument(
        "--graphs-per-batch",
        type=int,
        default=GRAPHS_PER_BATCH,
        metavar="N",
        help="how many graphs are run, timed and recorded together",
    )

    count = add_command("count", _count, corpus_args, seed_args)
    count.add_argument(
        "--method", dest="methods", choices=METHODS, nargs="+", required=True
    )
    count.add_argument("--ratio", type=_parse_ratio, required=True)
    count.add_argument(
        "--canonical", action="store_true", help="point edges to the higher id"
    )
    export = add_command("export", _export, corpus_args, seed_args)
    export.add_argument("--method", choices=METHODS, required=True)
    export.add_argument("--ratio", type=_parse_ratio, required=True)
    for name, handler in (("count-sweep", _count_sweep), ("timed-study", _timed_study)):
        sweep = add_command(
            name,
            handler,
            corpus_args,
            _build_grid_parser(COUNT_GRID),
            seed_args,
            batch_args,
        )
        sweep.add_argument(
            "--time-each", action="store_true", help="time settings one by one"
        )
    add_command(
        "export-sweep",
        _export_sweep,
        corpus_args,
        _build_grid_parser(EXPORT_GRID),
        seed_args,
        batch_args,
    )
    add_command("baseline", _baseline, corpus_args, batch_args)
    add_command("score", _score, log_args)
    add_command("best", _best, log_args).add_argument(
        "--loss", choices=LOSSES, default=LOSSES[0]
    )
    add_command("study", _study, corpus_args, _build_grid_parser(COUNT_GRID), seed_args)
    add_command(
        "work-study",
        _work_study,
        corpus_args,
        _build_grid_parser(Grid(METHODS)),
        seed_args,
    )
    confirm = add_command("confirm", _confirm, corpus_args, seed_args)
    confirm.add_argument(
        "--study", required=True, help="the output of a study of this corpus"
    )
    confirm.add_argument("--reruns", type=int, default=RERUNS, metavar="N")
    add_command(
        "publish",
        _publish,
        corpus_args,
        _build_grid_parser(EXPORT_GRID),
        seed_args,
        batch_args,
    )
    trial_log_args = argparse.ArgumentParser(add_help=False)
    trial_log_args.add_argument("trial_log", help="the trial log")
    add_command("consolidate", _consolidate, trial_log_args)
    adjacency = add_command("adjacency", _adjacency, corpus_args)
    adjacency.add_argument(
        "--directions", choices=DIRECTIONS, nargs="+", default=DIRECTIONS
    )
    adjacency.add_argument("--page-size", type=int, default=PAGE_SIZE, metavar="N")
    estimate = add_command("estimate", _estimate, corpus_args, seed_args)
    estimate.add_argument("--target-error", type=float, default=0.1, metavar="SHARE")
    learn = add_command("learn", _learn, log_args)
    learn.add_argument(
        "--properties", required=True, help="the CSV of graph properties"
    )
    recommend = add_command("recommend", _recommend, corpus_args, seed_args)
    recommend.add_argument(
        "--model", required=True, help="the output of the learn command"
    )
    pool = add_command("pool", _pool, log_args)
    pool.add_argument(
        "--new-log", required=True, help="the trial log of the graphs to estimate"
    )
    audit = add_command("audit", _audit, corpus_args)
    audit.add_argument(
        "--samples", required=True, help="the folder tree of saved samples"
    )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("properties", help="a CSV with the column db_index")
    add_command("import-properties", _import_properties, csv_args)
    add_command("recover", _recover, corpus_args, batch_args)
    add_command("validate", _validate, corpus_args)
    add_command("refresh", _refresh, corpus_args)
    ingest = add_command("ingest", _ingest, corpus_args)
    ingest.add_argument("--strict", action="store_true", help="fail on a bad line")
    add_command("properties", _properties, corpus_args)
    add_command("pagerank", _pagerank, corpus_args)
    add_command("components", _components, corpus_args)
    return parser


def _build_grid_parser(default_grid: Grid) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--methods", choices=METHODS, nargs="+", default=default_grid.methods
    )
    parser.add_argument(
        "--ratios", type=_parse_ratio, nargs="+", default=default_grid.ratios
    )
    return parser
