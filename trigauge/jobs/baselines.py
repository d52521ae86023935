"""Baselines for evaluating samples: exact counts, full-graph runtimes and graph properties."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trigauge.graph import Graph
from trigauge.jobs.resume import (
    GRAPHS_PER_BATCH,
    append_successful_times,
    catch_up_log,
    record_pending_work,
)
from trigauge.jobs.timing import Stopwatch, split_times
from trigauge.operators.profiles import graph_properties
from trigauge.operators.structure import num_edges
from trigauge.operators.triangles import triangle_count
from trigauge.plans.scratch import materialize
from trigauge.sources.edge_lists import OK, Corpus
from trigauge.sources.logs import write_exact_counts, write_graph_properties
from trigauge.sources.store import KeyedTable

_RECORD_SCHEMA = "graph_id long, status string, cause string, num_edges long, exact_count long, seconds double"


def compute_exact_baseline(
    spark: SparkSession,
    corpus: str,
    output: str,
    *,
    graph_ids: Iterable[int] | None = None,
    graphs_per_batch: int = GRAPHS_PER_BATCH,
) -> DataFrame:
    """Count triangles in unprocessed edge-list files and return both new and existing baselines.

    Writes the two inputs for scoring: the CSV ``<output>/counts`` and the runtime log
    ``<output>/runtimes``. Each batch's runtime is allocated to its graphs by edge count; use a
    batch size of 1 to time each graph individually.
    """
    records = KeyedTable(spark, f"{output}/records", _RECORD_SCHEMA, ["graph_id"])
    baselines = record_pending_work(
        Corpus(spark, corpus),
        graph_ids,
        records,
        units=lambda graphs: graphs,
        work=lambda graph, _: _timed_count(graph),
        graphs_per_batch=graphs_per_batch,
    )
    catch_up_log(records, f"{output}/runtimes", append_successful_times)
    write_exact_counts(records.read().filter(col("status") == OK), f"{output}/counts")
    return baselines


def describe_graphs(graph: Graph, output: str) -> DataFrame:
    """Compute the graph properties of a corpus, write them to CSV and return them."""
    properties = materialize(graph_properties(graph))
    write_graph_properties(properties, output)
    return properties


def _timed_count(graph: Graph) -> DataFrame:
    timer = Stopwatch()
    counts = materialize(
        triangle_count(graph).withColumnRenamed("triangles", "exact_count")
    )
    timed = counts.withColumn("seconds", lit(timer.lap())).join(
        num_edges(graph), "graph_id"
    )
    return split_times(materialize(timed), "num_edges", "seconds")
