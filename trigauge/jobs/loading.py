"""Ingest incoming text files into persisted tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from trigauge.analysis.trials import clean_trials
from trigauge.graph import Graph, graph_from_edges
from trigauge.grid import CELL_KEY
from trigauge.operators.structure import degrees
from trigauge.plans.ordered import last_row_per_group
from trigauge.plans.scratch import materialize
from trigauge.sources.edge_lists import FAILED, OK, Corpus
from trigauge.sources.store import GraphTable, KeyedTable

REJECTED = "rejected"

_RESULT_VALUE_COLUMNS = ["result", "count_seconds", "sample_seconds"]


def edge_table(spark: SparkSession, output: str) -> GraphTable:
    """Return the edge table that :func:`ingest_edge_lists` writes under ``output``."""
    return GraphTable(
        spark, f"{output}/edges", "graph_id long, line_no long, src long, dst long"
    )


def quarantine_table(spark: SparkSession, output: str) -> GraphTable:
    """Return the table of malformed lines from each graph's latest load into ``output``."""
    return GraphTable(
        spark, f"{output}/quarantine", "graph_id long, line_no long, line string"
    )


def ingest_edge_lists(
    spark: SparkSession,
    corpus: str,
    output: str,
    *,
    graph_ids: Iterable[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load edge-list files into a table partitioned by graph, and return that table.

    Malformed lines are quarantined, and valid lines from the same files are still loaded. With
    ``strict``, a file that fails to load raises ``EdgeListError`` and nothing is written.
    """
    files = Corpus(spark, corpus).read(graph_ids)
    if strict:
        files.require_loadable()
    files.report_failures(output)
    edges = edge_table(spark, output)
    quarantine_table(spark, output).put(files.found, files.bad_lines())
    edges.put(files.found, files.edges())
    return edges.read()


class StoredCorpus:
    """A corpus stored as a table partitioned by graph and updated by incremental loads."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._edges = GraphTable(
            spark, f"{path}/graphs", "graph_id long, src long, dst long, copies long"
        )
        self.quarantine = quarantine_table(spark, path)

    def read(self) -> Graph:
        """Read the current version of every graph."""
        return graph_from_edges(self._edges.read(), ids=self._edges.ids())

    def put(self, graph: Graph) -> None:
        """Write the given graphs, fully overwriting earlier versions. Others are unchanged."""
        self._edges.put(graph.ids, materialize(graph.distinct_edges()))

    def refresh(
        self, source_path: str, graph_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Ingest the valid files in ``source_path`` and quarantine malformed lines from the rest.

        Returns every graph's ``action`` (added, replaced, rejected or kept), with its stored
        ``num_edges`` and ``num_vertices`` after the refresh.
        """
        existing_ids = self._edges.ids().withColumn("known", lit(True))
        files = Corpus(self._spark, source_path).read(graph_ids)
        files.report_failures(self._path)
        self.quarantine.put(files.found, files.bad_lines())
        self.put(files.graph())

        status = col("status")
        action = (
            when(status == FAILED, REJECTED)
            .when((status == OK) & col("known"), "replaced")
            .when(status == OK, "added")
            .otherwise("kept")
        )
        actions = existing_ids.join(files.status, "graph_id", "full").withColumn(
            "action", action
        )
        by_graph = degrees(self.read()).groupBy("graph_id")
        sizes = by_graph.agg(
            F.sum("out_degree").alias("num_edges"), count("*").alias("num_vertices")
        )
        return (
            actions.select("graph_id", "action")
            .join(sizes, "graph_id", "left")
            .fillna(0)
        )


class CurrentResults:
    """A table of the latest result per graph, method and ratio, upserted from trial logs."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "graph_id long, method string, ratio double, "
            "result long, count_seconds double, sample_seconds double"
        )
        self._table = KeyedTable(spark, path, schema, CELL_KEY)

    def read(self) -> DataFrame:
        """Read the current results."""
        return self._table.read()

    def merge(self, trials: DataFrame, order: str) -> DataFrame:
        """Atomically upsert each cell's latest complete trial, ordered by ``order``.

        Returns the whole table with each row's ``action``: inserted, updated or kept. Failed or
        partially written trials never overwrite a result, and the upsert is idempotent.
        """
        latest = last_row_per_group(
            clean_trials(trials).select(*CELL_KEY, order, *_RESULT_VALUE_COLUMNS),
            CELL_KEY,
            [order],
        )
        previous_commits = self._table.current()
        commit = self._table.upsert(latest)
        action = (
            when(F.min("commit") == commit.number, "inserted")
            .when(F.max("commit") == commit.number, "updated")
            .otherwise("kept")
        )
        latest_values = (
            max_by(name, "commit").alias(name) for name in _RESULT_VALUE_COLUMNS
        )
        versions = self._table.read_commits([*previous_commits, commit])
        return versions.groupBy(*CELL_KEY).agg(*latest_values, action.alias("action"))
