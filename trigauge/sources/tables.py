"""Schemas and readers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trigauge.graph import Graph, graph_from_edges
from trigauge.sources.filesystem import Location

SCHEMAS = {
    "graph_edges": "graph_id long, src long, dst long",
    "hub_edges": "graph_id long, src long, dst long",
    "edge_lines": "graph_id long, line_no long, line string",
    "edge_feed": "feed_no long, graph_id long, src long, dst long, seen_at timestamp",
    "start_vertices": "graph_id long, vertex_id long",
    "keep_vertices": "graph_id long, vertex_id long",
    "trials": (
        "trial_no long, graph_id long, method string, ratio double, result long, "
        "count_seconds double, sample_seconds double, logged_at timestamp"
    ),
    "exact_counts": "graph_id long, exact_count long",
    "full_runtimes": "run_no long, graph_id long, full_seconds double",
    "graph_properties": (
        "graph_id long, num_vertices long, num_edges long, simple_edges long, max_degree long, "
        "sinks long, family string"
    ),
    "result_lines": "line_no long, file_kind string, line string",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_graphs(
    spark: SparkSession, folder: str, table_name: str = "graph_edges"
) -> Graph:
    """Load a graph corpus from an edge table in ``folder``."""
    return graph_from_edges(read_table(spark, folder, table_name))


def read_vertex_list(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a user-supplied vertex list as ``graph_id, id``."""
    return read_table(spark, folder, table_name).withColumnRenamed("vertex_id", "id")


def read_result_lines(spark: SparkSession, folder: str, file_kind: str) -> DataFrame:
    """Read ``line_no, line`` for the given ``file_kind`` from the ``result_lines`` table."""
    lines_df = read_table(spark, folder, "result_lines")
    return lines_df.filter(col("file_kind") == file_kind).drop("file_kind")


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` using the schema of ``table_name``."""
    if not Location(spark, path).is_folder():
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent, separator, filename = str(path).rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(str(path))


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` as a streaming DataFrame."""
    return stream_parquet(spark, f"{folder}/{table_name}.parquet", table_name)
