"""Read and write text files as DataFrames of lines, with line numbers computed in parallel."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from trigauge.plans.ordered import preceding_rows_window
from trigauge.plans.scratch import create_local_table, materialize
from trigauge.plans.skew import materialize_unless_small
from trigauge.sources.filesystem import Location, TemporaryFolder

_FILE_SPLIT_KEY = ["_file", "_block"]


def scan_lines(
    spark: SparkSession,
    paths: Sequence[str],
    path_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read each ``line`` of the files at or under ``paths``, with its file, split and row ID.

    Lines are split on LF only, and a byte order mark (BOM) is stripped only from a file's first
    line. Materialize the result before calling :func:`number_lines`, because Spark may split the
    files differently on each run. Files whose URI fails ``path_filter`` are never opened.
    """
    if not paths:
        return create_local_table(
            spark, [], "line string, _file string, _block long, _row long"
        )
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    file_uri = col("_metadata.file_path")
    return (
        lines if path_filter is None else lines.filter(path_filter(file_uri))
    ).select(
        col("value").alias("line"),
        file_uri.alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_row"),
    )


def relative_file_path(root: str, file_uri: Column) -> Column:
    """Convert a percent-encoded file URI from a scan to a path relative to ``root``."""
    start = length(substring_index(file_uri, "/", root.count("/") + 1)) + 2
    return url_decode(replace(substr(file_uri, start), lit("+"), lit("%2B")))


def number_lines(scan: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``line_no`` per group to a materialized scan, with files ordered by name.

    Row IDs are consecutive within a file split, so only one offset per split is needed.
    """
    splits = scan.groupBy(*by, *_FILE_SPLIT_KEY).agg(
        F.min("_row").alias("first_row"), count("*").alias("lines")
    )
    prior_lines = coalesce(
        F.sum("lines").over(preceding_rows_window(by, _FILE_SPLIT_KEY)), lit(0)
    )
    offsets = splits.select(
        *_FILE_SPLIT_KEY, (prior_lines + 1 - col("first_row")).alias("_offset")
    )
    return (
        scan.join(materialize_unless_small(offsets), _FILE_SPLIT_KEY)
        .withColumn("line_no", col("_row") + col("_offset"))
        .drop(*_FILE_SPLIT_KEY, "_row", "_offset")
    )


def read_byte_order_mark(file: Location) -> bytes:
    """Return a plain file's leading UTF-8 BOM, which scans strip, or empty bytes if it has none."""
    has_bom = not file.is_folder() and file.first_bytes(len(BOM_UTF8)) == BOM_UTF8
    return BOM_UTF8 if has_bom else b""


def read_exact_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one plain file as ``line_no, line``, preserving any BOM on the first line."""
    file = Location(spark, path)
    scan = scan_lines(spark, [str(file)]).withColumn("text", lit(0))
    bom = when(col("line_no") == 1, read_byte_order_mark(file).decode())
    line = concat_ws("", bom, "line").alias("line")
    return number_lines(materialize(scan), ["text"]).select("line_no", line)


def write_single_file(lines: DataFrame, path: str, start: bytes = b"") -> None:
    """Write a sorted column of ``lines`` to one new plain file, prefixed with ``start``.

    Tasks write part files to a temporary folder. The parts are concatenated there, and the result
    is renamed to ``path``.
    """
    target = Location(lines.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target} is there already")
    temp_folder = TemporaryFolder(target.spark, str(target).rpartition("/")[0])
    try:
        parts = temp_folder / "parts"
        lines.write.text(str(parts), compression="none", lineSep="\n")
        (parts / "part--start").create(start)
        names = [
            name
            for name, _, size in parts.children()
            if name.startswith("part-") and size
        ]
        names.sort(key=lambda name: (len(name.split("-")[1]), name))
        (parts / "whole").create_from([parts / name for name in names])
        (parts / "whole").rename(target)
    finally:
        temp_folder.remove()
