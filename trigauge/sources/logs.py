"""Readers and writers for trial logs, runtime logs, exact counts and graph properties.

Logs may be truncated, concatenated or mixed with console output, so a malformed line never fails a
read. Each line is assigned a ``status``: ok, blank, header, failed (a logged failure) or bad.

An input path can be a file, a folder of part files, or the output of a writer in this module.
Appends preserve existing data: lines appended to a plain file go to the folder ``<file>.d``.
"""

from __future__ import annotations

import logging
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    col,
    concat_ws,
    count,
    get,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from trigauge.functions.fields import (
    BLANK_CHARS,
    split_on_blanks,
    split_on_commas,
    strip,
    to_integer,
    to_number,
    to_text,
)
from trigauge.functions.general import evaluate_once, is_finite
from trigauge.plans.ordered import last_row_per_group
from trigauge.plans.scratch import materialize
from trigauge.sources.lines import number_lines, scan_lines
from trigauge.sources.store import (
    Output,
    commit_sort_key,
    resolve_paths_with_preexisting_files,
)

logger = logging.getLogger(__name__)

# Literal strings used in the file formats.
FAILURE_LINE = "Error occurred"
GRAPH_ID_HEADER = "db_index"
COUNT_HEADER = "count"
GRAPH_LABEL = "Data:"
RUNTIME_LABEL = "Runtime:"

PROPERTY_COUNTS = ("num_vertices", "num_edges", "simple_edges", "max_degree", "sinks")

_CSV_HEADERS = {"graph_id": GRAPH_ID_HEADER, "exact_count": COUNT_HEADER}
_HEADER_STRIP_CHARS = BLANK_CHARS + '"'


class HeaderError(ValueError):
    """Raised when a CSV header has a missing or duplicate column."""


@dataclass(frozen=True)
class Field:
    """One field of a line. Unnamed fields accept any value and are dropped."""

    name: str | None = None
    parse: Callable[[Column], Column] = to_text
    required: bool = True

    def accepts(self, text: Column, value: Column) -> Column:
        """Check that ``text`` parsed to a non-null ``value``, or is empty in an optional field."""
        return value.isNotNull() if self.required else value.isNotNull() | (text == "")


@dataclass(frozen=True)
class FileLayout:
    """The declared schema of a file: its ordered fields and their delimiter."""

    fields: tuple[Field, ...]
    csv: bool = False
    logs_failures: bool = False

    @property
    def columns(self) -> list[str]:
        """The output column names, excluding unnamed fields."""
        return [field.name for field in self.fields if field.name]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add a ``status`` and typed values to each ``line``. Values are null unless it is ok."""
        line, tokens = col("line"), col("_pieces")

        def get_token(index: int) -> Column:
            return strip(get(tokens, index)) if self.csv else get(tokens, index)

        named = [
            (index, field) for index, field in enumerate(self.fields) if field.name
        ]
        values = struct(
            *(field.parse(get_token(i)).alias(field.name) for i, field in named)
        )
        checks = (
            field.accepts(get_token(i), col(f"_values.{field.name}"))
            for i, field in named
        )
        status = when(
            reduce(operator.and_, checks, size(tokens) == len(self.fields)), "ok"
        )
        status = status.when(strip(line) == "", "blank")
        if self.csv:
            names = transform(
                tokens, lambda name: btrim(name, lit(_HEADER_STRIP_CHARS))
            )
            is_header = array_contains(names, GRAPH_ID_HEADER)
            status = status.when(is_header, "header")
        if self.logs_failures:
            status = status.when(tokens == lit(FAILURE_LINE.split()), "failed")
        split = split_on_commas if self.csv else split_on_blanks
        is_ok = col("status") == "ok"
        return (
            lines.withColumn("_pieces", evaluate_once(split(line)))
            .withColumn("_values", evaluate_once(values))
            .withColumn("status", status.otherwise("bad"))
            .withColumns(
                {name: when(is_ok, col(f"_values.{name}")) for name in self.columns}
            )
            .drop("_pieces", "_values")
        )

    def well_formed(self, lines: DataFrame) -> DataFrame:
        """Parse ``lines`` and return the valid rows, keeping other columns such as ``line_no``."""
        return select_valid_rows(self.parse(lines))

    def for_header(self, header: Sequence[str]) -> FileLayout:
        """Adapt the layout to a CSV's first row, or return it unchanged if that is not a header.

        A header must include every required column. It may omit other columns or add extra ones.
        """
        all_names = len(header) > 1 and all(
            re.match(r"[^0-9+-]|$", name) for name in header
        )
        if GRAPH_ID_HEADER not in header and not all_names:
            return self
        by_header = {
            _CSV_HEADERS.get(field.name, field.name): field for field in self.fields
        }
        for name in by_header:
            if header.count(name) > 1 or (
                name not in header and name in _CSV_HEADERS.values()
            ):
                raise HeaderError(
                    f"the header {','.join(header)!r} must name {name} exactly once"
                )
        return replace(
            self, fields=tuple(by_header.get(name, Field()) for name in header)
        )


_GRAPH = Field("graph_id", to_integer)
_METHOD = Field("method")
_RATIO = Field("ratio", to_number)
_LABEL = Field()

TRIAL_LOG = FileLayout(
    (
        _GRAPH,
        _METHOD,
        _RATIO,
        Field("result", to_integer),
        Field("count_seconds", to_number),
        Field("sample_seconds", to_number),
    ),
    logs_failures=True,
)
RUNTIME_LOG = FileLayout((_LABEL, _GRAPH, _LABEL, Field("seconds", to_number)))
EXPORT_LOG = FileLayout(
    (_LABEL, _GRAPH, _METHOD, _RATIO, _LABEL, Field("seconds", to_number))
)
EXACT_COUNTS = FileLayout(
    (_GRAPH, Field("exact_count", to_integer, required=False)), csv=True
)
GRAPH_PROPERTIES = FileLayout(
    (
        _GRAPH,
        *(Field(name, to_integer, required=False) for name in PROPERTY_COUNTS),
        Field("family", required=False),
    ),
    csv=True,
)


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows of a parsed file, without the ``line`` and ``status`` columns."""
    return parsed.filter(col("status") == "ok").drop("line", "status")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return ``line_no, line`` for the malformed lines of a parsed file."""
    return parsed.filter(col("status") == "bad").select("line_no", "line")


def parse_file(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Parse each line at ``path`` into ``line_no, line, status`` and typed values.

    CSV columns are resolved by header name, or by position if there is no header. Logs a warning
    if any lines are malformed.
    """
    scan = scan_lines(spark, resolve_paths_with_preexisting_files(spark, path))
    resolved = layout.for_header(_read_header(scan)) if layout.csv else layout
    extra_cols = {"log": lit(str(path)), "_file": commit_sort_key("_file")}
    extra_cols |= {
        f.name: f.parse(lit(""))
        for f in layout.fields
        if f.name and f not in resolved.fields
    }
    materialized = materialize(resolved.parse(scan).withColumns(extra_cols))
    parsed = number_lines(materialized, ["log"]).select(
        "line_no", "line", "status", *layout.columns
    )
    error_stats = select_malformed_lines(parsed).agg(
        count("*"), F.min(struct("line_no", "line"))
    )
    bad_count, first_bad = error_stats.first()
    if bad_count:
        logger.warning(
            "%s has %d malformed lines, first line %d: %r", path, bad_count, *first_bad
        )
    return parsed


def read_trial_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a trial log, skipping blank lines. Failed runs and malformed lines have null values."""
    return (
        parse_file(spark, path, TRIAL_LOG).filter(col("status") != "blank").drop("line")
    )


def read_runtime_log(
    spark: SparkSession, path: str, per_trial: bool = False
) -> DataFrame:
    """Read a runtime log as ``line_no, graph_id, seconds``; ``per_trial`` adds method and ratio."""
    return select_valid_rows(
        parse_file(spark, path, EXPORT_LOG if per_trial else RUNTIME_LOG)
    )


def read_runtime_logs(spark: SparkSession, runtimes: str, exports: str) -> DataFrame:
    """Union the per-graph and per-trial runtime logs, tagging each row with its ``file_kind``."""
    per_graph = read_runtime_log(spark, runtimes).withColumn(
        "file_kind", lit("runtimes")
    )
    per_trial = read_runtime_log(spark, exports, True).withColumn(
        "file_kind", lit("exports")
    )
    combined = per_graph.unionByName(per_trial, allowMissingColumns=True)
    return combined.select(
        "line_no", "file_kind", "graph_id", "method", "ratio", "seconds"
    )


def read_exact_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the last non-null ``exact_count`` and the number of ``entries`` for each graph."""
    count_line_no = when(col("exact_count").isNotNull(), col("line_no"))
    return (
        select_valid_rows(parse_file(spark, path, EXACT_COUNTS))
        .groupBy("graph_id")
        .agg(
            max_by("exact_count", count_line_no).alias("exact_count"),
            count("*").alias("entries"),
        )
    )


def read_graph_properties(
    spark: SparkSession, path: str, graph_id: int | None = None
) -> DataFrame:
    """Return the last valid row of properties for each graph, optionally filtered by ``graph_id``.

    Standard columns missing from the header are null. Use :mod:`trigauge.sources.properties` to
    read user-defined columns.
    """
    rows = select_valid_rows(parse_file(spark, path, GRAPH_PROPERTIES))
    if graph_id is not None:
        rows = rows.filter(col("graph_id") == graph_id)
    return last_row_per_group(rows, ["graph_id"], ["line_no"]).drop("line_no")


def append_trial_log(trials: DataFrame, path: str, label: str = "write") -> None:
    """Append one line per trial to the log, preserving the order of ``trials`` if sorted.

    A trial that would not round-trip is logged as a failure: one with a missing or non-finite
    value, or whose method is not a single token.
    """
    checks = (is_finite(name) for name in TRIAL_LOG.columns if name != "method")
    is_valid = reduce(
        operator.and_, checks, col("method").rlike(rf"\A[^{BLANK_CHARS}\n]+\z")
    )
    line = when(is_valid, concat_ws(" ", *TRIAL_LOG.columns))
    _append_lines(trials, line.otherwise(FAILURE_LINE), path, label)


def append_failures(spark: SparkSession, trials: int, path: str) -> None:
    """Append ``trials`` failure lines to the log."""
    _append_lines(spark.range(trials), lit(FAILURE_LINE), path, "failure")


def append_runtime_log(runtimes: DataFrame, path: str, label: str = "write") -> None:
    """Append one line per ``graph_id, seconds`` row, including method and ratio if present."""
    trial_cols = ["method", "ratio"] if "method" in runtimes.columns else []
    parts = [lit(GRAPH_LABEL), "graph_id", *trial_cols, lit(RUNTIME_LABEL), "seconds"]
    _append_lines(runtimes, concat_ws(" ", *parts), path, label)


def write_exact_counts(counts: DataFrame, path: str) -> None:
    """Write ``graph_id, exact_count`` as the CSV that :func:`read_exact_counts` reads."""
    write_csv(
        counts.select(*EXACT_COUNTS.columns).withColumnsRenamed(_CSV_HEADERS), path
    )


def write_graph_properties(properties: DataFrame, path: str) -> None:
    """Write the CSV for :func:`read_graph_properties`, leaving ``family`` for users to fill in."""
    family = lit(None).cast("string").alias("family")
    rows = properties.select("graph_id", *PROPERTY_COUNTS, family)
    write_csv(rows.withColumnsRenamed(_CSV_HEADERS), path)


def write_scored_set(scored: DataFrame, path: str) -> None:
    """Write scored trials as CSV with a header, dropping ``line_no`` and ``trial_no``."""
    write_csv(scored.drop("line_no", "trial_no"), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the output at ``path`` with ``df``, as CSV part files that each have a header."""
    with Output(df.sparkSession, path).replacement(publish=True) as commit:
        df.write.csv(commit.path, header=True)


def _append_lines(df: DataFrame, line: Column, path: str, label: str) -> None:
    with Output(df.sparkSession, path).commit(label, publish=True) as commit:
        df.select(line.alias("line")).write.text(commit.path)


def _read_header(scan: DataFrame) -> list[str]:
    files = scan.inputFiles()
    first = scan.sparkSession.read.text(unquote(min(files))).first() if files else None
    return (
        [name.strip(_HEADER_STRIP_CHARS) for name in first.value.split(",")]
        if first
        else []
    )
