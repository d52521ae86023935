"""Read graph property CSV files with user-defined columns.

Only the ``db_index`` column is required. The files have a header and use standard quoting, so text
values may contain commas, quotes and line breaks.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from trigauge.functions.fields import to_integer, to_number, to_text
from trigauge.plans.scratch import materialize
from trigauge.sources.logs import GRAPH_ID_HEADER, HeaderError
from trigauge.sources.store import resolve_read_paths

logger = logging.getLogger(__name__)

# Parser for each value type. Inference picks the first type that matches all of a column's values.
VALUE_TYPES = {"integer": to_integer, "number": to_number, "text": to_text}

CSV_QUOTING = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CORRUPT_RECORD_COL = "_misshapen_record"


class PropertyFile:
    """A property CSV, or a folder of part files with the same header, parsed once and materialized.

    A record is malformed if it has the wrong number of fields, no integer ``db_index``, or a value
    that does not match its column's declared type. Malformed records are reported and excluded.

    Attributes:
        types: mapping of property name to value type, in header order.
    """

    def __init__(
        self, spark: SparkSession, path: str, types: Mapping[str, str] | None = None
    ):
        """``types`` declares some columns as integer, number or text; the others are inferred."""
        declared = dict(types or {})
        paths = resolve_read_paths(spark, path)
        header = _read_header(spark, paths)
        names = [name for name in header if name != GRAPH_ID_HEADER]
        if (
            not declared.keys() <= set(names)
            or not set(declared.values()) <= VALUE_TYPES.keys()
        ):
            raise ValueError(
                f"types must map some of {names} to {', '.join(VALUE_TYPES)}"
            )

        schema = StructType(
            [StructField(name, StringType()) for name in [*header, _CORRUPT_RECORD_COL]]
        )
        options = {
            "header": True,
            "enforceSchema": False,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
        }
        records = spark.read.csv(
            paths, schema, multiLine=True, **options, **CSV_QUOTING
        )
        columns = [f"field_{index}" for index in range(len(header))]
        self._records = materialize(records.toDF(*columns, _CORRUPT_RECORD_COL))
        self._fields = dict(zip(header, map(col, columns), strict=True))
        self._graph_id = to_integer(self._fields[GRAPH_ID_HEADER])
        type_checks = (
            self._fits(name, value_type) for name, value_type in declared.items()
        )
        has_valid_structure = (
            col(_CORRUPT_RECORD_COL).isNull() & self._graph_id.isNotNull()
        )
        self._sound = reduce(operator.and_, type_checks, has_valid_structure)

        type_exprs = [self._inferred_type(name) for name in names]
        bad_count, *inferred = self._records.agg(
            count_if(~self._sound), *type_exprs
        ).first()
        self.types = dict(zip(names, inferred, strict=True)) | declared
        if bad_count:
            logger.warning("%s has %d malformed records", path, bad_count)

    def table(self, graph_id: int | None = None) -> DataFrame:
        """Return valid records in wide format: ``graph_id`` and one column per property.

        If ``graph_id`` is given, only that graph's records are returned.
        """
        records = self._records.filter(self._sound)
        if graph_id is not None:
            records = records.filter(self._graph_id == graph_id)
        values = (
            VALUE_TYPES[t](self._fields[name]).alias(name)
            for name, t in self.types.items()
        )
        return records.select(self._graph_id.alias("graph_id"), *values)

    def values(self) -> DataFrame:
        """Unpivot valid records to ``graph_id, property, value_type`` and ``<type>_value``."""

        def build_entry(name: str, value_type: str) -> Column:
            fields = (
                self._fields[name] if t == value_type else lit("") for t in VALUE_TYPES
            )
            parsers = zip(VALUE_TYPES.items(), fields, strict=True)
            values = (parse(field).alias(f"{t}_value") for (t, parse), field in parsers)
            metadata_cols = lit(name).alias("property"), lit(value_type).alias(
                "value_type"
            )
            return struct(*metadata_cols, *values)

        # Include the ID and filter it out afterwards, since it may be the file's only column.
        columns = {GRAPH_ID_HEADER: "integer", **self.types}
        entries = inline(array(*(build_entry(*column) for column in columns.items())))
        rows = self._records.filter(self._sound).select(
            self._graph_id.alias("graph_id"), entries
        )
        return rows.filter(col("property") != GRAPH_ID_HEADER)

    def malformed(self) -> DataFrame:
        """Return the CSV text of each malformed ``record``."""
        serialized = to_csv(struct(*self._fields.values()), {"escape": '"'})
        record = coalesce(_CORRUPT_RECORD_COL, serialized).alias("record")
        return self._records.filter(~self._sound).select(record)

    def _fits(self, name: str, value_type: str) -> Column:
        field = self._fields[name]
        return to_text(field).isNull() | VALUE_TYPES[value_type](field).isNotNull()

    def _inferred_type(self, name: str) -> Column:
        mismatch_counts = {
            t: count_if(self._sound & ~self._fits(name, t)) for t in VALUE_TYPES
        }
        return coalesce(*(when(count == 0, t) for t, count in mismatch_counts.items()))


def _read_header(spark: SparkSession, paths: list[str]) -> list[str]:
    first = spark.read.csv(paths, multiLine=True, **CSV_QUOTING).first() or ()
    header = [name or "" for name in first]
    if GRAPH_ID_HEADER not in header:
        raise HeaderError(
            f"the header {','.join(header)!r} must name {GRAPH_ID_HEADER}"
        )
    if len({name.lower() for name in header}) < len(header):
        raise HeaderError(f"the header {','.join(header)!r} repeats a name")
    return header
