"""Data skipping for vertex lookups in sorted Parquet files.

Rows are sorted by vertex hash and written in small pages. Parquet keeps min/max statistics for each
file and page, and skips those that cannot contain any of the requested hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from trigauge.graph import VERTEX_KEY
from trigauge.plans.ordered import iter_value_batches
from trigauge.plans.scratch import materialize
from trigauge.plans.sizes import estimate_bytes
from trigauge.plans.skew import lookup
from trigauge.session import session_settings

VERTEX_HASH = "vertex_hash"

# Write options. Dictionary encoding is off, as reading any page would load the whole dictionary.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    "parquet.enable.dictionary": "false",
}

# Below this many table bytes per requested vertex, most pages would be read anyway.
_BYTES_PER_LOOKUP = 4096
_VERTICES_PER_SCAN = 8192
# IN lists longer than this threshold are checked against pages only by their min and max values.
_IN_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_IN_LIST_SIZE = 128


def vertex_hash(
    graph_id: Column | str = "graph_id", vertex: Column | str = "id"
) -> Column:
    """Return the hash used as the sort key for a vertex's rows."""
    return xxhash64(graph_id, vertex).alias(VERTEX_HASH)


def sort_by_vertex(df: DataFrame, *secondary_keys: Column | str) -> DataFrame:
    """Add the vertex hash column and sort by it.

    ``secondary_keys`` spread the rows of a high-degree vertex across files.
    """
    return df.select("*", vertex_hash()).orderBy(VERTEX_HASH, *secondary_keys)


def lookup_vertex_rows(table: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the rows for distinct ``vertices`` from files sorted with :func:`sort_by_vertex`."""
    candidates, vertices = pages_at(table, vertices)
    return materialize(
        lookup(candidates.drop(VERTEX_HASH), vertices, VERTEX_KEY, "left_semi")
    )


def pages_at(table: DataFrame, vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a superset of the :func:`lookup_vertex_rows` rows, and the materialized ``vertices``.

    ``table`` is returned unfiltered if too few pages could be skipped.
    """
    vertex_keys = vertices.select(*(col(name).cast("long") for name in VERTEX_KEY))
    vertices = materialize(vertex_keys.select(*VERTEX_KEY, vertex_hash()))
    if 0 < vertices.count() * _BYTES_PER_LOOKUP <= estimate_bytes(table):
        # Each scan covers one hash range, so each file is opened about once across all scans.
        batches = iter_value_batches(vertices.select(VERTEX_HASH), _VERTICES_PER_SCAN)
        with session_settings(
            table.sparkSession, {_IN_LIST_SETTING: str(_MAX_IN_LIST_SIZE)}
        ):
            scans = [
                materialize(table.filter(_build_hash_predicate(hashes)))
                for hashes in batches
            ]
        table = reduce(DataFrame.union, scans)
    return table, vertices.drop(VERTEX_HASH)


def _build_hash_predicate(hashes: Sequence[int]) -> Column:
    offsets = range(0, len(hashes), _MAX_IN_LIST_SIZE)
    in_lists = (
        ", ".join(f"{h}L" for h in hashes[i : i + _MAX_IN_LIST_SIZE]) for i in offsets
    )
    return expr(" OR ".join(f"{VERTEX_HASH} IN ({values})" for values in in_lists))
