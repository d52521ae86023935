"""A persisted table of complete, paginated adjacency lists with lookup by vertex."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trigauge.graph import VERTEX_KEY, Graph
from trigauge.operators.structure import Direction, adjacency_pages
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.sources.skipping import (
    SMALL_PAGE_OPTIONS,
    VERTEX_HASH,
    lookup_vertex_rows,
    sort_by_vertex,
    vertex_hash,
)
from trigauge.sources.store import read_written_table, write_table

DIRECTIONS: tuple[Direction, ...] = ("out", "either")
PAGE_SIZE = 1000

_COLUMNS = ("graph_id", "direction", "id", "page_no", "degree", "neighbors")


class AdjacencyStore:
    """The adjacency table at ``path``: ``graph_id, direction, id, page_no, degree, neighbors``."""

    def __init__(self, spark: SparkSession, path: str):
        self._stored = read_written_table(spark, path)

    @classmethod
    def build(
        cls,
        corpus: Graph,
        path: str,
        directions: Sequence[Direction] = DIRECTIONS,
        page_size: int = PAGE_SIZE,
    ) -> AdjacencyStore:
        """Write the :func:`adjacency_pages` of every vertex, overwriting any existing table."""
        if not directions:
            raise ValueError("a store needs at least one direction")
        with scratch_scope(corpus.spark):
            page_dfs = (
                adjacency_pages(corpus, direction, page_size).withColumn(
                    "direction", lit(direction)
                )
                for direction in dict.fromkeys(directions)
            )
            pages = materialize(
                reduce(DataFrame.unionByName, page_dfs).select(*_COLUMNS)
            )
            write_table(
                sort_by_vertex(pages, "direction", "page_no"), path, SMALL_PAGE_OPTIONS
            )
        return cls(corpus.spark, path)

    def pages(self) -> DataFrame:
        """Return all pages."""
        return self._stored.select(*_COLUMNS)

    def pages_of(
        self, graph_id: int, vertex_id: int, direction: Direction | None = None
    ) -> DataFrame:
        """Return a vertex's pages, optionally for one direction. Empty for an unknown vertex."""
        key = [lit(value).cast("long") for value in (graph_id, vertex_id)]
        candidates = self._stored.filter(col(VERTEX_HASH) == vertex_hash(*key)).select(
            *_COLUMNS
        )
        pages = candidates.filter(
            (col("graph_id") == graph_id) & (col("id") == vertex_id)
        )
        return (
            pages if direction is None else pages.filter(col("direction") == direction)
        )

    def pages_at(self, vertices: DataFrame) -> DataFrame:
        """Return the pages for the ``graph_id, id`` keys in ``vertices``, ignoring duplicates."""
        return lookup_vertex_rows(
            self._stored, vertices.select(*VERTEX_KEY).distinct()
        ).select(*_COLUMNS)
