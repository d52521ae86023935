"""The data model: a corpus of directed multigraphs, represented as DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from trigauge.plans.concurrency import run_concurrently
from trigauge.plans.homes import (
    GRAPH_PARTITION_COL,
    GraphPartitioner,
    group_within_graphs,
    get_partition_columns,
)
from trigauge.plans.scratch import cache_eagerly, materialize
from trigauge.plans.sizes import fits_broadcast
from trigauge.plans.skew import HotKeys, lookup

VERTEX_KEY = ["graph_id", "id"]
EDGE_KEY = ["graph_id", "src", "dst"]


@dataclass(frozen=True)
class Graph:
    """A collection of graphs keyed by ``graph_id``. Self-loops and parallel edges are allowed.

    Attributes:
        ids: one ``graph_id`` row per graph. A sample retains the ids of its source, so a graph
            with an empty sample still reports zeros.
        vertices: one ``graph_id, id`` row per vertex, plus attributes. Vertices may be isolated.
        edges: ``graph_id, src, dst, copies``. Each row represents ``copies`` parallel edges, and
            the same edge may appear in multiple rows.
        hubs: the hot keys, i.e. vertices with too many edges for a single task.
        homes: the partitioner that assigns each small graph to a partition.
        merged: whether the edges are known to be deduplicated to one row per directed edge.
    """

    ids: DataFrame
    vertices: DataFrame
    edges: DataFrame
    hubs: HotKeys
    homes: GraphPartitioner
    merged: bool = False

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that owns the graph's DataFrames."""
        return self.edges.sparkSession

    def distinct_edges(self) -> DataFrame:
        """Return one row per directed edge, with its total ``copies``."""
        if self.merged:
            return self.edges.select(*EDGE_KEY, "copies")
        return group_within_graphs(self.edges, *EDGE_KEY).agg(
            F.sum("copies").alias("copies")
        )

    def with_edges(self, edges: DataFrame) -> Graph:
        """Return a copy with the same graphs and vertices but the given edges."""
        return replace(self, edges=edges, merged=False)

    def only(self, ids: DataFrame) -> Graph:
        """Filter to the graphs in ``ids``, which must have one row per ``graph_id``."""
        ids = ids.select("graph_id")
        filter_by_ids = partial(lookup, table=ids, on=["graph_id"], how="left_semi")
        return replace(
            self,
            ids=self.ids.join(ids, "graph_id"),
            vertices=filter_by_ids(self.vertices),
            edges=self.homes.each(self.edges_to_join(ids), filter_by_ids),
        )

    def materialize(self) -> Graph:
        """Materialize the vertices and deduplicated edges for repeated reads.

        Edges are sorted to improve compression and map-side aggregation before later shuffles.
        """
        edges = (
            self.distinct_edges()
            if self.merged
            else self.in_parts(GraphSubset.distinct_edges)
        )
        tables = self.vertices, edges.sortWithinPartitions(*EDGE_KEY)
        writes = (partial(materialize, df) for df in tables)
        vertices, edges = run_concurrently(self.spark, writes)
        return replace(self, vertices=vertices, edges=edges, merged=True)

    def hold(self) -> Graph:
        """Persist the edges with :meth:`hold_edges` and materialize the vertices."""
        writes = self.hold_edges, partial(materialize, self.vertices)
        persisted_graph, vertices = run_concurrently(self.spark, writes)
        return replace(persisted_graph, vertices=vertices)

    def hold_edges(self) -> Graph:
        """Persist the deduplicated edges. Small graphs stay partitioned to avoid later shuffles."""

        def persist_distinct_edges(subset: GraphSubset) -> DataFrame:
            return subset.stored(
                subset.distinct_edges().sortWithinPartitions(*EDGE_KEY)
            )

        return replace(self, edges=self.in_parts(persist_distinct_edges), merged=True)

    def edges_to_join(self, table: DataFrame) -> DataFrame:
        """Prepare the edges for salting in case a join with ``table`` requires a shuffle.

        Salting cannot spread identical rows, so a heavily duplicated edge must be deduplicated
        first. Both its endpoints are hubs, so only hub-to-hub edges need that extra shuffle.
        """
        edges = self.homes.each(self.edges, _select_edge_columns)
        if self.merged or fits_broadcast(table) or not self.hubs:
            return edges
        hub_edges, other_edges = self.hubs.split(
            edges, ["graph_id", "src"], ["graph_id", "dst"]
        )
        return other_edges.unionByName(self.with_edges(hub_edges).distinct_edges())

    def join_end(
        self, df: DataFrame, endpoint: str, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a vertex ``table`` on its ``endpoint`` column, salting hub keys."""
        return lookup(
            df,
            table.withColumnRenamed("id", endpoint),
            ["graph_id", endpoint],
            how,
            self.hubs,
        )

    def join_both_ends(
        self, edges: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join both endpoints to a vertex ``table``; its ``x`` becomes ``src_x`` and ``dst_x``."""
        return self.in_parts(
            lambda subset: subset.join_both_ends(subset.rows(edges), table, how), table
        )

    def in_parts(
        self, transform: Callable[[GraphSubset], DataFrame], *join_tables: DataFrame
    ) -> DataFrame:
        """Apply ``transform`` to the small and large graphs separately and union the results.

        If vertex ``join_tables`` are given and all can be broadcast, the edges need no shuffle,
        so the corpus is processed as a single subset unless its edges are already split.
        """
        if (
            join_tables
            and not self.homes.parts_of(self.edges)
            and all(map(fits_broadcast, join_tables))
        ):
            return transform(GraphSubset(self))
        layout = self.homes.layout
        is_large = self.homes.is_large()
        subsets = [GraphSubset(self, is_large)] if layout.large else []
        subsets += (
            [GraphSubset(self, ~is_large, at_home=True)] if layout.has_small else []
        )
        results = run_concurrently(
            self.spark, (partial(transform, subset) for subset in subsets)
        )
        return self.homes.unite(
            {s.at_home: df for s, df in zip(subsets, results, strict=True)}
        )

    def by_vertex(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        at_hubs: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply ``aggregate``, which groups ``df`` by ``graph_id, id``, with bounded task sizes.

        Non-hub rows are repartitioned once, up front. Hub rows skip the repartition so they can be
        combined map-side, by ``at_hubs`` if given and by ``aggregate`` otherwise.
        """
        hub_df, non_hub_df = (
            self.hubs.split(df, VERTEX_KEY) if self.hubs else (None, df)
        )
        result = aggregate(non_hub_df.repartition(self.homes.layout.tasks, *VERTEX_KEY))
        return (
            result
            if hub_df is None
            else result.unionByName((at_hubs or aggregate)(hub_df))
        )

    def for_every_graph(self, totals: DataFrame) -> DataFrame:
        """Return per-graph ``totals`` for every graph, filling missing values with zero."""
        return self.ids.join(totals, "graph_id", "left").fillna(0)


@dataclass(frozen=True, eq=False)
class GraphSubset:
    """The graphs matching the ``holds`` predicate, or all if unset. See :meth:`Graph.in_parts`."""

    graph: Graph
    holds: Column | None = None
    at_home: bool = False

    def rows(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to this subset, partitioning by graph if ``at_home`` is set."""
        if self.holds is None:
            return table
        splits = self.graph.homes.parts_of(table)
        df = splits[self.at_home] if splits else table.filter(self.holds)
        return (
            self.graph.homes.place(df)
            if self.at_home and not get_partition_columns(df)
            else df
        )

    def stored(self, df: DataFrame) -> DataFrame:
        """Eagerly persist data from :meth:`rows`, preserving any partitioning by graph."""
        return cache_eagerly(df) if self.at_home else materialize(df)

    def large_graphs(self) -> Graph:
        """Return the large-graph subset, which is not partitioned by graph, as its own corpus."""
        graph = self.graph
        ids, vertices, edges = map(self.rows, (graph.ids, graph.vertices, graph.edges))
        return replace(
            graph, ids=ids, vertices=vertices, edges=edges, homes=graph.homes.of_large()
        )

    def distinct_edges(self) -> DataFrame:
        """Return :meth:`Graph.distinct_edges` for this subset, with bounded task sizes."""
        edges = _select_edge_columns(self.rows(self.graph.edges))
        if self.graph.merged:
            return edges

        def deduplicate(df: DataFrame) -> DataFrame:
            return self.graph.with_edges(
                df.withColumnRenamed("id", "src")
            ).distinct_edges()

        if self.at_home:
            return deduplicate(edges)
        return self.graph.by_vertex(edges.withColumnRenamed("src", "id"), deduplicate)

    def edges_to_join(self, table: DataFrame) -> DataFrame:
        """Return :meth:`Graph.edges_to_join` for this subset."""
        edges = _select_edge_columns(self.rows(self.graph.edges))
        return (
            edges
            if self.at_home
            else replace(self.graph, edges=edges).edges_to_join(table)
        )

    def join_end(
        self, df: DataFrame, endpoint: str, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`Graph.join_end` for :meth:`rows`. Graph-partitioned rows are not shuffled."""
        if not self.at_home:
            return self.graph.join_end(df, endpoint, self.rows(table), how)
        join_keys = [GRAPH_PARTITION_COL, "graph_id", endpoint]
        table = self.rows(table).withColumnRenamed("id", endpoint)
        if how == "left_semi":
            # Spark would push a semi-join below the repartition, adding an extra shuffle.
            table = table.select(*join_keys).distinct()
            how = "inner"
        joined = df.join(table.hint("shuffle_hash"), join_keys, how)
        return joined.select(*df.columns, *joined.drop(*df.columns).columns)

    def join_graphs(self, df: DataFrame, table: DataFrame) -> DataFrame:
        """Join this subset's :meth:`rows` to a ``table`` that has one row per graph."""
        if not self.at_home:
            return lookup(df, self.rows(table), ["graph_id"])
        return df.join(
            self.rows(table).hint("shuffle_hash"), [GRAPH_PARTITION_COL, "graph_id"]
        )

    def join_both_ends(
        self, edges: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`Graph.join_both_ends` for this subset's :meth:`rows`."""
        table = self.rows(table)
        attributes = [
            name
            for name in table.columns
            if name not in (GRAPH_PARTITION_COL, *VERTEX_KEY)
        ]
        for endpoint in ("src", "dst"):
            renames = {name: f"{endpoint}_{name}" for name in attributes}
            edges = self.join_end(
                edges, endpoint, table.withColumnsRenamed(renames), how
            )
        return edges


def graph_from_edges(
    df: DataFrame, src: str = "src", dst: str = "dst", ids: DataFrame | None = None
) -> Graph:
    """Build a corpus from the edges in ``df``, deriving the vertices from their endpoints.

    If the columns are absent, ``graph_id`` defaults to 0 and ``copies`` to 1. Rows with a null
    endpoint are dropped. Pass ``ids`` to include graphs that have no edges.
    """
    graph_id = col("graph_id") if "graph_id" in df.columns else lit(0)
    copies = col("copies") if "copies" in df.columns else lit(1)
    edges = df.filter(col(src).isNotNull() & col(dst).isNotNull()).select(
        graph_id.cast("long").alias("graph_id"),
        col(src).cast("long").alias("src"),
        col(dst).cast("long").alias("dst"),
        copies.cast("long").alias("copies"),
    )
    endpoints = edges.select("graph_id", explode(array("src", "dst")).alias("id"))
    return Graph(
        ids=(
            edges.select("graph_id").distinct()
            if ids is None
            else ids.select("graph_id")
        ),
        vertices=endpoints.distinct(),
        edges=edges,
        hubs=HotKeys(endpoints),
        homes=GraphPartitioner(edges),
    )


def _select_edge_columns(edges: DataFrame) -> DataFrame:
    return edges.select(*get_partition_columns(edges), *EDGE_KEY, "copies")
