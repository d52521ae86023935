"""Basic views of a graph: orientation, simplification, degrees and adjacency lists."""

from __future__ import annotations

from dataclasses import replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph
from trigauge.plans.homes import group_within_graphs, get_partition_columns
from trigauge.plans.ordered import preceding_rows_window, with_running_aggregate
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import get_shuffle_partitions

Direction = Literal["out", "either"]

# An edge with more copies than this is exploded across multiple tasks.
COPIES_PER_RUN = 10_000


def slots(edges: DataFrame, direction: Direction = "either") -> DataFrame:
    """Convert edges to per-vertex adjacency entries: ``graph_id, id, nbr, copies, outgoing``.

    A *slot* is one entry of an adjacency list. With direction ``either``, an edge produces a slot
    for each endpoint, so a self-loop produces two for its vertex.
    """
    out_entry = struct(col("src"), col("dst"), lit(True))
    in_entry = struct(col("dst").alias("src"), col("src").alias("dst"), lit(False))
    entries_by_direction = {"out": [out_entry], "either": [out_entry, in_entry]}
    if direction not in entries_by_direction:
        raise ValueError(f"direction must be 'out' or 'either', not {direction!r}")
    slot_columns = inline(array(*entries_by_direction[direction])).alias(
        "id", "nbr", "outgoing"
    )
    return edges.select(
        *get_partition_columns(edges), "graph_id", slot_columns, "copies"
    )


def explode_edge_copies(edges: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` single-copy rows, numbered from 0 in ``copy_no``.

    An edge with very many copies is first split into chunks that are repartitioned across the
    cluster. Neither the number of chunks nor their size grows faster than ``sqrt(copies)``. Edges
    already partitioned by graph are not shuffled, and their chunks are exploded sequentially.
    """
    copies = col("copies")
    chunk_size = greatest(lit(COPIES_PER_RUN), ceil(sqrt(copies)))
    last_chunk = floor((copies - 1) / chunk_size)
    unsplit_edges = edges.filter(copies <= COPIES_PER_RUN).withColumn(
        "_run", lit(0).cast("long")
    )
    chunk_index = explode(sequence(lit(0), last_chunk))
    split_edges = (
        edges.filter(copies > COPIES_PER_RUN)
        .withColumn("_run", chunk_index)
        .repartition(get_shuffle_partitions(edges.sparkSession), *edges.columns, "_run")
    )
    chunks = (
        edges.withColumn("_run", chunk_index)
        if get_partition_columns(edges)
        else unsplit_edges.unionByName(split_edges)
    )
    chunk_start = col("_run") * chunk_size
    copy_numbers = sequence(chunk_start, least(chunk_start + chunk_size, copies) - 1)
    return (
        chunks.withColumn("copy_no", explode(copy_numbers))
        .withColumn("copies", lit(1).cast("long"))
        .drop("_run")
    )


def canonicalize_edges(graph: Graph) -> Graph:
    """Orient every edge from its lower to its higher id, keeping self-loops and parallel edges."""
    endpoints = {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    return graph.with_edges(graph.edges.withColumns(endpoints))


def aggregate_adjacent_pairs(
    edges: DataFrame, *agg_exprs: Column, lower: str | None = None
) -> DataFrame:
    """Return one row per pair of distinct adjacent vertices, with ``src < dst``.

    ``agg_exprs`` aggregate each pair's edge rows. They may reference ``ascending``, which is true
    if an edge points from the lower id to the higher. If the edges are already partitioned by a
    column holding the lower id, pass its name as ``lower`` to avoid another shuffle.
    """
    pairs = edges.filter(col("src") != col("dst")).withColumns(
        {
            "ascending": col("src") < col("dst"),
            "src": least("src", "dst") if lower is None else col(lower),
            "dst": greatest("src", "dst"),
        }
    )
    if agg_exprs:
        return group_within_graphs(pairs, *EDGE_KEY).agg(*agg_exprs)
    return pairs.select(*get_partition_columns(pairs), *EDGE_KEY).distinct()


def simple_edges(graph: Graph) -> DataFrame:
    """Return each adjacent pair with its total ``copies`` and whether it is ``mutual``."""
    is_mutual = F.min("ascending") != F.max("ascending")
    return aggregate_adjacent_pairs(
        graph.edges, F.sum("copies").alias("copies"), is_mutual.alias("mutual")
    )


def simplify(graph: Graph) -> Graph:
    """Return the simple undirected graph, with no self-loops and one edge per adjacent pair."""
    edges = aggregate_adjacent_pairs(graph.edges).withColumn(
        "copies", lit(1).cast("long")
    )
    return replace(graph, edges=edges, merged=True)


def num_vertices(graph: Graph) -> DataFrame:
    """Return ``num_vertices`` for each graph."""
    counts = graph.vertices.groupBy("graph_id").agg(count("*").alias("num_vertices"))
    return graph.for_every_graph(counts)


def num_edges(graph: Graph) -> DataFrame:
    """Return ``num_edges`` for each graph, including self-loops and parallel edges."""
    counts = graph.edges.groupBy("graph_id").agg(F.sum("copies").alias("num_edges"))
    return graph.for_every_graph(counts)


def degrees(graph: Graph) -> DataFrame:
    """Return ``in_degree``, ``out_degree`` and their sum ``degree`` per non-isolated vertex."""
    outgoing = col("outgoing")
    copies = col("copies")
    return (
        slots(graph.edges)
        .groupBy(*VERTEX_KEY)
        .agg(
            F.sum(when(outgoing, 0).otherwise(copies)).alias("in_degree"),
            F.sum(when(outgoing, copies).otherwise(0)).alias("out_degree"),
            F.sum(copies).alias("degree"),
        )
    )


def out_neighbors(graph: Graph) -> DataFrame:
    """Return each vertex's sorted out-``neighbors``, with duplicates. Sinks get an empty list.

    Each list is a single array value, so it must fit in a task's memory. Use :func:`neighbor_pages`
    if a hub's list may be too large. No other operator depends on full adjacency lists.
    """
    return _collect_neighbor_lists(graph, "out")


def all_neighbors(graph: Graph) -> DataFrame:
    """Like :func:`out_neighbors`, but in both directions, so each list's length is the degree."""
    return _collect_neighbor_lists(graph, "either")


def neighbor_pages(
    graph: Graph, direction: Direction = "out", page_size: int = 1000
) -> DataFrame:
    """Paginate the sorted adjacency lists so that row size stays bounded, even for hubs.

    Returns ``graph_id, id, page, neighbors, slots``. A page lists up to ``page_size`` distinct
    neighbours, and ``slots`` holds the multiplicity of each. Pages are numbered from 0.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")

    def count_slots(df: DataFrame) -> DataFrame:
        return df.groupBy(*VERTEX_KEY, "nbr").agg(F.sum("copies").alias("slots"))

    def paginate(indexed_entries: DataFrame) -> DataFrame:
        return (
            indexed_entries.groupBy(
                *VERTEX_KEY, floor(zeroifnull("before") / page_size).alias("page")
            )
            .agg(sort_array(collect_list(struct("nbr", "slots"))).alias("entries"))
            .select(
                *VERTEX_KEY,
                "page",
                col("entries.nbr").alias("neighbors"),
                "entries.slots",
            )
        )

    offset = count("*").over(preceding_rows_window(VERTEX_KEY, ["nbr"]))
    return graph.by_vertex(
        slots(graph.edges, direction),
        lambda df: paginate(count_slots(df).withColumn("before", offset)),
        at_hubs=lambda df: paginate(
            with_running_aggregate(count_slots(df), VERTEX_KEY, ["nbr"], lit(1))
        ),
    )


def adjacency_pages(
    graph: Graph, direction: Direction = "out", page_size: int = 1000
) -> DataFrame:
    """Return the lists of :func:`out_neighbors` or :func:`all_neighbors` in fixed-size pages.

    Returns ``graph_id, id, page_no, degree, neighbors``. Concatenating a vertex's pages in order
    from page 0 gives its full list, including duplicates, and ``degree`` is that list's length. An
    empty list produces one empty page. A hub's offsets are computed by range and high-multiplicity
    neighbours are exploded across multiple tasks, so no task needs to hold more than a page.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    all_vertices = graph.vertices.select(*VERTEX_KEY, lit(0).alias("copies"))
    entries = slots(graph.edges, direction).unionByName(
        all_vertices, allowMissingColumns=True
    )
    slot_counts = materialize(
        entries.groupBy(*VERTEX_KEY, "nbr").agg(F.sum("copies").alias("slots"))
    )
    indexed_entries = with_running_aggregate(
        slot_counts, VERTEX_KEY, ["nbr"], col("slots"), hot=graph.hubs
    ).fillna(0, "before")

    # A neighbour's slots can cross page boundaries, so emit one row for each page they span.
    first_page, last_page = (
        expr(f"({bound}) div {page_size}") for bound in ("before", "before + slots - 1")
    )
    spans = indexed_entries.filter("slots > 0 OR total = 0")
    spans = materialize(
        spans.withColumn("copies", greatest(last_page - first_page + 1, lit(1)))
    )
    page_entries = explode_edge_copies(spans).withColumn(
        "page_no", first_page + col("copy_no")
    )
    page_start = col("page_no") * page_size
    offset = col("before")
    slots_in_page = least(offset + col("slots"), page_start + page_size) - greatest(
        offset, page_start
    )
    sorted_entries = sort_array(
        collect_list(struct("nbr", slots_in_page.cast("int").alias("times")))
    )
    neighbors = flatten(
        transform(sorted_entries, lambda entry: array_repeat(entry.nbr, entry.times))
    )
    pages = page_entries.groupBy(*VERTEX_KEY, "page_no", col("total").alias("degree"))
    return pages.agg(neighbors.alias("neighbors"))


def to_adjacency_rows(graph: Graph) -> DataFrame:
    """Combine vertices and edges into one DataFrame: ``graph_id, id, nbr, copies``.

    Each distinct edge has a row. A vertex without out-edges has one with a null ``nbr`` and zero
    copies. Every edge is also counted under its source with a null ``nbr``, so a single
    aggregation both merges duplicate edges and finds those vertices.
    """
    null_neighbor = lit(None).cast("long")
    edge_rows = graph.edges.select(
        "graph_id",
        col("src").alias("id"),
        explode(array(col("dst"), null_neighbor)).alias("nbr"),
        "copies",
    )
    vertex_rows = graph.vertices.select(
        *VERTEX_KEY, null_neighbor.alias("nbr"), lit(0).alias("copies")
    )
    return (
        edge_rows.unionByName(vertex_rows)
        .groupBy(*VERTEX_KEY, "nbr")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("nbr").isNotNull() | (col("copies") == 0))
    )


def _collect_neighbor_lists(graph: Graph, direction: Direction) -> DataFrame:
    entries = slots(graph.edges, direction).select(*VERTEX_KEY, "nbr", "copies")
    repeated_neighbors = array_repeat("nbr", col("copies").cast("int"))
    return (
        entries.select(*VERTEX_KEY, explode(repeated_neighbors).alias("nbr"))
        .unionByName(graph.vertices.select(*VERTEX_KEY), allowMissingColumns=True)
        .groupBy(*VERTEX_KEY)
        .agg(sort_array(collect_list("nbr")).alias("neighbors"))
    )
