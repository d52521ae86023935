"""Exact triangle counting, ignoring edge direction, self-loops and parallel edges.

Every adjacent pair is oriented from its lower-degree endpoint to its higher-degree endpoint. A
vertex with ``d`` such *forward* neighbours has ``d`` neighbours of degree at least ``d``, so no
forward list is longer than ``sqrt(2 * num_edges)``, regardless of hub size. Each triangle is then
found exactly once, by intersecting the lists of its two lowest-ranked vertices (Schank and Wagner,
2005).

Unless the lists are small enough to broadcast, they are co-partitioned into the bounded cells of
:mod:`trigauge.operators.colouring` and exploded only after the shuffle. When only totals are needed,
small graphs are processed within their partitions by :mod:`trigauge.operators.home_triangles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from trigauge.functions.general import evaluate_once
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset
from trigauge.operators import home_triangles
from trigauge.operators.colouring import (
    ENTRIES_PER_TASK,
    CELL_JOIN_KEY,
    LOW_DEGREE_THRESHOLD,
    is_local_entry,
    copartition_adjacency_lists,
)
from trigauge.operators.structure import aggregate_adjacent_pairs, degrees
from trigauge.plans.homes import group_within_graphs, get_partition_columns
from trigauge.plans.scratch import materialize
from trigauge.plans.sizes import fits_broadcast
from trigauge.plans.skew import (
    HotKeys,
    lookup,
    get_shuffle_partitions,
    materialize_unless_small,
)

# Start of the rank key range. A low-degree vertex with a smaller id uses that id as its key.
_FIRST_RANK_KEY = 2**63 - 2**56


class TriangleIndex:
    """Materialized forward adjacency lists for counting or enumerating a graph's triangles.

    Lists are sorted by rank, so only the entries after ``b`` can close a triangle with it. Labelled
    lists hold *rank keys* instead of ids. These keys increase with rank, so an edge's label can
    also be found by binary search.

    Building the index reads the edges twice, so materialize them if they are expensive to compute.
    """

    def __init__(self, graph: Graph, label: Column | None = None):
        """Build the index. ``label`` aggregates a pair's edge rows into a triangle edge label."""
        self._graph = graph
        self._labelled = label is not None
        if self._labelled:
            self._ranks = _assign_rank_keys(graph)
            self._lists = materialize(
                _build_labelled_forward_lists(graph, self._ranks, label)
            )
        else:
            self._lists = materialize(build_forward_lists(graph))
        length = col("length")
        length_stats = self._lists.agg(
            F.sum(length), F.sum(length**2), F.max(length)
        ).first()
        self._entries, self._work, self._longest = (stat or 0 for stat in length_stats)

    def pairs(self) -> DataFrame:
        """Return each adjacent pair once as ``graph_id, a, b``, with ``b`` in the list of ``a``."""
        endpoints = col("id").alias("a"), explode("nbrs").alias("b")
        return self._with_ids(self._lists.select("graph_id", *endpoints), "a", "b")

    def counts(self) -> DataFrame:
        """Return the number of ``triangles`` in each graph."""
        num_common_neighbors = array_size(array_intersect("others", "nbrs"))
        totals = (
            self._probe()
            .groupBy("graph_id")
            .agg(F.sum(num_common_neighbors).alias("triangles"))
        )
        return self._graph.for_every_graph(totals)

    def triangles(self) -> DataFrame:
        """Return each triangle once as ``graph_id, a, b, c``, with vertices in ascending rank order.

        If the index is labelled, ``ab``, ``ac`` and ``bc`` hold the three edge labels.
        """
        return self._with_ids(self._listed(), "a", "b", "c")

    def side_labels(self) -> DataFrame:
        """Return ``graph_id, ab, ac, bc`` per triangle, avoiding the cost of resolving vertex ids."""
        return self._listed().drop("a", "b", "c")

    def corners(self) -> DataFrame:
        """Return partial counts, ``graph_id, id, triangles``, that sum to each vertex's total."""
        common_neighbors = evaluate_once(array_intersect("others", "nbrs"))
        closed_pairs = (
            self._probe()
            .withColumn("thirds", common_neighbors)
            .filter(array_size("thirds") > 0)
        )
        # Both endpoints count all of the pair's triangles; each common neighbour counts one.
        exploded_vertices = posexplode(concat(array("a", "b"), "thirds")).alias(
            "place", "id"
        )
        contribution = when(col("place") < 2, array_size("thirds")).otherwise(1)
        partial_counts = closed_pairs.select("*", exploded_vertices).select(
            *VERTEX_KEY, contribution.alias("triangles")
        )
        return self._with_ids(partial_counts, "id")

    def shuffled_lists(self) -> tuple[DataFrame, DataFrame]:
        """Return the co-partitioned probe-side and build-side lists used when not broadcasting."""
        return copartition_adjacency_lists(self._lists, self._entries, self._work)

    def _listed(self) -> DataFrame:
        triangles = self._probe().withColumn(
            "c", explode(array_intersect("others", "nbrs"))
        )
        if not self._labelled:
            return triangles.select("graph_id", "a", "b", "c")
        # Binary search for ``c`` in both lists, using one projection per iteration.
        triangles = triangles.withColumns({"in_others": lit(0), "in_nbrs": lit(0)})
        for bit in reversed(range(self._longest.bit_length())):
            triangles = triangles.withColumns(
                {
                    f"in_{array_col}": _advance_search_position(array_col, 1 << bit)
                    for array_col in ("others", "nbrs")
                }
            )
        ac = get("other_labels", col("in_others"))
        bc = get("labels", col("in_nbrs"))
        # Emit the labels from a generator so Spark does not inline the search into label filters.
        edge_labels = inline(array(struct(ac.alias("ac"), bc.alias("bc"))))
        return triangles.select("graph_id", "a", "b", "c", "ab", edge_labels)

    def _probe(self) -> DataFrame:
        """Join each pair's ``others`` (entries after ``b`` in ``a``'s list) to ``b``'s list."""
        position = col("place")
        entries = posexplode("nbrs").alias("place", "b")
        if self._entries <= ENTRIES_PER_TASK and fits_broadcast(self._lists):
            # Cost is quadratic in list length, so size-based input splits yield too few tasks.
            repartitioned_lists = self._lists.repartition(
                get_shuffle_partitions(self._graph.spark), *VERTEX_KEY
            )
            pairs = repartitioned_lists.select("*", entries)
            build_side = broadcast(self._lists)
            join_keys = ["graph_id", "b"]
        else:
            probe_side, build_side = self.shuffled_lists()
            pairs = probe_side.select("*", entries).filter(is_local_entry("b"))
            build_side = build_side.hint("shuffle_hash")
            join_keys = [*CELL_JOIN_KEY, "b"]
        slice_args = position + 2, array_size("nbrs")
        probe_columns = [
            col("id").alias("a"),
            F.slice("nbrs", *slice_args).alias("others"),
        ]
        if self._labelled:
            probe_columns.append(get("labels", position).alias("ab"))
            probe_columns.append(F.slice("labels", *slice_args).alias("other_labels"))
        pairs = pairs.filter(position + 1 < array_size("nbrs")).select(
            *join_keys, *probe_columns
        )
        return pairs.join(build_side.withColumnRenamed("id", "b"), join_keys)

    def _with_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map any rank keys in ``columns`` back to vertex ids."""
        if not self._labelled:
            return df
        hubs = HotKeys(self._ranks.select("graph_id", "key", "degree"), weight="degree")
        for name in columns:
            id_mapping = self._ranks.select(
                "graph_id", col("key").alias(name), col("id").alias("_id")
            )
            df = lookup(df, id_mapping, ["graph_id", name], "left", hubs)
            df = df.withColumn(name, coalesce("_id", name)).drop("_id")
        return df


def build_forward_lists(graph: Graph) -> DataFrame:
    """``graph_id, id, degree, nbrs, length`` of every vertex that has forward neighbours.

    The edges are not simplified first. Repeats and reverses merge in the sets that are collected,
    in each task before the one shuffle, so a heavily repeated edge is not hot either.
    """
    ranks = _get_high_degree_vertices(graph)
    entries_agg = collect_set(struct("nbr_degree", "nbr"))

    def build_lists(subset: GraphSubset) -> DataFrame:
        edges = (
            subset.edges_to_join(ranks).filter(col("src") != col("dst")).drop("copies")
        )
        return _collect_forward_neighbors(
            _orient_edges_by_degree(subset.join_both_ends(edges, ranks, "left")),
            entries_agg,
        )

    return graph.in_parts(build_lists, ranks)


def triangle_count(graph: Graph) -> DataFrame:
    """Return the number of ``triangles`` in each graph, or 0 if it has none."""

    def count_in_subset(subset: GraphSubset) -> DataFrame:
        if not subset.at_home:
            return TriangleIndex(subset.large_graphs()).counts()
        pairs = aggregate_adjacent_pairs(subset.rows(graph.edges)).withColumn(
            "mask", lit(1).cast("long")
        )
        return home_triangles.count_by_mask(pairs).drop("mask")

    totals = (
        graph.in_parts(count_in_subset)
        .groupBy("graph_id")
        .agg(F.sum("triangles").alias("triangles"))
    )
    return graph.for_every_graph(totals)


def count_triangles_by_mask(graph: Graph) -> DataFrame:
    """Return partial counts, ``graph_id, mask, triangles``, that sum to totals per graph and mask.

    A pair's ``mask`` is the bitwise OR of its edges' masks. A triangle's is the bitwise AND of its
    three pairs' masks.
    """
    label = bit_or("mask")

    def count_in_subset(subset: GraphSubset) -> DataFrame:
        if subset.at_home:
            pairs = aggregate_adjacent_pairs(
                subset.rows(graph.edges), label.alias("mask")
            )
            return home_triangles.count_by_mask(pairs)
        edge_labels = TriangleIndex(subset.large_graphs(), label).side_labels()
        return edge_labels.selectExpr(
            "graph_id", "ab & ac & bc AS mask", "1L AS triangles"
        )

    return graph.in_parts(count_in_subset)


def triangles_per_vertex(graph: Graph) -> DataFrame:
    """Return the number of ``triangles`` containing each vertex, or 0 if there are none."""
    partial_counts = TriangleIndex(graph).corners()
    zero_counts = graph.vertices.select(*VERTEX_KEY, lit(0).alias("triangles"))
    all_counts = partial_counts.unionByName(zero_counts)
    return all_counts.groupBy(*VERTEX_KEY).agg(F.sum("triangles").alias("triangles"))


def edge_support(graph: Graph) -> DataFrame:
    """Return the ``support`` (triangle count) of every adjacent pair ``src < dst``."""
    index = TriangleIndex(graph)
    triangle_edges = explode_triangle_edges(index.triangles()).select(
        "graph_id", "a", "b", lit(1).alias("found")
    )
    return (
        triangle_edges.unionByName(index.pairs().withColumn("found", lit(0)))
        .withColumns({"src": least("a", "b"), "dst": greatest("a", "b")})
        .groupBy(*EDGE_KEY)
        .agg(F.sum("found").alias("support"))
    )


def heavy_edges(graph: Graph, thresholds: DataFrame) -> DataFrame:
    """Return exactly the pairs ``src < dst`` whose ``support`` exceeds their graph's ``limit``.

    ``thresholds`` has a ``graph_id, limit`` row for each graph to search; limits must be
    non-negative. An edge's support is less than the degree of either endpoint, so only edges
    incident to vertices with degree above the limit are indexed, and only triangles with at least
    two such vertices are enumerated.
    """
    thresholds = materialize_unless_small(thresholds.select("graph_id", "limit"))

    def find_heavy_edges(subset: GraphSubset) -> DataFrame:
        if not subset.at_home:
            return _find_heavy_edges_by_index(subset.large_graphs(), thresholds)
        pairs = aggregate_adjacent_pairs(subset.rows(graph.edges))
        return home_triangles.find_heavy_pairs(subset.join_graphs(pairs, thresholds))

    return graph.in_parts(find_heavy_edges)


def _find_heavy_edges_by_index(graph: Graph, thresholds: DataFrame) -> DataFrame:
    degrees_with_limit = lookup(
        materialize_unless_small(degrees(graph).select(*VERTEX_KEY, "degree")),
        thresholds,
        ["graph_id"],
    )
    candidate_vertices = degrees_with_limit.filter(col("degree") - 1 > col("limit"))
    candidate_vertices = materialize(
        candidate_vertices.select(*VERTEX_KEY, lit(True).alias("busy"))
    )
    flagged_edges = graph.join_both_ends(
        graph.edges_to_join(candidate_vertices), candidate_vertices, "left"
    )
    incident_edges = materialize(
        flagged_edges.filter("src_busy OR dst_busy").select(*EDGE_KEY, "copies")
    )
    supports = materialize_unless_small(
        count_triangles_per_edge(
            TriangleIndex(graph.with_edges(incident_edges)).triangles()
        )
    )
    heavy_pairs = lookup(supports, thresholds, ["graph_id"]).filter(
        col("support") > col("limit")
    )
    return heavy_pairs.drop("limit")


def count_triangles_per_edge(triangles: DataFrame) -> DataFrame:
    """Return the ``support`` of each pair ``src < dst`` that occurs as an edge in ``triangles``."""
    endpoints = least("a", "b").alias("src"), greatest("a", "b").alias("dst")
    return (
        explode_triangle_edges(triangles)
        .groupBy("graph_id", *endpoints)
        .agg(count("*").alias("support"))
    )


def explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    """Explode each triangle into three ``graph_id, a, b`` edges, with ``a`` ranked below ``b``."""
    edges = [
        struct(col(x).alias("a"), col(y).alias("b")) for x, y in ("ab", "ac", "bc")
    ]
    return triangles.select("graph_id", inline(array(*edges)))


def _advance_search_position(array_col: str, step: int) -> Column:
    """Advance the search index in sorted ``array_col`` by ``step`` unless it would pass ``c``."""
    return expr(
        f"if(get({array_col}, in_{array_col} | {step}) <= c, in_{array_col} | {step}, in_{array_col})"
    )


def _compute_ranking_degrees(graph: Graph) -> DataFrame:
    """Return the ``degree`` used for ranking, set to 0 for low-degree vertices. Ids break ties."""
    degree = when(col("degree") > LOW_DEGREE_THRESHOLD, col("degree")).otherwise(0)
    return degrees(graph).select(*VERTEX_KEY, degree.alias("degree"))


def _get_high_degree_vertices(graph: Graph) -> DataFrame:
    return materialize_unless_small(
        _compute_ranking_degrees(graph).filter(col("degree") > 0)
    )


def _assign_rank_keys(graph: Graph) -> DataFrame:
    """Assign a ``key`` to each high-degree vertex and each vertex whose id could collide with one."""
    vertices_to_rank = _compute_ranking_degrees(graph).filter(
        (col("degree") > 0) | (col("id") >= _FIRST_RANK_KEY)
    )
    rank_key = _FIRST_RANK_KEY + monotonically_increasing_id()
    return materialize(
        vertices_to_rank.orderBy("graph_id", "degree", "id").withColumn("key", rank_key)
    )


def _build_labelled_forward_lists(
    graph: Graph, ranks: DataFrame, label: Column
) -> DataFrame:
    """Like :func:`build_forward_lists`, with rank keys instead of ids and per-entry ``labels``."""
    entries_agg = collect_list(struct("nbr", "label"))
    rank_keys = {
        endpoint: coalesce(f"{endpoint}_key", endpoint) for endpoint in ("src", "dst")
    }

    def aggregate_labels(edges: DataFrame) -> DataFrame:
        return aggregate_adjacent_pairs(edges, label.alias("label"), lower="id")

    def build_lists(subset: GraphSubset) -> DataFrame:
        edges = subset.rows(graph.edges).withColumn("id", least("src", "dst"))
        pairs = (
            aggregate_labels(edges)
            if subset.at_home
            else graph.by_vertex(edges, aggregate_labels)
        )
        oriented_edges = _orient_edges_by_degree(
            subset.join_both_ends(pairs, ranks, "left").withColumns(rank_keys), "label"
        )
        # A large graph's pairs are spread across partitions, so map-side aggregation would not help.
        partitioned_edges = (
            oriented_edges
            if subset.at_home
            else oriented_edges.repartition(*VERTEX_KEY)
        )
        return _collect_forward_neighbors(
            partitioned_edges, entries_agg, col("entries.label").alias("labels")
        )

    return graph.in_parts(build_lists)


def _orient_edges_by_degree(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Orient each edge from ``id`` to ``nbr``, the endpoint with higher degree (higher id on ties)."""
    src, dst, src_degree, dst_degree = map(
        col, ("src", "dst", "src_degree", "dst_degree")
    )
    is_forward = (src_degree < dst_degree) | ((src_degree == dst_degree) & (src < dst))
    return edges.fillna(0, ["src_degree", "dst_degree"]).select(
        *get_partition_columns(edges),
        "graph_id",
        when(is_forward, src).otherwise(dst).alias("id"),
        when(is_forward, dst).otherwise(src).alias("nbr"),
        least(src_degree, dst_degree).alias("degree"),
        greatest(src_degree, dst_degree).alias("nbr_degree"),
        *extra_columns,
    )


def _collect_forward_neighbors(
    oriented_edges: DataFrame, entries_agg: Column, *extra_columns: Column
) -> DataFrame:
    adjacency_lists = group_within_graphs(oriented_edges, *VERTEX_KEY, "degree").agg(
        sort_array(entries_agg).alias("entries")
    )
    nbrs = col("entries.nbr").alias("nbrs")
    length = array_size("entries").alias("length")
    return adjacency_lists.select(*VERTEX_KEY, "degree", nbrs, length, *extra_columns)
