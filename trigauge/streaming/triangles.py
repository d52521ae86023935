"""Exact daily triangle counts, updated incrementally as edges arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from trigauge.functions.times import utc_day_number
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset, graph_from_edges
from trigauge.operators.structure import aggregate_adjacent_pairs, canonicalize_edges
from trigauge.operators.subgraphs import edge_subgraph
from trigauge.operators.triangles import triangle_count
from trigauge.plans.homes import (
    ROWS_PER_TASK,
    GraphPartitioner,
    group_within_graphs,
    get_partition_columns,
)
from trigauge.plans.scratch import materialize, new_scratch_path, scratch_scope
from trigauge.plans.skew import lookup, materialize_unless_small
from trigauge.sources.filesystem import Location
from trigauge.sources.skipping import (
    SMALL_PAGE_OPTIONS,
    VERTEX_HASH,
    pages_at,
    sort_by_vertex,
)
from trigauge.streaming.base import INITIAL_LOAD_BATCH_ID, ChangeLog, RunningTotals

# Sentinel day numbers for pairs in the initial corpus (min) and pairs not yet seen (max).
_MIN_DAY = -(2**31)
_MAX_DAY = 2**31 - 1

_ADJACENCY_KEY = [*VERTEX_KEY, "nbr"]
_GRAPH_DAY_KEY = ["graph_id", "day"]
_DAY_COLUMNS = ("old_day", "day")
_EDGE_DIRECTIONS = (("src", "dst"), ("dst", "src"))


class TriangleGrowth(RunningTotals):
    """Running ``new_edges, new_triangles, total_triangles`` per graph and UTC ``seen_day``.

    A vertex pair is dated by its earliest event, and a triangle by its latest edge. A late event
    can backdate a pair and its triangles. Only the earliest day matters, so duplicate events have
    no effect. Self-loops and events without a timestamp are ignored.

    The state store holds each streamed pair's earliest day. Finding triangles requires full
    adjacency lists, so each pair is also stored in both directions in :attr:`sides`, sorted by
    vertex. A micro-batch reads only the Parquet pages that contain its vertices.
    """

    def __init__(self, spark: SparkSession, path: str):
        totals_schema = "graph_id long, day int, new_edges long, new_triangles long"
        super().__init__(spark, path, totals_schema, _GRAPH_DAY_KEY)
        adjacency_schema = (
            f"graph_id long, id long, nbr long, day int, {VERTEX_HASH} long"
        )
        self.sides = ChangeLog(spark, f"{path}/sides", adjacency_schema, _ADJACENCY_KEY)

    def initialize(self, corpus: Graph) -> None:
        """Load the pairs and triangle counts of ``corpus``. Call this before the first batch."""

        def load_corpus() -> None:
            if Location(self.spark, f"{self.path}/checkpoint").exists():
                raise RuntimeError("the corpus must be loaded before any edges arrive")
            initial_day = lit(_MIN_DAY).alias("day")
            graph = canonicalize_edges(edge_subgraph(corpus, "src <> dst")).hold_edges()
            adjacency_df = _pairs_to_sorted_adjacency(graph).select(
                *_ADJACENCY_KEY, initial_day, VERTEX_HASH
            )
            self.sides.append(adjacency_df, INITIAL_LOAD_BATCH_ID, SMALL_PAGE_OPTIONS)
            counts_df = triangle_count(graph).withColumnRenamed(
                "triangles", "new_triangles"
            )
            self.totals.append(
                counts_df.select("*", initial_day), INITIAL_LOAD_BATCH_ID
            )

        with scratch_scope(self.spark):
            self._load_once(load_corpus)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["src", "dst", "seen_at"])
        return aggregate_adjacent_pairs(
            valid_df, F.min(utc_day_number("seen_at")).alias("day")
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        # Read only earlier batches so that replaying this batch is idempotent.
        with scratch_scope(self.spark):
            # AQE is disabled in the streaming session, so stage the rows and read them in ours.
            updates_df.write.parquet(
                staging_path := new_scratch_path(self.spark, "reported")
            )
            staged_df = self.spark.read.schema(updates_df.schema).parquet(staging_path)
            affected_graphs, adjacency_df = _load_affected_adjacency(
                staged_df, self.sides.versions(before=batch_id).drop("batch")
            )
            changed_pairs_df = materialize(_find_changed_pairs(adjacency_df))
            triangles_df = affected_graphs.in_parts(
                lambda subset: _find_affected_triangles(
                    subset, subset.rows(adjacency_df)
                )
            )
            deltas_df = materialize(
                _compute_daily_deltas(changed_pairs_df, triangles_df)
            )
            previous_df = self.totals.read(before=batch_id).join(
                deltas_df, _GRAPH_DAY_KEY, "left_semi"
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("new_edges", "new_triangles")
            )
            self.totals.append(
                previous_df.unionByName(deltas_df)
                .groupBy(_GRAPH_DAY_KEY)
                .agg(*sum_exprs),
                batch_id,
            )
            self.sides.append(
                sort_by_vertex(_pairs_to_adjacency(changed_pairs_df, "day"), "nbr"),
                batch_id,
                SMALL_PAGE_OPTIONS,
            )

    def read(self) -> DataFrame:
        # Each graph has one row per calendar day, which bounds the window partition size.
        running_total = F.sum("new_triangles").over(
            Window.partitionBy("graph_id").orderBy("day")
        )
        daily_df = self.totals.read().withColumn("total_triangles", running_total)
        return daily_df.filter(col("new_edges") > 0).select(
            "graph_id",
            date_from_unix_date("day").alias("seen_day"),
            "new_edges",
            "new_triangles",
            "total_triangles",
        )


def _pairs_to_adjacency(pairs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each pair into two ``id, nbr`` adjacency rows, one per direction."""
    directions = (
        struct(col(a).alias("id"), col(b).alias("nbr")) for a, b in _EDGE_DIRECTIONS
    )
    return pairs_df.select(
        *get_partition_columns(pairs_df),
        "graph_id",
        inline(array(*directions)),
        *extra_cols,
    )


def _pairs_to_sorted_adjacency(graph: Graph) -> DataFrame:
    """Return the :func:`_pairs_to_adjacency` rows sorted by vertex.

    Co-located graphs are shuffled as one neighbour list per vertex.
    """

    def build_adjacency_lists(subset: GraphSubset) -> DataFrame:
        adjacency_df = _pairs_to_adjacency(subset.rows(graph.edges))
        if subset.at_home:
            return group_within_graphs(adjacency_df, *VERTEX_KEY).agg(
                sort_array(collect_list("nbr")).alias("nbrs")
            )
        return adjacency_df.select(*VERTEX_KEY, array("nbr").alias("nbrs"))

    sorted_df = sort_by_vertex(graph.in_parts(build_adjacency_lists), get("nbrs", 0))
    return sorted_df.select(*VERTEX_KEY, explode("nbrs").alias("nbr"), VERTEX_HASH)


def _load_affected_adjacency(
    updates_df: DataFrame, stored_df: DataFrame
) -> tuple[Graph, DataFrame]:
    """Return the graphs in ``updates_df`` and their vertices' adjacency with ``old_day, day``."""
    new_pairs_df = updates_df.withColumn("old_day", lit(None).cast("int")).fillna(
        _MAX_DAY
    )
    affected_graphs = graph_from_edges(new_pairs_df)
    pruned_df, vertices_df = pages_at(stored_df, affected_graphs.vertices)
    existing_df = pruned_df.select(*_ADJACENCY_KEY, "day", col("day").alias("old_day"))
    new_adjacency_df = _pairs_to_adjacency(new_pairs_df, *_DAY_COLUMNS)
    affected_graphs = replace(
        affected_graphs,
        homes=GraphPartitioner(
            existing_df.unionByName(new_adjacency_df), 2 * ROWS_PER_TASK
        ),
    )
    min_day_exprs = [F.min(day_col).alias(day_col) for day_col in _DAY_COLUMNS]

    def merge_adjacency(subset: GraphSubset) -> DataFrame:
        if subset.at_home and pruned_df is stored_df:
            # Without pruning, both directions of every pair are present, so shuffle only one.
            pairs_df = group_within_graphs(
                subset.rows(_adjacency_to_pairs(existing_df).unionByName(new_pairs_df)),
                *EDGE_KEY,
            ).agg(*min_day_exprs)
            return subset.join_end(
                _pairs_to_adjacency(pairs_df, *_DAY_COLUMNS),
                "id",
                vertices_df,
                "left_semi",
            )
        matched_df = lookup(
            existing_df.filter(subset.holds),
            vertices_df.filter(subset.holds),
            VERTEX_KEY,
            "left_semi",
        )
        return group_within_graphs(
            subset.rows(matched_df.unionByName(new_adjacency_df)), *_ADJACENCY_KEY
        ).agg(*min_day_exprs)

    return affected_graphs, affected_graphs.in_parts(
        lambda subset: subset.stored(merge_adjacency(subset))
    )


def _adjacency_to_pairs(adjacency_df: DataFrame) -> DataFrame:
    return adjacency_df.filter(col("id") < col("nbr")).withColumnsRenamed(
        {"id": "src", "nbr": "dst"}
    )


def _find_changed_pairs(adjacency_df: DataFrame) -> DataFrame:
    """Return new or backdated pairs, whose ``day`` is earlier than their ``old_day``."""
    return _adjacency_to_pairs(adjacency_df).filter(col("day") < col("old_day"))


def _find_affected_triangles(subset: GraphSubset, adjacency_df: DataFrame) -> DataFrame:
    """Return the ``old_day`` and new ``day`` of each triangle that contains a changed pair.

    Candidates for the third vertex are the neighbours of the pair's lower-degree endpoint, so the
    cost of a new edge at a hub is bounded by the other endpoint's degree.
    """
    graph_cols = [*get_partition_columns(adjacency_df), "graph_id"]
    degrees_df = group_within_graphs(adjacency_df, *VERTEX_KEY).count()
    pairs_df = subset.join_both_ends(
        _find_changed_pairs(adjacency_df),
        degrees_df if subset.at_home else materialize_unless_small(degrees_df),
    )
    src_has_lower_degree = col("src_count") <= col("dst_count")
    low_degree_id, high_degree_id = (
        when(src_has_lower_degree, col(a)).otherwise(col(b))
        for a, b in _EDGE_DIRECTIONS
    )
    days_struct = struct(*_DAY_COLUMNS)
    base_edges_df = pairs_df.select(
        *graph_cols,
        low_degree_id.alias("id"),
        high_degree_id.alias("busy"),
        days_struct.alias("base"),
    )
    neighbours_df = adjacency_df.select(
        *graph_cols, "id", "nbr", days_struct.alias("leg")
    )
    if subset.at_home:
        wedges_df = subset.join_end(neighbours_df, "id", base_edges_df)
    else:
        wedges_df = lookup(neighbours_df, materialize(base_edges_df), VERTEX_KEY)
    triangles_df = wedges_df.join(
        adjacency_df.withColumnRenamed("id", "busy"), [*graph_cols, "busy", "nbr"]
    )
    # A triangle appears once per changed edge, so deduplicate by its sorted vertex IDs.
    triangle_key = sort_array(array("id", "busy", "nbr"))
    day_exprs = (
        F.min(greatest(f"base.{day_col}", f"leg.{day_col}", day_col)).alias(day_col)
        for day_col in _DAY_COLUMNS
    )
    return (
        group_within_graphs(triangles_df, "graph_id", triangle_key)
        .agg(*day_exprs)
        .select("graph_id", *_DAY_COLUMNS)
    )


def _compute_daily_deltas(pairs_df: DataFrame, triangles_df: DataFrame) -> DataFrame:
    """Compute daily edge and triangle deltas: -1 on each change's old day and +1 on its new day."""

    def make_delta(day_col: str, delta: int) -> Column:
        return struct(col(day_col).alias("day"), lit(delta).alias("change"))

    combined_df = pairs_df.select(
        *triangles_df.columns, lit(False).alias("is_triangle")
    ).unionByName(triangles_df.withColumn("is_triangle", lit(True)))
    delta = col("change")
    is_triangle = col("is_triangle")
    exploded_deltas = inline(array(make_delta("old_day", -1), make_delta("day", 1)))
    return (
        combined_df.filter(col("day") < col("old_day"))
        .select("graph_id", "is_triangle", exploded_deltas)
        .filter(col("day") != _MAX_DAY)
        .groupBy("graph_id", "day")
        .agg(
            F.sum(when(is_triangle, 0).otherwise(delta)).alias("new_edges"),
            F.sum(when(is_triangle, delta).otherwise(0)).alias("new_triangles"),
        )
    )
