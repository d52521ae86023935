"""Per-graph summaries: size, degrees and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from trigauge.functions.general import pairs_among
from trigauge.graph import VERTEX_KEY, Graph
from trigauge.operators.structure import aggregate_adjacent_pairs, degrees
from trigauge.operators.triangles import TriangleIndex

_DISTINCT_COUNT_ERROR = 0.015
_QUANTILE_ACCURACY = 2000


def graph_properties(graph: Graph) -> DataFrame:
    """Return ``num_vertices, num_edges, simple_edges, max_degree, sinks`` per graph.

    Isolated vertices are excluded, as in an edge-list file.
    """
    degrees_by_graph = degrees(graph).groupBy("graph_id")
    degree_stats = degrees_by_graph.agg(
        count("*").alias("num_vertices"),
        F.sum("out_degree").alias("num_edges"),
        F.max("degree").alias("max_degree"),
        count_if(col("out_degree") == 0).alias("sinks"),
    )
    pair_counts = (
        aggregate_adjacent_pairs(graph.edges)
        .groupBy("graph_id")
        .agg(count("*").alias("simple_edges"))
    )
    return graph.for_every_graph(
        degree_stats.join(pair_counts, "graph_id", "left")
    ).select(
        "graph_id", "num_vertices", "num_edges", "simple_edges", "max_degree", "sinks"
    )


def approx_graph_properties(graph: Graph) -> DataFrame:
    """Compute an approximate profile of each graph that has edges, without shuffling the edges.

    ``approx_simple_edges`` comes from a HyperLogLog sketch, and ``median_degree`` and
    ``p99_degree`` from a quantile sketch. ``approx_vertices`` comes from the degree aggregation.
    """
    pair_hash = xxhash64(least("src", "dst"), greatest("src", "dst"))
    non_loop_hash = when(col("src") != col("dst"), pair_hash)
    edge_stats = graph.edges.groupBy("graph_id").agg(
        F.sum("copies").alias("num_edges"),
        approx_count_distinct(non_loop_hash, _DISTINCT_COUNT_ERROR).alias(
            "approx_simple_edges"
        ),
    )
    degree_stats = (
        degrees(graph)
        .groupBy("graph_id")
        .agg(
            count("*").alias("approx_vertices"),
            percentile_approx("degree", [0.5, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return edge_stats.join(degree_stats, "graph_id").select(
        "graph_id",
        "num_edges",
        "approx_vertices",
        "approx_simple_edges",
        get("quantiles", 0).alias("median_degree"),
        get("quantiles", 1).alias("p99_degree"),
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Count ``vertices`` per graph and ``degree``; ``tail_share`` is the fraction at or above it.

    A graph with ``m`` edges has under ``2 * sqrt(m)`` distinct degrees, bounding the window size.
    """
    histogram = (
        degrees(graph).groupBy("graph_id", "degree").agg(count("*").alias("vertices"))
    )
    graph_window = Window.partitionBy("graph_id")
    tail_count = F.sum("vertices").over(graph_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "tail_share", tail_count / F.sum("vertices").over(graph_window)
    )


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``neighbors, wedges, triangles, clustering`` per vertex of the simple graph.

    A wedge is a pair of distinct neighbours. ``clustering`` is the local clustering coefficient:
    the fraction of a vertex's wedges closed by an edge, or 0 if it has no wedges.
    """
    index = TriangleIndex(graph)
    endpoints = index.pairs().select("graph_id", explode(array("a", "b")).alias("id"))
    vertex_records = (
        endpoints.withColumn("is_end", lit(True))
        .unionByName(index.corners(), allowMissingColumns=True)
        .unionByName(graph.vertices.select(*VERTEX_KEY), allowMissingColumns=True)
    )
    vertex_stats = vertex_records.groupBy(*VERTEX_KEY).agg(
        count("is_end").alias("neighbors"),
        pairs_among(count("is_end")).alias("wedges"),
        coalesce(F.sum("triangles"), lit(0)).alias("triangles"),
    )
    clustering = coalesce(try_divide("triangles", "wedges"), lit(0.0))
    return vertex_stats.withColumn("clustering", clustering)


def clustering_summary(graph: Graph) -> DataFrame:
    """Return ``triangles, wedges, transitivity, mean_clustering`` for each graph with vertices."""
    corners = F.sum("corners")
    wedges = F.sum("wedges")
    return (
        local_clustering(graph)
        .withColumnRenamed("triangles", "corners")
        .groupBy("graph_id")
        .agg(
            expr("sum(corners) div 3").alias("triangles"),
            wedges.alias("wedges"),
            try_divide(corners, wedges).alias("transitivity"),
            avg("clustering").alias("mean_clustering"),
        )
    )
