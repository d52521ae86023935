"""Metrics for how well a sample represents its source graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from trigauge.graph import VERTEX_KEY, Graph
from trigauge.grid import DEFAULT_RATIO, DEFAULT_SEED, METHODS, Grid
from trigauge.operators.components import component_labels
from trigauge.operators.structure import degrees
from trigauge.operators.sweeps import SampleSet
from trigauge.operators.triangles import count_triangles_by_mask
from trigauge.plans.homes import get_partition_columns
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import materialize_unless_small


def retention(graph: Graph, sample: Graph) -> DataFrame:
    """Compare each graph's vertex, edge and triangle counts with those of its ``sample``.

    ``result_ratio`` is the fraction of triangles retained, or null if the graph has none.
    """
    in_sample = col("kept")
    vertices = _union_with_sample(graph.vertices.select(*VERTEX_KEY), sample.vertices)
    edges = _union_with_sample(graph.edges, materialize_unless_small(sample.edges))
    triangles = count_triangles_by_mask(
        graph.with_edges(edges.withColumn("mask", in_sample.cast("long")))
    )
    vertex_counts = vertices.groupBy("graph_id").agg(
        count_if(~in_sample).alias("num_vertices"),
        count_if(in_sample).alias("kept_vertices"),
    )
    edge_counts = edges.groupBy("graph_id").agg(
        F.sum(when(~in_sample, col("copies"))).alias("num_edges"),
        F.sum(when(in_sample, col("copies"))).alias("kept_edges"),
    )
    triangle_counts = triangles.groupBy("graph_id").agg(
        F.sum("triangles").alias("triangles"),
        F.sum(col("mask") * col("triangles")).alias("kept_triangles"),
    )
    counts = vertex_counts.join(edge_counts, "graph_id", "left")
    return graph.for_every_graph(
        counts.join(triangle_counts, "graph_id", "left")
    ).select(
        "graph_id",
        "num_vertices",
        "num_edges",
        "triangles",
        "kept_vertices",
        "kept_edges",
        "kept_triangles",
        try_divide("kept_triangles", "triangles").alias("result_ratio"),
    )


def degree_distance(graph: Graph, sample: Graph) -> DataFrame:
    """Compute two Kolmogorov-Smirnov degree distances for each graph with sampled vertices.

    ``selection_distance`` uses the sampled vertices' degrees in the full graph, and measures
    selection bias. ``subgraph_distance`` uses their degrees within the sample. The windows
    run over histograms, whose size grows only with the square root of a graph's edge count.
    """
    full_degrees = materialize(_lookup_degrees(graph.vertices, degrees(graph)))
    populations = {
        "whole": full_degrees,
        "selection": full_degrees.join(sample.vertices, VERTEX_KEY, "left_semi"),
        "subgraph": _lookup_degrees(sample.vertices, degrees(sample)),
    }
    full_df, selection_df, subgraph_df = (
        df.withColumn("population", lit(name)) for name, df in populations.items()
    )
    histograms = (
        full_df.unionByName(selection_df)
        .unionByName(subgraph_df)
        .groupBy("graph_id", "degree")
        .agg(*(count_if(col("population") == name).alias(name) for name in populations))
    )
    graph_window = Window.partitionBy("graph_id")

    def compute_cdf(name: str) -> Column:
        vertex_count = F.sum(name)
        return try_divide(
            vertex_count.over(graph_window.orderBy("degree")),
            vertex_count.over(graph_window),
        )

    sample_populations = ("selection", "subgraph")
    cdf_diffs = {
        f"{name}_gap": F.abs(compute_cdf(name) - compute_cdf("whole"))
        for name in sample_populations
    }
    return (
        histograms.withColumns(cdf_diffs)
        .groupBy("graph_id")
        .agg(
            F.sum("selection").alias("kept_vertices"),
            *(
                F.max(f"{name}_gap").alias(f"{name}_distance")
                for name in sample_populations
            ),
        )
        .filter(col("kept_vertices") > 0)
    )


def fragmentation(sample: Graph) -> DataFrame:
    """Return ``kept_vertices, components, largest_component, singletons`` per sampled graph."""
    # Co-located edges are read once, within their partition. The others are read repeatedly.
    edges = sample.homes.each(
        sample.edges,
        lambda df: df if get_partition_columns(df) else materialize_unless_small(df),
    )
    labels = component_labels(sample.with_edges(edges))
    component_sizes = labels.groupBy("graph_id", "label").count()
    return sample.for_every_graph(
        component_sizes.groupBy("graph_id").agg(
            F.sum("count").alias("kept_vertices"),
            count("*").alias("components"),
            F.max("count").alias("largest_component"),
            count_if(col("count") == 1).alias("singletons"),
        )
    )


def sampler_degree_bias(
    graph: Graph,
    methods: Sequence[str] = METHODS,
    ratio: float = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the count and mean degree of the sampled vertices per graph and method.

    Degrees are measured in the full graph. ``num_vertices`` and ``mean_degree`` cover all vertices;
    ``sampled_vertices`` and ``sampled_mean_degree`` cover only the sampled ones.
    """
    vertex_degrees = materialize(_lookup_degrees(graph.vertices, degrees(graph)))
    samples = SampleSet(graph, Grid(methods, [ratio]).settings, seed)
    sample_stats = samples.vertex_totals(
        vertex_degrees, sampled_vertices="1", degree_sum="degree"
    )
    graph_stats = vertex_degrees.groupBy("graph_id").agg(
        count("*").alias("num_vertices"), avg("degree").alias("mean_degree")
    )
    return sample_stats.join(graph_stats, "graph_id").select(
        "graph_id",
        "method",
        "num_vertices",
        "mean_degree",
        "sampled_vertices",
        try_divide("degree_sum", "sampled_vertices").alias("sampled_mean_degree"),
    )


def _union_with_sample(full_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    sample_df = sample_df.select(*full_df.columns, lit(True).alias("kept"))
    return full_df.withColumn("kept", lit(False)).unionByName(sample_df)


def _lookup_degrees(vertices: DataFrame, vertex_degrees: DataFrame) -> DataFrame:
    """Return the ``degree`` of all ``vertices``, defaulting to 0 for isolated vertices."""
    joined = vertices.select(*VERTEX_KEY).join(vertex_degrees, VERTEX_KEY, "left")
    return joined.select(*VERTEX_KEY, coalesce("degree", lit(0)).alias("degree"))
