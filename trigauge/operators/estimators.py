"""Triangle count estimators for samples with known inclusion probability, and their exact variance.

Under independent sampling of vertices or simple edges, a triangle is retained with probability
``ratio ** 3``. Dividing the sample count by it gives an unbiased estimate (Tsourakakis et al., 2009).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from trigauge.functions.general import bit_mask, pairs_among
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph
from trigauge.grid import DEFAULT_RATIO, DEFAULT_SEED, RATIOS, explode_ratios
from trigauge.operators.samplers import pair_draw, sample_random_vertex
from trigauge.operators.subgraphs import edge_subgraph
from trigauge.operators.sweeps import triangles_per_sample
from trigauge.operators.triangles import (
    TriangleIndex,
    heavy_edges,
    count_triangles_per_edge,
    triangle_count,
    triangles_per_vertex,
)
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.skew import lookup

# Edge sampling ratio of the pilot in estimate_to_target_error, and the minimum number of triangles
# the pilot must find for its estimate to be used.
_PILOT_SHARE = 0.3
_PILOT_MIN_TRIANGLES = 20
# An edge is heavy if its triangle count exceeds this fraction of the allowed standard error.
_HEAVY_EDGE_FRACTION = 0.25


def estimate_by_vertex_sample(
    graph: Graph, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``sampled_triangles`` and the scaled ``estimate`` per graph from a vertex sample."""
    scale = _scale_factor(ratio)
    sample_counts = triangle_count(sample_random_vertex(graph, ratio, seed))
    triangles = col("triangles")
    return sample_counts.select(
        "graph_id",
        triangles.alias("sampled_triangles"),
        (triangles * scale).alias("estimate"),
    )


def estimate_by_edge_samples(
    graph: Graph, ratio: float = 0.2, repeats: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an ``estimate`` and ``std_error`` per graph from independent samples of simple edges.

    ``results`` lists the samples' triangle counts in ascending order.
    """
    scale = _scale_factor(ratio)
    if repeats < 2:
        raise ValueError("a standard error needs at least two samples")
    mask = bit_mask([pair_draw(seed, repeat=n) < ratio for n in range(1, repeats + 1)])
    sampled = graph.with_edges(
        graph.edges.withColumn("mask", mask).filter(col("mask") != 0)
    )
    mean = aggregate("results", lit(0.0), lambda acc, x: acc + x) / repeats
    sum_squares = aggregate(
        "results", lit(0.0), lambda acc, x: acc + (x - col("mean")) ** 2
    )
    return (
        triangles_per_sample(sampled, repeats, "results")
        .withColumn("mean", mean)
        .select(
            "graph_id",
            sort_array("results").alias("results"),
            (scale * col("mean")).alias("estimate"),
            (scale * sqrt(sum_squares / (repeats - 1)) / math.sqrt(repeats)).alias(
                "std_error"
            ),
        )
    )


def estimate_vertex_triangles(
    graph: Graph, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a rounded triangle count ``estimate`` per vertex from a sample of simple edges."""
    estimate = F.round(col("triangles") * _scale_factor(ratio)).cast("long")
    sample_counts = triangles_per_vertex(edge_subgraph(graph, pair_draw(seed) < ratio))
    return sample_counts.select(*VERTEX_KEY, estimate.alias("estimate"))


def estimate_to_target_error(
    graph: Graph,
    target_error: float = 0.1,
    seed: int = DEFAULT_SEED,
    ratios: Sequence[float] = RATIOS,
    standard_errors: float = 2.5,
) -> DataFrame:
    """Estimate triangles per graph from the smallest sample meeting the relative ``target_error``.

    A pilot sample estimates the variance of edge sampling. Each graph is then sampled at the lowest
    of ``ratios`` at which ``standard_errors`` standard errors fit within the target, or counted
    exactly if there is none. Both samples are filters on the scan, and they are independent, so the
    estimate stays unbiased. Returns ``graph_id, ratio, result, estimate``.

    The variance can be dominated by a few *heavy* edges that each belong to many triangles, which
    the pilot would usually miss. These are identified by endpoint degree and counted exactly.
    """
    if target_error <= 0:
        raise ValueError(f"the target error must be positive, not {target_error}")
    relative_sd = target_error / standard_errors
    max_sd = col("triangles") * relative_sd
    eligible_ratios = [
        when(_edge_sample_sd(lit(p)) <= max_sd, p) for p in sorted(ratios) if p > 0
    ]
    with scratch_scope(graph.spark) as keep:
        pilot_stats = graph.ids.join(
            _estimate_from_pilot(graph, seed, _HEAVY_EDGE_FRACTION * relative_sd),
            "graph_id",
            "left",
        )
        graph_ratios = keep(
            pilot_stats.select(
                "graph_id", coalesce(*eligible_ratios, lit(1.0)).alias("ratio")
            )
        )
    edges = lookup(graph.edges_to_join(graph_ratios), graph_ratios, ["graph_id"])
    sample = graph.with_edges(edges.filter(pair_draw(seed) < col("ratio")))
    sample_counts = triangle_count(sample).withColumnRenamed("triangles", "result")
    estimate = col("result") / col("ratio") ** 3
    return graph_ratios.join(sample_counts, "graph_id").withColumn("estimate", estimate)


def sampling_variance(graph: Graph, ratios: Sequence[float] = RATIOS) -> DataFrame:
    """Compute the exact standard deviation of the vertex and edge estimates per graph and ratio.

    Two triangles' retention is correlated if they share an edge (``edge_pairs``) or, under vertex
    sampling, just one vertex (``vertex_pairs``). Pairs are counted from per-edge and per-vertex
    triangle counts, never enumerated. Also returns ``triangles``, ``vertex_sd`` and ``edge_sd``.
    """
    # Encode each triangle vertex as an edge with identical endpoints.
    endpoint_cols = ("aa", "bb", "cc", "ab", "ac", "bc")
    structs = (struct(col(x).alias("x"), col(y).alias("y")) for x, y in endpoint_cols)
    incidence_counts = (
        TriangleIndex(graph)
        .triangles()
        .select("graph_id", inline(array(*structs)))
        .groupBy("graph_id", "x", "y")
        .count()
    )
    is_edge = col("x") != col("y")
    pair_count = pairs_among(col("count"))
    edge_pairs = F.sum(when(is_edge, pair_count))
    totals = incidence_counts.groupBy("graph_id").agg(
        expr(f"sum(count) div {len(endpoint_cols)}").alias("triangles"),
        edge_pairs.alias("edge_pairs"),
        (F.sum(when(~is_edge, pair_count)) - 2 * edge_pairs).alias("vertex_pairs"),
    )
    return explode_ratios(graph.for_every_graph(totals), ratios).select(
        "graph_id",
        "ratio",
        "triangles",
        "edge_pairs",
        "vertex_pairs",
        _vertex_sample_sd(col("ratio")).alias("vertex_sd"),
        _edge_sample_sd(col("ratio")).alias("edge_sd"),
    )


def expected_edge_retention(
    graph: Graph, ratios: Sequence[float] = RATIOS
) -> DataFrame:
    """Compute the expected triangle count under random edge sampling per graph and ratio.

    Each copy of an edge is sampled independently, so duplicate and reversed edges raise
    ``expected_rho`` above the ratio cubed. Also returns ``triangles`` and ``expected_result``.
    """
    sides = ["ab", "ac", "bc"]
    triangles = TriangleIndex(graph, label=F.sum("copies")).side_labels()
    multiplicity_counts = triangles.groupBy("graph_id", *sides).count()
    retention_prob = math.prod(1 - (1 - col("ratio")) ** col(side) for side in sides)
    expected = (
        explode_ratios(multiplicity_counts, ratios)
        .groupBy("graph_id", "ratio")
        .agg(
            F.sum("count").alias("triangles"),
            F.sum(col("count") * retention_prob).alias("expected_result"),
        )
    )
    return (
        explode_ratios(graph.ids, ratios)
        .join(expected, ["graph_id", "ratio"], "left")
        .fillna(0)
        .withColumn("expected_rho", try_divide("expected_result", "triangles"))
    )


def _estimate_from_pilot(graph: Graph, seed: int, heavy_fraction: float) -> DataFrame:
    """Estimate ``triangles`` and ``edge_pairs`` for graphs whose pilot has enough triangles.

    Both estimates use the exact support of edges in more than ``heavy_fraction`` of the triangles.
    """
    # A triangle requires three sampled edges; two triangles that share an edge require five.
    triangle_prob = _PILOT_SHARE**3
    pair_prob = _PILOT_SHARE**5
    sample = edge_subgraph(graph, pair_draw(seed, repeat=-1) < _PILOT_SHARE)
    pilot_counts = materialize(
        count_triangles_per_edge(TriangleIndex(sample).triangles()).toDF(
            *EDGE_KEY, "seen"
        )
    )
    pilot_support = coalesce("seen", lit(0))
    support = col("support")
    raw_estimate = F.sum(pilot_support) / 3 / triangle_prob
    thresholds = pilot_counts.groupBy("graph_id").agg(
        (heavy_fraction * raw_estimate).alias("limit"), raw_estimate.alias("all")
    )
    thresholds = materialize(
        thresholds.filter(col("all") >= _PILOT_MIN_TRIANGLES / triangle_prob)
    )

    # A sampled heavy edge inflates the triangle estimate, and therefore the allowed error.
    overcount = greatest(F.sum(pilot_support / triangle_prob - support), lit(0))
    edge_pairs = F.sum(
        coalesce(support * (support - 1.0) / 2, pairs_among(pilot_support) / pair_prob)
    )
    edges_by_graph = pilot_counts.join(
        heavy_edges(graph, thresholds), EDGE_KEY, "full"
    ).groupBy("graph_id")
    totals = edges_by_graph.agg(
        (raw_estimate - overcount).alias("triangles"), edge_pairs.alias("edge_pairs")
    )
    return totals.join(thresholds, "graph_id", "left_semi")


def _edge_sample_sd(ratio: Column) -> Column:
    independent_variance = col("triangles") * (1 / ratio**3 - 1)
    return sqrt(independent_variance + 2.0 * col("edge_pairs") * (1 / ratio - 1))


def _vertex_sample_sd(ratio: Column) -> Column:
    independent_variance = col("triangles") * (1 / ratio**3 - 1)
    edge_covariance = 2.0 * col("edge_pairs") * (1 / ratio**2 - 1)
    return sqrt(
        independent_variance
        + edge_covariance
        + 2.0 * col("vertex_pairs") * (1 / ratio - 1)
    )


def _scale_factor(ratio: float) -> float:
    """Return the factor that scales a sample's triangle count to a full-graph estimate."""
    if not 0 < ratio <= 1:
        raise ValueError(
            f"an estimate needs a ratio above 0 and at most 1, not {ratio}"
        )
    return (1 / ratio) ** 3
