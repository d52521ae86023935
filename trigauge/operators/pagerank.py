"""PageRank by power iteration.

Rank that reaches a sink is redistributed uniformly over its graph, as in teleportation. The ranks
are therefore proportional to the solution of ``x = (1 - d) + d * (incoming contributions of x)``,
in which sinks absorb rank. This form needs no per-graph aggregation between iterations; the ranks
are normalized to sum to 1 once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset
from trigauge.operators.diffusion import UpdateRule, diffuse
from trigauge.plans.homes import get_partition_columns
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import lookup, materialize_unless_small

DAMPING = 0.85
TOLERANCE = 0.005

_ITERATIONS_PER_CHECK = 6


def pagerank(
    graph: Graph, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each vertex's ``page_rank``, counting every duplicate edge and self-loop.

    A graph has converged when every vertex's remaining updates would sum to less than
    ``tolerance`` times its rank, even if they decayed only by a factor of ``damping`` per iteration.
    """
    edges = graph.edges.select(*EDGE_KEY, col("copies").alias("page_rank"))
    return _normalize_ranks(
        _solve(graph, edges, ["page_rank"], damping, tolerance), ["page_rank"]
    )


def compare_subgraph_pagerank(
    graph: Graph,
    sampled_vertices: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``sample_rank`` and ``full_rank`` for ``sampled_vertices``, which must be distinct.

    ``sample_rank`` is the rank in the induced subgraph. Both ranks are computed in the same
    iterations and normalized to sum to 1 over each graph's sampled vertices.
    """
    sampled_vertices = materialize(sampled_vertices.select(*VERTEX_KEY))
    sample_flags = sampled_vertices.withColumn("kept", lit(True))

    def build_weighted_edges(subset: GraphSubset) -> DataFrame:
        edges = subset.join_both_ends(
            subset.edges_to_join(sample_flags), sample_flags, "left"
        )
        weights = edges.select(
            *get_partition_columns(edges),
            *EDGE_KEY,
            when(col("src_kept") & col("dst_kept"), col("copies")).alias("sample_rank"),
            col("copies").alias("full_rank"),
        )
        return weights if subset.at_home else materialize(weights)

    rank_cols = ["sample_rank", "full_rank"]
    ranks = _solve(
        graph, graph.in_parts(build_weighted_edges), rank_cols, damping, tolerance
    )
    return _normalize_ranks(
        materialize(ranks.join(sampled_vertices, VERTEX_KEY, "left_semi")), rank_cols
    )


def _solve(
    graph: Graph,
    edges: DataFrame,
    weight_cols: Sequence[str],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Compute one column of unnormalized ranks for each of the ``weight_cols`` of ``edges``.

    Most graphs converge long before the slowest and are excluded from further iterations.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    decay = damping**_ITERATIONS_PER_CHECK
    rule = UpdateRule(
        starts=dict.fromkeys(weight_cols, 1.0),
        steps=_ITERATIONS_PER_CHECK,
        base=1 - damping,
        factor=damping,
        settled_within=tolerance * (1 - decay) / decay,
    )
    return diffuse(graph, edges, rule)


def _normalize_ranks(ranks: DataFrame, rank_cols: Sequence[str]) -> DataFrame:
    totals = ranks.groupBy("graph_id").agg(
        *(F.sum(n).alias(f"{n}_total") for n in rank_cols)
    )
    normalized = ((col(name) / col(f"{name}_total")).alias(name) for name in rank_cols)
    return lookup(ranks, materialize_unless_small(totals), ["graph_id"]).select(
        *VERTEX_KEY, *normalized
    )
