"""Repeated sampling with per-graph settings, counting triangles for all samples together.

As in :mod:`trigauge.operators.sweeps`, each edge has a bitmask of the samples that include it. Here
each bit represents a seed, so extra seeds need more random draws but share the triangle search.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from trigauge.functions.general import MASK_BITS, bit_mask, evaluate_once
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset
from trigauge.grid import CELL_KEY, RANDOM_EDGE, RANDOM_VERTEX, Setting
from trigauge.operators.samplers import edge_copy_draw, sample_graph, vertex_draw
from trigauge.operators.structure import explode_edge_copies
from trigauge.operators.sweeps import (
    highest_settings,
    merged_visits,
    triangles_per_sample,
)
from trigauge.plans.concurrency import run_concurrently
from trigauge.plans.homes import get_partition_columns
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.skew import lookup, materialize_unless_small


def rerun_triangle_counts(
    graph: Graph, chosen: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Count sampled triangles per graph and seed, using each graph's ``chosen`` method and ratio.

    ``chosen`` has one ``graph_id, method, ratio`` row for each graph to sample. Returns ``graph_id,
    result, rerun, seed``, where ``rerun`` is the 1-based index into ``seeds``.
    """
    with scratch_scope(graph.spark) as keep:
        chosen = materialize_unless_small(chosen.select(*CELL_KEY))
        max_settings = highest_settings(chosen)
        walk_settings = [
            setting
            for setting in max_settings
            if setting.method not in (RANDOM_VERTEX, RANDOM_EDGE)
        ]
        graph = graph.only(chosen).hold() if walk_settings else graph.only(chosen)

        def count_batch(offset: int) -> DataFrame:
            batch_seeds = seeds[offset : offset + MASK_BITS]
            sampled = graph.with_edges(
                _masked_edges(graph, chosen, walk_settings, batch_seeds)
            )
            results = posexplode("results").alias("bit", "result")
            counts = triangles_per_sample(sampled, len(batch_seeds), "results").select(
                "graph_id", results
            )
            seed = get(
                array(*(lit(seed).cast("long") for seed in batch_seeds)), col("bit")
            )
            return counts.withColumns(
                {"rerun": col("bit") + offset + 1, "seed": seed}
            ).drop("bit")

        counts = map(count_batch, range(0, len(seeds), MASK_BITS))
        return keep(reduce(DataFrame.unionByName, counts))


def _masked_edges(
    graph: Graph,
    chosen: DataFrame,
    walk_settings: Sequence[Setting],
    seeds: Sequence[int],
) -> DataFrame:
    """Return the edges sampled by at least one seed, with their sample membership ``mask``."""
    walk_jobs = [
        partial(_walk_visits, graph, chosen, setting, seed, bit)
        for setting in walk_settings
        for bit, seed in enumerate(seeds)
    ]
    visits = (
        merged_visits(graph, run_concurrently(graph.spark, walk_jobs))
        if walk_jobs
        else None
    )
    # Only edge sampling draws each copy independently. The other methods need just one copy.
    copies = when(col("method") == RANDOM_EDGE, col("copies")).otherwise(1)

    def mask_edges(subset: GraphSubset) -> DataFrame:
        edges = subset.join_graphs(subset.distinct_edges(), chosen)
        edges = explode_edge_copies(edges.withColumn("copies", copies))
        mask = bit_mask([_inclusion_threshold(seed) < col("ratio") for seed in seeds])
        if visits is not None:
            edges = subset.join_both_ends(edges, visits, "left")
            mask = mask.bitwiseOR(zeroifnull(expr("src_walks & dst_walks")))
        edges = edges.select(
            *get_partition_columns(edges),
            *EDGE_KEY,
            "copies",
            evaluate_once(mask).alias("mask"),
        )
        sampled_edges = edges.filter(col("mask") != 0)
        return sampled_edges if subset.at_home else materialize(sampled_edges)

    return graph.in_parts(mask_edges)


def _inclusion_threshold(seed: int) -> Column:
    """Return the ratio above which a vertex or edge sample includes an edge, or null for walks."""
    method = col("method")
    max_endpoint_draw = greatest(vertex_draw(seed, "src"), vertex_draw(seed, "dst"))
    return when(method == RANDOM_VERTEX, max_endpoint_draw).when(
        method == RANDOM_EDGE, edge_copy_draw(seed)
    )


def _walk_visits(
    graph: Graph, chosen: DataFrame, highest: Setting, seed: int, bit: int
) -> DataFrame:
    """Return visited vertices for graphs using one walk method, with ``bit`` set in ``walks``."""
    ratios = chosen.filter(col("method") == highest.method).select("graph_id", "ratio")
    visited = sample_graph(graph.only(ratios), *highest, seed).vertices
    sampled_vertices = lookup(visited, ratios, ["graph_id"]).filter(
        col("entry_ratio") < col("ratio")
    )
    return sampled_vertices.select(
        *VERTEX_KEY, lit(1 << bit).cast("long").alias("walks")
    )
