"""The four graph walk algorithms used by the samplers.

Each materializes and returns the visited vertices: ``graph_id, id, steps, entry_ratio``. ``steps``
lists the frontiers that contained the vertex, with the seeds as frontier 0.

A walk at ``ratio`` selects each vertex as a seed with probability ``ratio / 10``. Later random
draws depend on the vertex and the step but not on the ratio, so a walk visits every vertex that it
would at any lower ratio. ``entry_ratio`` is the ratio above which a vertex is visited. A single
walk at a sweep's highest ratio therefore yields the results for all the other ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from trigauge.functions.draws import Key
from trigauge.functions.general import MASK_BITS, has_bit
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset
from trigauge.grid import DEFAULT_SEED, validate_ratio
from trigauge.operators.steps import (
    FOLLOW_PROBABILITY,
    follows_edge,
    vertex_order_draw,
    mh_step,
    pick_k_neighbors,
    pick_uniform_slot,
    random_orders,
)
from trigauge.operators.structure import degrees
from trigauge.operators.subgraphs import (
    VertexCondition,
    edge_subgraph,
    filter_known_vertices,
)
from trigauge.plans.concurrency import run_concurrently
from trigauge.plans.homes import group_within_graphs, get_partition_columns
from trigauge.plans.scratch import cache_eagerly, materialize, scratch_scope
from trigauge.plans.sizes import fits_broadcast, is_auto_broadcastable

# Default walk parameters. Calibrations apply only to samples drawn with the same values.
RATIO_PER_SEED_RATE = 10
WALK_STEPS = 9
SNOWBALL_WAVES = 2
SNOWBALL_FAN_OUT = 3
METROPOLIS_HASTINGS_STEPS = 2


class Seeds(NamedTuple):
    """A walk's initial frontier, and a join-free predicate that all of its ``vertices`` satisfy."""

    vertices: DataFrame
    may_hold: VertexCondition


def random_seeds(graph: Graph, ratio: float, seed: int = DEFAULT_SEED) -> Seeds:
    """Sample the seed vertices for a walk at ``ratio``."""
    validate_ratio(ratio)

    def is_seed(vertex: Column) -> Column:
        return _seed_entry_ratio(seed, vertex) < ratio

    sampled_df = graph.vertices.filter(is_seed(col("id")))
    return Seeds(
        sampled_df.select(*VERTEX_KEY, _seed_entry_ratio(seed).alias("entry_ratio")),
        is_seed,
    )


def listed_seeds(graph: Graph, seeds_df: DataFrame) -> Seeds:
    """Build seeds from caller-provided ``graph_id, id`` rows, ignoring unknown vertices."""
    known_df = filter_known_vertices(graph, seeds_df).select(
        *VERTEX_KEY, lit(0.0).alias("entry_ratio")
    )
    return Seeds(known_df, lambda _: lit(True))


def merge_frontiers(frontiers: Sequence[DataFrame]) -> DataFrame:
    """Merge a walk's frontiers, given in step order, into one row per visited vertex."""
    return _aggregate_visits(
        _add_step_numbers(frontiers), len(frontiers) - 1, "entry_ratio"
    )


def snowball(
    graph: Graph,
    seeds: Seeds,
    seed: int = DEFAULT_SEED,
    fan_out: int = SNOWBALL_FAN_OUT,
    waves: int = SNOWBALL_WAVES,
) -> DataFrame:
    """Run snowball sampling, resampling ``fan_out`` out-edges per frontier vertex in each wave."""

    def expand_frontier(subgraph: Graph, frontier: DataFrame, step: int) -> DataFrame:
        neighbors = pick_k_neighbors(subgraph, frontier, fan_out, seed, step)
        return neighbors.withColumnRenamed("nbr", "next_id")

    with scratch_scope(graph.spark) as materialize_result:
        return materialize_result(
            _run_frontier_walk(graph, seeds, expand_frontier, waves)
        )


def metropolis_hastings_walk(
    graph: Graph,
    seeds: Seeds,
    seed: int = DEFAULT_SEED,
    steps: int = METROPOLIS_HASTINGS_STEPS,
) -> DataFrame:
    """Walk edges in both directions, rejecting moves to correct for degree bias."""
    with scratch_scope(graph.spark) as materialize_result:
        degrees_df = materialize(degrees(graph).select(*VERTEX_KEY, "degree"))

        def advance_frontier(
            subgraph: Graph, frontier: DataFrame, step: int
        ) -> DataFrame:
            return mh_step(subgraph, frontier, seed, step, degrees_df)

        return materialize_result(
            _run_frontier_walk(graph, seeds, advance_frontier, steps)
        )


def random_walk(
    graph: Graph, seeds: Seeds, seed: int = DEFAULT_SEED, steps: int = WALK_STEPS
) -> DataFrame:
    """Follow uniformly sampled out-edges. Colliding walkers merge, and walks end at sinks.

    The edges are scanned once to precompute every vertex's move for every step. Each step then
    joins the active frontier to that table. Both have one row per vertex, so hubs cannot skew the
    join. For a small graph, all steps run within the graph's partition.
    """
    _check_steps(steps)

    def compute_visits(subset: GraphSubset) -> DataFrame:
        frontier = subset.rows(seeds.vertices)
        if not subset.at_home:
            return _walk_large_graphs(subset.large_graphs(), frontier, seed, steps)
        renames = {"src": "id", "dst": "nbr", "copies": "slots"}
        moves = _sample_weighted_moves(
            subset.distinct_edges().withColumnsRenamed(renames), seed, steps
        )
        # Use sort-merge joins: hash joins would hold one copy of the moves per step in task memory.
        paths = _paths(frontier, moves.hint("merge"), range(1, steps + 1))
        return _aggregate_visits([_explode_paths(paths)], steps, "entry_ratio")

    with scratch_scope(graph.spark) as materialize_result:
        return materialize_result(graph.in_parts(compute_visits))


def walk_with_jumps(
    graph: Graph,
    ratio: float,
    seed: int = DEFAULT_SEED,
    follow_probability: float = FOLLOW_PROBABILITY,
    steps: int = WALK_STEPS,
) -> DataFrame:
    """Follow uniformly sampled out-edges or jump, keeping the walker count equal to the seed count.

    Walkers are numbered. The lowest-numbered walker on a vertex may follow an edge, and every other
    walker ``i`` jumps to position ``i`` of that step's random vertex permutation. Jump targets are
    thus distinct and uniform, and replace merged and dead-end walkers without a count between
    steps. A walker's path depends only on lower-numbered walkers, so samples nest across ratios.
    """
    validate_ratio(ratio)
    _check_steps(steps)
    table_builders = [
        lambda: _build_move_table(graph, seed, steps),
        lambda: _build_jump_table(graph, ratio, seed, steps),
    ]
    with scratch_scope(graph.spark) as materialize_result:
        move_table, jump_table = run_concurrently(graph.spark, table_builders)
        seeds_df = jump_table.filter(col("step") == 0)
        frontiers = [seeds_df]
        moves = _with_join_hint(move_table)
        for step in range(1, steps + 1):
            candidates = frontiers[-1].filter(
                follows_edge(follow_probability, seed, step)
            )
            edge_moves = candidates.join(moves, VERTEX_KEY).withColumnRenamed(
                f"move_{step}", "target"
            )
            jumps = jump_table.filter(col("step") == step)
            frontiers.append(materialize(_follow_or_jump(edge_moves, jumps)))
        entry_ratios = seeds_df.select(
            "graph_id", "walker", _seed_entry_ratio(seed).alias("entry_ratio")
        )
        visits = _aggregate_visits(_add_step_numbers(frontiers), steps, "walker").join(
            entry_ratios, ["graph_id", "walker"]
        )
        return materialize_result(visits.select(*VERTEX_KEY, "steps", "entry_ratio"))


def _walk_large_graphs(
    graph: Graph, frontier: DataFrame, seed: int, steps: int
) -> DataFrame:
    move_table = _build_move_table(graph, seed, steps)
    visits = []
    moves = _with_join_hint(move_table)
    # Colliding walkers follow the same path afterwards, so deduplicate them only before a shuffle.
    stride = steps if fits_broadcast(move_table) else 1
    for offset in range(0, steps, stride):
        paths = materialize(
            _paths(frontier, moves, range(offset + 1, offset + stride + 1))
        )
        visits.append(_explode_paths(paths, offset))
        by_vertex = paths.dropna(subset="id").groupBy(*VERTEX_KEY)
        deduplicated_df = by_vertex.agg(F.min("entry_ratio").alias("entry_ratio"))
        # Match the move table's partitioning, or Spark might shuffle it to match the frontier.
        frontier = deduplicated_df.repartition(graph.homes.layout.tasks, *VERTEX_KEY)
    return _aggregate_visits(visits, steps, "entry_ratio")


def _explode_paths(paths: DataFrame, step_offset: int = 0) -> DataFrame:
    """Explode ``paths`` into a row per ``step`` and ``id``, numbered from ``step_offset``."""
    exploded = posexplode("path").alias("step", "id")
    visits = paths.select(
        *get_partition_columns(paths), "graph_id", "entry_ratio", exploded
    ).dropna(subset="id")
    return visits.withColumn("step", col("step") + step_offset)


def _paths(frontier: DataFrame, move_table: DataFrame, steps: range) -> DataFrame:
    """Return each walker's ``path`` and final ``id`` after ``steps``, with nulls after a sink."""
    walkers = frontier.withColumn("path", array("id"))
    join_keys = [*get_partition_columns(frontier), *VERTEX_KEY]
    # Pack the moves into one array column so every join reuses the same table and broadcast.
    moves = move_table.select(
        *join_keys, array(move_table.drop(*join_keys).columns).alias("moves")
    )
    for step in steps:
        target = get("moves", step - 1)
        updates = {"id": target, "path": concat("path", array(target))}
        walkers = (
            walkers.join(moves, join_keys, "left").withColumns(updates).drop("moves")
        )
    return walkers


def _follow_or_jump(edge_moves: DataFrame, jumps: DataFrame) -> DataFrame:
    """Move walkers to their edge ``target``, or else jump. Keep the lowest-numbered per vertex."""
    targets = edge_moves.select("graph_id", "walker", "target")
    moved_df = jumps.join(targets, ["graph_id", "walker"], "left")
    by_vertex = moved_df.groupBy("graph_id", coalesce("target", "id").alias("id"))
    return by_vertex.agg(F.min("walker").alias("walker"))


def _build_jump_table(graph: Graph, ratio: float, seed: int, steps: int) -> DataFrame:
    """Return the start vertex (step 0) of each ``walker`` and its jump target per later ``step``."""
    vertices = materialize(graph.vertices.select(*VERTEX_KEY))
    sizes = vertices.groupBy("graph_id").agg(
        count("*").alias("num_vertices"),
        count_if(_seed_entry_ratio(seed) < ratio).alias("sample_size"),
    )
    permutations = random_orders(vertices, sizes, seed, range(steps + 1))
    jumps = permutations.select(*VERTEX_KEY, col("place").alias("walker"), "step")
    # Partition by step for partition pruning, unless the table is too small to justify the files.
    return materialize(
        jumps, partition_by=[] if is_auto_broadcastable(vertices) else ["step"]
    )


def _build_move_table(graph: Graph, seed: int, steps: int) -> DataFrame:
    """Return each non-sink vertex's destination per step: ``move_1``, ``move_2`` and so on."""

    def merge_parallel_edges(edges: DataFrame) -> DataFrame:
        merged_df = edges.groupBy(*VERTEX_KEY, "nbr").agg(F.sum("slots").alias("slots"))
        return edges if graph.merged else merged_df

    edges = graph.edges.select(*EDGE_KEY, "copies").toDF(*VERTEX_KEY, "nbr", "slots")
    if graph.hubs:
        # A hub has too many edges for one task, so keep only those sampled for at least one step.
        hub_edges, non_hub_edges = graph.hubs.split(edges, VERTEX_KEY)
        sample_exprs = (
            pick_uniform_slot(seed, n + 1, struct("nbr", "slots")) for n in range(steps)
        )
        sampled_df = (
            merge_parallel_edges(hub_edges)
            .groupBy(*VERTEX_KEY)
            .agg(array_distinct(array(*sample_exprs)).alias("won"))
        )
        edges = non_hub_edges.unionByName(sampled_df.select(*VERTEX_KEY, inline("won")))
    # Repartition first: partial aggregates hold a draw per step, so they are far wider than edges.
    return _sample_weighted_moves(
        merge_parallel_edges(edges.repartition(graph.homes.layout.tasks, *VERTEX_KEY)),
        seed,
        steps,
    )


def _sample_weighted_moves(edges: DataFrame, seed: int, steps: int) -> DataFrame:
    """Sample moves from distinct ``edges``, then sort and cache them in the same partitions."""
    move_exprs = (
        pick_uniform_slot(seed, step).alias(f"move_{step}")
        for step in range(1, steps + 1)
    )
    move_table = group_within_graphs(edges, *VERTEX_KEY).agg(*move_exprs)
    return cache_eagerly(
        move_table.sortWithinPartitions(*get_partition_columns(move_table), *VERTEX_KEY)
    )


def _with_join_hint(moves: DataFrame) -> DataFrame:
    return moves.hint("broadcast" if fits_broadcast(moves) else "merge")


def _run_frontier_walk(
    graph: Graph,
    seeds: Seeds,
    advance: Callable[[Graph, DataFrame, int], DataFrame],
    steps: int,
) -> DataFrame:
    """Run a short walk in which each step uses only the edges incident to the frontier."""
    _check_steps(steps)
    seed_subgraph = edge_subgraph(
        graph, seeds.may_hold(col("src")) | seeds.may_hold(col("dst"))
    )
    frontiers, frontier = [], seeds.vertices
    for step in range(1, steps + 1):
        frontiers.append(materialize(frontier))
        moved_df = advance(seed_subgraph if step == 1 else graph, frontiers[-1], step)
        by_vertex = moved_df.groupBy("graph_id", col("next_id").alias("id"))
        frontier = by_vertex.agg(F.min("entry_ratio").alias("entry_ratio"))
    return merge_frontiers([*frontiers, frontier])


def _add_step_numbers(frontiers: Sequence[DataFrame]) -> list[DataFrame]:
    return [
        frontier.withColumn("step", lit(step))
        for step, frontier in enumerate(frontiers)
    ]


def _aggregate_visits(
    visits: Sequence[DataFrame], last_step: int, min_col: str
) -> DataFrame:
    """Aggregate ``visits`` per vertex into a ``steps`` array and the minimum of ``min_col``."""
    _check_steps(last_step)
    visit_dfs = (
        df.select(*get_partition_columns(df), *VERTEX_KEY, "step", min_col)
        for df in visits
    )
    all_visits = reduce(DataFrame.union, visit_dfs)
    step_mask = expr("bit_or(shiftleft(1L, step))").alias("step_mask")
    aggregated_df = group_within_graphs(all_visits, *VERTEX_KEY).agg(
        step_mask, F.min(min_col).alias(min_col)
    )
    steps = F.filter(
        lit(list(range(last_step + 1))), lambda step: has_bit("step_mask", step)
    )
    return aggregated_df.select(*VERTEX_KEY, steps.alias("steps"), min_col)


def _seed_entry_ratio(seed: int, vertex: Key = "id") -> Column:
    return vertex_order_draw(seed, 0, vertex) * RATIO_PER_SEED_RATE


def _check_steps(steps: int) -> None:
    if not 0 < steps < MASK_BITS:
        raise ValueError(f"a walk takes 1 to {MASK_BITS - 1} steps, not {steps}")
