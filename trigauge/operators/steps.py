"""Single-step primitives for random walks.

A *frontier* is a DataFrame of distinct vertices, ``graph_id, id``. Any additional columns are
passed through. Neighbours are sampled by taking the minimum of keyed exponential draws, so sampling
is an aggregation and never has to collect a hub's adjacency list in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from trigauge.functions.draws import Key, exponential, uniform
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset
from trigauge.grid import DEFAULT_SEED, validate_ratio
from trigauge.operators.structure import Direction, degrees, slots
from trigauge.plans.homes import group_within_graphs, get_partition_columns
from trigauge.plans.ordered import preceding_rows_window, with_running_aggregate
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import lookup, materialize_unless_small

FOLLOW_PROBABILITY = 0.5


def vertex_order_draw(seed: int, step: Key, vertex: Key = "id") -> Column:
    """Return the random sort key of a vertex for one step. Step 0 selects the seed vertices."""
    return uniform(seed, "land", "graph_id", vertex, step)


def follows_edge(probability: float, seed: int, step: int) -> Column:
    """Return whether the walker at a vertex follows an edge in this step instead of jumping."""
    validate_ratio(probability)
    return uniform(seed, "follow", *VERTEX_KEY, step) < probability


def pick_uniform_slot(seed: int, step: int, value: Column | str = "nbr") -> Column:
    """Aggregate a vertex's ``nbr, slots`` rows to the ``value`` of one uniformly sampled slot."""
    return min_by(value, _waiting_time(seed, step, 0))


def sample_seed_vertices(
    graph: Graph, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each vertex independently with probability ``fraction``, including sinks."""
    validate_ratio(fraction)
    return graph.vertices.select(*VERTEX_KEY).filter(
        vertex_order_draw(seed, 0) < fraction
    )


def take_vertices(
    graph: Graph,
    size: int | Column | DataFrame,
    seed: int = DEFAULT_SEED,
    step: int = 0,
) -> DataFrame:
    """Uniformly sample exactly ``size`` distinct vertices per graph, or all if it has fewer.

    ``size`` is a number, an expression over ``num_vertices``, or a DataFrame of ``graph_id,
    sample_size``. Returns ``graph_id, id, sample_size``.
    """
    vertices = materialize(graph.vertices.select(*VERTEX_KEY))
    sizes = vertices.groupBy("graph_id").agg(count("*").alias("num_vertices"))
    if isinstance(size, DataFrame):
        sizes = sizes.join(size.select("graph_id", "sample_size"), "graph_id")
    else:
        sizes = sizes.withColumn("sample_size", lit(size).cast("long"))
    return random_orders(vertices, sizes, seed, [step]).select(
        *VERTEX_KEY, "sample_size"
    )


def random_orders(
    vertices: DataFrame, sizes: DataFrame, seed: int, steps: Sequence[int]
) -> DataFrame:
    """Return the first ``sample_size`` vertices of a random permutation per graph and step.

    ``sizes`` has ``graph_id, num_vertices, sample_size``. Returns ``graph_id, step, id, place,
    sample_size``, where ``place`` is the 1-based rank.

    Vertices are prefiltered to the lowest draws, oversampling enough that the probability of keeping
    too few is below ``exp(-50)``. To avoid sorting a graph in a single task, the draws are bucketed
    and each bucket's rank offset is computed from the bucket counts.
    """
    permutation_keys = ["graph_id", "step"]
    bucket_keys = [*permutation_keys, "bucket"]
    target_size = greatest("sample_size", lit(0))
    expected_candidates = target_size + 10 * sqrt(target_size) + 100
    expected_rank = col("draw") * col("num_vertices")
    candidates = materialize(
        lookup(vertices, materialize_unless_small(sizes), ["graph_id"])
        .withColumn("step", explode(lit(list(steps))))
        .withColumn("draw", vertex_order_draw(seed, "step"))
        .filter(expected_rank < expected_candidates)
        .withColumn("bucket", floor(expected_rank / sqrt(expected_candidates)))
        .drop("draw", "num_vertices")
    )
    offset = coalesce(
        F.sum("count").over(preceding_rows_window(permutation_keys, ["bucket"])), lit(0)
    )
    bucket_offsets = (
        candidates.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("ahead"))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        vertex_order_draw(seed, "step"), "id"
    )
    return (
        candidates.join(bucket_offsets, bucket_keys)
        .withColumn("place", col("ahead") + row_number().over(bucket_window))
        .filter(col("place") <= col("sample_size"))
        .select(*permutation_keys, "id", "place", "sample_size")
    )


def expand_frontier(
    graph: Graph, frontier: DataFrame, direction: Direction = "out"
) -> DataFrame:
    """Return a row per frontier vertex and distinct neighbour ``nbr``, with its ``slots`` count."""
    return graph.in_parts(
        lambda subset: expand_part(subset, frontier, direction), frontier
    )


def expand_part(
    subset: GraphSubset, frontier: DataFrame, direction: Direction = "out"
) -> DataFrame:
    """Like :func:`expand_frontier` for a subset of graphs, preserving any per-graph partitioning."""
    frontier_slots = subset.join_end(
        slots(subset.edges_to_join(frontier), direction), "id", frontier
    )
    return group_within_graphs(frontier_slots, *frontier.columns, "nbr").agg(
        F.sum("copies").alias("slots")
    )


def pick_neighbor(
    graph: Graph, frontier: DataFrame, seed: int = DEFAULT_SEED, step: int = 1
) -> DataFrame:
    """Return the ``nbr`` of one uniformly sampled out-edge per frontier vertex, omitting sinks."""
    grouped_neighbors = expand_frontier(graph, frontier).groupBy(*frontier.columns)
    return grouped_neighbors.agg(pick_uniform_slot(seed, step).alias("nbr"))


def pick_k_neighbors(
    graph: Graph, frontier: DataFrame, k: int, seed: int = DEFAULT_SEED, step: int = 1
) -> DataFrame:
    """Sample ``k`` out-edges per frontier vertex without replacement, as one ``nbr`` row each.

    A vertex with fewer out-edges keeps them all. At most ``k`` copies of a parallel edge can be
    selected, so only its ``k`` earliest arrival times are generated. Spark applies the rank limit
    before the shuffle.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    arrival_times = [_waiting_time(seed, step, 0)]
    for num_drawn in range(1, k):
        arrival_times.append(arrival_times[-1] + _waiting_time(seed, step, num_drawn))

    def sample_neighbors(subset: GraphSubset) -> DataFrame:
        candidates = expand_part(subset, frontier)
        arrival_window = Window.partitionBy(
            *get_partition_columns(candidates), *VERTEX_KEY
        ).orderBy("_time", "nbr")
        return (
            candidates.withColumn("_time", explode(array(*arrival_times)))
            .filter(col("_time").isNotNull())
            .withColumn("_place", row_number().over(arrival_window))
            .filter(col("_place") <= k)
            .select(*frontier.columns, "nbr")
        )

    return graph.in_parts(sample_neighbors, frontier)


def jump_step(
    graph: Graph,
    frontier: DataFrame,
    budget: DataFrame | None = None,
    follow_probability: float = FOLLOW_PROBABILITY,
    seed: int = DEFAULT_SEED,
    step: int = 1,
) -> DataFrame:
    """Run one step of a random walk with jumps. Returns ``graph_id, from_id, to_id, move, budget``.

    Each frontier vertex may ``follow`` a uniformly sampled out-edge. The rest of the graph's budget
    is filled with distinct, uniformly sampled vertices, each as a ``jump`` with a null ``from_id``.
    ``budget`` is a DataFrame of ``graph_id, budget``, and defaults to the size of the frontier.
    """
    frontier = materialize(frontier.select(*VERTEX_KEY))
    if budget is None:
        budget = frontier.groupBy("graph_id").agg(count("*").alias("budget"))
    follow_vertices = frontier.filter(follows_edge(follow_probability, seed, step))
    follow_moves = materialize(pick_neighbor(graph, follow_vertices, seed, step))
    remaining_budget = (
        budget.select("graph_id", "budget")
        .unionByName(follow_moves.select("graph_id", lit(-1).alias("budget")))
        .groupBy("graph_id")
        .agg(F.sum("budget").alias("sample_size"))
    )
    jump_targets = take_vertices(graph, remaining_budget, seed, step)
    moves = follow_moves.select("graph_id", "id", "nbr", lit("follow")).union(
        jump_targets.select("graph_id", lit(None), "id", lit("jump"))
    )
    return lookup(
        moves.toDF("graph_id", "from_id", "to_id", "move"), budget, ["graph_id"]
    )


def mh_transitions(graph: Graph) -> DataFrame:
    """Build the Metropolis-Hastings transition table: ``graph_id, id, nbr, prob, cum_prob``.

    Edge direction is ignored. Each slot has probability ``1 / max(endpoint degrees)``. ``cum_prob``
    is the cumulative probability over a vertex's neighbours in ascending order; the remaining
    probability mass is the chance of staying at the vertex.
    """
    vertex_degrees = materialize_unless_small(
        degrees(graph).select(*VERTEX_KEY, "degree")
    )
    # Probabilities are symmetric, so compute them once per unordered pair.
    endpoints = (least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
    pairs = graph.edges.groupBy("graph_id", *endpoints).agg(
        F.sum("copies").alias("copies")
    )
    is_loop = col("src") == col("dst")
    pair_slots = when(is_loop, 2).otherwise(1) * col("copies")
    prob = (pair_slots / greatest("src_degree", "dst_degree")).alias("prob")
    pairs = graph.join_both_ends(pairs, vertex_degrees).select(*EDGE_KEY, prob)
    if graph.hubs:
        # Materialize because hub and non-hub rows are summed in separate passes.
        pairs = materialize(pairs)
    forward = struct(col("src").alias("id"), col("dst").alias("nbr"))
    reverse = struct(col("dst").alias("id"), col("src").alias("nbr"))
    directions = when(is_loop, array(forward)).otherwise(array(forward, reverse))
    transitions = pairs.select("graph_id", inline(directions), "prob")
    running_totals = with_running_aggregate(
        transitions, VERTEX_KEY, ["nbr"], col("prob"), hot=graph.hubs
    )
    cum_prob = coalesce("before", lit(0.0)) + col("prob")
    return running_totals.select(*VERTEX_KEY, "nbr", "prob", cum_prob.alias("cum_prob"))


def mh_step(
    graph: Graph,
    frontier: DataFrame,
    seed: int = DEFAULT_SEED,
    step: int = 1,
    vertex_degrees: DataFrame | None = None,
) -> DataFrame:
    """Sample each frontier vertex's ``next_id`` with the probabilities of :func:`mh_transitions`.

    A slot is proposed uniformly and accepted with probability ``min(1, current degree / neighbour
    degree)``. This matches the transition table's distribution without a running sum. Pass
    ``vertex_degrees`` to reuse precomputed degrees.
    """
    vertex_degrees = degrees(graph) if vertex_degrees is None else vertex_degrees

    def propose_moves(subset: GraphSubset) -> DataFrame:
        grouped_neighbors = group_within_graphs(
            expand_part(subset, frontier, "either"), *VERTEX_KEY
        )
        return grouped_neighbors.agg(
            pick_uniform_slot(seed, step).alias("nbr"),
            F.sum("slots").alias("own_degree"),
        )

    proposals = graph.in_parts(propose_moves, frontier)
    acceptance_draw = uniform(seed, "accept", *VERTEX_KEY, step)
    accepted_moves = (
        graph.join_end(proposals, "nbr", vertex_degrees.select(*VERTEX_KEY, "degree"))
        .filter(acceptance_draw * col("degree") < col("own_degree"))
        .select(*VERTEX_KEY, "nbr")
    )
    frontier_with_moves = frontier.join(accepted_moves, VERTEX_KEY, "left")
    return frontier_with_moves.select(
        *frontier.columns, coalesce("nbr", "id").alias("next_id")
    )


def _waiting_time(seed: int, step: int, num_drawn: int) -> Column:
    """Return the exponential waiting time for the next slot of ``nbr``, or null if none remain."""
    remaining_slots = col("slots") - num_drawn
    draw = exponential(seed, "pick", *VERTEX_KEY, "nbr", step, num_drawn)
    return when(remaining_slots > 0, draw / remaining_slots)
