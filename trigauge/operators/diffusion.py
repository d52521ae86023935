"""Iteratively propagate values along edges without shuffling one row per message.

A graph that fits in one partition (:mod:`trigauge.plans.homes`) runs all its steps locally. For
larger graphs, vertices are hashed into *blocks* and edges are packed into one cached *tile* per pair
of blocks. Each step multiplies every tile by its block's values and shuffles only arrays of sums.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrays_zip,
    broadcast,
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from trigauge.functions.numbering import index_endpoints
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset
from trigauge.plans.homes import GRAPH_PARTITION_COL, get_partition_columns
from trigauge.plans.loops import STEPS_PER_CHECKPOINT, ready_to_merge
from trigauge.plans.scratch import create_local_table, materialize, scratch_scope
from trigauge.plans.skew import SHARD_COL, HotKeys, get_rows_per_shard
from trigauge.plans.tasks import ship_package

_BLOCK_KEY = ["graph_id", "block"]
_STRIP_KEY = [*_BLOCK_KEY, SHARD_COL]
# A block with more than this many tasks' worth of edges, such as a hub's, is sharded across tasks.
_TASKS_PER_BLOCK = 2
_MAX_STEPS = 1000
_NOT_CONVERGED_MESSAGE = f"the values did not settle in {_MAX_STEPS} iterations"


@dataclass(frozen=True)
class UpdateRule:
    """Per-step update that sets each vertex value to ``base + factor * sum(incoming contributions)``.

    An edge's contribution is the sender's value plus any edge cost from ``tolls``, multiplied by
    the edge's fraction of the total outgoing weight of its ``src``.

    Attributes:
        starts: maps each value name to its initial value for every vertex.
        steps: the number of steps per round.
        backwards: whether values propagate from ``dst`` to ``src``.
        settled_within: relative convergence tolerance, or None to run a single round. If set, each
            graph runs at least two rounds and stops once no value changes by more than this fraction.
    """

    starts: Mapping[str, float]
    steps: int
    base: float = 0.0
    factor: float = 1.0
    tolls: Mapping[str, float] = field(default_factory=dict)
    backwards: bool = False
    settled_within: float | None = None

    def carried(
        self, name: str, values: np.ndarray, norm_weights: np.ndarray
    ) -> np.ndarray:
        """Compute each edge's contribution from its sender's value and its normalised weight."""
        return norm_weights * (
            values + self.tolls[name] if name in self.tolls else values
        )

    def updated(
        self, receivers: np.ndarray, contributions: np.ndarray, size: int = 0
    ) -> np.ndarray:
        """Sum contributions by receiver and return the next values of at least ``size`` vertices."""
        return self.base + self.factor * np.bincount(receivers, contributions, size)


def diffuse(graph: Graph, edges: DataFrame, rule: UpdateRule) -> DataFrame:
    """Apply ``rule`` iteratively and return the materialised final values of every vertex.

    ``edges`` holds rows of the graph's edges, with one weight column named after each value.
    Null weights are treated as zero.
    """
    ship_package(graph.spark)
    weights = [zeroifnull(name).cast("long").alias(name) for name in rule.starts]
    # Zero-weight self-loops keep vertices in the result even if they receive no messages.
    zero_weights = (f"0L AS {name}" for name in rule.starts)
    self_loops = graph.vertices.selectExpr(
        "graph_id", "id AS src", "id AS dst", *zero_weights
    )

    def diffuse_subset(subset: GraphSubset) -> DataFrame:
        subset_edges, subset_loops = (
            df.select(*get_partition_columns(df), *EDGE_KEY, *weights).dropna()
            for df in (subset.rows(edges), subset.rows(self_loops))
        )
        if subset.at_home:
            return _diffuse_locally(subset_edges, subset_loops, rule)
        return _diffuse_in_blocks(graph, subset_edges.unionByName(subset_loops), rule)

    with scratch_scope(graph.spark) as keep:
        return keep(graph.in_parts(diffuse_subset))


def _diffuse_locally(
    edges: DataFrame, self_loops: DataFrame, rule: UpdateRule
) -> DataFrame:
    """Diffuse within each partition, cogrouping the co-partitioned inputs as a union would reshuffle."""

    def diffuse_group(edge_table: pa.Table, loop_table: pa.Table) -> pa.Table:
        tables = [edge_table, loop_table.rename_columns(edge_table.column_names)]
        return _diffuse_partition(
            pa.concat_tables(tables, promote_options="permissive"), rule
        )

    # Rename the columns, as Spark cannot disambiguate them when both cogroup sides share a source.
    self_loops = self_loops.toDF(*(f"loop_{name}" for name in self_loops.columns))
    schema = ", ".join(
        ["graph_id long, id long", *(f"{name} double" for name in rule.starts)]
    )
    return (
        edges.groupBy(GRAPH_PARTITION_COL)
        .cogroup(self_loops.groupBy(f"loop_{GRAPH_PARTITION_COL}"))
        .applyInArrow(diffuse_group, schema)
    )


def _diffuse_partition(edges: pa.Table, rule: UpdateRule) -> pa.Table:
    graph_ids, ids, src, dst = index_endpoints(edges)
    senders, receivers = (dst, src) if rule.backwards else (src, dst)
    weights = (edges[name].to_numpy() for name in rule.starts)
    norm_weights = np.array(
        [weight / np.bincount(src, weight).clip(1)[src] for weight in weights]
    )
    values = np.array(
        [np.full(len(ids), initial, float) for initial in rule.starts.values()]
    )
    is_active = np.ones(len(ids), bool)
    for completed_steps in range(0, _MAX_STEPS, max(rule.steps, 1)):
        prev_values = values.copy()
        for name, result, norm_weight in zip(
            rule.starts, values, norm_weights, strict=True
        ):
            current = result
            for _ in range(rule.steps):
                current = rule.updated(
                    receivers,
                    rule.carried(name, current[senders], norm_weight),
                    len(ids),
                )
            result[is_active] = current[is_active]
        if completed_steps:
            is_unconverged = (
                np.abs(1 - prev_values / values) > rule.settled_within
            ).any(axis=0)
            is_active = np.isin(graph_ids, np.unique(graph_ids[is_unconverged]))
            edge_mask = is_active[senders]
            senders = senders[edge_mask]
            receivers = receivers[edge_mask]
            norm_weights = norm_weights[:, edge_mask]
        if rule.settled_within is None or not is_active.any():
            return pa.table([graph_ids, ids, *values], [*VERTEX_KEY, *rule.starts])
    raise RuntimeError(_NOT_CONVERGED_MESSAGE)


def _diffuse_in_blocks(graph: Graph, edges: DataFrame, rule: UpdateRule) -> DataFrame:
    spark, value_cols = graph.spark, list(rule.starts)
    vertices = materialize(_assign_vertex_blocks(graph, edges, value_cols))
    links = materialize(_build_block_links(graph, edges, vertices, rule))
    shard_size_factor = (
        _TASKS_PER_BLOCK * graph.homes.layout.task_edges / get_rows_per_shard(spark)
    )
    hot_keys = HotKeys(links.select(*_BLOCK_KEY), shard_size_factor)
    entries = sort_array(collect_list(struct("receiver", "sender", *value_cols)))
    tiles = (
        hot_keys.scatter(links, _BLOCK_KEY)
        .repartition(graph.homes.layout.tasks, *_STRIP_KEY, "target")
        .groupBy(*_STRIP_KEY, "target")
        .agg(
            *(entries[name].alias(name) for name in ("receiver", "sender", *value_cols))
        )
    )
    size = count("*").cast("int")
    initial_values = (
        array_repeat(lit(float(rule.starts[name])), size).alias(name)
        for name in value_cols
    )
    with ready_to_merge(tiles, _STRIP_KEY) as cached_tiles:
        blocks = _iterate_until_converged(
            vertices.groupBy(*_BLOCK_KEY).agg(*initial_values),
            cached_tiles,
            hot_keys,
            rule,
        )
    values = blocks.select(
        *_BLOCK_KEY, posexplode(arrays_zip(*value_cols)).alias("place", "values")
    )
    # Spark cannot estimate the exploded row count, so force a sort-merge join to prevent a broadcast.
    return vertices.join(values.hint("merge"), [*_BLOCK_KEY, "place"]).select(
        *VERTEX_KEY, "values.*"
    )


def _assign_vertex_blocks(
    graph: Graph, edges: DataFrame, weight_cols: list[str]
) -> DataFrame:
    """Return each vertex's ``block``, its index in it (``place``) and outgoing weights (``<name>_out``)."""
    block_counts = list(graph.homes.layout.large.items())
    block_counts_df = create_local_table(
        graph.spark, block_counts, "graph_id long, blocks long"
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("id")) - 1
    )
    return (
        edges.groupBy("graph_id", F.col("src").alias("id"))
        .agg(*(F.sum(name).alias(f"{name}_out") for name in weight_cols))
        .join(broadcast(block_counts_df), "graph_id")
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
        .withColumn("place", index_in_block.cast("long"))
        .drop("blocks")
    )


def _build_block_links(
    graph: Graph, edges: DataFrame, vertices: DataFrame, rule: UpdateRule
) -> DataFrame:
    """Return normalised edge weights, from ``sender`` in ``block`` to ``receiver`` in block ``target``."""
    merged_edges = edges.groupBy(*EDGE_KEY).agg(
        *(F.sum(name).alias(name) for name in rule.starts)
    )
    sender_prefix, receiver_prefix = (
        ("dst", "src") if rule.backwards else ("src", "dst")
    )
    return (
        GraphSubset(graph)
        .join_both_ends(merged_edges, vertices)
        .selectExpr(
            "graph_id",
            f"{sender_prefix}_block AS block",
            f"{sender_prefix}_place AS sender",
            f"{receiver_prefix}_block AS target",
            f"{receiver_prefix}_place AS receiver",
            *(
                f"{name} / greatest(src_{name}_out, 1) AS {name}"
                for name in rule.starts
            ),
        )
    )


def _iterate_until_converged(
    blocks: DataFrame, tiles: DataFrame, hot_keys: HotKeys, rule: UpdateRule
) -> DataFrame:
    """Return the final values of ``blocks``, excluding each graph from further rounds once it converges."""
    converged_blocks = []
    for completed_steps in range(0, _MAX_STEPS, max(rule.steps, 1)):
        prev_blocks = blocks
        for step_offset in range(0, rule.steps, STEPS_PER_CHECKPOINT):
            num_steps = min(STEPS_PER_CHECKPOINT, rule.steps - step_offset)
            blocks = materialize(_steps(blocks, tiles, hot_keys, rule, num_steps))
        if rule.settled_within is None:
            return blocks
        if completed_steps:
            if not (
                unconverged_ids := _find_unconverged_graphs(prev_blocks, blocks, rule)
            ):
                return reduce(DataFrame.unionByName, converged_blocks, blocks)
            converged_blocks.append(
                blocks.filter(~F.col("graph_id").isin(unconverged_ids))
            )
            blocks = blocks.filter(F.col("graph_id").isin(unconverged_ids))
    raise RuntimeError(_NOT_CONVERGED_MESSAGE)


def _find_unconverged_graphs(
    prev_blocks: DataFrame, blocks: DataFrame, rule: UpdateRule
) -> list[int]:
    prev_blocks = prev_blocks.withColumnsRenamed(
        {name: f"{name}_earlier" for name in rule.starts}
    )
    relative_changes = (
        array_max(
            zip_with(f"{name}_earlier", name, lambda old, new: F.abs(1 - old / new))
        )
        for name in rule.starts
    )
    joined = blocks.join(prev_blocks.hint("merge"), _BLOCK_KEY)
    unconverged = joined.filter(
        greatest(lit(0.0), *relative_changes) > rule.settled_within
    )
    return [
        graph_id for (graph_id,) in unconverged.select("graph_id").distinct().collect()
    ]


def _steps(
    blocks: DataFrame,
    tiles: DataFrame,
    hot_keys: HotKeys,
    rule: UpdateRule,
    num_steps: int,
) -> DataFrame:
    """Advance ``blocks`` by ``num_steps`` steps, routing intermediate messages directly to the next tiles."""

    def send_messages(block_tiles: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block_tiles) or not len(block):
            return pa.table({})
        outgoing = {"graph_id": block_tiles["graph_id"], "block": block_tiles["target"]}
        for name in rule.starts:
            (values,) = _to_numpy_arrays(block, name)
            tile_arrays = zip(
                *(
                    _to_numpy_arrays(block_tiles, col)
                    for col in ("receiver", "sender", name)
                ),
                strict=True,
            )
            messages = [
                _encode_message(
                    receivers, rule.carried(name, values[senders], norm_weights)
                )
                for receivers, senders, norm_weights in tile_arrays
            ]
            outgoing[f"{name}_gaps"], outgoing[name] = map(
                list, zip(*messages, strict=True)
            )
        return pa.table(outgoing)

    def aggregate_messages(messages: pa.Table) -> pa.Table:
        block = {name: messages[name][:1] for name in _BLOCK_KEY}
        for name in rule.starts:
            sums = _to_numpy_arrays(messages, name)
            receivers = list(
                map(_decode_receivers, messages[f"{name}_gaps"].to_pylist(), sums)
            )
            block[name] = [
                rule.updated(np.concatenate(receivers), np.concatenate(sums))
            ]
        return pa.table(block)

    def aggregate_and_send(block_tiles: pa.Table, messages: pa.Table) -> pa.Table:
        return (
            send_messages(block_tiles, aggregate_messages(messages))
            if len(messages)
            else pa.table({})
        )

    block_schema = ", ".join(
        [
            "graph_id long, block long",
            *(f"{name} array<double>" for name in rule.starts),
        ]
    )
    message_schema = ", ".join(
        [block_schema, *(f"{name}_gaps binary" for name in rule.starts)]
    )
    df = blocks
    for step in range(num_steps):
        cogrouped = tiles.groupBy(*_STRIP_KEY).cogroup(
            hot_keys.replicate(df, _BLOCK_KEY).groupBy(*_STRIP_KEY)
        )
        df = cogrouped.applyInArrow(
            aggregate_and_send if step else send_messages, message_schema
        )
    return df.groupBy(*_BLOCK_KEY).applyInArrow(aggregate_messages, block_schema)


def _encode_message(
    receivers: np.ndarray, contributions: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Sum contributions over the sorted ``receivers``, and return delta-encoded receivers and sums.

    Zero sums are dropped, but the last receiver is always included so that a block can infer its
    size from its messages.
    """
    group_starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    sums = np.add.reduceat(contributions, group_starts)
    is_included = np.append(sums[:-1] != 0, True)
    gaps = np.diff(receivers[group_starts[is_included]], prepend=0)
    return (
        gaps.astype(f"<u{np.min_scalar_type(gaps.max()).itemsize}").tobytes(),
        sums[is_included],
    )


def _decode_receivers(gaps: bytes, sums: np.ndarray) -> np.ndarray:
    return np.frombuffer(gaps, f"<u{len(gaps) // len(sums)}").cumsum(dtype=np.int64)


def _to_numpy_arrays(table: pa.Table, name: str) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in table[name]]
