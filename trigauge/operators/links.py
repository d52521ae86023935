"""Iterative message passing that shuffles the edges only once.

Edges are cached in their sender's partition, and each graph spans only as many partitions as its
size requires. Most messages to a vertex then originate in the same task and are combined
map-side, so a step shuffles about one row per vertex instead of one per edge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, xxhash64

from trigauge.graph import VERTEX_KEY, Graph
from trigauge.plans.loops import STEPS_PER_CHECKPOINT
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import (
    SHARD_COL,
    lookup,
    get_rows_per_shard,
    get_shuffle_partitions,
)

_PARTITIONED_VERTEX_KEY = ["_partition", *VERTEX_KEY]
# Use several slices per partition to balance the load.
_SLICES_PER_PARTITION = 8


class Links:
    """Links between a graph's vertices, cached for the duration of a ``with`` block.

    Every vertex also has an unweighted self-link, flagged ``own``, that carries its state forward,
    so the values are read once per step and the query plan stays linear. A hub's links are
    sharded across several partitions, and its values are replicated to each. Cached
    partitions that are lost with an executor are rebuilt from their lineage.
    """

    def __init__(self, graph: Graph, links: DataFrame):
        """``links`` has one row per ``graph_id, id, receiver``, with optional weight columns."""
        self._hubs = graph.hubs
        edge_counts = materialize(graph.edges.groupBy("graph_id").count())
        total_edges = edge_counts.agg(F.sum("count")).first()[0] or 1
        self._partitions = min(
            get_shuffle_partitions(graph.spark),
            math.ceil(total_edges / get_rows_per_shard(graph.spark)),
        )
        num_slices = ceil(
            col("count") / total_edges * self._partitions * _SLICES_PER_PARTITION
        )
        self._slices = edge_counts.select("graph_id", num_slices.alias("_slices"))

        self_links = graph.vertices.selectExpr(
            *VERTEX_KEY, "id AS receiver", "true AS own"
        )
        links = links.withColumn("own", lit(False)).unionByName(
            self_links, allowMissingColumns=True
        )
        links = self._with_homes(links, _partition="id", _destination="receiver")
        sharded_links = self._to_shards(self._hubs.scatter(links, VERTEX_KEY))
        self._cached = sharded_links.sortWithinPartitions(*_PARTITIONED_VERTEX_KEY)

    def __enter__(self) -> Self:
        # Spark uses a cached table's partitioning only after the cache is populated.
        self._cached.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._cached.unpersist()

    def propagate(
        self,
        values: DataFrame,
        steps: int,
        messages: Mapping[str, Column],
        combine: Callable[[str], Column],
        update: Mapping[str, Column],
    ) -> DataFrame:
        """Run ``steps`` iterations on ``values`` (one row per vertex) and materialize the result.

        In each step, every vertex sends ``messages`` over its links, computed from its values and
        the link's weights. All-null messages are dropped. Each receiver aggregates its messages
        with ``combine``, such as ``F.sum``, and ``update`` derives its new values from the result.
        Vertices that receive no messages are dropped.
        """
        for completed_steps in range(0, steps, STEPS_PER_CHECKPOINT):
            values = self._with_homes(values, _partition="id")
            if not self._hubs:
                values = values.repartitionById(self._partitions, "_partition")
            for _ in range(min(STEPS_PER_CHECKPOINT, steps - completed_steps)):
                received = self._send(values, messages, combine)
                values = received.select(
                    *_PARTITIONED_VERTEX_KEY, *_alias_columns(update)
                )
            values = materialize(values.drop("_partition"))
        return values

    def _send(
        self,
        values: DataFrame,
        messages: Mapping[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        agg_exprs = [combine(name).alias(name) for name in messages]
        if self._hubs:
            # Shards beyond the partition count wrap around and reuse an existing replica.
            replicas = self._hubs.replicate(values, VERTEX_KEY).filter(
                col(SHARD_COL) < self._partitions
            )
            sent = self._messages(self._to_shards(replicas), messages)
            return sent.groupBy(*_PARTITIONED_VERTEX_KEY).agg(*agg_exprs)
        # Without replication, one shuffle both delivers messages and partitions for the next step.
        sent = (
            self._messages(values, messages)
            .groupBy("_origin", *_PARTITIONED_VERTEX_KEY)
            .agg(*agg_exprs)
        )
        delivered = sent.repartitionById(self._partitions, "_partition")
        return delivered.groupBy(*_PARTITIONED_VERTEX_KEY).agg(*agg_exprs)

    def _messages(
        self, senders: DataFrame, messages: Mapping[str, Column]
    ) -> DataFrame:
        routing_cols = {
            "_origin": col("_partition"),
            "_partition": col("_destination"),
            "id": col("receiver"),
        }
        return (
            self._cached.join(senders.hint("merge"), _PARTITIONED_VERTEX_KEY)
            .select(
                "graph_id", *_alias_columns(routing_cols), *_alias_columns(messages)
            )
            .dropna(how="all", subset=list(messages))
        )

    def _with_homes(self, df: DataFrame, **vertex_columns: str) -> DataFrame:
        """Add a partition ID column for each vertex column, named after its keyword."""
        graph_hash = F.hash("graph_id").cast("long")
        num_slices = coalesce("_slices", lit(1))
        partition_ids = {
            name: pmod(
                graph_hash + pmod(xxhash64(vertex), num_slices), self._partitions
            ).cast("int")
            for name, vertex in vertex_columns.items()
        }
        return (
            lookup(df, self._slices, ["graph_id"], "left")
            .withColumns(partition_ids)
            .drop("_slices")
        )

    def _to_shards(self, df: DataFrame) -> DataFrame:
        """Repartition rows by their vertex's partition ID, offset by their shard number."""
        partition = (col("_partition") + col(SHARD_COL)) % self._partitions
        shifted = df.withColumn("_partition", partition).drop(SHARD_COL)
        return shifted.repartitionById(self._partitions, "_partition")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
