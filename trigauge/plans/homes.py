"""Co-locate the rows of each small graph so that a sequence of operations shuffles them only once.

Most graphs in a corpus are far smaller than a partition. Each is assigned to a single partition,
where its edges can be joined to its vertices on either endpoint and grouped by any key without
another shuffle. The few graphs too large to co-locate are tracked and distributed as usual.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, reduce
from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from trigauge.plans.skew import get_rows_per_shard, get_shuffle_partitions
from trigauge.plans.tasks import ship_package

GRAPH_PARTITION_COL = "_home"
ROWS_PER_TASK = 1_000_000

# A graph is co-located if its edge count is at most this multiple of the average per task.
_TASKS_PER_GRAPH_PARTITION = 2
_INITIAL_SIZES_LIMIT = 1000


class PartitionLayout(NamedTuple):
    """A corpus's task count, average edges per task, and task count for each ``large`` graph."""

    tasks: int
    task_edges: float
    large: dict[int, int]
    has_small: bool


class GraphPartitioner:
    """Assigns each small graph to a single partition, based on lazily computed edge counts.

    There are fewer large graphs than tasks, which bounds the data collected to the driver.
    """

    def __init__(self, edges: DataFrame, rows_per_task: int = ROWS_PER_TASK):
        self._graph_ids = edges.select("graph_id")
        self._per_task = rows_per_task
        self._lock = Lock()
        self._parts: WeakKeyDictionary[DataFrame, Mapping[bool, DataFrame]] = (
            WeakKeyDictionary()
        )

    @property
    def layout(self) -> PartitionLayout:
        """The partition layout, computed on first access."""
        with self._lock:
            return self._counted_layout

    def is_large(self) -> Column:
        """Return whether a row's graph is too large to co-locate. Never null."""
        return col("graph_id").isNotNull() & col("graph_id").isin(
            list(self.layout.large)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition small-graph rows by graph, adding :data:`GRAPH_PARTITION_COL`."""
        num_partitions = self.layout.tasks
        partition_id = pmod(F.hash(col("graph_id").cast("long")), num_partitions)
        return df.withColumn(GRAPH_PARTITION_COL, partition_id).repartitionById(
            num_partitions, GRAPH_PARTITION_COL
        )

    def unite(self, parts: Mapping[bool, DataFrame]) -> DataFrame:
        """Union the co-located rows (key True) with the large-graph rows (key False).

        Spark cannot split a union back into its inputs, so they are recorded for :meth:`parts_of`.
        """
        union_df = reduce(
            DataFrame.unionByName,
            (df.drop(GRAPH_PARTITION_COL) for df in parts.values()),
        )
        self._parts[union_df] = parts
        return union_df

    def parts_of(self, table: DataFrame) -> Mapping[bool, DataFrame]:
        """Return the :meth:`unite` inputs of this exact ``table`` object, or an empty mapping."""
        return self._parts.get(table, {})

    def each(
        self, table: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a row-wise ``transform`` to ``table``, preserving co-location."""
        transformed = {
            is_colocated: transform(df)
            for is_colocated, df in self.parts_of(table).items()
        }
        return self.unite(transformed) if transformed else transform(table)

    def of_large(self) -> GraphPartitioner:
        """Return a partitioner with the same layout for the large graphs only."""
        partitioner = GraphPartitioner(self._graph_ids, self._per_task)
        partitioner._counted_layout = self.layout._replace(has_small=False)
        return partitioner

    @cached_property
    def _counted_layout(self) -> PartitionLayout:
        spark = self._graph_ids.sparkSession
        # The rollup total sorts first, so one pass usually returns it and all the large graphs.
        edge_counts = self._graph_ids.rollup("graph_id").count().orderBy(desc("count"))
        top_counts = edge_counts.take(_INITIAL_SIZES_LIMIT)
        total_edges = top_counts[0]["count"] if top_counts else 0
        num_tasks = choose_num_partitions(spark, total_edges, self._per_task)
        edges_per_task = max(total_edges / num_tasks, get_rows_per_shard(spark))
        threshold = _TASKS_PER_GRAPH_PARTITION * edges_per_task
        if (
            len(top_counts) == _INITIAL_SIZES_LIMIT
            and top_counts[-1]["count"] > threshold
        ):
            top_counts = edge_counts.where(col("count") > threshold).collect()
        large_sizes = {
            graph_id: size
            for graph_id, size in top_counts
            if graph_id is not None and size > threshold
        }
        tasks_per_graph = {
            graph_id: math.ceil(size / edges_per_task)
            for graph_id, size in large_sizes.items()
        }
        return PartitionLayout(
            num_tasks,
            edges_per_task,
            tasks_per_graph,
            not large_sizes or sum(large_sizes.values()) < total_edges,
        )


def choose_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Choose a partition count that keeps the cluster utilized and bounds the partition size."""
    parallelism = min(
        get_shuffle_partitions(spark), math.ceil(num_rows / get_rows_per_shard(spark))
    )
    return max(1, parallelism, math.ceil(num_rows / rows_per_task))


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the columns that ``df`` must retain to stay co-located, if any."""
    return [GRAPH_PARTITION_COL] if GRAPH_PARTITION_COL in df.columns else []


def group_within_graphs(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group ``df`` by ``keys`` within graphs, avoiding a shuffle if its rows are co-located."""
    return df.groupBy(*get_partition_columns(df), *keys)


def map_graph_partitions(
    df: DataFrame, transform: Callable[[pa.Table], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``transform`` per graph partition. It must yield column lists matching ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(pa.Table.from_batches(batches)):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()

    return df.groupBy(GRAPH_PARTITION_COL).applyInArrow(process_partition, schema)
