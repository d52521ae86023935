"""Join the same large table in every loop iteration while shuffling and sorting it only once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from trigauge.plans.skew import get_shuffle_partitions

STEPS_PER_CHECKPOINT = 10


@contextmanager
def ready_to_merge(table: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache ``table`` partitioned and sorted by ``keys``, so joins shuffle only the other side.

    Materialize the loop's result before exiting the block, which unpersists the cache. Cached
    partitions lost with an executor are recomputed from their lineage.
    """
    num_partitions = get_shuffle_partitions(table.sparkSession)
    cached_df = (
        table.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        # Spark uses a cached table's partitioning only after the cache is materialized.
        cached_df.count()
        yield cached_df.hint("merge")
    finally:
        cached_df.unpersist()
