"""Base classes for stateful streaming jobs and their output tables.

Running totals and deduplication keys live in Spark's state store, which is checkpointed with the
source offsets. There is no watermark, because arbitrarily late rows must still be counted. Each
micro-batch writes the current values of changed keys rather than deltas, so replays are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, nvl2
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trigauge.plans.homes import choose_num_partitions
from trigauge.session import session_settings
from trigauge.sources.filesystem import Location

INITIAL_LOAD_BATCH_ID = -1

# Use RocksDB because unbounded state would outgrow the heap. Session config takes precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ChangeLog:
    """A plain Parquet table, partitioned by ``batch``, merged on read to each key's latest values.

    Partial updates are supported: omitted or null columns keep their previous values.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._folder = Location(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._folder.create_folder()

    def append(
        self, df: DataFrame, batch_id: int, options: Mapping[str, str] | None = None
    ) -> None:
        """Upsert ``df``. Replaying the same batch does not change the merged result."""
        df.write.options(**(options or {})).parquet(
            f"{self._folder}/batch={batch_id}", "append"
        )

    def versions(self, before: int | None = None) -> DataFrame:
        """Return all row versions, optionally limited to batch IDs less than ``before``."""
        reader = self._folder.spark.read.schema(f"{self._schema}, batch long")
        df = reader.parquet(str(self._folder))
        return df if before is None else df.filter(col("batch") < before)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest values per key, optionally from batch IDs less than ``before``."""
        df = self.versions(before)
        value_cols = (name for name in df.columns if name not in (*self._keys, "batch"))
        latest_exprs = (
            max_by(name, nvl2(name, "batch", lit(None))).alias(name)
            for name in value_cols
        )
        # Keys are unique within a file, so map-side aggregation would only waste task memory.
        repartitioned_df = df.repartition(
            choose_num_partitions(df.sparkSession, df.count()), *self._keys
        )
        return repartitioned_df.groupBy(*self._keys).agg(*latest_exprs)


class StreamJob(ABC):
    """A streaming job that maintains a table under ``path`` and resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        state_conf = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        with session_settings(self.spark, state_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result of :meth:`read`."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""


class RunningTotals(StreamJob):
    """A streaming aggregation whose changed rows are upserted into the table :attr:`totals`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path)
        self.totals = ChangeLog(spark, f"{path}/totals", schema, keys)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Compute running totals over the entire stream."""

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals updated by one micro-batch."""
        self.totals.append(updates_df, batch_id)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _load_once(self, load_fn: Callable[[], None]) -> None:
        marker = Location(self.spark, f"{self.path}/_loaded")
        if not marker.exists():
            load_fn()
            marker.create_marker()
