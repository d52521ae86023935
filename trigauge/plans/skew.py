"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Hub vertices and oversized graphs are common in graph data. Aggregations tolerate skew because
Spark combines rows map-side before the shuffle. Joins do not, and adaptive execution can split a
skewed join only when both sides come directly from a shuffle. Every many-to-one join with
potentially hot keys therefore goes through :func:`lookup`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trigauge.plans.scratch import create_local_table, materialize
from trigauge.plans.sizes import fits_broadcast, is_auto_broadcastable

SHARD_COL = "_shard"

# A key is considered hot, and is split into shards, when its row count exceeds this setting.
SHARD_ROWS_SETTING = "spark.trigauge.shardRows"
_DEFAULT_SHARD_ROWS = 50_000
_SAMPLED_ROWS_PER_SHARD = 100
_SHARDS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_shard(spark: SparkSession) -> int:
    """Return the row count below which splitting work across more tasks is not worthwhile."""
    return int(spark.conf.get(SHARD_ROWS_SETTING, str(_DEFAULT_SHARD_ROWS)))


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` for accurate size statistics, unless it can already be broadcast.

    Spark estimates an aggregate to be as large as its input. A large table joined to one would be
    shuffled before Spark discovered that the aggregate was small enough to broadcast.
    """
    return table if fits_broadcast(table) else materialize(table)


class HotKeys:
    """The keys with too many rows for one task, detected lazily from a sample.

    At most four keys per shuffle partition are tracked, which bounds the data collected and
    broadcast. A key beyond that limit has under a quarter of an average partition's rows. The key
    list affects only partitioning, never the join result.
    """

    def __init__(
        self, occurrences: DataFrame, coarseness: float = 1, weight: str | None = None
    ):
        """``occurrences`` contains only the key columns, with one row per occurrence of a key.

        ``coarseness`` multiplies the session's configured shard size. If rows vary in size, as with
        arrays, ``weight`` names an extra column with the number of occurrences each row represents.
        Weights are summed without sampling.
        """
        self._occurrences = occurrences
        self._coarseness = coarseness
        self._weight = weight
        self._lock = Lock()

    def __bool__(self) -> bool:
        return self._shard_counts is not None

    def scatter(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Salt the rows of each hot key across its shards; all other rows get shard 0.

        The salt is a hash of the row's bigint columns, so it is deterministic across task retries.
        Identical rows share a shard, which is why duplicates are merged before a join.
        """
        row_hash = xxhash64(*(name for name, dtype in rows.dtypes if dtype == "bigint"))
        salt = pmod(row_hash, "_shards").cast("int")
        return (
            self.with_shard_count(rows, on).withColumn(SHARD_COL, salt).drop("_shards")
        )

    def replicate(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate the row of each hot key to all of its shards; all other rows get shard 0."""
        salt = explode(sequence(lit(0), col("_shards") - 1))
        return (
            self.with_shard_count(table, on).withColumn(SHARD_COL, salt).drop("_shards")
        )

    def split(
        self, rows: DataFrame, *keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those where all of the given ``keys`` are hot, and the rest."""
        flagged_df = rows.withColumn("_hot", lit(True))
        for on in keys:
            all_hot = (col("_hot") & (col("_shards") > 1)).alias("_hot")
            flagged_df = self.with_shard_count(flagged_df, on).select(
                *rows.columns, all_hot
            )
        return flagged_df.filter("_hot").drop("_hot"), flagged_df.filter(
            "NOT _hot"
        ).drop("_hot")

    def with_shard_count(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Add ``_shards``, the number of shards for each row's key."""
        if self._shard_counts is None:
            return rows.withColumn("_shards", lit(1))
        counts_df = broadcast(self._shard_counts.toDF(*on, "_shards"))
        return rows.join(counts_df, list(on), "left").fillna(1, subset="_shards")

    @property
    def _shard_counts(self) -> DataFrame | None:
        # Both sides of a join must use the same hot keys, so threads must not sample independently.
        with self._lock:
            return self._sampled_shard_counts

    @cached_property
    def _sampled_shard_counts(self) -> DataFrame | None:
        spark = self._occurrences.sparkSession
        key_cols = [name for name in self._occurrences.columns if name != self._weight]
        rows_per_shard = get_rows_per_shard(spark) * self._coarseness
        fraction = (
            1.0 if self._weight else min(1.0, _SAMPLED_ROWS_PER_SHARD / rows_per_shard)
        )
        limit = _SHARDS_PER_PARTITION * get_shuffle_partitions(spark)
        hot_keys_df = (
            self._occurrences.sample(fraction, seed=0)
            .groupBy(*key_cols)
            .agg(
                ceil(F.sum(self._weight or lit(1)) / (fraction * rows_per_shard)).alias(
                    "_shards"
                )
            )
            .filter(col("_shards") > 1)
            .orderBy(desc("_shards"))
            .limit(limit)
        )
        hot_key_rows = [
            (*key, min(num_shards, limit)) for *key, num_shards in hot_keys_df.collect()
        ]
        if not hot_key_rows:
            return None
        counts_df = create_local_table(spark, hot_key_rows, hot_keys_df.schema)
        return counts_df.withColumn("_shards", col("_shards").cast("int"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    A table that :func:`fits_broadcast` is broadcast. A larger one uses a shuffle join with salted
    hot keys, detected from ``rows`` unless ``hot`` is given. That is a sort-merge join, which can
    spill, unless adaptive execution finds the partitions small enough for a hash join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The column order of ``rows`` is
    preserved. Duplicate keys in ``table`` multiply rows as in any join.
    """
    left_cols, join_keys = rows.columns, list(on)
    if fits_broadcast(table):
        # Without the hint, adaptive execution may turn this into an unsalted shuffle join.
        table = broadcast(table)
    else:
        is_size_underestimated = is_auto_broadcastable(table)
        hot = HotKeys(rows.select(*on)) if hot is None else hot
        if hot:
            rows = hot.scatter(rows, on)
            table = hot.replicate(table, on)
            join_keys = [*on, SHARD_COL]
        if is_size_underestimated:
            table = table.hint("merge")
    joined_df = rows.join(table, join_keys, how).drop(SHARD_COL)
    return joined_df.select(
        *left_cols, *(name for name in joined_df.columns if name not in left_cols)
    )
