"""Order-dependent aggregates over groups of any size.

A plain window sorts each group in one task. These helpers return the same results while
distributing a large group across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from trigauge.plans.scratch import materialize
from trigauge.plans.skew import HotKeys, get_shuffle_partitions


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function and a null-safe function that combines two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


def first_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by ascending ``order_by``, using map-side aggregation."""
    return _select_row_per_group(df, group_by, min_by, order_by)


def last_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's last row by ascending ``order_by``, using map-side aggregation."""
    return _select_row_per_group(df, group_by, max_by, order_by)


def iter_value_batches(df: DataFrame, size: int) -> Iterator[list[int]]:
    """Yield the sorted values of a single-column DataFrame in batches of up to ``size``."""
    if size < 1:
        raise ValueError(f"a batch must hold at least 1, not {size}")
    remaining_df, (col_name,) = df, df.columns
    while batch := [value for (value,) in remaining_df.orderBy(col_name).take(size)]:
        yield batch
        if len(batch) < size:
            break
        remaining_df = df.filter(col(col_name) > batch[-1])


def preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window over a group's preceding rows. Use only for groups of bounded size."""
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    aggregator: Aggregator = SUM,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates of ``value`` over preceding rows (``before``) and the whole group (``total``).

    ``before`` is null on a group's first row, and ``order_by`` must be unique within a group. Rows
    are evenly range-partitioned, each range is aggregated independently, and a small table carries
    results across range boundaries. If ``hot`` is given, only those groups are range-partitioned.
    """
    if hot is None:
        return _running_aggregate_by_range(df, group_by, order_by, value, aggregator)
    if not hot:
        return _running_aggregate_by_window(df, group_by, order_by, value, aggregator)
    hot_df, non_hot_df = hot.split(df, group_by)
    return _running_aggregate_by_range(
        hot_df, group_by, order_by, value, aggregator
    ).unionByName(
        _running_aggregate_by_window(non_hot_df, group_by, order_by, value, aggregator)
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute per-group quantiles of non-null ``value_col``, interpolated at ``q * (n - 1)``.

    Spark's ``percentile`` returns the same results, but holds a whole group in one task's memory.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    ranked_df = with_running_aggregate(
        value_counts, group_by, [value_col], col("count")
    ).fillna(0, subset="before")

    def interpolate_quantile(q: float) -> Column:
        position = q * (col("total") - 1)
        lower = F.max(when(col("before") <= floor(position), col(value_col)))
        upper = F.max(when(col("before") <= ceil(position), col(value_col)))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return ranked_df.groupBy(*group_by).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def _select_row_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[Column | str],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in group_by))
    selected_df = df.groupBy(*group_by).agg(
        agg_func(value_struct, struct(*order_by)).alias("_row")
    )
    return selected_df.select(*group_by, "_row.*")


def _running_aggregate_by_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    aggregator: Aggregator,
) -> DataFrame:
    preceding_window = preceding_rows_window(group_by, order_by)
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_expr = aggregator.aggregate(value)
    return df.withColumns(
        {"before": agg_expr.over(preceding_window), "total": agg_expr.over(full_window)}
    )


def _running_aggregate_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    aggregator: Aggregator,
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same boundaries.
    ranges_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]
    partials_df = ranges_df.groupBy(*range_keys).agg(
        aggregator.aggregate(value).alias("_folded")
    )
    # Only a range's first and last group can span multiple ranges, so at most two rows per
    # shuffle partition are broadcast.
    carry_df = (
        _running_aggregate_by_window(
            partials_df, group_by, ["_range"], col("_folded"), aggregator
        )
        .withColumn("_pieces", count("*").over(Window.partitionBy(*group_by)))
        .filter(col("_pieces") > 1)
        .select(
            *range_keys, col("before").alias("_carry"), col("total").alias("_whole")
        )
    )
    partitioned_df = ranges_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    return (
        _running_aggregate_by_window(
            partitioned_df, range_keys, order_by, value, aggregator
        )
        .join(broadcast(carry_df), range_keys, "left")
        .select(
            *df.columns,
            aggregator.combine(col("_carry"), col("before")).alias("before"),
            coalesce("_whole", "total").alias("total"),
        )
    )
