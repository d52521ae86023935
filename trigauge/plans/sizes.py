"""Estimates of a table's on-disk and in-memory size.

Spark plans joins using the size of a table's source files. Parquet can compress sorted ids and
repeated values 100-fold, so a table that is small on disk may not fit in memory. Before a table is
broadcast, the uncompressed size of each Parquet source is therefore measured once and cached.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Maximum uncompressed size of a broadcast table, as a multiple of the broadcast threshold.
UNCOMPRESSED_SIZE_FACTOR = 8

# Upper bound on Parquet compression for rows with distinct keys. Lets tiny tables skip measurement.
_MAX_COMPRESSION_RATIO = 2048
_WORD_BYTES = 8
_SIZE_CACHE_ENTRIES = 256
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def estimate_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for ``table``, which Spark uses to plan joins."""
    return _get_plan_bytes(table._jdf.queryExecution().optimizedPlan())


def estimate_uncompressed_bytes(table: DataFrame) -> float:
    """Scale :func:`estimate_bytes` by the highest compression ratio of any file or cache source."""
    spark = table.sparkSession
    plan = table._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    compression_ratio = 1.0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().toString() == "parquet"
        ):
            paths = leaf.relation().location().rootPaths()
            schema = leaf.schema()
            stored = _ParquetTableKey(
                paths.mkString("\n"), schema.json(), _get_plan_bytes(leaf), spark, leaf
            )
            compression_ratio = max(
                compression_ratio,
                _measure_uncompressed_bytes(stored) / max(stored.file_bytes, 1),
            )
        elif (
            leaf.nodeName() == "InMemoryRelation"
            and leaf.stats().rowCount().isDefined()
        ):
            num_values = int(str(leaf.stats().rowCount().get())) * leaf.output().size()
            compression_ratio = max(
                compression_ratio,
                num_values * _WORD_BYTES / max(_get_plan_bytes(leaf), 1),
            )
    return _get_plan_bytes(plan) * compression_ratio


def is_auto_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark would broadcast ``table`` automatically."""
    return estimate_bytes(table) <= _get_broadcast_threshold(table.sparkSession)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` :func:`is_auto_broadcastable` and within the uncompressed limit."""
    size = estimate_bytes(table)
    threshold = _get_broadcast_threshold(table.sparkSession)
    if size > threshold:
        return False
    max_bytes = threshold * UNCOMPRESSED_SIZE_FACTOR
    return (
        size * _MAX_COMPRESSION_RATIO <= max_bytes
        or estimate_uncompressed_bytes(table) <= max_bytes
    )


@dataclass(frozen=True)
class _ParquetTableKey:
    """Cache key for a Parquet table. A change in file size produces a different key."""

    paths: str
    schema: str
    file_bytes: int
    spark: SparkSession = field(compare=False)
    relation: object = field(compare=False)


@lru_cache(_SIZE_CACHE_ENTRIES)
def _measure_uncompressed_bytes(stored: _ParquetTableKey) -> int:
    """Sum the byte sizes of all values. Fixed-width columns require reading only file footers."""
    spark = stored.spark
    jvm_dataset = spark._jvm.org.apache.spark.sql.classic.Dataset
    df = DataFrame(jvm_dataset.ofRows(spark._jsparkSession, stored.relation), spark)
    df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    column_sizes = (
        _value_bytes(col(column.name), column.dataType) for column in df.schema
    )
    return df.agg(F.sum(sum(column_sizes, lit(0)))).collect()[0][0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate size as one word per value, including nested ones, plus string and binary bytes."""
    word_bytes = lit(_WORD_BYTES).cast("long")
    if not isinstance(data_type, _VARIABLE_WIDTH_TYPES):
        return word_bytes
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_bytes(value[subfield.name], subfield.dataType)
                for subfield in data_type
            ),
            word_bytes,
        )
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if not isinstance(data_type, ArrayType):
        return word_bytes + zeroifnull(octet_length(value))
    if not isinstance(data_type.elementType, _VARIABLE_WIDTH_TYPES):
        return word_bytes + word_bytes * zeroifnull(array_size(value))
    total_bytes = aggregate(
        value, word_bytes, lambda acc, x: acc + _value_bytes(x, data_type.elementType)
    )
    return coalesce(total_bytes, word_bytes)


def _get_plan_bytes(plan: object) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
