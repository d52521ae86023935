"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trigauge.plans.skew import get_shuffle_partitions
from trigauge.plans.tasks import Batches, map_batches, ship_package

# Target size of a slice of texts, chosen so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_VALUES_PER_BLOCK = 1 << 12
_MIN_GROUPS = 10


def make_sliced_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns.

    ``func`` receives aligned Arrow slices of all the columns and returns one value per text.
    """
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*(column[span] for column in columns)), arrow_type)
            for span in _split_by_bytes(columns[0], slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_to_slices, return_type)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Like :func:`make_sliced_udf`, but ``func`` receives the texts as a list of strings."""
    udf = make_sliced_udf(
        spark, lambda texts, *args: func(decode_texts(texts), *args), return_type
    )
    # Spark would inline a deterministic UDF into every filter and projection that uses its result.
    return udf.asNondeterministic()


def text_slices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split ``batches`` into small slices and yield each with its decoded ``text`` column."""
    for batch in batches:
        for span in _split_by_bytes(batch["text"]):
            yield batch[span], decode_texts(batch["text"][span])


def batch_slices(batches: Batches, column: str, slice_bytes: int) -> Batches:
    """Split ``batches`` into slices with about ``slice_bytes`` of the binary ``column`` each."""
    return (
        batch[span]
        for batch in batches
        for span in _split_by_bytes(batch[column], slice_bytes)
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode("utf-8", "replace") if text else "" for text in encoded]


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays of the same dtype to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(rows))


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Batches], np.ndarray | None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that ``partition_func`` returns for each partition, treating None as zeros.

    The arrays are split into blocks and summed in a shuffle, so the driver collects only one array
    of ``shape`` regardless of the number of partitions.
    """
    size = math.prod(shape)
    schema = "offset long, values array<float>"

    def compute_blocks(batches: Batches) -> Iterator[list]:
        values = partition_func(batches)
        if values is not None:
            offsets = np.arange(0, size, _VALUES_PER_BLOCK)
            yield [
                offsets,
                to_list_array(np.split(values.astype(np.float32).ravel(), offsets[1:])),
            ]

    def sum_blocks(batches: Batches) -> Iterator[list]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, values in _iter_blocks(batch):
                sums[offset] = sums.get(offset, 0) + values.astype(np.float64)
        if sums:
            yield [
                list(sums),
                to_list_array([values.astype(np.float32) for values in sums.values()]),
            ]

    blocks = map_batches(df, compute_blocks, schema)
    # There are few block keys, so on a large cluster salt them and pre-aggregate for parallelism.
    num_groups = get_shuffle_partitions(df.sparkSession) // math.ceil(
        size / _VALUES_PER_BLOCK
    )
    if num_groups >= _MIN_GROUPS:
        salted = blocks.withColumn("group", spark_partition_id() % num_groups)
        blocks = map_batches(salted.repartition("offset", "group"), sum_blocks, schema)
    blocks = map_batches(blocks.repartition("offset"), sum_blocks, schema)
    total = np.zeros(size, np.float32)
    for offset, values in _iter_blocks(blocks.toArrow()):
        total[offset : offset + len(values)] = values
    return total.reshape(shape)


def _iter_blocks(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    values = (block.values.to_numpy() for block in table["values"])
    return zip(table["offset"].to_pylist(), values, strict=True)


def _split_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each under ``slice_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    bounds = [*starts.tolist(), len(texts)]
    return [slice(*endpoints) for endpoints in zip(bounds, bounds[1:], strict=False)]
