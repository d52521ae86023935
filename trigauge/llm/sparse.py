"""Sparse-dense matrix multiplication for narrow dense matrices, using only NumPy operations."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# Sized so that each batch of gathered values fits in the CPU cache.
_VALUES_PER_BATCH = 1 << 16
# Row widths are rounded up to this many significant bits, which keeps padding under 25%.
_WIDTH_BITS = 3
_CACHE_LINE_BYTES = 128

# Fixed-width sparse rows (ELLPACK format), as (column indices, values).
SparseRows = tuple[np.ndarray, np.ndarray]


def aligned_zeros(*shape: int) -> np.ndarray:
    """Return a cache-line-aligned array of zeros, so row gathers read no extra cache lines."""
    size = math.prod(shape)
    buffer = np.zeros(size + _CACHE_LINE_BYTES, np.float32)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[start : start + size].reshape(shape)


def sparse_product(
    groups: Sequence[SparseRows], matrix: np.ndarray, out: np.ndarray
) -> None:
    """Multiply the stacked rows of ``groups`` by ``matrix``, into the first rows of ``out``."""
    offset = 0
    for columns, values in groups:
        group_out = out[offset : offset + len(columns), None]
        offset = offset + len(columns)
        multiply = np.matmul if columns.shape[1] > 1 else np.multiply
        batch_size = max(1, _VALUES_PER_BATCH // (columns.shape[1] * matrix.shape[1]))
        for start in range(0, len(columns), batch_size):
            batch = slice(start, start + batch_size)
            gathered = matrix.take(columns[batch], axis=0, mode="clip")
            multiply(values[batch, None], gathered, out=group_out[batch])


def add_rows(matrix: np.ndarray, indices: np.ndarray, out: np.ndarray) -> None:
    """Add ``matrix[indices]`` to ``out`` in place, in batches to avoid a full-size temporary."""
    batch_size = max(1, _VALUES_PER_BATCH // matrix.shape[1])
    for start in range(0, len(indices), batch_size):
        batch = slice(start, start + batch_size)
        out[batch] += matrix.take(indices[batch], axis=0)


def transpose_rows(rows: SparseRows, size: int) -> tuple[list[SparseRows], np.ndarray]:
    """Transpose a sparse matrix that has ``size`` columns.

    Returns the transposed row groups and each column's row index in the :func:`sparse_product`
    output. Columns with similar nonzero counts are padded to the same width so they can be
    multiplied together. Empty columns are omitted and map to the index after the last row.
    """
    columns, values = rows
    nonzero = np.flatnonzero(values != 0)
    keys = columns.take(nonzero)
    nonzero = nonzero.take(
        np.argsort(keys.astype(np.min_scalar_type(size)), kind="stable")
    )
    counts = np.bincount(keys, minlength=size)
    steps = 1 << np.maximum(np.frexp(counts)[1] - _WIDTH_BITS, 0)
    widths = -(-counts // steps) * steps
    order = np.argsort(widths, kind="stable")[size - np.count_nonzero(counts) :]
    out_rows = np.full(size, len(order))
    starts = np.zeros(size, np.intp)
    out_rows[order], starts[order] = (
        np.arange(len(order)),
        np.cumsum(widths[order]) - widths[order],
    )

    slots = np.arange(len(nonzero)) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )
    indices = np.zeros(widths.sum(), np.intp)
    data = np.zeros(widths.sum(), np.float32)
    indices[slots], data[slots] = nonzero // columns.shape[1], values.take(nonzero)
    groups, end = [], 0
    for width, count in zip(*np.unique(widths[order], return_counts=True), strict=True):
        span = slice(end, end + width * count)
        end = end + width * count
        groups.append(
            (indices[span].reshape(count, width), data[span].reshape(count, width))
        )
    return groups, out_rows
