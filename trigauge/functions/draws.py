"""Deterministic pseudorandom draws, computed by hashing a seed and key columns.

``rand()`` depends on partitioning and row order, so a retried task may produce different values.
A hash-based draw returns the same value on every evaluation. The draws for an edge's endpoints
can therefore be computed without a join, and samples at increasing ratios are nested.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, log1p, shiftrightunsigned, xxhash64

Key = Column | str | int

_MANTISSA_BITS = 53


def keyed_hash(seed: int, namespace: str, *keys: Key) -> Column:
    """Return a 64-bit hash of integer ``keys``. Different namespaces give independent hashes."""
    return xxhash64(lit(f"{namespace}:{seed}"), *(_as_long(key) for key in keys))


def uniform(seed: int, namespace: str, *keys: Key) -> Column:
    """Return a deterministic uniform draw from ``[0, 1)``."""
    bits = shiftrightunsigned(keyed_hash(seed, namespace, *keys), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def exponential(seed: int, namespace: str, *keys: Key) -> Column:
    """Return a deterministic exponential draw with mean 1.

    Given items with weights ``w``, taking the smallest ``exponential / w`` selects each item with
    probability proportional to its weight (Efraimidis and Spirakis, 2006). This reduces weighted
    sampling to a ``min``, which Spark partially aggregates before the shuffle.
    """
    return -log1p(-uniform(seed, namespace, *keys))


def _as_long(key: Key) -> Column:
    """Cast ``key`` to long, because Spark hashes 32-bit and 64-bit integers differently."""
    return (col(key) if isinstance(key, str) else lit(key)).cast("long")
