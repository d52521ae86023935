"""Column expression helpers shared by the readers, operators and analysis modules."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    getbit,
    lit,
    shiftright,
    when,
)

MASK_BITS = 63


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression, for use in ``select`` or ``withColumn``.

    Spark inlines a regular column's expression into every filter that references it. Generator
    output is not inlined, so an expensive expression is evaluated only once per row.
    """
    return explode(array(value))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return coalesce(F.abs(value) < math.inf, lit(False))


def pairs_among(count: Column) -> Column:
    """Compute the number of unordered pairs (``count`` choose 2) using integer arithmetic."""
    return shiftright(count, 1) * (count - 1 + count % 2)


def bit_mask(conditions: Sequence[Column]) -> Column:
    """Pack conditions into a long whose bit ``i`` is set where ``conditions[i]`` is true."""
    if not 0 < len(conditions) <= MASK_BITS:
        raise ValueError(
            f"a mask holds 1 to {MASK_BITS} conditions, not {len(conditions)}"
        )
    bits = (
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long"))


def has_bit(mask: Column | str, bit: Column | int) -> Column:
    """Check whether the bit at position ``bit`` is set in ``mask``."""
    return getbit(mask, lit(bit)) == 1
