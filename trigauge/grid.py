"""Sampling methods, ratios and the parameter grids used by sweeps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    explode,
    expr,
    inline,
    lit,
    when,
)

# Method names as they appear in trial logs, in tie-breaking order.
RANDOM_VERTEX = "random"
RANDOM_EDGE = "randomEdge"
RANDOM_WALK = "randomWalk"
SNOWBALL = "snowball"
WALK_WITH_JUMP = "randomWalkWithJump"
METROPOLIS_HASTINGS = "MHRW"
METHODS = (
    RANDOM_VERTEX,
    RANDOM_EDGE,
    RANDOM_WALK,
    SNOWBALL,
    WALK_WITH_JUMP,
    METROPOLIS_HASTINGS,
)

# Use literals rather than computed values: ratios are compared as doubles, and 0.1 * 3 != 0.3.
RATIOS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

DEFAULT_RATIO = 0.5
DEFAULT_SEED = 42

SETTING_KEY = ["method", "ratio"]
CELL_KEY = ["graph_id", "method", "ratio"]


class Setting(NamedTuple):
    """A sampling method and ratio pair."""

    method: str
    ratio: float


def validate_method(method: str) -> None:
    """Raise ``ValueError`` unless ``method`` exactly matches one of :data:`METHODS`."""
    if method not in METHODS:
        raise ValueError(
            f"unknown sampling method {method!r}; choose from {', '.join(METHODS)}"
        )


def validate_ratio(ratio: float) -> None:
    """Raise ``ValueError`` unless ``ratio`` is in [0, 1]."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"a sampling ratio must lie between 0 and 1, not {ratio}")


def method_rank(method: Column | str = "method") -> Column:
    """Return a method's 1-based position in :data:`METHODS`. Unknown names tie after the last."""
    method = col(method) if isinstance(method, str) else method
    return array_position(array_append(lit(list(METHODS)), method), method)


def explode_ratios(df: DataFrame, ratios: Sequence[float] = RATIOS) -> DataFrame:
    """Explode each row into one row per ratio, adding a ``ratio`` column."""
    return df.withColumn("ratio", explode(lit([float(ratio) for ratio in ratios])))


def settings_array(settings: Sequence[Setting]) -> Column:
    """Build a literal array of ``(method, ratio)`` structs."""
    for method, _ in settings:
        validate_method(method)
    structs = (
        f"named_struct('method', '{m}', 'ratio', {float(r)!r}D)" for m, r in settings
    )
    return expr(f"array({', '.join(structs)})")


@dataclass(frozen=True)
class Grid:
    """The Cartesian product of methods and ratios. A *cell* is a (graph, setting) pair."""

    methods: Sequence[str]
    ratios: Sequence[float] = RATIOS

    def __post_init__(self) -> None:
        if not self.methods or not self.ratios:
            raise ValueError("a grid needs at least one method and one ratio")
        for method in self.methods:
            validate_method(method)
        for ratio in self.ratios:
            validate_ratio(ratio)
        object.__setattr__(self, "methods", tuple(dict.fromkeys(self.methods)))
        object.__setattr__(
            self, "ratios", tuple(sorted({float(r) for r in self.ratios}))
        )

    @property
    def settings(self) -> list[Setting]:
        """The settings in run order: by ascending ratio, then by method."""
        return [
            Setting(method, ratio) for ratio in self.ratios for method in self.methods
        ]

    def cells(self, graphs: DataFrame) -> DataFrame:
        """Explode each row of ``graphs`` into one row per setting."""
        return graphs.select("*", inline(settings_array(self.settings)))

    def holds(self, method: str = "method", ratio: str = "ratio") -> Column:
        """Return a predicate matching rows whose ``method`` and ``ratio`` are in this grid."""
        return col(method).isin(*self.methods) & col(ratio).isin(*self.ratios)

    def position(self, method: str = "method", ratio: str = "ratio") -> Column:
        """Return the index of a row's setting in :attr:`settings`, or null if not in the grid."""
        ratio_idx = array_position(lit(list(self.ratios)), col(ratio)) - 1
        method_idx = array_position(lit(list(self.methods)), col(method)) - 1
        return when(
            self.holds(method, ratio), ratio_idx * len(self.methods) + method_idx
        ).cast("int")


COUNT_GRID = Grid((RANDOM_VERTEX, RANDOM_EDGE, RANDOM_WALK, SNOWBALL))
EXPORT_GRID = Grid((RANDOM_VERTEX, RANDOM_EDGE, RANDOM_WALK))
