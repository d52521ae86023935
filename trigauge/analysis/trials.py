"""Clean and filter trials, and join them to their graphs' baselines.

A *trial* samples one graph with one setting and counts the sample's triangles. Its columns are
``graph_id, method, ratio, result``, and usually ``count_seconds`` and ``sample_seconds``.

Throughout the analysis, a missing operand or a zero divisor yields null without dropping the row.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, try_divide

from trigauge.functions.general import is_finite
from trigauge.plans.skew import lookup


def is_complete(trials: DataFrame) -> Column:
    """Return a predicate matching rows of ``trials`` with no null, NaN or infinite values."""
    checks = (
        (
            is_finite(col_name)
            if dtype in ("double", "float")
            else col(col_name).isNotNull()
        )
        for col_name, dtype in trials.dtypes
    )
    return reduce(operator.and_, checks)


def clean_trials(trials: DataFrame) -> DataFrame:
    """Drop failed and partially written trials, keeping reruns and duplicates."""
    return trials.filter(is_complete(trials))


def select_trials(
    trials: DataFrame,
    methods: Collection[str] | None = None,
    ratios: Collection[float] | None = None,
    graph_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return the trials matching all given filters. Method names and ratios must match exactly."""
    for col_name, allowed_values in (
        ("method", methods),
        ("ratio", ratios),
        ("graph_id", graph_ids),
    ):
        if allowed_values is not None:
            trials = trials.filter(col(col_name).isin(list(allowed_values)))
    return trials


def combine_trials(*tables: DataFrame) -> DataFrame:
    """Union trial tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_complete_trials(
    tables: Sequence[DataFrame],
    methods: Collection[str] | None = None,
    ratios: Collection[float] | None = None,
    graph_ids: Collection[int] | None = None,
) -> DataFrame:
    """Union one or more tables and return the complete trials matching all given filters."""
    return select_trials(
        clean_trials(combine_trials(*tables)), methods, ratios, graph_ids
    )


def latest_full_times(
    runs: DataFrame, order: str = "run_no", seconds: str = "full_seconds"
) -> DataFrame:
    """Return the latest finite full-graph counting time for each graph as ``full_seconds``."""
    valid_runs = runs.filter(is_finite(seconds))
    return valid_runs.groupBy("graph_id").agg(
        max_by(seconds, order).alias("full_seconds")
    )


def attach_baselines(
    trials: DataFrame, counts: DataFrame | None = None, times: DataFrame | None = None
) -> DataFrame:
    """Left-join each graph's ``exact_count``, ``full_seconds`` or both; missing values are null.

    ``counts`` may contain duplicate rows. ``times`` has one row per graph, as returned by
    :func:`latest_full_times`.
    """
    baselines = []
    if counts is not None:
        baselines.append(counts.select("graph_id", "exact_count"))
    if times is not None:
        baselines.append(times.select("graph_id", "full_seconds"))
    if not baselines:
        return trials
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), baselines
    )
    baselines_by_graph = combined.groupBy("graph_id").agg(
        *(F.max(c).alias(c) for c in combined.columns[1:])
    )
    return lookup(trials, baselines_by_graph, ["graph_id"], "left")


def result_ratio(trials: DataFrame) -> DataFrame:
    """Add ``result_ratio``, the *retention*: the fraction of a graph's triangles in the sample."""
    return trials.withColumn("result_ratio", try_divide("result", "exact_count"))


def measure_trials(
    trials: DataFrame, counts: DataFrame, times: DataFrame | None = None
) -> DataFrame:
    """Return the complete trials with their baselines and retention, ready for calibration."""
    return result_ratio(attach_baselines(clean_trials(trials), counts, times))
