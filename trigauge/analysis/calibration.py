"""Calibrate the triangle retention rate of each sampling setting and estimate triangle counts.

Walk samplers have no closed-form retention rate, so it is measured on graphs whose exact count is
known. ``rho`` is a setting's mean retention, and ``result / rho`` estimates the triangle count.
``measured`` arguments are trials from :func:`trigauge.analysis.trials.measure_trials`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    lit,
    log,
    lower,
    regr_intercept,
    regr_slope,
    rint,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    trim,
    try_divide,
    when,
)

from trigauge.grid import CELL_KEY, RANDOM_VERTEX, SETTING_KEY
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import lookup, materialize_unless_small

UNKNOWN_FAMILY = "unknown"

# Size-normalized graph properties, as (numerator, denominator) column pairs.
PROPERTY_RATIOS = {
    "edges_per_vertex": ("num_edges", "num_vertices"),
    "multiplicity": ("num_edges", "simple_edges"),
    "hub_share": ("max_degree", "num_edges"),
    "sink_share": ("sinks", "num_vertices"),
}

_QUANTIZATION_STEP = 2.0**-20


def calibrate(measured: DataFrame) -> DataFrame:
    """Compute ``runs``, ``usable_trials``, ``rho`` and ``rho_sd`` for each setting.

    ``rho`` is the unweighted mean retention, and ``rho_sd`` is the sample standard deviation.
    """
    return measured.groupBy(*SETTING_KEY).agg(
        count("*").alias("runs"),
        count("result_ratio").alias("usable_trials"),
        avg("result_ratio").alias("rho"),
        stddev_samp("result_ratio").alias("rho_sd"),
    )


def theoretical_retention(calibration: DataFrame) -> DataFrame:
    """Add ``ratio_cubed`` for random vertex sampling, the only method where it always applies."""
    ratio_cubed = when(col("method") == RANDOM_VERTEX, F.pow("ratio", 3))
    return calibration.withColumn("ratio_cubed", ratio_cubed)


def attach_rho(trials: DataFrame, calibration: DataFrame | None = None) -> DataFrame:
    """Left-join each setting's ``rho``, calibrating on ``trials`` by default.

    The default is in-sample and slightly optimistic; :func:`held_out_estimates` avoids this bias.
    """
    calibration = calibrate(trials) if calibration is None else calibration
    return lookup(
        trials,
        materialize_unless_small(calibration.select(*SETTING_KEY, "rho")),
        SETTING_KEY,
        "left",
    )


def estimate_triangles(trials: DataFrame, rho_col: str = "rho") -> DataFrame:
    """Add ``estimate``, the estimated triangle count of the full graph."""
    return trials.withColumn("estimate", try_divide("result", rho_col))


def held_out_estimates(measured: DataFrame) -> DataFrame:
    """Add the leave-one-graph-out retention ``rho_others`` and the resulting ``estimate``.

    Each graph's contribution is subtracted from the setting's totals to avoid refitting per graph.
    """
    cell_totals = materialize(
        measured.groupBy(*CELL_KEY).agg(
            coalesce(F.sum("result_ratio"), lit(0.0)).alias("own_sum"),
            count("result_ratio").alias("own_count"),
        )
    )
    # Integer multiples of a power of two add and subtract exactly. The coarse/fine split avoids
    # catastrophic cancellation when one graph dominates its setting's total.
    coarse = rint(col("own_sum") / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    fine = col("own_sum") - coarse
    setting_totals = cell_totals.groupBy(*SETTING_KEY).agg(
        F.sum(coarse).alias("coarse"),
        F.sum(fine).alias("fine"),
        F.sum("own_count").alias("count"),
    )
    held_out_sum = (col("coarse") - coarse) + (col("fine") - fine)
    held_out_rho = try_divide(held_out_sum, col("count") - col("own_count"))
    rho_by_cell = lookup(
        cell_totals, materialize_unless_small(setting_totals), SETTING_KEY
    ).select(*CELL_KEY, held_out_rho.alias("rho_others"))
    return estimate_triangles(lookup(measured, rho_by_cell, CELL_KEY), "rho_others")


def calibrate_by_family(measured: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute ``usable_trials``, ``rho`` and ``bias`` versus all graphs, per family and setting.

    Family labels are entered manually, so they are trimmed and lowercased before grouping.
    """
    normalized_family = lower(trim("family"))
    families = properties.select(
        "graph_id", when(normalized_family != "", normalized_family).alias("family")
    )
    family_totals = materialize_unless_small(
        lookup(measured.dropna(subset="result_ratio"), families, ["graph_id"], "left")
        .fillna(UNKNOWN_FAMILY, subset="family")
        .groupBy("family", *SETTING_KEY)
        .agg(count("*").alias("usable_trials"), F.sum("result_ratio").alias("retained"))
    )
    pooled_rho = F.sum("retained") / F.sum("usable_trials")
    pooled_calibration = family_totals.groupBy(*SETTING_KEY).agg(
        pooled_rho.alias("common_rho")
    )
    rho = col("retained") / col("usable_trials")
    return lookup(family_totals, pooled_calibration, SETTING_KEY).select(
        "family",
        *SETTING_KEY,
        "usable_trials",
        rho.alias("rho"),
        try_divide(rho, "common_rho").alias("bias"),
    )


def retention_curves(measured: DataFrame, order: str = "trial_no") -> DataFrame:
    """Collect sorted ``ratios`` and matching ``result_ratios`` to plot per graph and method."""
    points = sort_array(collect_list(struct("ratio", order, "result_ratio")))
    curves = measured.groupBy("graph_id", "method").agg(points.alias("points"))
    return curves.select(
        "graph_id",
        "method",
        col("points.ratio").alias("ratios"),
        col("points.result_ratio").alias("result_ratios"),
    )


def fit_retention_exponent(trials: DataFrame) -> DataFrame:
    """Fit the power law ``result = count_at_one * ratio ** exponent`` per graph and method.

    Uses log-log least-squares regression on the ``points`` with a positive result and ratio, and
    requires two distinct ratios. ``count_at_one`` estimates the triangle count without calibration.
    """
    x, y = log("ratio"), log("result")
    return (
        trials.filter((col("result") > 0) & (col("ratio") > 0))
        .groupBy("graph_id", "method")
        .agg(
            count("*").alias("points"),
            regr_slope(y, x).alias("exponent"),
            exp(regr_intercept(y, x)).alias("count_at_one"),
            _has_variation(col("ratio")).alias("has_slope"),
        )
        .filter("has_slope")
        .drop("has_slope")
    )


def retention_property_correlation(
    measured: DataFrame, properties: DataFrame
) -> DataFrame:
    """Compute the Pearson ``correlation`` with retention per setting and ``property``.

    ``pairs`` counts the observations where both values are non-null.
    """
    property_ratios = properties.select(
        "graph_id",
        *(
            try_divide(*operands).alias(name)
            for name, operands in PROPERTY_RATIOS.items()
        ),
    )
    long_form = lookup(measured, property_ratios, ["graph_id"], "left").unpivot(
        [*SETTING_KEY, "result_ratio"], list(PROPERTY_RATIOS), "property", "value"
    )
    is_complete_pair = col("result_ratio").isNotNull() & col("value").isNotNull()
    x = when(is_complete_pair, col("value"))
    y = when(is_complete_pair, col("result_ratio"))
    # Spark's corr fails on a constant column in ANSI mode.
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return long_form.groupBy(*SETTING_KEY, "property").agg(
        count(x).alias("pairs"),
        when(_has_variation(x) & _has_variation(y), pearson).alias("correlation"),
    )


def _has_variation(value: Column) -> Column:
    return F.min(value) < F.max(value)
