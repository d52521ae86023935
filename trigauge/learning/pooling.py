"""Pool all of a graph's trials into a single estimate with a prediction interval.

The error of calibrated counts varies 100x between settings, so an unweighted mean is dominated by
the noisiest ones. Each trial is instead weighted by its setting's precision on historical graphs.
The interval width is calibrated to reach the target coverage of those graphs' true counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
)

from trigauge.functions.draws import uniform
from trigauge.grid import CELL_KEY, DEFAULT_SEED, SETTING_KEY
from trigauge.learning.models import Training
from trigauge.plans.concurrency import run_concurrently
from trigauge.plans.ordered import exact_quantiles
from trigauge.plans.scratch import create_local_table, materialize
from trigauge.plans.skew import lookup, materialize_unless_small
from trigauge.sources.store import resolve_read_paths

COVERAGE = 0.9

# Independent errors would call for inverse-variance weighting (power 2). Errors within a graph are
# correlated, so noisy trials need to be down-weighted further.
_WEIGHT_POWER = 3
_HELD_OUT_FRACTION = 0.25


@dataclass(frozen=True)
class PooledCalibration:
    """Per-setting ``rho`` and relative ``spread``, and the interval ``width`` in units of spread."""

    settings: DataFrame
    width: float

    @classmethod
    def fit(cls, measured: DataFrame, coverage: float = COVERAGE) -> Self:
        """Calibrate on measured trials, targeting the given interval ``coverage``."""
        settings = materialize(
            _calibrate_settings(measured.dropna(subset="result_ratio"))
        )
        pooled = _pool_estimates(measured, settings).join(
            _true_counts(measured), "graph_id"
        )
        residual = F.abs(log1p("estimate") - log1p("exact_count")) / col("spread")
        residuals = pooled.select(lit(0).alias("all"), residual.alias("miss"))
        quantile_row = exact_quantiles(
            materialize(residuals), ["all"], "miss", {"width": coverage}
        ).first()
        return cls(settings, quantile_row.width if quantile_row else 1.0)

    @classmethod
    def train(cls, measured: DataFrame, seed: int = DEFAULT_SEED) -> Training[Self]:
        """Fit on all graphs, and evaluate a separate fit on a 75/25 train/test split by graph.

        The baseline is the unweighted mean of a graph's calibrated counts.
        """
        measured = materialize(
            measured.select(*CELL_KEY, "result", "exact_count", "result_ratio")
        )
        is_held_out = uniform(seed, "pooling", "graph_id") < _HELD_OUT_FRACTION
        fit_tasks = (
            partial(cls.fit, df) for df in (measured, measured.filter(~is_held_out))
        )
        final_model, eval_model = run_concurrently(measured.sparkSession, fit_tasks)
        held_out = eval_model.estimate(measured.filter(is_held_out)).join(
            _true_counts(measured), "graph_id"
        )
        exact = col("exact_count")
        metrics = held_out.agg(
            count("estimate").alias("graphs"),
            percentile_approx(F.abs(col("estimate") / exact - 1), 0.5).alias(
                "model_error"
            ),
            percentile_approx(F.abs(col("baseline") / exact - 1), 0.5).alias(
                "baseline_error"
            ),
            avg(exact.between(col("low"), col("high")).cast("int")).alias("coverage"),
        )
        return Training(final_model, held_out, metrics)

    def estimate(self, trials: DataFrame) -> DataFrame:
        """Return each graph's ``runs``, ``estimate``, ``low`` and ``high`` bounds, and ``baseline``.

        All but ``runs`` are null if none of the graph's settings retained a triangle in calibration.
        """
        margin = exp(self.width * col("spread"))
        estimate = col("estimate")
        return _pool_estimates(trials, self.settings).select(
            "graph_id",
            "runs",
            "estimate",
            (estimate - least((estimate + 1) * (1 - 1 / margin), estimate)).alias(
                "low"
            ),
            (estimate + (estimate + 1) * (margin - 1)).alias("high"),
            "baseline",
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the calibration to a new ``folder``."""
        self.settings.write.parquet(f"{folder}/settings")
        create_local_table(spark, [(self.width,)], "width double").write.parquet(
            f"{folder}/interval"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the calibration last saved to ``path`` by :meth:`write` or :meth:`Training.save`."""
        (folder,) = resolve_read_paths(spark, path)
        width = spark.read.parquet(f"{folder}/interval").first().width
        return cls(spark.read.parquet(f"{folder}/settings"), width)


def _calibrate_settings(measured: DataFrame) -> DataFrame:
    """Compute ``rho``, ``spread`` and the unclamped ``mean_rho`` for settings that retain triangles."""
    # Retention above 1 means the exact count is wrong. Cap both retention and relative error at 100%.
    retention = least(F.abs("result_ratio"), lit(1.0))
    means = measured.groupBy(*SETTING_KEY).agg(
        avg("result_ratio").alias("mean_rho"), avg(retention).alias("rho")
    )
    relative_error = least(F.abs(retention / col("rho") - 1), lit(1.0))
    # Add one pseudo-observation with 100% error so that settings with few trials don't look precise.
    spread = ((F.sum(relative_error) + 1) / (count("*") + 1)).alias("spread")
    joined = lookup(
        measured,
        materialize_unless_small(means.filter(col("mean_rho") != 0)),
        SETTING_KEY,
    )
    return joined.groupBy(*means.columns).agg(spread)


def _pool_estimates(trials: DataFrame, settings: DataFrame) -> DataFrame:
    weight = col("spread") ** -_WEIGHT_POWER
    calibrated = greatest("result", lit(0)) / col("rho")
    by_graph = lookup(
        trials.select(*CELL_KEY, "result"), settings, SETTING_KEY, "left"
    ).groupBy("graph_id")
    return by_graph.agg(
        count("*").alias("runs"),
        (F.sum(weight * calibrated) / F.sum(weight)).alias("estimate"),
        (F.sum(weight * col("spread")) / F.sum(weight)).alias("spread"),
        avg(col("result") / col("mean_rho")).alias("baseline"),
    )


def _true_counts(measured: DataFrame) -> DataFrame:
    return (
        measured.filter(col("exact_count") > 0)
        .select("graph_id", "exact_count")
        .distinct()
    )
