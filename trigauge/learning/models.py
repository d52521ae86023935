"""Models that predict a graph's best setting, and a setting's retention and counting time.

All three cover the settings in the counting grid. Training returns held-out predictions, metrics
for the model and a baseline, and a model fitted on all the data that can be saved for new graphs.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Generic, NamedTuple, Protocol, Self, TypeVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
)

from trigauge.analysis.calibration import attach_rho, estimate_triangles
from trigauge.analysis.trials import clean_trials
from trigauge.grid import (
    COUNT_GRID,
    DEFAULT_SEED,
    RANDOM_VERTEX,
    SETTING_KEY,
    Setting,
    settings_array,
)
from trigauge.learning.features import GraphEncoder, cross_with_setting
from trigauge.learning.validation import cross_fit, fit
from trigauge.plans.scratch import create_local_table, materialize
from trigauge.plans.skew import lookup, materialize_unless_small
from trigauge.sources.store import Output, resolve_read_paths

logger = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class GraphModel(ABC):
    """A fitted predictor and the graph encoder it was trained with."""

    encoder: GraphEncoder
    predictor: Transformer

    def predict(self, df: DataFrame) -> DataFrame:
        """Add prediction columns to a DataFrame that contains the graph property columns."""
        predictions = self.predictor.transform(self._features(self.encoder, df))
        return predictions.select(
            *df.columns, *(c.alias(n) for n, c in self._outputs().items())
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new ``folder``."""
        self.predictor.save(f"{folder}/{type(self).__name__}")
        encoder_rows = [(self.encoder.family_slots,)]
        create_local_table(spark, encoder_rows, "family_slots int").write.parquet(
            f"{folder}/encoder"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model last saved to ``path`` by :meth:`write` or :meth:`Training.save`."""
        (folder,) = resolve_read_paths(spark, path)
        family_slots = spark.read.parquet(f"{folder}/encoder").first().family_slots
        predictor = DefaultParamsReader.loadParamsInstance(
            f"{folder}/{cls.__name__}", spark
        )
        return cls(GraphEncoder(family_slots), predictor)

    @classmethod
    def _cross_fit(
        cls,
        encoder: GraphEncoder,
        df: DataFrame,
        estimator: Estimator,
        default: float,
        seed: int,
    ) -> tuple[Self, DataFrame]:
        predictor, held_out = cross_fit(
            estimator, cls._features(encoder, df), default, seed
        )
        held_out = held_out.withColumns(cls._outputs()).drop("prediction")
        return cls(encoder, predictor), materialize(held_out)

    @staticmethod
    def _features(encoder: GraphEncoder, df: DataFrame) -> DataFrame:
        encoded = encoder.encode(df, "_graph")
        return cross_with_setting(encoded, "_graph", "features").drop("_graph")

    @staticmethod
    @abstractmethod
    def _outputs() -> dict[str, Column]:
        """Return the model's output columns as expressions over the ``prediction`` column."""


class Writable(Protocol):
    """A model that can be saved."""

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new ``folder``."""


M = TypeVar("M", bound=Writable)


class Training(NamedTuple, Generic[M]):
    """A ``model`` fitted on all graphs, ``held_out`` predictions and a row of ``quality`` metrics."""

    model: M
    held_out: DataFrame
    quality: DataFrame

    def save(self, path: str) -> None:
        """Save the model and its evaluation metrics to ``path``, and log the metrics."""
        spark = self.quality.sparkSession
        metrics = self.quality.first()
        logger.info("%s, held out: %s", type(self.model).__name__, metrics.asDict())
        with Output(spark, path).replacement() as commit:
            self.model.write(spark, commit.path)
            create_local_table(spark, [metrics], self.quality.schema).write.json(
                f"{commit.path}/quality"
            )


class BestSettingModel(GraphModel):
    """Predicts ``predicted_method`` and ``predicted_ratio`` by multinomial logistic regression."""

    _WITHOUT_EVIDENCE = float(COUNT_GRID.settings.index(Setting(RANDOM_VERTEX, 0.9)))

    @classmethod
    def fit(cls, labelled: DataFrame, encoder: GraphEncoder = GraphEncoder()) -> Self:
        """Fit the same model as :meth:`train`, skipping cross-validation."""
        examples = cls._features(encoder, cls._with_label(labelled))
        return cls(
            encoder, fit(_build_softmax_regression(), examples, cls._WITHOUT_EVIDENCE)
        )

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        seed: int = DEFAULT_SEED,
        encoder: GraphEncoder = GraphEncoder(),
    ) -> Training[Self]:
        """Train on graph properties with nullable ``best_method`` and ``best_ratio`` labels.

        The baseline always predicts the most frequent best setting.
        """
        model, held_out = cls._cross_fit(
            encoder,
            cls._with_label(labelled),
            _build_softmax_regression(),
            cls._WITHOUT_EVIDENCE,
            seed,
        )
        is_correct = (col("predicted_method") == col("best_method")) & (
            col("predicted_ratio") == col("best_ratio")
        )
        by_label = held_out.dropna(subset="best_method").groupBy(
            "best_method", "best_ratio"
        )
        metrics = by_label.agg(
            count("*").alias("all"), count_if(is_correct).alias("right")
        ).agg(
            F.sum("all").alias("graphs"),
            (F.sum("right") / F.sum("all")).alias("model_accuracy"),
            (F.max("all") / F.sum("all")).alias("baseline_accuracy"),
        )
        return Training(model, held_out, metrics)

    @staticmethod
    def _with_label(labelled: DataFrame) -> DataFrame:
        setting_index = COUNT_GRID.position("best_method", "best_ratio")
        return labelled.withColumn("label", setting_index.cast("double"))

    @staticmethod
    def _features(encoder: GraphEncoder, df: DataFrame) -> DataFrame:
        return encoder.encode(df, "features")

    @staticmethod
    def _outputs() -> dict[str, Column]:
        setting = get(
            settings_array(COUNT_GRID.settings), col("prediction").cast("int")
        )
        return {
            "predicted_method": setting["method"],
            "predicted_ratio": setting["ratio"],
        }


class RetentionModel(GraphModel):
    """Predicts ``predicted_rho`` from graph properties, a ``method`` and a ``ratio``.

    Uses ridge regression on the log-odds that a triangle is retained. Estimates divide by the
    prediction, and log-odds keep the relative error small when retention is very low.
    """

    # Corresponds to retention rates from 2e-9 to 0.99.
    _LOG_ODDS_RANGE = (-20.0, 4.6)
    # Trials with fewer expected triangles than this are mostly noise, so they are down-weighted.
    _TRIANGLES_FOR_FULL_WEIGHT = 30

    @classmethod
    def train(
        cls,
        properties: DataFrame,
        measured: DataFrame,
        seed: int = DEFAULT_SEED,
        encoder: GraphEncoder = GraphEncoder(),
    ) -> Training[Self]:
        """Train on measured trials. The baseline, ``baseline_rho``, is the per-setting mean."""
        valid_trials = measured.filter(COUNT_GRID.holds() & (col("exact_count") > 0))
        exact = col("exact_count")
        # A result above the exact count means a count is wrong, so clamp the ratio.
        # Smoothing by 0.5 keeps the log-odds finite.
        retained = exact * _clamp(col("result_ratio"), 0.0, 1.0)
        log_odds = _clamp(
            log((retained + 0.5) / (exact - retained + 0.5)), *cls._LOG_ODDS_RANGE
        )
        weight = _clamp(
            exact * col("ratio") ** 3 / cls._TRIANGLES_FOR_FULL_WEIGHT, 0.0, 1.0
        )
        examples = lookup(valid_trials, properties, ["graph_id"])
        examples = examples.withColumns({"label": log_odds, "weight": weight})
        estimator = _build_ridge_regression().setWeightCol("weight")
        model, held_out = cls._cross_fit(encoder, examples, estimator, 0.0, seed)
        held_out = estimate_triangles(
            attach_rho(held_out), "predicted_rho"
        ).withColumnsRenamed({"result_ratio": "retention", "rho": "baseline_rho"})
        metrics = held_out.agg(
            count("*").alias("trials"),
            avg(F.abs(col("predicted_rho") - col("retention"))).alias("model_error"),
            avg(F.abs(col("baseline_rho") - col("retention"))).alias("baseline_error"),
        )
        return Training(model, held_out, metrics)

    @staticmethod
    def _outputs() -> dict[str, Column]:
        log_odds = _clamp(col("prediction"), *RetentionModel._LOG_ODDS_RANGE)
        return {"predicted_rho": 1 / (1 + exp(-log_odds))}


class CountTimeModel(GraphModel):
    """Predicts counting time, ``predicted_seconds``, by ridge regression on log seconds."""

    # Keeps predictions positive and finite for properties far outside the training distribution.
    _LOG_SECONDS_RANGE = (-20.0, 30.0)

    @classmethod
    def train(
        cls,
        properties: DataFrame,
        trials: DataFrame,
        seed: int = DEFAULT_SEED,
        encoder: GraphEncoder = GraphEncoder(),
    ) -> Training[Self]:
        """Train on trials. The baseline, ``baseline_seconds``, is the per-setting geometric mean."""
        valid_trials = clean_trials(trials).filter(
            COUNT_GRID.holds() & (col("count_seconds") > 0)
        )
        log_seconds = log("count_seconds")
        examples = lookup(valid_trials, properties, ["graph_id"]).withColumn(
            "label", log_seconds
        )
        model, held_out = cls._cross_fit(
            encoder, examples, _build_ridge_regression(), 0.0, seed
        )
        baselines = held_out.groupBy(*SETTING_KEY).agg(
            exp(avg(log_seconds)).alias("baseline_seconds")
        )
        held_out = lookup(held_out, materialize_unless_small(baselines), SETTING_KEY)
        metrics = held_out.agg(
            count("*").alias("trials"),
            avg(F.abs(log("predicted_seconds") - log_seconds)).alias("model_log_error"),
            avg(F.abs(log("baseline_seconds") - log_seconds)).alias(
                "baseline_log_error"
            ),
        )
        return Training(model, held_out, metrics)

    @staticmethod
    def _outputs() -> dict[str, Column]:
        log_seconds = _clamp(col("prediction"), *CountTimeModel._LOG_SECONDS_RANGE)
        return {"predicted_seconds": exp(log_seconds)}


def _build_softmax_regression() -> LogisticRegression:
    """Build a classifier with strong regularisation and few iterations, since labels are noisy."""
    return LogisticRegression(family="multinomial", regParam=0.03, maxIter=20)


def _build_ridge_regression() -> LinearRegression:
    """Build a ridge regression with the normal equation solver, which scans the data only once."""
    return LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
