"""Estimate triangle counts for new graphs using measurements from previous studies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trigauge.analysis.calibration import attach_rho, calibrate, estimate_triangles
from trigauge.analysis.scoring import label_with_best_setting
from trigauge.graph import Graph
from trigauge.grid import (
    CELL_KEY,
    DEFAULT_RATIO,
    DEFAULT_SEED,
    RANDOM_WALK,
    SNOWBALL,
    Grid,
)
from trigauge.learning.models import BestSettingModel
from trigauge.operators.profiles import graph_properties
from trigauge.operators.structure import num_edges
from trigauge.operators.sweeps import sample_each_its_own_way, sweep_triangle_counts
from trigauge.operators.triangles import triangle_count
from trigauge.plans.scratch import materialize
from trigauge.sources.store import Output, resolve_read_paths


def calibrated_estimates(
    graph: Graph,
    calibration: DataFrame,
    methods: Sequence[str] = (RANDOM_WALK, SNOWBALL),
    ratio: float = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the sample triangle count (``result``), ``rho`` and ``estimate`` per graph and method.

    A walk's retention rate depends on the graph, so accuracy depends on how closely these graphs
    resemble the ones used for ``calibration``.
    """
    counts = sweep_triangle_counts(graph, Grid(methods, [ratio]).settings, seed)
    return estimate_triangles(
        attach_rho(counts.select(*CELL_KEY, "result"), calibration)
    )


@dataclass(frozen=True)
class Recommender:
    """A model that predicts a new graph's best setting, with the calibration to scale its count."""

    model: BestSettingModel
    calibration: DataFrame

    @classmethod
    def learn(
        cls, properties: DataFrame, measured_trials: DataFrame, order: str = "trial_no"
    ) -> Self:
        """Fit a recommender on graph ``properties`` and ``measured_trials`` that include timings.

        The family feature is excluded because new graphs do not have one. Labels of triangle-free
        graphs are also excluded: every setting is exact on them, so they would bias the model
        toward the most aggressive sampling.
        """
        training_trials = measured_trials.filter(col("exact_count") > 0)
        labelled = label_with_best_setting(
            _with_null_family(properties), training_trials, order
        )
        return cls(
            BestSettingModel.fit(materialize(labelled)), calibrate(measured_trials)
        )

    def save(self, path: str) -> None:
        """Atomically save the model and calibration to ``path``."""
        with Output(self.calibration.sparkSession, path).replacement() as commit:
            self.model.write(self.calibration.sparkSession, f"{commit.path}/model")
            self.calibration.write.parquet(f"{commit.path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the most recently saved recommender from ``path``."""
        (commit_path,) = resolve_read_paths(spark, path)
        model = BestSettingModel.load(spark, f"{commit_path}/model")
        return cls(model, spark.read.parquet(f"{commit_path}/calibration"))

    def estimate(self, graph: Graph, seed: int = DEFAULT_SEED) -> DataFrame:
        """Sample each graph with its predicted best setting and calibrate the triangle count.

        Returns the graph's properties, the predicted ``method`` and ``ratio``, and ``sampled_edges,
        result, rho, estimate``. Triangles are counted only on the samples.
        """
        predictions = self.model.predict(
            _with_null_family(graph_properties(graph))
        ).drop("family")
        renames = {"predicted_method": "method", "predicted_ratio": "ratio"}
        settings = materialize(predictions.withColumnsRenamed(renames))
        sample = sample_each_its_own_way(graph, settings, seed)
        edge_counts = num_edges(sample).withColumnRenamed("num_edges", "sampled_edges")
        triangle_counts = triangle_count(sample).withColumnRenamed(
            "triangles", "result"
        )
        counts = settings.join(edge_counts, "graph_id").join(
            triangle_counts, "graph_id"
        )
        return estimate_triangles(attach_rho(counts, self.calibration))


def _with_null_family(properties: DataFrame) -> DataFrame:
    return properties.withColumn("family", lit(None).cast("string"))
