"""Models trained on the archived trials. The ``learn_*`` queries return held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigauge.grid import CELL_KEY
from trigauge.jobs.estimating import Recommender
from trigauge.learning.models import BestSettingModel, CountTimeModel, RetentionModel
from trigauge.learning.pooling import PooledCalibration
from trigauge.plans.scratch import new_scratch_path
from trigauge.queries.calibration import read_measured_trials
from trigauge.queries.selection import label_graph_properties
from trigauge.sources.logs import TRIAL_LOG
from trigauge.sources.tables import read_graphs, read_result_lines, read_table


def learn_best_setting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a graph's best method and ratio from its properties alone."""
    training_result = BestSettingModel.train(label_graph_properties(spark, sf_dir))
    training_result.save(new_scratch_path(spark, "model"))
    return training_result.held_out.select(
        "graph_id", "best_method", "best_ratio", "predicted_method", "predicted_ratio"
    )


def learn_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict retention from graph properties, for better estimates than the per-setting mean."""
    properties_df = read_table(spark, sf_dir, "graph_properties")
    training_result = RetentionModel.train(
        properties_df, read_measured_trials(spark, sf_dir)
    )
    training_result.save(new_scratch_path(spark, "model"))
    return training_result.held_out.select(
        "trial_no", *CELL_KEY, "retention", "baseline_rho", "predicted_rho", "estimate"
    )


def learn_count_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a trial's counting time from graph properties and setting, for planning sweeps."""
    properties_df = read_table(spark, sf_dir, "graph_properties")
    training_result = CountTimeModel.train(
        properties_df, read_table(spark, sf_dir, "trials")
    )
    training_result.save(new_scratch_path(spark, "model"))
    return training_result.held_out.select(
        "trial_no", *CELL_KEY, "count_seconds", "baseline_seconds", "predicted_seconds"
    )


def recommend_and_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend a setting per graph in ``graph_edges`` and use it to estimate the triangle count."""
    recommender = Recommender.learn(
        read_table(spark, sf_dir, "graph_properties"),
        read_measured_trials(spark, sf_dir, timed=True),
    )
    return recommender.estimate(read_graphs(spark, sf_dir))


def pooled_triangle_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pool the trials in ``result_lines`` into one estimate with a 90% interval per graph."""
    training_result = PooledCalibration.train(read_measured_trials(spark, sf_dir))
    training_result.save(new_scratch_path(spark, "model"))
    logged_trials_df = TRIAL_LOG.well_formed(read_result_lines(spark, sf_dir, "trials"))
    return training_result.model.estimate(logged_trials_df).drop("baseline")
