"""Test that trained models outperform their baselines on held-out graphs and handle edge cases."""

from __future__ import annotations

import math
import random

import pytest

from tests import brute_force
from tests.compare import (
    assert_rows_equal,
    run_validated_query,
    data_folder,
    collect_sorted_rows,
)
from tests.samples import MIXED_EDGES, make_table
from trigauge.analysis.trials import result_ratio
from trigauge.grid import COUNT_GRID, Grid
from trigauge.jobs import estimating
from trigauge.learning.models import BestSettingModel, CountTimeModel, RetentionModel
from trigauge.learning.pooling import PooledCalibration
from trigauge.plans.scratch import create_local_table
from trigauge.queries import learning
from trigauge.queries.calibration import read_measured_trials
from trigauge.sources.tables import SCHEMAS, read_table

LABELLED_SCHEMA = (
    f"{SCHEMAS['graph_properties']}, best_method string, best_ratio double"
)
SMALL = ("random", 0.9)
LARGE = ("randomEdge", 0.6)


@pytest.fixture
def labelled(spark):
    """Return graphs whose best setting depends on size, plus one with null features and labels."""
    rng, rows = random.Random(1), [(-1, *[None] * 8)]
    for graph_id in range(200):
        num_edges = rng.choice([rng.randrange(2, 20), rng.randrange(300, 3000)])
        best = SMALL if num_edges < 100 else LARGE
        rows.append(
            (
                graph_id,
                num_edges // 2,
                num_edges,
                num_edges,
                num_edges // 2,
                0,
                None,
                *best,
            )
        )
    return create_local_table(spark, rows, LABELLED_SCHEMA)


@pytest.fixture
def calibration(spark):
    rows = [(*setting, setting.ratio**3) for setting in COUNT_GRID.settings]
    return create_local_table(spark, rows, "method string, ratio double, rho double")


def test_best_setting_model_trains_saves_and_loads(spark, labelled, tmp_path):
    training = BestSettingModel.train(labelled)
    metrics = training.quality.first()
    assert metrics.graphs == 200
    assert metrics.model_accuracy > 0.95 > 0.6 > metrics.baseline_accuracy
    predicted = collect_sorted_rows(
        training.held_out, "predicted_method", "predicted_ratio"
    )
    assert len(predicted) == 201
    assert set(predicted) == {SMALL, LARGE}
    training.save(tmp_path)
    loaded = BestSettingModel.load(spark, tmp_path)
    assert collect_sorted_rows(loaded.predict(labelled)) == collect_sorted_rows(
        training.model.predict(labelled)
    )


def test_held_out_predictions_have_no_label_leakage(spark):
    single_graph = create_local_table(
        spark, [(1, 10, 20, 20, 5, 0, "web", "snowball", 0.2)], LABELLED_SCHEMA
    )
    training = BestSettingModel.train(single_graph)
    columns = ("predicted_method", "predicted_ratio")
    assert collect_sorted_rows(training.held_out, *columns) == [SMALL]
    assert collect_sorted_rows(training.model.predict(single_graph), *columns) == [
        ("snowball", 0.2)
    ]


def test_retention_model_outperforms_per_setting_mean(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    properties = read_table(spark, data_dir, "graph_properties")
    training = RetentionModel.train(properties, read_measured_trials(spark, data_dir))
    metrics = training.quality.first()
    assert metrics.model_error < 0.7 * metrics.baseline_error
    rows = collect_sorted_rows(
        training.held_out, "retention", "predicted_rho", "baseline_rho"
    )
    model_error, baseline_error = (
        sum(abs(row[0] / row[i] - 1) for row in rows) for i in (1, 2)
    )
    assert model_error < baseline_error
    training.save(tmp_path)
    unseen = [(1, *[None] * 6), (2, 10**15, 1, -5, 0, 10**18, "never seen")]
    cells = COUNT_GRID.cells(make_table(spark, "graph_properties", unseen))
    predicted = collect_sorted_rows(
        RetentionModel.load(spark, tmp_path).predict(cells), "predicted_rho"
    )
    assert len(predicted) == 72
    assert all(0 < rho <= 1 for (rho,) in predicted)


def test_count_time_model_outperforms_per_setting_mean_and_is_deterministic(spark):
    data_dir = data_folder("sf0.01")
    tables = [
        read_table(spark, data_dir, name) for name in ("graph_properties", "trials")
    ]
    training = CountTimeModel.train(*tables)
    metrics = training.quality.first()
    assert metrics.model_log_error < 0.4 * metrics.baseline_log_error
    retrained = CountTimeModel.train(*(table.repartition(3) for table in tables))
    columns = ("trial_no", "predicted_seconds")
    assert_rows_equal(
        collect_sorted_rows(retrained.held_out, *columns),
        collect_sorted_rows(training.held_out, *columns),
    )


def test_small_edge_case_archive_gives_valid_predictions(spark, odd_tables):
    settings = collect_sorted_rows(
        run_validated_query(learning.learn_best_setting, spark, odd_tables)
    )
    assert len(settings) == 5
    assert all(row[3:] in COUNT_GRID.settings for row in settings)
    retention = collect_sorted_rows(
        run_validated_query(learning.learn_retention, spark, odd_tables),
        "predicted_rho",
    )
    assert retention and all(0 < rho <= 1 for (rho,) in retention)
    times = collect_sorted_rows(
        run_validated_query(learning.learn_count_time, spark, odd_tables),
        "predicted_seconds",
    )
    assert times and all(0 < seconds < math.inf for (seconds,) in times)


def test_each_graph_is_estimated_with_its_recommended_setting(
    mixed, labelled, calibration
):
    estimates = estimating.Recommender(
        BestSettingModel.fit(labelled), calibration
    ).estimate(mixed)
    rows = collect_sorted_rows(
        estimates, "graph_id", "method", "ratio", "sampled_edges", "result", "estimate"
    )
    assert [row[0] for row in rows] == sorted({edge[0] for edge in MIXED_EDGES})
    assert {row[1:3] for row in rows} == {SMALL, LARGE}
    sizes = {
        row[:3]: row[4:]
        for row in brute_force.sample_sizes(MIXED_EDGES, [SMALL, LARGE], 42)
    }
    assert_rows_equal(
        rows, [(*r[:3], *sizes[r[:3]], sizes[r[:3]][1] / r[2] ** 3) for r in rows]
    )


def test_walk_counts_are_scaled_by_the_given_calibration(mixed, calibration):
    methods = ["snowball", "MHRW"]
    sizes = brute_force.sample_sizes(MIXED_EDGES, Grid(methods, [0.5]).settings, 42)
    expected = [
        (
            *row[:3],
            row[5],
            *((0.125, row[5] * 8.0) if row[1] == "snowball" else (None, None)),
        )
        for row in sizes
    ]
    assert_rows_equal(
        collect_sorted_rows(
            estimating.calibrated_estimates(mixed, calibration, methods)
        ),
        expected,
    )


def test_rare_family_affects_prediction_despite_high_cardinality(spark):
    families = [f"kind{first}{second}" for first in "abcde" for second in "abcdefgh"]
    examples = [(name, *SMALL) for name in families[1:] for _ in range(6)]
    examples += [(families[0], *LARGE)] * 5
    rows = [
        (graph_id, 10, 20, 20, 5, 0, *example)
        for graph_id, example in enumerate(examples)
    ]
    labelled = create_local_table(spark, rows, LABELLED_SCHEMA)
    predicted = BestSettingModel.fit(labelled).predict(labelled)
    assert set(
        collect_sorted_rows(predicted, "family", "predicted_method", "predicted_ratio")
    ) == set(examples)


def test_pooling_weights_settings_by_precision_and_intervals_are_calibrated(
    spark, tmp_path
):
    rng, trials = random.Random(3), []
    for graph_id in range(800):
        exact = rng.randrange(10_000, 1_000_000)
        for ratio, noise in ((0.0, 0), (0.1, 0.6), (0.2, 0.5), (0.9, 0.02)):
            result = round(exact * ratio**3 * rng.lognormvariate(0, noise))
            trials.append((graph_id, "random", ratio, result, exact))
    schema = "graph_id long, method string, ratio double, result long"
    archive = result_ratio(
        create_local_table(spark, trials, f"{schema}, exact_count long")
    )
    training = PooledCalibration.train(archive)
    metrics = training.quality.first()
    assert metrics.model_error < 0.02 < 0.1 < metrics.baseline_error
    assert 0.83 < metrics.coverage < 0.97

    training.save(tmp_path)
    new_trials = [(1, "random", 0.9, 729), (1, "other", 0.5, 1)]
    new_trials += [(2, "random", 0.0, 5), (3, "random", 0.1, 0)]
    estimates = PooledCalibration.load(spark, tmp_path).estimate(
        create_local_table(spark, new_trials, schema)
    )
    precise_row, zero_row, null_row = collect_sorted_rows(
        estimates, "graph_id", "runs", "low", "estimate", "high"
    )
    assert (
        precise_row[:2] == (1, 2)
        and 950 < precise_row[2] < precise_row[3] < precise_row[4] < 1050
    )
    assert zero_row[:4] == (3, 1, 0.0, 0.0) and zero_row[4] > 0
    assert null_row == (2, 1, None, None, None)
