"""Tests for calibration, scoring and selection on a small study with hand-computed results."""

from __future__ import annotations

import csv

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import START_TIME, make_table, write_files
from trigauge.analysis import health
from trigauge.analysis.trials import combine_trials, select_trials
from trigauge.jobs.scoring import best_settings_from_files, score_trial_files
from trigauge.plans.scratch import create_local_table

# Synthetic test data. Graph 2 has no triangles, and graph 3 has no baselines.
STUDY_FILES = {
    "trials": """\
0 random 0.5 10 2.0 0.01
0 randomEdge 0.5 19 8.0 0.01
Error occurred
1 random 0.5 30 4.0 0.02
1 randomEdge 0.5 42 10.0 0.01
2 randomEdge 0.5 0 1.0 0.01
2 random 0.5 0 1.0 0.01
3 random 0.5 5 1.0 0.01
0 MHRW 0.5 1 1.0 0.01
0 random 0.25 2 1.0 0.01
""",
    "counts": "db_index,count\n0,100\n1,200\n2,0\n",
    "runtimes": """\
Data: 0 Runtime: 99
Data: 0 Runtime: 10
Data: 1 Runtime: 20
Data: 2 Runtime: 4
""",
}


@pytest.fixture
def study(tmp_path):
    write_files(tmp_path, STUDY_FILES)
    return [tmp_path / name for name in STUDY_FILES]


def read_csv_rows(folder):
    files = folder.rglob("part-*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_writes_scored_trials_and_calibration_report(spark, study, tmp_path):
    scored_df = score_trial_files(spark, *study, tmp_path / "out")
    assert_rows_equal(
        collect_sorted_rows(
            scored_df, "line_no", "error", "cost_ratio", "lam_1", "lam_001"
        ),
        [
            (1, 20.0, 0.2, 20.2, 20.002),
            (2, 5.0, 0.8, 5.8, 5.008),
            (4, 40.0, 0.2, 40.2, 40.002),
            (5, 10.0, 0.5, 10.5, 10.005),
            (6, 0.0, 0.25, 0.25, 0.0025),
            (7, 0.0, 0.25, 0.25, 0.0025),
            (8, None, None, None, None),
            (10, None, 0.1, None, None),
        ],
    )
    written_rows = read_csv_rows(tmp_path / "out" / "scored")
    assert len(written_rows) == 8
    assert list(written_rows[0]) == scored_df.columns[1:]
    report = read_csv_rows(tmp_path / "out" / "calibration")
    assert_rows_equal(
        [(row["method"], float(row["rho"]), float(row["rho_sd"])) for row in report],
        [("random", 0.125, 0.035355), ("randomEdge", 0.2, 0.014142)],
        noise=1e-6,
    )


def test_selects_lowest_loss_and_breaks_ties_by_method_order(spark, study):
    best_df = best_settings_from_files(spark, *study, loss="lam_01")
    assert_rows_equal(
        collect_sorted_rows(best_df),
        [
            (0, "randomEdge", 0.5, 2, 5.08),
            (1, "randomEdge", 0.5, 5, 10.05),
            (2, "random", 0.5, 7, 0.025),
        ],
    )


def test_rejects_unknown_loss(spark, study):
    with pytest.raises(ValueError, match="unknown loss"):
        best_settings_from_files(spark, *study, loss="error")


def test_combine_trials_unions_by_name_and_keeps_duplicates(spark):
    rows = [(0, "random", 0.5), (1, "random", 0.1), (1, "snowball", 0.5)]
    trials_df = create_local_table(
        spark, rows, "graph_id long, method string, ratio double"
    )
    first_df = select_trials(trials_df, methods=["random"], graph_ids=[1])
    second_df = select_trials(trials_df, ratios=[0.1, 0.5]).select(
        "ratio", "method", "graph_id"
    )
    empty_df = select_trials(trials_df, methods=[])
    assert_rows_equal(
        collect_sorted_rows(combine_trials(first_df, second_df, empty_df)),
        [*rows, rows[1]],
    )


@pytest.mark.usefixtures("as_if_large")
def test_failure_only_log_has_one_streak_and_no_last_trial(spark):
    log_df = make_table(
        spark, "trials", [(i * 2, *[None] * 6, START_TIME) for i in range(50)]
    )
    assert collect_sorted_rows(health.failure_streaks(log_df)) == [
        (0, 98, 50, START_TIME, START_TIME, None, None)
    ]
    assert collect_sorted_rows(health.last_graph_trial(log_df)) == []
