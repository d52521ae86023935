"""Tests for the built-in queries on small synthetic tables with hand-computed results."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import START_TIME, write_parquet
from trigauge.queries import calibration, fidelity, health, selection, walks

# (graph id, triangle count, seconds), all with the same setting. The retention rates are 0.1, 0.3,
# 0.2, 0.2 and 1.2 (mean 0.4). Graph 4 has no exact count, and the last trial in TABLES failed.
RUNS = [
    (1, 10, 1.0),
    (1, 30, 2.0),
    (1, 20, 3.0),
    (2, 40, 1.0),
    (3, 12, 1.0),
    (4, 8, 1.0),
]
TABLES = {
    "trials": [
        *(
            (n, g, "random", 0.5, *run, 0.0, START_TIME)
            for n, (g, *run) in enumerate(RUNS, start=1)
        ),
        (7, *[None] * 6, START_TIME),
    ],
    "exact_counts": [(1, 100), (2, 200), (3, 10)],
    "full_runtimes": [(1, 1, 5.0), (2, 2, 5.0), (3, 3, 5.0), (4, 2, 0.0), (5, 4, 5.0)],
    "graph_properties": [(1, *[None] * 5, " Web"), (2, *[None] * 5, "WEB")],
    # A star with three leaves.
    "graph_edges": [(0, 0, 1), (0, 2, 0), (0, 0, 3)],
    "start_vertices": [(0, 1)],
    "keep_vertices": [(0, 1), (0, 2)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        write_parquet(path / f"{name}.parquet", name, rows)
    return str(path)


def test_held_out_calibration_uses_only_other_graphs(spark, folder):
    estimates_df = calibration.held_out_estimates(spark, folder)
    actual = collect_sorted_rows(estimates_df, "trial_no", "rho_others", "error")
    first_graph_rows = [
        (n, 0.7, 100 - result / 0.7) for n, result in ((1, 10), (2, 30), (3, 20))
    ]
    assert_rows_equal(
        actual,
        [*first_graph_rows, (4, 0.45, 200 - 40 / 0.45), (5, 0.2, 50.0), (6, 0.4, None)],
    )


def test_pareto_frontier_excludes_dominated_trial(spark, folder):
    actual = collect_sorted_rows(
        selection.error_cost_frontier(spark, folder), "trial_no", "error"
    )
    assert_rows_equal(actual, [(1, 75.0), (2, 25.0), (4, 100.0), (5, 20.0)])


def test_family_bias_is_ratio_of_family_to_overall_retention(spark, folder):
    actual = collect_sorted_rows(
        calibration.calibrate_by_family(spark, folder).drop("method", "ratio")
    )
    assert_rows_equal(actual, [("web", 4, 0.2, 0.5), ("unknown", 1, 1.2, 3.0)])


def test_audit_reports_each_trial_problem(spark, folder):
    assert collect_sorted_rows(
        health.audit_trials(spark, folder), "trial_no", "problem"
    ) == [
        (2, "repeated_cell"),
        (3, "repeated_cell"),
        (4, "no_full_time"),
        (5, "exceeds_exact_count"),
        (6, "no_exact_count"),
        (7, "incomplete"),
    ]


def test_mh_walk_moves_from_leaf_to_hub_with_probability_one_third(spark, folder):
    actual = collect_sorted_rows(
        walks.mh_expected_visits(spark, folder), "id", "visits"
    )
    start_visits = 1 + 2 / 3 + (4 / 9 + 1 / 9)
    assert_rows_equal(
        actual, [(0, 1 / 3 + 2 / 9), (1, start_visits), (2, 1 / 9), (3, 1 / 9)]
    )


def test_degree_distance_of_leaf_only_subgraph(spark, folder):
    assert_rows_equal(
        collect_sorted_rows(fidelity.subgraph_degree_distance(spark, folder)),
        [(0, 2, 0.25, 1.0)],
    )
