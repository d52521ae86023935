"""Check sample counting work and reruns of a study's best settings against a Python reference."""

from __future__ import annotations

import statistics
from collections import Counter

import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, run_validated_query, collect_sorted_rows
from tests.samples import (
    MIXED_EDGES,
    clique,
    format_edge_list,
    make_graph,
    with_graph_id,
    path,
    wheel,
    write_files,
)
from trigauge.grid import CELL_KEY, DEFAULT_SEED, METHODS, Grid
from trigauge.jobs.confirming import confirm_best_settings, rerun_seed
from trigauge.jobs.counting import count_sweep
from trigauge.jobs.study import work_study
from trigauge.queries import samples as queries
from trigauge.sources.store import read_written_table


def counting_work(edges):
    pairs = {
        (min(endpoints), max(endpoints))
        for _, *endpoints in edges
        if endpoints[0] != endpoints[1]
    }
    degrees = Counter(vertex for pair in pairs for vertex in pair)
    return sum(min(degrees[a], degrees[b]) for a, b in pairs)


def expected_work(edges, settings, seed):
    for graph_id in {edge[0] for edge in edges}:
        graph_edges = [edge for edge in edges if edge[0] == graph_id]
        for setting in settings:
            sampled_vertices, sampled_edges = brute_force.sample(
                graph_edges, *setting, seed
            )
            counts = (
                len(sampled_vertices),
                len(sampled_edges),
                len(brute_force.triangles(sampled_edges)),
            )
            work = counting_work(sampled_edges)
            full_work = counting_work(graph_edges)
            yield graph_id, *setting, *counts, work, full_work, (
                work / full_work if full_work else None
            )


def assert_confirmed(rows, edges, reruns, seed):
    for graph_id, method, ratio, rho, exact_count, _, results, rerun_error in rows:
        graph_edges = [edge for edge in edges if edge[0] == graph_id]
        seeds = [rerun_seed(seed, rerun_index + 1) for rerun_index in range(reruns)]
        edge_samples = (
            brute_force.sample(graph_edges, method, ratio, trial_seed)[1]
            for trial_seed in seeds
        )
        assert len({seed, *seeds}) == reruns + 1
        assert results == sorted(
            len(brute_force.triangles(sample)) for sample in edge_samples
        )
        assert rerun_error == pytest.approx(
            statistics.mean(abs(r / rho - exact_count) for r in results)
        )


def test_work_of_all_six_samplers_at_nine_ratios(spark, odd_tables):
    rows = collect_sorted_rows(
        run_validated_query(queries.sweep_work_job, spark, odd_tables)
    )
    assert_rows_equal(
        rows, expected_work(MIXED_EDGES, Grid(METHODS).settings, DEFAULT_SEED)
    )


@pytest.mark.usefixtures("as_if_large")
def test_work_study_is_persisted_and_can_be_confirmed(spark, tmp_path):
    edges = (
        with_graph_id(0, wheel(90) + clique(12) * 2)
        + with_graph_id(1, clique(9))
        + with_graph_id(2, path(5))
    )
    graph = make_graph(spark, edges)
    grid = Grid(["random", "randomEdge"], [0.6, 0.8])
    study_dir = tmp_path / "study"
    scored_df = work_study(
        graph, study_dir, methods=grid.methods, ratios=grid.ratios, seed=3
    )
    metric_columns = (
        "sampled_vertices",
        "sampled_edges",
        "result",
        "work",
        "full_work",
        "cost_ratio",
    )
    assert_rows_equal(
        collect_sorted_rows(scored_df, *CELL_KEY, *metric_columns),
        expected_work(edges, grid.settings, 3),
    )
    assert all(
        e + c == loss
        for e, c, loss in collect_sorted_rows(scored_df, "error", "cost_ratio", "lam_1")
    )

    mtimes_before = {file: file.stat().st_mtime_ns for file in study_dir.rglob("*")}
    rows = collect_sorted_rows(
        confirm_best_settings(graph, study_dir, tmp_path / "again", reruns=2, seed=3)
    )
    best_settings = collect_sorted_rows(
        read_written_table(spark, study_dir / "best"),
        *CELL_KEY,
        "rho",
        "exact_count",
        "error",
    )
    assert_rows_equal([row[:6] for row in rows], best_settings)
    assert_confirmed(rows, edges, reruns=2, seed=3)
    assert read_written_table(spark, tmp_path / "again" / "fresh_trials").count() == 6
    assert {
        file: file.stat().st_mtime_ns for file in study_dir.rglob("*")
    } == mtimes_before


def test_best_setting_per_graph_is_rerun_five_times(spark, odd_tables):
    rows = collect_sorted_rows(
        run_validated_query(queries.confirm_best_setting_job, spark, odd_tables)
    )
    assert {row[0] for row in rows} == {edge[0] for edge in MIXED_EDGES}
    assert_confirmed(rows, MIXED_EDGES, reruns=5, seed=DEFAULT_SEED)


def test_counting_time_can_be_split_by_work(spark, tmp_path):
    # Both graphs have 435 edges.
    corpus = write_files(
        tmp_path / "in",
        {0: format_edge_list(clique(30)), 1: format_edge_list(path(436))},
    )
    sweep_options = {"methods": ["random"], "ratios": [1.0], "split_by_work": True}
    trials_df = count_sweep(spark, corpus, tmp_path / "out", **sweep_options)
    dense, sparse = collect_sorted_rows(
        trials_df, "graph_id", "sample_seconds", "count_seconds"
    )
    assert dense[1] == sparse[1] and dense[2] > 2 * sparse[2]
