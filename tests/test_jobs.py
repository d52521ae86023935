"""Test batch jobs and their restart behaviour. The malformed lines are synthetic test data."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean

import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    MULTIGRAPH_EDGES,
    MIXED_EDGES,
    clique,
    format_edge_list,
    make_graph,
    with_graph_id,
    random_edges,
    write_files,
)
from trigauge.grid import Grid
from trigauge.jobs import baselines, counting, loading, scoring, study
from trigauge.plans.scratch import create_local_table
from trigauge.sources import logs
from trigauge.sources.store import KeyedTable, read_written_table

SEED = 42
VALID_GRAPHS = {0: random_edges(40, 300, seed=8), 1: clique(6)}
EDGES = [
    edge
    for graph_id, pairs in VALID_GRAPHS.items()
    for edge in with_graph_id(graph_id, pairs)
]
SIZE_COLUMNS = (
    "graph_id",
    "method",
    "ratio",
    "sampled_vertices",
    "sampled_edges",
    "result",
)


@pytest.fixture
def corpus(tmp_path):
    """Write two valid edge lists, then one with no edges and one with a malformed line."""
    files = {
        graph_id: format_edge_list(pairs) for graph_id, pairs in VALID_GRAPHS.items()
    }
    return write_files(tmp_path / "corpus", {**files, 2: "# empty\n", 3: "1 2\noops\n"})


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def stop(*_args, **_options):
    raise InterruptedError


def expected_sizes(settings, edges=EDGES):
    return [
        *brute_force.sample_sizes(edges, settings, SEED),
        *((2, *setting, 0, 0, 0) for setting in settings),
        *((3, *setting, None, None, None) for setting in settings),
    ]


def test_trial_records_sampling_and_counting_times(messy):
    trial = counting.run_trial(messy, "random", 1.0)
    assert collect_sorted_rows(trial, *SIZE_COLUMNS) == [(0, "random", 1.0, 5, 8, 1)]
    assert min(collect_sorted_rows(trial, "count_seconds", "sample_seconds")[0]) > 0


def test_interrupted_run_is_logged_as_failed(spark, corpus, output, monkeypatch):
    monkeypatch.setattr(counting, "run_trials", stop)
    with pytest.raises(InterruptedError):
        counting.sample_and_count(
            spark, corpus, output, methods=["MHRW"], ratio=0.5, graph_ids=[0]
        )
    assert collect_sorted_rows(logs.read_trial_log(spark, output), "status") == [
        ("failed",)
    ]


def test_restarted_count_sweep_records_each_cell_exactly_once(
    spark, corpus, output, monkeypatch
):
    grid = Grid(["random", "randomEdge"], [0.3, 0.8])

    def run_sweep(**options):
        grid_options = {"methods": grid.methods, "ratios": grid.ratios}
        return counting.count_sweep(
            spark, corpus, output, **{**grid_options, **options}
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(counting, "catch_up_log", stop)
        run_sweep(graph_ids=[0, 3], ratios=[0.3], graphs_per_batch=1)
    assert_rows_equal(
        collect_sorted_rows(run_sweep(), *SIZE_COLUMNS), expected_sizes(grid.settings)
    )
    trials_table = counting.sweep_trials(spark, output)
    assert trials_table.read_commits(trials_table.current()).count() == 16
    assert logs.read_trial_log(spark, output / "log").count() == 16

    # A rerun skips completed files and reprocesses repaired ones.
    write_files(Path(corpus), {0: "spoilt\n", 3: "1 2\n"})
    assert Counter(collect_sorted_rows(run_sweep(), "status")) == {("ok",): 16}


def test_per_setting_timing_gives_same_counts_from_single_parse(spark, corpus, output):
    grid = Grid(["random"], [0.3, 0.8])
    trials = counting.count_sweep(
        spark, corpus, output, methods=grid.methods, ratios=grid.ratios, time_each=True
    )
    assert_rows_equal(
        collect_sorted_rows(trials, *SIZE_COLUMNS), expected_sizes(grid.settings)
    )
    assert len(counting.sweep_trials(spark, output).current()) == 1


def test_timed_study_cost_increases_with_sample_size(spark, corpus, output):
    grid = {"methods": ["randomEdge"], "ratios": [0.3, 0.6, 0.9]}
    scored = study.timed_study(spark, corpus, output, **grid)
    assert Counter(collect_sorted_rows(scored, "graph_id", "timing")) == {
        (g, "split"): 3 for g in (0, 1, 2)
    }
    costs = collect_sorted_rows(
        scored.filter("graph_id = 0"), "sampled_edges", "cost_ratio"
    )
    assert 0 < costs[0][1] < costs[1][1] < costs[2][1]
    totals = read_written_table(spark, output / "totals").first()
    full_times = dict(collect_sorted_rows(scored, "graph_id", "full_seconds"))
    assert full_times[0] > full_times[1] > full_times[2]
    assert sum(full_times.values()) == pytest.approx(totals.full_seconds)

    paths = (output / "log", output / "counts", output / "runtimes")
    assert (
        Counter(collect_sorted_rows(logs.read_trial_log(spark, paths[0]), "status"))[
            ("failed",)
        ]
        == 3
    )
    best_from_files = collect_sorted_rows(
        scoring.best_settings_from_files(spark, *paths), "graph_id", "lam_1"
    )
    assert_rows_equal(
        best_from_files, collect_sorted_rows(scored.filter("best"), "graph_id", "lam_1")
    )


def test_baseline_files_cover_all_runs_and_counted_graphs_are_skipped(
    spark, corpus, output
):
    baselines.compute_exact_baseline(spark, corpus, output, graph_ids=[1])
    write_files(Path(corpus), {1: "spoilt\n"})
    baseline = baselines.compute_exact_baseline(spark, corpus, output)
    counts = [
        (0, len(brute_force.triangles(with_graph_id(0, VALID_GRAPHS[0])))),
        (1, 20),
        (2, 0),
    ]
    assert_rows_equal(
        collect_sorted_rows(baseline, "graph_id", "exact_count"), [*counts, (3, None)]
    )
    stored_counts = logs.read_exact_counts(spark, output / "counts")
    assert collect_sorted_rows(stored_counts) == [(*count, 1) for count in counts]
    runtimes = logs.read_runtime_log(spark, output / "runtimes")
    assert collect_sorted_rows(runtimes, "graph_id") == [(0,), (1,), (2,)]


def test_graph_properties_file_round_trips(spark, messy, output):
    baselines.describe_graphs(messy, output)
    assert collect_sorted_rows(logs.read_graph_properties(spark, output)) == [
        (0, 5, 8, 5, 5, 1, None)
    ]


def test_interrupted_refresh_preserves_existing_corpus(
    spark, corpus, output, monkeypatch
):
    old_edges = [(graph_id, 8, 9) for graph_id in (1, 2, 3, 4)]
    stored = loading.StoredCorpus(spark, output)
    stored.put(make_graph(spark, old_edges))
    upsert = KeyedTable.upsert

    def fail_on_catalogue_upsert(table, df):
        return stop() if table.path.endswith("graphs/catalogue") else upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_catalogue_upsert)
        stored.refresh(corpus)
    assert (
        collect_sorted_rows(stored.read().edges, "graph_id", "src", "dst") == old_edges
    )
    assert collect_sorted_rows(stored.refresh(corpus)) == [
        (0, "added", 300, 40),
        (1, "replaced", 15, 6),
        (2, "replaced", 0, 0),
        (3, "rejected", 1, 2),
        (4, "kept", 1, 2),
    ]
    assert collect_sorted_rows(stored.quarantine.read()) == [(3, 2, "oops")]


def test_log_merge_is_idempotent(spark, output):
    schema = (
        "place long, graph_id long, method string, ratio double, result long, "
        "count_seconds double, sample_seconds double"
    )

    def make_log(*results):
        rows = [
            (n, g, "random", 0.5, count, 1.0, 0.0)
            for n, (g, count) in enumerate(results)
        ]
        return create_local_table(spark, rows, schema)

    current = loading.CurrentResults(spark, output)
    current.merge(make_log((0, 5), (1, 6)), order="place")
    updates = make_log((1, 7), (1, 8), (2, 9), (0, None))
    merged = collect_sorted_rows(
        current.merge(updates, order="place"), "graph_id", "result", "action"
    )
    assert merged == [(0, 5, "kept"), (1, 8, "updated"), (2, 9, "inserted")]
    current.merge(updates, order="place")
    assert collect_sorted_rows(current.read(), "graph_id", "result") == [
        (0, 5),
        (1, 8),
        (2, 9),
    ]


def test_study_minimizes_loss_and_reuses_stored_counts(
    spark, mixed, output, monkeypatch
):
    grid = Grid(["random", "randomEdge"], [0.4, 0.8])
    full_counts = {
        row[0]: row[4:]
        for row in brute_force.sample_sizes(MIXED_EDGES, [("random", 1.0)], SEED)
    }
    cells = brute_force.sample_sizes(MIXED_EDGES, grid.settings, SEED)
    retentions, loss = defaultdict(list), {}
    for graph_id, method, ratio, _, _, sampled_triangles in cells:
        if exact := full_counts[graph_id][1]:
            retentions[method, ratio].append(sampled_triangles / exact)
    for graph_id, method, ratio, _, sampled_edges, sampled_triangles in cells:
        total_edges, exact = full_counts[graph_id]
        error = abs(sampled_triangles / mean(retentions[method, ratio]) - exact)
        loss[graph_id, method, ratio] = error + sampled_edges / total_edges
    best = {
        min((c for c in loss if c[0] == g), key=lambda c: (loss[c], c))
        for g in full_counts
    }
    expected = [(*cell, value, cell in best) for cell, value in loss.items()]

    def run_study(graph):
        result = study.sampling_study(
            graph, output, methods=grid.methods, ratios=grid.ratios
        )
        return collect_sorted_rows(
            result, "graph_id", "method", "ratio", "lam_1", "best"
        )

    run_study(make_graph(spark, [edge for edge in MIXED_EDGES if edge[0] == 1]))
    assert_rows_equal(run_study(mixed), expected)
    monkeypatch.setattr(study, "sweep_triangle_counts", stop)
    assert_rows_equal(run_study(mixed), expected)
    stored = read_written_table(spark, output / "best")
    assert set(collect_sorted_rows(stored, "graph_id", "method", "ratio")) == best
