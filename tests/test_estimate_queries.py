"""Test the built-in sampling queries against a brute-force reference with the same random draws."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import pytest

from tests import brute_force
from tests.compare import (
    assert_rows_equal,
    run_validated_query,
    data_folder,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import MIXED_EDGES, edge_case_feed
from tests.test_triangles import GRAPH_IDS, sample_by_pair, count_triangles_per_graph
from trigauge.grid import COUNT_GRID, METHODS, Grid
from trigauge.grid import DEFAULT_SEED as SEED
from trigauge.queries import (
    calibration,
    fidelity,
    learning,
    samples,
    streams,
    structure,
    triangles,
)

CELL_KEY = ("graph_id", "method", "ratio")
DEGREES = Counter((graph_id, end) for graph_id, *ends in MIXED_EDGES for end in ends)


@pytest.fixture(scope="module")
def grid():
    """Return the sampled vertex, edge and triangle counts for each grid cell."""
    sizes = brute_force.sample_sizes(MIXED_EDGES, Grid(METHODS).settings, SEED)
    return {row[:3]: row[3:] for row in sizes}


@pytest.fixture(scope="module")
def rho(odd_tables):
    return {
        row[:2]: row[3]
        for row in run_sql(odd_tables, calibration.CALIBRATE_RETENTION_SQL)[1]
    }


def test_sweep_matches_brute_force_for_all_methods(spark, odd_tables, grid):
    actual = collect_sorted_rows(
        run_validated_query(samples.sweep_triangle_counts, spark, odd_tables)
    )
    assert_rows_equal(actual, [(*cell, *sizes) for cell, sizes in grid.items()])


def test_sampling_study_reports_sampled_and_full_graph_counts(spark, odd_tables, grid):
    edge_counts = Counter(edge[0] for edge in MIXED_EDGES)
    exact = count_triangles_per_graph(MIXED_EDGES)
    cells = (cell for cell in grid if cell[1:] in COUNT_GRID.settings)
    actual = collect_sorted_rows(
        run_validated_query(samples.sampling_study_job, spark, odd_tables)
    )
    expected = [
        (*cell, edge_counts[cell[0]], exact[cell[0]], *grid[cell][1:]) for cell in cells
    ]
    assert_rows_equal([row[:7] for row in actual], expected)
    assert sorted(row[0] for row in actual if row[-1]) == GRAPH_IDS


def test_vertex_sample_estimate_scales_by_inverse_ratio_cubed(spark, odd_tables, grid):
    sampled_counts = {g: grid[g, "random", 0.5][2] for g in GRAPH_IDS}
    actual = collect_sorted_rows(
        run_validated_query(triangles.estimate_by_vertex_sample, spark, odd_tables)
    )
    assert_rows_equal(
        actual, [(g, count, 8.0 * count) for g, count in sampled_counts.items()]
    )


def test_edge_sample_estimate_averages_five_repeats(spark, odd_tables):
    counts = [
        count_triangles_per_graph(sample_by_pair(MIXED_EDGES, 0.2, SEED, repeat))
        for repeat in range(1, 6)
    ]
    results = {g: sorted(count[g] for count in counts) for g in GRAPH_IDS}
    actual = collect_sorted_rows(
        run_validated_query(triangles.estimate_by_edge_sample, spark, odd_tables)
    )
    assert_rows_equal(
        [row[:3] for row in actual],
        [(g, r, 125.0 * mean(r)) for g, r in results.items()],
    )


def test_estimates_vertex_triangles_from_edge_sample(spark, odd_tables):
    sampled_triangles = brute_force.triangles(sample_by_pair(MIXED_EDGES, 0.5, SEED))
    counts_by_vertex = Counter(
        (g, vertex) for g, *vertices in sampled_triangles for vertex in vertices
    )
    actual = collect_sorted_rows(
        run_validated_query(triangles.estimate_vertex_triangles, spark, odd_tables)
    )
    assert_rows_equal(
        actual, [(*vertex, 8 * counts_by_vertex[vertex]) for vertex in DEGREES]
    )


def test_estimates_meet_target_error_for_90_percent_of_graphs(spark):
    data_dir = data_folder("sf0.01")
    exact = dict(run_sql(data_dir, triangles.TRIANGLE_COUNT_SQL)[1])
    actual = collect_sorted_rows(
        run_validated_query(triangles.estimate_to_target_error, spark, data_dir)
    )
    errors = {
        g: abs(estimate / exact[g] - 1) for g, _, _, estimate in actual if exact[g]
    }
    large_graphs = [(ratio, errors[g]) for g, ratio, *_ in actual if exact[g] >= 5000]
    assert mean(error <= 0.1 for error in errors.values()) >= 0.9
    assert (
        mean(ratio < 1 for ratio, _ in large_graphs) >= 0.9
        and max(e for _, e in large_graphs) <= 0.25
    )


def test_walk_estimates_use_archive_calibration(spark, odd_tables, grid, rho):
    cells = [
        (g, method, 0.5) for g in GRAPH_IDS for method in ("randomWalk", "snowball")
    ]
    expected = [
        (*c[:2], rho[c[1:]], grid[c][2], grid[c][2] / rho[c[1:]]) for c in cells
    ]
    actual = collect_sorted_rows(
        run_validated_query(triangles.estimate_by_calibrated_walks, spark, odd_tables)
    )
    assert_rows_equal(actual, expected)


def test_each_graph_is_sampled_and_scaled_as_recommended(spark, odd_tables, grid, rho):
    result = run_validated_query(learning.recommend_and_estimate, spark, odd_tables)
    actual = collect_sorted_rows(
        result, *CELL_KEY, "sampled_edges", "result", "estimate"
    )
    cells = [row[:3] for row in actual]
    assert [cell[0] for cell in cells] == GRAPH_IDS
    assert_rows_equal(
        actual,
        [(*cell, *grid[cell][1:], grid[cell][2] / rho[cell[1:]]) for cell in cells],
    )


def test_pooled_estimate_is_within_range_of_trial_estimates(spark, odd_tables, rho):
    actual = collect_sorted_rows(
        run_validated_query(learning.pooled_triangle_estimates, spark, odd_tables)
    )
    assert [row[:2] for row in actual] == [(0, 2), (1, 3), (2, 2), (3, 2)]
    assert all(0 <= low <= estimate <= high for _, _, estimate, low, high in actual)
    assert actual[2][2] == 0 and 10 <= actual[0][2] <= 19 / min(
        rho["randomEdge", 0.5], 0.1
    )


def test_degree_bias_matches_brute_force_for_each_sampler(spark, odd_tables):
    def compute_degree_stats(vertices, graph_id):
        degrees = [DEGREES[vertex] for vertex in vertices if vertex[0] == graph_id]
        return len(degrees), float(mean(degrees)) if degrees else None

    sampled = {
        method: brute_force.sample(MIXED_EDGES, method, 0.5, SEED)[0]
        for method in METHODS
    }
    expected = [
        (g, m, *compute_degree_stats(DEGREES, g), *compute_degree_stats(sampled[m], g))
        for g in GRAPH_IDS
        for m in sampled
    ]
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(fidelity.sampler_degree_bias, spark, odd_tables)
        ),
        expected,
    )


def test_stream_samples_half_of_the_reports(spark, odd_tables):
    edges = {report[:4] for report in edge_case_feed() if None not in report[:4]}
    expected = [
        edge
        for edge in edges
        if brute_force.uniform_draw(SEED, "report", edge[0]) < 0.5
    ]
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(streams.stream_edge_sample, spark, odd_tables)
        ),
        expected,
    )


def test_approximate_properties_are_within_tolerance(spark, odd_tables):
    actual = collect_sorted_rows(
        run_validated_query(structure.approx_graph_properties, spark, odd_tables)
    )
    assert [row[0] for row in actual] == GRAPH_IDS
    for graph_id, num_edges, num_vertices, num_simple_edges, *quantiles in actual:
        graph_edges = [ends for g, *ends in MIXED_EDGES if g == graph_id]
        degrees = [
            degree for vertex, degree in DEGREES.items() if vertex[0] == graph_id
        ]
        pairs = {frozenset(ends) for ends in graph_edges if ends[0] != ends[1]}
        assert num_edges == len(graph_edges)
        assert (num_vertices, num_simple_edges) == pytest.approx(
            (len(degrees), len(pairs)), 0.05, 2
        )
        for probability, degree in zip((0.5, 0.99), quantiles, strict=True):
            assert mean(d < degree for d in degrees) - 0.005 <= probability
            assert mean(d <= degree for d in degrees) + 0.005 >= probability
