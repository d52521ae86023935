"""Check the distributions of walk steps, using replicas of one graph as independent trials."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.compare import (
    assert_count_near,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.samples import (
    MULTIGRAPH_EDGES,
    MIXED_EDGES,
    make_graph,
    with_graph_id,
    path,
    make_vertices_df,
)
from trigauge.operators import steps
from trigauge.plans.scratch import create_local_table

NUM_TRIALS = 2000

# Vertex 0 has three parallel edges to vertex 1, one edge to vertex 2, and a self-loop.
FAN_EDGES = [(0, 1), (0, 1), (0, 1), (0, 2), (0, 0)]

MULTIGRAPH_TRANSITIONS = {
    1: {2: 0.75, 3: 0.2},
    2: {1: 0.75, 3: 0.2},
    3: {1: 0.2, 2: 0.2, 3: 0.4, 4: 0.2},
    4: {3: 0.2, 5: 0.5},
    5: {4: 0.5},
}


def replicate_graph(spark, pairs):
    return make_graph(
        spark, [edge for g in range(NUM_TRIALS) for edge in with_graph_id(g, pairs)]
    )


def count_value_lists(rows):
    grouped = defaultdict(list)
    for graph_id, value in rows:
        grouped[graph_id].append(value)
    return Counter(tuple(sorted(values)) for values in grouped.values())


def test_seeds_ignore_degree_and_include_sinks(spark):
    seed_counts = Counter(
        collect_sorted_rows(
            steps.sample_seed_vertices(replicate_graph(spark, FAN_EDGES), 0.3), "id"
        )
    )
    for vertex in (0, 1, 2):
        assert_count_near(seed_counts[vertex,], 0.3 * NUM_TRIALS)


def test_take_vertices_samples_subsets_uniformly(spark):
    subset_counts = count_value_lists(
        collect_sorted_rows(
            steps.take_vertices(replicate_graph(spark, path(5)), 2), "graph_id", "id"
        )
    )
    assert set(subset_counts) == set(combinations(range(5), 2))
    for count in subset_counts.values():
        assert_count_near(count, NUM_TRIALS / 10)


@pytest.mark.usefixtures("either_size")
def test_sample_size_can_vary_by_graph_and_exceed_vertex_count(spark, mixed):
    sizes = {0: 99, 1: 0, 2: 77, -6: 1, 42: 3}
    sizes_df = create_local_table(
        spark, list(sizes.items()), "graph_id long, sample_size long"
    )
    expected = [
        (*vertex, size)
        for graph_id, size in sizes.items()
        for vertex in brute_force.shuffled_vertices(
            MIXED_EDGES, graph_id, seed=9, step=0
        )[:size]
    ]
    assert_rows_equal(
        collect_sorted_rows(steps.take_vertices(mixed, sizes_df, seed=9)), expected
    )


def test_pick_neighbor_samples_edges_uniformly_and_skips_sinks(spark):
    graph = replicate_graph(spark, FAN_EDGES)
    edge_counts = Counter(
        collect_sorted_rows(steps.pick_neighbor(graph, graph.vertices), "id", "nbr")
    )
    assert edge_counts.total() == NUM_TRIALS
    for edge, multiplicity in Counter(FAN_EDGES).items():
        assert_count_near(edge_counts[edge], NUM_TRIALS * multiplicity / len(FAN_EDGES))


def test_pick_k_neighbors_samples_edges_without_replacement(spark):
    graph = replicate_graph(spark, FAN_EDGES)
    neighbors_df = steps.pick_k_neighbors(graph, graph.vertices, 3)
    assert "WindowGroupLimit" in get_physical_plan(neighbors_df)
    observed_counts = count_value_lists(
        collect_sorted_rows(neighbors_df, "graph_id", "nbr")
    )
    combination_counts = Counter(
        tuple(sorted(dst for _, dst in subset)) for subset in combinations(FAN_EDGES, 3)
    )
    assert set(observed_counts) == set(combination_counts)
    for nbrs, count in combination_counts.items():
        assert_count_near(
            observed_counts[nbrs], NUM_TRIALS * count / combination_counts.total()
        )


def test_pick_k_neighbors_returns_all_edges_of_low_degree_vertices(messy):
    neighbors_df = steps.pick_k_neighbors(messy, messy.vertices, 3)
    assert_rows_equal(collect_sorted_rows(neighbors_df), MULTIGRAPH_EDGES)


def test_jumps_are_distinct_uniform_and_fill_the_budget(spark):
    graph = replicate_graph(spark, path(6))
    moves = collect_sorted_rows(
        steps.jump_step(graph, graph.vertices.filter(col("id") >= 3))
    )
    assert set(Counter((g, budget) for g, *_, budget in moves).items()) == {
        ((g, 3), 3) for g in range(NUM_TRIALS)
    }
    follow_counts = Counter(
        (src, dst) for _, src, dst, move, _ in moves if move == "follow"
    )
    assert set(follow_counts) == {(3, 4), (4, 5)}
    for count in follow_counts.values():
        assert_count_near(count, NUM_TRIALS / 2)
    jumps = [(g, src, dst) for g, src, dst, move, _ in moves if move == "jump"]
    assert len(set(jumps)) == len(jumps)
    for vertex in range(6):
        assert_count_near(
            sum(jump[1:] == (None, vertex) for jump in jumps), NUM_TRIALS * 2 / 6
        )


def test_jumps_fill_budget_larger_than_frontier(spark, messy):
    budget_df = create_local_table(spark, [(0, 4)], "graph_id long, budget long")
    moves_df = steps.jump_step(
        messy, make_vertices_df(spark, [(0, 1)]), budget_df, follow_probability=1
    )
    assert Counter(collect_sorted_rows(moves_df, "move")) == {
        ("follow",): 1,
        ("jump",): 3,
    }


@pytest.mark.usefixtures("either_size")
def test_transition_table_of_a_small_graph(messy):
    expected = [
        (
            0,
            vertex,
            nbr,
            prob,
            sum(p for other, p in transitions.items() if other <= nbr),
        )
        for vertex, transitions in MULTIGRAPH_TRANSITIONS.items()
        for nbr, prob in transitions.items()
    ]
    assert_rows_equal(collect_sorted_rows(steps.mh_transitions(messy)), expected)


def test_metropolis_hastings_steps_follow_the_transition_table(spark):
    graph = replicate_graph(spark, [edge[1:] for edge in MULTIGRAPH_EDGES])
    transition_counts = Counter(
        collect_sorted_rows(steps.mh_step(graph, graph.vertices), "id", "next_id")
    )
    assert transition_counts.total() == 5 * NUM_TRIALS
    for vertex, transitions in MULTIGRAPH_TRANSITIONS.items():
        outgoing_probs = {
            nbr: prob for nbr, prob in transitions.items() if nbr != vertex
        }
        for nbr, prob in {
            **outgoing_probs,
            vertex: 1 - sum(outgoing_probs.values()),
        }.items():
            assert_count_near(transition_counts[vertex, nbr], prob * NUM_TRIALS)
