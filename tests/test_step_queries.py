"""Check the built-in single-step sampling queries against brute force on edge-case data."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, run_validated_query, collect_sorted_rows
from tests.samples import MIXED_EDGES, START_VERTICES
from trigauge.grid import DEFAULT_SEED as SEED
from trigauge.queries import walks

ALL_VERTICES = brute_force.vertices(MIXED_EDGES)
VALID_START_VERTICES = ALL_VERTICES.intersection(START_VERTICES)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_seed_vertices(spark, odd_tables):
    expected = [
        v for v in ALL_VERTICES if brute_force.uniform_draw(SEED, "land", *v, 0) < 0.05
    ]
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(walks.seed_vertices, spark, odd_tables)
        ),
        expected,
    )


def test_take_vertices(spark, odd_tables):
    sizes = {
        g: math.ceil(count / 10)
        for g, count in Counter(g for g, _ in ALL_VERTICES).items()
    }
    expected = [
        (*vertex, size)
        for graph_id, size in sizes.items()
        for vertex in brute_force.shuffled_vertices(MIXED_EDGES, graph_id, SEED, 0)[
            :size
        ]
    ]
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(walks.take_vertices, spark, odd_tables)
        ),
        expected,
    )


def test_pick_neighbor(spark, odd_tables):
    expected = brute_force.step_transitions(
        MIXED_EDGES, "randomWalk", VALID_START_VERTICES, SEED, 1
    )
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(walks.pick_neighbor, spark, odd_tables)
        ),
        expected,
    )


def test_pick_k_neighbors(spark, odd_tables):
    transitions = brute_force.step_transitions(
        MIXED_EDGES, "snowball", VALID_START_VERTICES, SEED, 1
    )
    nbrs_by_start = {
        start: sorted(edge[2] for edge in transitions if edge[:2] == start)
        for start in VALID_START_VERTICES
    }
    expected = [(*start, len(nbrs), nbrs) for start, nbrs in nbrs_by_start.items()]
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(walks.pick_k_neighbors, spark, odd_tables)
        ),
        expected,
    )


def test_mh_step(spark, odd_tables):
    expected = brute_force.step_transitions(
        MIXED_EDGES, "MHRW", VALID_START_VERTICES, SEED, 1
    )
    assert_rows_equal(
        collect_sorted_rows(run_validated_query(walks.mh_step, spark, odd_tables)),
        expected,
    )


def test_jump_step(spark, odd_tables):
    follow_vertices = {
        v
        for v in VALID_START_VERTICES
        if brute_force.uniform_draw(SEED, "follow", *v, 1) < 0.5
    }
    follow_moves = brute_force.step_transitions(
        MIXED_EDGES, "randomWalk", follow_vertices, SEED, 1
    )
    expected = []
    for graph_id, budget in Counter(
        graph_id for graph_id, _ in VALID_START_VERTICES
    ).items():
        graph_moves = [move for move in follow_moves if move[0] == graph_id]
        jump_targets = brute_force.shuffled_vertices(MIXED_EDGES, graph_id, SEED, 1)[
            : budget - len(graph_moves)
        ]
        expected += [(*move, "follow", budget) for move in graph_moves]
        expected += [
            (graph_id, None, vertex, "jump", budget) for _, vertex in jump_targets
        ]
    assert_rows_equal(
        collect_sorted_rows(run_validated_query(walks.jump_step, spark, odd_tables)),
        expected,
    )


def test_visited_vertices(spark, odd_tables):
    frontiers = brute_force.walk_frontiers(
        MIXED_EDGES, "randomWalk", VALID_START_VERTICES, SEED
    )
    steps_by_vertex = {
        vertex: [step for step, frontier in enumerate(frontiers) if vertex in frontier]
        for vertex in set().union(*frontiers)
    }
    expected = [
        (*vertex, visit_steps[0], visit_steps)
        for vertex, visit_steps in steps_by_vertex.items()
    ]
    assert_rows_equal(
        collect_sorted_rows(
            run_validated_query(walks.visited_vertices, spark, odd_tables)
        ),
        expected,
    )
