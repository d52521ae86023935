"""Test that connected components match a brute-force reference when edges span multiple blocks."""

from __future__ import annotations

import random

import pytest

from tests import brute_force
from tests.compare import collect_sorted_rows
from trigauge.llm import linked
from trigauge.plans.scratch import create_local_table, materialize


@pytest.fixture
def labels_of(spark):
    def compute_labels(edges):
        edges_df = create_local_table(spark, edges, "src long, dst long")
        return dict(
            collect_sorted_rows(
                linked.label_connected_components(edges_df, block_ids=30)
            )
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    yield compute_labels
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_one_label_per_component_with_chains_self_loops_and_duplicate_edges(labels_of):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(100)] + [(-5, -5), (-(2**63), 2**63 - 1)] * 2
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)]
    rng.shuffle(edges)
    vertices = {(0, endpoint) for edge in edges for endpoint in edge}
    expected = brute_force.components([(0, *edge) for edge in edges], vertices)
    labels = labels_of(edges)
    assert {
        (0, vertex): expected[0, label] for vertex, label in labels.items()
    } == expected
    assert len(set(labels.values())) == len(set(expected.values()))
    assert labels_of([]) == {}


def test_star_graph_spanning_many_blocks_takes_two_passes(labels_of, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        linked, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    labels = labels_of([(5000, leaf) for leaf in range(1, 5000)])
    assert (len(labels), len(set(labels.values()))) == (5000, 1)
    assert sum("members" in df.columns for df in materialized_dfs) == 2
