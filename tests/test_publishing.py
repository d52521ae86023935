"""Tests for publishing samples to fixed paths and logs to one file. Malformed lines are synthetic."""

from __future__ import annotations

import math

import pytest
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import random_edges, make_table, wheel, write_files
from trigauge.grid import Grid
from trigauge.plans.scratch import materialize
from trigauge.sources.filesystem import Location
from trigauge.sources.logs import append_trial_log
from trigauge.sources.task_files import list_tree

GRAPHS = {1: random_edges(40, 200, seed=1) + [(1, 2)] * 9, 2: wheel(60), 3: []}
GRID = Grid(["random", "randomEdge"], [0.0001, 0.5])


def read_edge_lines(folder):
    part_files = sorted(folder.glob("[!._]*"))
    assert part_files
    return [
        tuple(map(int, line.split()))
        for part_file in part_files
        for line in part_file.open()
    ]


def read_file_contents(folder):
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


@pytest.mark.usefixtures("either_file_system", "either_size")
def test_list_tree_includes_empty_entries_and_skips_hidden_paths(spark, tmp_path):
    root = tmp_path / "50% a+b"
    write_files(
        root, {"e": "", "a b/c/d=1": "xyz", "a b/_hidden/x": "", ".crc": "", "f/c": "1"}
    )
    (root / "g").mkdir()
    folders = [(name, True, 0) for name in ("a b", "a b/c", "f", "g")]
    files = [("a b/c/d=1", False, 3), ("f/c", False, 1), ("e", False, 0)]
    assert_rows_equal(
        collect_sorted_rows(list_tree(Location(spark, root))), folders + files
    )
    assert_rows_equal(
        collect_sorted_rows(list_tree(Location(spark, root), "c")),
        [folders[1], *files[:2]],
    )
    assert collect_sorted_rows(list_tree(Location(spark, root / "f" / "c"))) == [
        ("", False, 1)
    ]
