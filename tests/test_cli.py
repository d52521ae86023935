"""Tests for the command-line interface. The malformed input line is synthetic."""

from __future__ import annotations

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import clique, format_edge_list, write_files
from trigauge.cli import main
from trigauge.sources.store import read_written_table


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_commands_chain_end_to_end(spark, tmp_path):
    corpus = write_files(
        tmp_path / "corpus",
        {0: format_edge_list(clique(12)), 1: format_edge_list(clique(7))},
    )
    exact_dir = tmp_path / "exact"
    sweep_dir = tmp_path / "sweep"
    best_dir = tmp_path / "best"
    assert run("baseline", corpus, exact_dir) == 0
    assert (
        run("count-sweep", corpus, sweep_dir, "--methods", "random", "--ratios", 0, 0.9)
        == 0
    )
    study_paths = (sweep_dir / "log", exact_dir / "counts", exact_dir / "runtimes")
    assert run("best", *study_paths, best_dir) == 0
    best_settings = collect_sorted_rows(
        read_written_table(spark, best_dir), "graph_id", "method", "ratio"
    )
    assert best_settings == [(0, "random", 0.9), (1, "random", 0.9)]

    properties_dir = tmp_path / "properties"
    model_dir = tmp_path / "model"
    estimates_dir = tmp_path / "new"
    assert run("properties", corpus, properties_dir) == 0
    assert run("learn", *study_paths, model_dir, "--properties", properties_dir) == 0
    assert run("recommend", corpus, estimates_dir, "--model", model_dir) == 0
    assert (
        collect_sorted_rows(
            read_written_table(spark, estimates_dir), "graph_id", "method", "ratio"
        )
        == best_settings
    )


def test_confirms_study_and_publishes_outputs(spark, tmp_path):
    corpus = write_files(
        tmp_path / "corpus", {3: format_edge_list(clique(4)), "log": "Error occurred"}
    )
    grid_args = ("--methods", "random", "--ratios", 1)
    assert run("work-study", corpus, tmp_path / "study", *grid_args) == 0
    assert (
        run("confirm", corpus, tmp_path, "--study", tmp_path / "study", "--reruns", 1)
        == 0
    )
    assert collect_sorted_rows(
        read_written_table(spark, tmp_path / "comparison"), "results"
    ) == [([4],)]
    assert run("publish", corpus, tmp_path / "samples", *grid_args) == 0
    sample_path = tmp_path / "samples/3/1.0/random/graph"
    assert (
        run("adjacency", sample_path, tmp_path / "lists", "--directions", "either") == 0
    )
    assert (
        collect_sorted_rows(read_written_table(spark, tmp_path / "lists"), "degree")
        == [(3,)] * 4
    )
    assert [
        run("consolidate", f"{corpus}/log", tmp_path / "whole") for _ in range(2)
    ] == [0, 1]
    assert (tmp_path / "whole").read_text() == "Error occurred\n"


@pytest.mark.usefixtures("spark")
def test_malformed_file_returns_exit_code_one(tmp_path, caplog):
    corpus = write_files(tmp_path / "corpus", {0: "1 2\n", 1: "oops\n"})
    export_args = [
        "export",
        corpus,
        tmp_path / "out",
        "--method",
        "random",
        "--ratio",
        1,
    ]
    assert run(*export_args, "--graphs", 0) == 0
    assert run(*export_args) == 1
    for command in ("properties", "validate", "refresh"):
        assert run(command, corpus, tmp_path / command) == 1
    assert "line 1 is not an edge: oops" in caplog.text


@pytest.mark.parametrize(
    "options",
    [
        "--method Random --ratio 0.5",
        "--method random --ratio 2",
        "--method random --ratio 0.5 --partitions 20",
        "--method random --rat 0.5",
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(SystemExit, match="2"):
        run("count", "corpus", "log", *options.split())
