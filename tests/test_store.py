"""Check that writes to the store are atomic and never destroy existing data."""

from __future__ import annotations

import pytest

from tests.compare import collect_sorted_rows
from trigauge.plans.scratch import create_local_table
from trigauge.sources.filesystem import Location
from trigauge.sources.store import (
    GraphTable,
    KeyedTable,
    Output,
    Table,
    read_written_table,
    resolve_read_paths,
    write_table,
)

SCHEMA = "graph_id long, total long, note string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(spark, values, SCHEMA)


def test_append_and_replace_preserve_existing_files(spark, tmp_path, rows):
    (tmp_path / "keep.txt").write_text("mine")
    table = Table(spark, tmp_path, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    first_commit = table.append(rows((1, 1, "a")))
    second_commit = table.append(rows((1, 1, "a")))
    snapshot_df = table.read()
    table.replace(rows((2, 5, "b")))
    assert collect_sorted_rows(table.read()) == [(2, 5, "b")]
    assert collect_sorted_rows(snapshot_df) == [(1, 1, "a")] * 2
    assert table.superseded() == [first_commit.path, second_commit.path]
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_interrupted_write_is_not_visible(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    with pytest.raises(InterruptedError), table.commit(label="stopped") as commit:
        rows((9, 9, "half")).write.parquet(commit.path)
        raise InterruptedError
    assert table.history() == []
    with pytest.raises(FileNotFoundError):
        resolve_read_paths(spark, tmp_path)
    table.append(rows((1, 1, "whole")))
    assert collect_sorted_rows(table.read()) == [(1, 1, "whole")]
    assert table.superseded() == [commit.path]


def test_upsert_keeps_latest_record_per_key(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["graph_id"])
    table.upsert(rows((1, 1, "old"), (2, 2, "only")))
    table.upsert(rows((1, 10, None)))
    assert collect_sorted_rows(table.read()) == [(2, 2, "only"), (1, 10, None)]
    table.upsert(rows((1, 100, "new")))
    assert collect_sorted_rows(table.read()) == [(1, 100, "new"), (2, 2, "only")]


def test_put_overwrites_entire_graph_even_with_no_rows(spark, tmp_path, rows):
    table = GraphTable(spark, tmp_path, SCHEMA)
    table.put(
        spark.range(1, 4).toDF("graph_id"), rows((1, 1, "a"), (2, 2, "a"), (3, 3, "a"))
    )
    table.put(spark.range(2, 4).toDF("graph_id"), rows((2, 20, "b")))
    assert collect_sorted_rows(table.read()) == [(1, 1, "a"), (2, 20, "b")]
    assert collect_sorted_rows(table.ids()) == [(1,), (2,), (3,)]


def test_store_and_parquet_readers_return_latest_commit(spark, tmp_path, rows):
    write_table(rows((1, 1, "a")), tmp_path)
    write_table(rows((2, 2, "b")), tmp_path)
    assert collect_sorted_rows(read_written_table(spark, tmp_path)) == [(2, 2, "b")]
    with pytest.raises(InterruptedError), Output(spark, tmp_path).replacement(
        True
    ) as commit:
        rows((9, 9, "half")).write.parquet(commit.path)
        raise InterruptedError
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("commit")) == [
        (2, 2, "b")
    ]


def test_write_stays_committed_when_publishing_fails(
    spark, tmp_path, rows, monkeypatch
):
    write_table(rows((1, 1, "a")), tmp_path)
    monkeypatch.setattr(Location, "rename", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        write_table(rows((2, 2, "b")), tmp_path)
    assert collect_sorted_rows(read_written_table(spark, tmp_path)) == [(2, 2, "b")]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("commit")) == [
        (1, 1, "a")
    ]


def test_commit_lookup_does_not_list_full_history(spark, tmp_path, monkeypatch):
    output = Output(spark, tmp_path)
    for batch_id in range(50):
        with output.commit(f"batch-{batch_id}", since=1):
            pass
    listed_names, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda location: listed_names.extend(original_names(location))
        or original_names(location),
    )
    reopened = Output(spark, tmp_path)
    assert [commit.label for commit in reopened.current()] == ["batch-49"]
    assert len(listed_names) == 1
