"""Test reading and writing a study's text files. The malformed lines are synthetic test data."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import make_table, write_files
from trigauge.plans.scratch import create_local_table
from trigauge.sources import logs

TRIAL_SCHEMA = (
    "graph_id long, method string, ratio double, result long, "
    "count_seconds double, sample_seconds double"
)


def test_malformed_lines_are_retained_and_logged(spark, tmp_path, caplog):
    text = "7 snowball 0.4 312 1.27 0.55\r\n\nError occurred\n7 random 0.4\n7 random NaN 1 1 1\n"
    path = write_files(tmp_path, {"log": text})
    null_fields = [None] * 6
    assert_rows_equal(
        collect_sorted_rows(logs.read_trial_log(spark, path)),
        [
            (1, "ok", 7, "snowball", 0.4, 312, 1.27, 0.55),
            (3, "failed", *null_fields),
            (4, "bad", *null_fields),
            (5, "bad", *null_fields),
        ],
    )
    assert "2 malformed lines, first line 4: '7 random 0.4'" in caplog.text


def test_appended_trials_read_back_in_order(spark, tmp_path):
    trials = [
        (1, "MHRW", 0.0001, 5, 12_345_678.9, 0.0),
        (2, "random", 0.5, None, None, None),
    ]
    for trial in trials:
        logs.append_trial_log(
            create_local_table(spark, [trial], TRIAL_SCHEMA), tmp_path
        )
    expected = [(1, "ok", *trials[0]), (2, "failed", *[None] * 6)]
    assert collect_sorted_rows(logs.read_trial_log(spark, tmp_path)) == expected


def test_both_runtime_logs_round_trip(spark, tmp_path):
    schema = "graph_id long, method string, ratio double, seconds double"
    runtimes = create_local_table(spark, [(7, "random", 0.4, 12.0)], schema)
    logs.append_runtime_log(runtimes, tmp_path / "exports")
    logs.append_runtime_log(runtimes.drop("method", "ratio"), tmp_path / "whole")
    assert collect_sorted_rows(
        logs.read_runtime_logs(spark, tmp_path / "whole", tmp_path / "exports")
    ) == [
        (1, "exports", 7, "random", 0.4, 12.0),
        (1, "runtimes", 7, None, None, 12.0),
    ]
    contents = sorted(file.read_text() for file in tmp_path.rglob("part-*"))
    assert contents == ["Data: 7 Runtime: 12.0\n", "Data: 7 random 0.4 Runtime: 12.0\n"]


def test_count_columns_are_resolved_by_header_name(spark, tmp_path):
    text = (
        "name, count ,db_index\r\nweb,10,1\nweb,12,1\nweb,,1\nroad,,2\nbad,x,3\n4,4\n"
    )
    path = write_files(tmp_path / "a b", {"counts.csv": text})
    assert_rows_equal(
        collect_sorted_rows(logs.read_exact_counts(spark, path)),
        [(1, 12, 3), (2, None, 1)],
    )
    parsed = logs.parse_file(spark, path, logs.EXACT_COUNTS)
    assert collect_sorted_rows(logs.select_malformed_lines(parsed)) == [
        (6, "bad,x,3"),
        (7, "4,4"),
    ]


def test_counts_round_trip_through_multiple_part_files(spark, tmp_path, caplog):
    counts = [(graph_id, graph_id * 10) for graph_id in range(20)]
    logs.write_exact_counts(
        make_table(spark, "exact_counts", counts).repartition(3), tmp_path
    )
    assert (
        collect_sorted_rows(
            logs.read_exact_counts(spark, tmp_path), "graph_id", "exact_count"
        )
        == counts
    )
    assert "malformed" not in caplog.text


def test_properties_round_trip_and_are_looked_up_by_id(spark, tmp_path):
    rows = [(64, 5, 8, 5, 5, 1, None), (3, 2, None, 1, 1, 1, None)]
    logs.write_graph_properties(make_table(spark, "graph_properties", rows), tmp_path)
    assert_rows_equal(
        collect_sorted_rows(logs.read_graph_properties(spark, tmp_path)), rows
    )
    assert (
        collect_sorted_rows(logs.read_graph_properties(spark, tmp_path, graph_id=64))
        == rows[:1]
    )


def test_empty_file_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            logs.read_exact_counts(spark, write_files(tmp_path, {"counts.csv": ""}))
        )
        == []
    )


@pytest.mark.parametrize("existing", ["log", "log/part-00000"])
def test_append_preserves_existing_lines(spark, tmp_path, existing):
    write_files(
        tmp_path, {existing: "1 random 0.5 10 1.0 1.0\n2 random 0.5 20 1.0 1.0"}
    )
    for graph_id in (3, 4):
        trial = create_local_table(
            spark, [(graph_id, "random", 0.5, 30, 1.0, 1.0)], TRIAL_SCHEMA
        )
        logs.append_trial_log(trial, tmp_path / "log")
    trial_log = logs.read_trial_log(spark, tmp_path / "log")
    assert collect_sorted_rows(trial_log, "line_no", "graph_id") == [
        (n, n) for n in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize(
    "header", ["db_index,num_edges", "Count,db_index", "graph,count"]
)
def test_header_missing_required_column_is_rejected(spark, tmp_path, header):
    with pytest.raises(logs.HeaderError, match="must name"):
        logs.read_exact_counts(
            spark, write_files(tmp_path, {"counts.csv": f"{header}\n1,500\n"})
        )


def test_headerless_file_is_read_by_position(spark, tmp_path):
    path = write_files(tmp_path, {"counts.csv": "1,500\n"})
    assert collect_sorted_rows(logs.read_exact_counts(spark, path)) == [(1, 500, 1)]


def test_properties_missing_from_header_are_null(spark, tmp_path):
    path = write_files(tmp_path, {"own.csv": '"num_edges",girth,"db_index"\n80,3,7\n'})
    assert collect_sorted_rows(logs.read_graph_properties(spark, path)) == [
        (7, None, 80, *[None] * 4)
    ]
