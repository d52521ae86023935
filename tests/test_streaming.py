"""Check that streaming results do not depend on batching, arrival order, redelivery or crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.samples import (
    MIXED_EDGES,
    START_TIME,
    make_graph,
    edge_case_feed,
    edge_case_trials,
    write_parquet,
)
from trigauge.queries import streams
from trigauge.sources import skipping
from trigauge.sources.tables import read_table, stream_parquet
from trigauge.streaming.base import ChangeLog
from trigauge.streaming.edges import EdgeSample, EdgeStore, VertexDegrees
from trigauge.streaming.trials import LiveCalibration, SweepProgress
from trigauge.streaming.triangles import TriangleGrowth


@pytest.fixture
def through_crashes(spark, tmp_path, monkeypatch):
    """Stream rows in three micro-batches, injecting a crash after each write in the second.

    The first batch is also replayed, simulating a failure just before its checkpoint commit.
    """

    def run(job_factory, table_name, rows):
        original_append = ChangeLog.append
        crashed_schemas = set()

        def append_and_crash(log, changes_df, batch, *options):
            original_append(log, changes_df, batch, *options)
            if batch == 1 and tuple(changes_df.columns) not in crashed_schemas:
                crashed_schemas.add(tuple(changes_df.columns))
                raise InterruptedError("made-up crash")

        def run_with_restarts():
            stream_df = stream_parquet(
                spark, tmp_path / "in", table_name, max_files_per_batch=1
            )
            try:
                return job_factory(tmp_path / "store").catch_up(stream_df)
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
                return run_with_restarts()

        monkeypatch.setattr(ChangeLog, "append", append_and_crash)
        # Force reads to use page skipping even for a small store.
        monkeypatch.setattr(skipping, "_BYTES_PER_LOOKUP", 1)
        write_parquet(tmp_path / "in" / "0.parquet", table_name, rows[0::3])
        run_with_restarts()
        for commit_file in ("0", ".0.crc"):
            (tmp_path / "store" / "checkpoint" / "commits" / commit_file).unlink()
        for batch_id in (1, 2):
            write_parquet(
                tmp_path / "in" / f"{batch_id}.parquet", table_name, rows[batch_id::3]
            )
        result_df = run_with_restarts()
        assert len(crashed_schemas) == len(list(tmp_path.glob("store/*/batch=1")))
        return result_df

    return run


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        pytest.param(EdgeStore, streams.STREAM_MERGE_EDGES_SQL, id="edges"),
        pytest.param(VertexDegrees, streams.STREAM_VERTEX_DEGREES_SQL, id="degrees"),
        pytest.param(
            TriangleGrowth, streams.STREAM_TRIANGLE_GROWTH_SQL, id="triangles"
        ),
    ],
)
def test_edge_feed_jobs_match_sql_after_crashes(
    spark, odd_tables, tmp_path, through_crashes, job_class, sql
):
    def create_job(path):
        job = job_class(spark, path)
        job.initialize(make_graph(spark, MIXED_EDGES))
        return job

    assert_matches_sql(
        through_crashes(create_job, "edge_feed", edge_case_feed()), odd_tables, sql
    )
    if job_class is EdgeStore:
        null_endpoint_reports = {
            report for report in edge_case_feed() if None in report[2:4]
        }
        assert_rows_equal(
            collect_sorted_rows(EdgeStore(spark, tmp_path / "store").quarantine()),
            null_endpoint_reports,
        )


def test_edge_sample_draws_once_per_report(spark, through_crashes):
    sample_df = through_crashes(
        lambda path: EdgeSample(spark, path, 0.3, 8), "edge_feed", edge_case_feed()
    )
    edges = {report[:4] for report in edge_case_feed() if None not in report[:4]}
    expected = [
        edge for edge in edges if brute_force.uniform_draw(8, "report", edge[0]) < 0.3
    ]
    assert_rows_equal(collect_sorted_rows(sample_df), expected)


def test_live_calibration(spark, odd_tables, through_crashes):
    counts_df = read_table(spark, odd_tables, "exact_counts")
    calibration_df = through_crashes(
        lambda path: LiveCalibration(spark, path, counts_df),
        "trials",
        edge_case_trials(),
    )
    assert_matches_sql(calibration_df, odd_tables, streams.STREAM_TRIAL_CALIBRATION_SQL)


def test_sweep_progress(spark, odd_tables, through_crashes):
    hourly_df = through_crashes(
        lambda path: SweepProgress(spark, path), "trials", edge_case_trials()
    )
    assert_matches_sql(hourly_df, odd_tables, streams.STREAM_SWEEP_PROGRESS_SQL)


def test_totals_use_state_store_and_batches_write_only_changed_rows(spark, tmp_path):
    batches = [[(1, 0, 1, 2), (2, 0, 2, 3)], [], [(1, 0, 1, 2), (3, 0, 3, 3)]]
    job = VertexDegrees(spark, tmp_path / "store")
    assert collect_sorted_rows(job.read()) == []
    for batch_id, reports in enumerate(batches):
        rows = [(*report, START_TIME) for report in reports]
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", "edge_feed", rows)
        job.catch_up(stream_parquet(spark, tmp_path / "in", "edge_feed"))
    written_rows = collect_sorted_rows(
        job.totals.versions(), "batch", "id", "added_degree"
    )
    assert written_rows == [(0, 1, 1), (0, 2, 2), (0, 3, 1), (2, 3, 3)]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "store" / "checkpoint")
    )
    assert collect_sorted_rows(state_df, "key.id", "value.sum") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
