"""Check each built-in query that has an SQL equivalent against the result of that SQL."""

from __future__ import annotations

import re

import pytest

from tests.compare import (
    assert_matches_sql,
    run_validated_query,
    data_folder,
    get_physical_plan,
)
from trigauge.queries import (
    calibration,
    fidelity,
    health,
    selection,
    streams,
    structure,
    triangles,
    walks,
)


def queries_with_sql(*modules) -> list:
    """Return pytest params pairing each ``*_SQL`` constant in the modules with its query function."""
    return [
        pytest.param(
            getattr(module, name[:-4].lower(), None)
            or getattr(module, f"{name[:-4].lower()}_job"),
            sql,
            id=name[:-4].lower(),
        )
        for module in modules
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    ]


QUERIES = queries_with_sql(
    structure, triangles, walks, fidelity, calibration, selection, health, streams
)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql(spark, query, sql):
    folder = data_folder("sf0.001")
    assert_matches_sql(run_validated_query(query, spark, folder), folder, sql)


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    folder = data_folder("sf0.001")
    trials_plan = get_physical_plan(
        calibration.select_trials(spark, folder), "formatted"
    )
    assert re.search(r"PushedFilters: .*In\(method, .*In\(ratio, ", trials_plan)
    pending_plan = get_physical_plan(
        health.pending_count_cells(spark, folder), "formatted"
    )
    assert "ReadSchema: struct<graph_id:bigint>" in pending_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_cases_with_skew_handling(spark, odd_tables, query, sql):
    assert_matches_sql(run_validated_query(query, spark, odd_tables), odd_tables, sql)
