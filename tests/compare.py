"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import configparser
import contextlib
import io
import math
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

# Errors are differences between two triangle counts, so their rounding error scales with the counts.
_TRIANGLE_SCALE_COLUMNS = ("error", "loss", "lam_1", "lam_01", "lam_001")
_FLOAT_TOLERANCE = 1e-9

_EXPECTED_SCHEMAS = configparser.ConfigParser(delimiters="=")
_EXPECTED_SCHEMAS.read(Path(__file__).with_name("shapes.ini"))


def data_folder(scale: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_validated_query(query: Callable, spark: SparkSession, folder: str) -> DataFrame:
    """Run a predefined query, validate its plan, schema and key uniqueness, and return the result."""
    result_df = query(spark, folder)
    column_specs = _EXPECTED_SCHEMAS["queries"][query.__name__].split()
    plan = get_physical_plan(result_df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert forbidden_operator not in plan
    columns = [(*spec.split(":"), "bigint")[:2] for spec in column_specs]
    assert result_df.dtypes == [(name.lstrip("*"), dtype) for name, dtype in columns]
    table = result_df.toArrow()
    if key_columns := [name[1:] for name, _ in columns if name.startswith("*")]:
        assert len(table.group_by(key_columns).aggregate([])) == len(
            table
        ), f"{key_columns} is not a key"
    return spark.createDataFrame(table, result_df.schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns), strict=True))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values before floats, so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [(v is None, v) for v in row if not isinstance(v, float | list)]
        rounded_floats = [round(v, 6) for v in row if isinstance(v, float)]
        return [v is None for v in row], exact_values, rounded_floats

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    actual: Iterable[tuple], expected: Iterable[tuple], noise: float = 1e-9
) -> None:
    """Assert that the rows match in any order, with ``noise`` as the absolute float tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _same(actual_row, expected_row, noise), f"{actual_row} != {expected_row}"


def assert_count_near(count: int, expected: float) -> None:
    """Assert that a count of independent events is within five standard deviations of ``expected``."""
    assert abs(count - expected) <= 5 * math.sqrt(
        expected
    ), f"{count}, expected about {expected}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan of ``df`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the Parquet tables in ``folder`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    actual = collect_sorted_rows(df)
    expected = in_order(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    triangle_counts = (
        _exact_counts(folder) if set(_TRIANGLE_SCALE_COLUMNS) & set(columns) else {}
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        scale = (
            triangle_counts.get(actual_row[columns.index("graph_id")], 1)
            if triangle_counts
            else 1
        )
        tolerances = (
            _FLOAT_TOLERANCE * (scale if name in _TRIANGLE_SCALE_COLUMNS else 1)
            for name in columns
        )
        assert all(
            map(_same, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def _exact_counts(folder: str) -> dict[int, int]:
    """Return the maximum recorded triangle count for each graph that has triangles."""
    logged_counts_sql = "SELECT string_split(line, ',') AS f FROM result_lines WHERE file_kind = 'counts'"
    sql = f"""
        SELECT graph_id, max(exact_count) FROM (
            FROM exact_counts UNION ALL
            SELECT try_cast(f[1] AS BIGINT), try_cast(f[2] AS BIGINT) FROM ({logged_counts_sql}))
        WHERE exact_count > 0 GROUP BY ALL"""
    return dict(run_sql(folder, sql)[1])


def _same(got: object, wanted: object, noise: float) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        pairs = zip(got, wanted, strict=False)
        return len(got) == len(wanted) and all(_same(g, w, noise) for g, w in pairs)
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=noise)
    return got == wanted
