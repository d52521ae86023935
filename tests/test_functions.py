"""Test column expressions for random draws, field parsing, arithmetic and parameter grids."""

from __future__ import annotations

import math
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit

from tests import brute_force
from tests.compare import assert_count_near, assert_rows_equal, collect_sorted_rows
from tests.samples import LONG_MAX, LONG_MIN
from trigauge.functions import fields
from trigauge.functions.draws import uniform
from trigauge.functions.general import bit_mask, is_finite, pairs_among
from trigauge.functions.times import utc_day_number, utc_hour
from trigauge.grid import COUNT_GRID, Grid, method_rank
from trigauge.plans.scratch import create_local_table


def evaluate(spark, data_type, values, expression):
    df = create_local_table(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("place", expression(col("value")))
        )
    ]


def test_draws_depend_only_on_seed_purpose_and_key_values(spark):
    expected = [brute_force.uniform_draw(5, "test", key, 3) for key in (0, -1, 77)]
    for data_type in ("int", "long"):
        assert (
            evaluate(spark, data_type, [0, -1, 77], lambda v: uniform(5, "test", v, 3))
            == expected
        )


def test_draws_are_uniform_and_independent_across_seeds_and_purposes(spark):
    draws = [uniform(1, "a", "id"), uniform(2, "a", "id"), uniform(1, "b", "id")]
    buckets = spark.range(54_000).groupBy(*(floor(draw * 3) for draw in draws)).count()
    counts = [count for (count,) in collect_sorted_rows(buckets, "count")]
    assert len(counts) == 27
    for count in counts:
        assert_count_near(count, 2000)


def test_to_integer_accepts_only_64_bit_ascii_integers(spark):
    valid = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        str(LONG_MAX): LONG_MAX,
        str(LONG_MIN): LONG_MIN,
    }
    invalid = [
        "",
        "+",
        "1.0",
        "1e2",
        " 1",
        "1\v",
        "1\N{LINE SEPARATOR}",
        "４",
        str(LONG_MAX + 1),
    ]
    parsed = evaluate(spark, "string", [*valid, *invalid], fields.to_integer)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {"0.5": 0.5, "-3": -3.0, "+1.5E-2": 0.015, "1e-999": 0.0}
    invalid = [".5", "5.", "NaN", "Infinity", "1e999", "1d", "0x10", ""]
    parsed = evaluate(spark, "string", [*valid, *invalid], fields.to_number)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t\r\v\xa0#1a", max_size=12), min_size=20, max_size=40))
def test_splits_only_on_spaces_tabs_and_carriage_returns(spark, lines):
    expected = [re.findall(r"[^ \t\r]+", line) or [""] for line in lines]
    assert evaluate(spark, "string", lines, fields.split_on_blanks) == expected


def test_is_finite(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, "double", values, is_finite) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_pairs_among_is_exact_beyond_double_precision(spark):
    counts = [0, 1, 2, 5, 4_000_000_001]
    assert evaluate(spark, "long", counts, pairs_among) == [
        math.comb(n, 2) for n in counts
    ]


def test_bit_mask_treats_null_as_false_and_rejects_too_many_bits(spark):
    assert evaluate(spark, "int", [1, 5, None], lambda v: bit_mask([v > 0, v > 3])) == [
        1,
        3,
        0,
    ]
    with pytest.raises(ValueError, match="mask"):
        bit_mask([lit(True)] * 64)


def test_utc_hour_and_day_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 1, tzinfo=UTC),
    ]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    assert evaluate(spark, "timestamp", timestamps, utc_hour) == hours
    assert evaluate(spark, "timestamp", timestamps, utc_day_number) == [20150, -1]


def test_unknown_methods_rank_last(spark):
    assert evaluate(
        spark, "string", ["random", "MHRW", "Random", "x"], method_rank
    ) == [1, 6, 7, 7]


def test_grid_positions_follow_run_order(spark):
    rows = [*COUNT_GRID.settings, ("MHRW", 0.5), ("random", 0.1 * 3)]
    df = create_local_table(spark, rows, "method string, ratio double")
    expected = [
        (*row, position if position < 36 else None) for position, row in enumerate(rows)
    ]
    assert_rows_equal(
        collect_sorted_rows(df.withColumn("position", COUNT_GRID.position())), expected
    )


@pytest.mark.parametrize(
    ("methods", "ratios"),
    [(["Random"], [0.5]), (["random"], [1.5]), (["random"], [math.nan]), ([], [0.5])],
)
def test_grid_rejects_invalid_settings(methods, ratios):
    with pytest.raises(ValueError, match="method|ratio"):
        Grid(methods, ratios)
