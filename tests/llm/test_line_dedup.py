"""Test that common lines are removed from all but one document and other content is unchanged."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    data_folder,
    collect_sorted_rows,
)
from tests.llm.corpus import assert_extra_columns_preserved, make_documents_df
from trigauge.llm import queries
from trigauge.llm.line_dedup import drop_common_lines

NOTICE = "All rights are reserved"
COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


@pytest.mark.usefixtures("either_size")
def test_lines_are_matched_by_normalized_key_and_kept_in_highest_id_document(spark):
    short = "😀" * 19
    rare = "a line of two documents"
    accented = "École of some length here"
    cases = [
        (1, f"a\n \t{NOTICE.upper()}\r\n\nb\n", "a\n\nb\n", 5, 1),
        (2, f"{NOTICE}\n{NOTICE}", "", 2, 2),
        (2, f"other text\n{NOTICE}", "other text", 2, 1),
        (None, f"{NOTICE}\n{rare}", rare, 2, 1),
        (4, f"\xa0{NOTICE}", f"\xa0{NOTICE}", 1, 0),
        (5, None, "", 1, 0),
        (6, "", "", 1, 0),
        *((n, rare, rare, 1, 0) for n in (7, 7, 8)),
        *((n, short, short, 1, 0) for n in (9, 10, 11)),
        (12, accented, "", 1, 1),
        (13, accented.upper(), "", 1, 1),
        (14, accented, accented, 1, 0),
        (15, accented.lower(), accented.lower(), 1, 0),
        *((n, f"{NOTICE}\n{n}", f"{n}", 2, 1) for n in range(20, 90)),
        (99, f"{NOTICE}\nc\n{NOTICE}", f"{NOTICE}\nc\n{NOTICE}", 3, 0),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases]).withColumn(
        "N_LINES", lit("replaced")
    )
    cleaned_df = drop_common_lines(docs_df)
    assert_rows_equal(
        collect_sorted_rows(cleaned_df, *COLUMNS),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_extra_columns_preserved(cleaned_df)


def test_random_documents_match_python_reference(spark):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    fragments = ["ab", "AB", "É", "é", " ", "\r", "\xa0", "\n", "\n"]
    rows = [(n, "".join(random.Random(n).choices(fragments, k=30))) for n in range(200)]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 4 and len(ids) >= 3
    }
    expected = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    cleaned_df = drop_common_lines(make_documents_df(spark, rows), min_length=4)
    assert keep_id_by_line
    assert_rows_equal(collect_sorted_rows(cleaned_df, *COLUMNS), expected)


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [str(n) for n in range(100_000)]
    rows = [
        (1, "\n".join(f"{line}\n{NOTICE}" for line in unique_lines)),
        (2, NOTICE),
        (3, NOTICE),
    ]
    cleaned_rows = collect_sorted_rows(
        drop_common_lines(make_documents_df(spark, rows)), *COLUMNS
    )
    assert cleaned_rows[0] == (1, "\n".join(unique_lines), 200_000, 100_000)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_common_lines(make_documents_df(spark, []))) == []


def test_stored_documents_match_sql(spark):
    folder = data_folder("sf0.01")
    assert_matches_sql(
        queries.common_lines(spark, folder), folder, queries.COMMON_LINES_SQL
    )
