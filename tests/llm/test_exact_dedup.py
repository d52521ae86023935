"""Test that exact deduplication matches grouping by full text, regardless of hash table size."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    data_folder,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from trigauge.llm import exact_dedup, queries
from trigauge.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    exact_duplicate_groups,
)

LONG_TEXT = generate_text(50_000, 1)
ROWS = [
    *(
        (n, "hot text" if n % 3 == 0 else generate_text(8, n // 2))
        for n in range(100, 1600)
    ),
    *[(1, None), (2, ""), (3, "Same"), (4, "same"), (5, "same "), (6, "é"), (7, "é")],
    *[
        (8, LONG_TEXT),
        (-9, LONG_TEXT),
        (10, LONG_TEXT + "."),
        (11, "twice"),
        (11, "twice"),
    ],
    *[(None, "same"), (None, "no id")],
]


def expected_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        keep_id = max(set(ids) - {None}, default=None)
        digest = sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def test_hash_table_keeps_colliding_contents_separate_when_resizing():
    table = ContentHashTable()
    for member in range(300):
        table.add(7, b"%d" % (member % 100), member, member, 1)
    groups = [(group.members, group.keep_id, group.size) for group in table.groups]
    assert groups == [([n, n + 100, n + 200], n + 200, 3) for n in range(100)]


def test_groups_edge_case_rows(spark):
    assert_rows_equal(
        collect_sorted_rows(exact_duplicate_groups(make_documents_df(spark, ROWS))),
        expected_groups(ROWS),
    )
    assert (
        collect_sorted_rows(exact_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_keeps_one_row_per_duplicate_group(spark):
    deduplicated_df = drop_exact_duplicates(make_documents_df(spark, ROWS))
    expected = {(row[0], row[-1]) for row in expected_groups(ROWS) if row[3]}
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, "doc_id"),
        [(doc_id,) for doc_id, _ in expected],
    )
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.usefixtures("as_if_large")
def test_repartitions_overflowing_buckets(spark, monkeypatch):
    depths, original_group = [], exact_dedup._group

    def record_depth(records, table_bytes, depth):
        depths.append(depth)
        return original_group(records, table_bytes, depth)

    monkeypatch.setattr(exact_dedup, "_group", record_depth)
    groups_df = exact_duplicate_groups(make_documents_df(spark, ROWS), table_bytes=500)
    assert_rows_equal(collect_sorted_rows(groups_df), expected_groups(ROWS))
    assert max(depths) >= 2


def test_stored_documents_match_sql(spark):
    folder = data_folder("sf0.01")
    groups_df = queries.exact_duplicates(spark, folder)
    assert_matches_sql(groups_df, folder, queries.EXACT_DUPLICATES_SQL)
