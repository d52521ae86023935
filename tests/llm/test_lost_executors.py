"""Test that results are unchanged when shuffle files are lost mid-run, simulating executor loss."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import (
    test_conversations,
    test_exact_dedup,
    test_simhash,
    test_vector_search,
)
from tests.llm.corpus import make_documents_df, generate_text, replace_random_words
from trigauge.llm.exact_dedup import exact_duplicate_groups
from trigauge.llm.simhash import near_duplicate_groups
from trigauge.llm.vector_search import top_inner_products

ROWS = [
    (n, replace_random_words(generate_text(400, n % 7), n % 3 / 400, n % 20))
    for n in range(80)
]


@pytest.mark.usefixtures("as_if_large", "losing_executors")
def test_exact_and_near_duplicate_grouping_tolerate_executor_loss(spark):
    docs_df = make_documents_df(spark, ROWS)
    assert_rows_equal(
        collect_sorted_rows(exact_duplicate_groups(docs_df)),
        test_exact_dedup.expected_groups(ROWS),
    )
    near_groups = collect_sorted_rows(
        near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert_rows_equal(
        near_groups,
        [
            (doc_id, component_id)
            for doc_id, _, component_id in test_simhash.expected_groups(ROWS)
        ],
    )


@pytest.mark.usefixtures("as_if_large", "losing_executors")
def test_vector_search_and_paged_conversation_repair_tolerate_executor_loss(spark):
    rows = list(
        enumerate(
            test_vector_search.generate_skewed_vectors(
                400, 8, seed=6, spread=0.1
            ).tolist()
        )
    )
    queries_df, candidates_df = (
        test_vector_search.make_vectors_df(spark, subset)
        for subset in (rows[::20], rows)
    )
    matches_df = top_inner_products(
        queries_df, candidates_df, 5, test_vector_search.SMALL_TILES
    )
    assert_rows_equal(
        collect_sorted_rows(matches_df),
        test_vector_search.expected_matches(rows[::20], rows, 5),
    )
    turns = test_conversations.generate_random_turns(30, seed=5)
    report_df = test_conversations.run_repair_report(spark, turns, page_bytes=900)
    assert_rows_equal(
        collect_sorted_rows(report_df), test_conversations.expected_report(turns)
    )
