"""Prefix token counts match encoding each prefix separately with the tokenizers library."""

from __future__ import annotations

import pytest
from hypothesis import example, given, settings

from tests.compare import assert_rows_equal, data_folder, collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_texts,
    make_documents_df,
    reference_token_ids,
    generate_text,
    read_table_rows,
    vocabulary,
)
from trigauge.llm import queries
from trigauge.llm.token_counts import (
    PrefixCounter,
    prefix_token_counts,
    token_budgets,
    tokens_in_prefix,
    truncate_to_budget,
)

ROWS = [
    (1, "We're international,  ok?"),
    (2, None),
    (3, ""),
    (None, "漢😀"),
    (5, generate_text(30, 1)),
] * 2


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(vocabulary())


def recounted(text):
    return (
        [len(reference_token_ids(text[:end])) for end in range(len(text) + 1)]
        if text
        else [0]
    )


def max_prefix_length(text, budget):
    return max(end for end, count in enumerate(recounted(text)) if count <= budget)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(edge_case_texts)
@example("a\n\nb \n 'll!<|endoftext|>  <|endoftext|>")
@example("=" * 300 + "a" * 300)
def test_prefix_counts_match_reference_tokenizer(counter, text):
    assert counter.counts(text).tolist() == recounted(text)


def test_prefix_count_table_supports_lookups(spark):
    counts_df = prefix_token_counts(make_documents_df(spark, ROWS), vocabulary())
    assert_rows_equal(
        collect_sorted_rows(counts_df),
        [(doc_id, recounted(text)) for doc_id, text in ROWS],
    )
    prefix_df = counts_df.select("doc_id", tokens_in_prefix("prefix_tokens", 10))
    assert_rows_equal(
        collect_sorted_rows(prefix_df),
        [(doc_id, recounted(text)[:11][-1]) for doc_id, text in ROWS],
    )


def test_truncation_keeps_longest_prefix_even_if_shorter_one_exceeds_budget(spark):
    assert max(recounted("We're international")) > 3
    truncated_df = truncate_to_budget(make_documents_df(spark, ROWS), vocabulary(), 3)
    expected = [
        (doc_id, (text or "")[: max_prefix_length(text, 3)]) for doc_id, text in ROWS
    ]
    assert (1, "We're international") in expected
    assert_rows_equal(collect_sorted_rows(truncated_df, "doc_id", "text"), expected)
    assert_extra_columns_preserved(truncated_df)


def test_token_budgets_handle_edge_cases(spark):
    expected = []
    for doc_id, text in ROWS:
        counts = recounted(text)
        prefix_length = max_prefix_length(text, 6)
        num_bytes = len((text or "").encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                counts[-1],
                counts[-1] > 6,
                prefix_length,
                counts[prefix_length],
            )
        )
    assert_rows_equal(
        collect_sorted_rows(
            token_budgets(make_documents_df(spark, ROWS), vocabulary(), 6)
        ),
        expected,
    )
    assert (
        collect_sorted_rows(
            token_budgets(make_documents_df(spark, []), vocabulary(), 6)
        )
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        token_budgets(make_documents_df(spark, ROWS), vocabulary(), -1)


def test_counts_very_long_texts_and_words_without_truncation(counter):
    for text in (generate_text(100_000, 2), generate_text(20_000, 3).replace(" ", "")):
        assert counter.counts(text)[-1] == len(reference_token_ids(text))


def test_query_matches_reference_tokenizer(spark):
    documents = read_table_rows("sf0.001", "documents", "doc_id", "text")
    sizes = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in documents
    ]
    counts_df = queries.token_counts(spark, data_folder("sf0.001"))
    columns = ("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert_rows_equal(
        collect_sorted_rows(counts_df, *columns),
        [(*row, row[2] > 512) for row in sizes],
    )
