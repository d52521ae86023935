"""Test that leak detection matches an all-pairs passage comparison and keeps clean documents."""

from __future__ import annotations

import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, expr, lit

from tests.compare import data_folder, collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    replace_random_words,
    read_table_rows,
)
from trigauge.llm import decontamination, queries
from trigauge.llm.decontamination import (
    ItemIndex,
    SearchConfig,
    longest_common_subsequence,
    drop_contaminated,
    find_leaks,
    find_unsearchable_items,
)
from trigauge.llm.passages import LatentSpace, Passages, compute_term_weights
from trigauge.plans.scratch import create_local_table

QUESTION = generate_text(30, 1000)
ANSWER = "forty two xylophones"
ITEMS = [
    (1, QUESTION, ANSWER),
    (2, generate_text(300, 1001), None),
    (None, generate_text(20, 1002), None),
]
EDGE_CASE_ITEMS = [ITEMS[0], (3, None, None), (4, "", "x"), (5, "ka lo", None)]


def make_benchmark_df(spark, rows):
    return create_local_table(spark, rows, "item_id long, text string, answer string")


def pad_with_text(passage: str, seed: int, prefix_words: int = 70) -> str:
    return f"{generate_text(prefix_words, seed)} {passage} {generate_text(50, seed + 5000)}"


def build_index(items: list[str], answers: list[str], how: SearchConfig) -> ItemIndex:
    """Build an index with uniform term weights in which every cosine similarity is 1."""
    weights = np.append(np.ones(1 << 18), 0).astype(np.float32)
    constant_space = LatentSpace(weights, np.ones((1 << 15, 1), np.float32))
    return ItemIndex(range(len(items)), items, answers, constant_space, how)


def longest_common_length(left, right) -> int:
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for (i, a), (j, b) in product(enumerate(left), enumerate(right)):
        table[i + 1, j + 1] = max(
            table[i, j] + (a == b), table[i, j + 1], table[i + 1, j]
        )
    return table[-1, -1]


@settings(deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 5), min_size=1, max_size=32)] * 2)
def test_longest_common_subsequence_returns_correct_length_and_span(region, item):
    length, first, last = longest_common_subsequence(np.equal.outer(region, item))
    assert (
        length
        == longest_common_length(region, item)
        == longest_common_length(region[first : last + 1], item)
    )


def test_passages_cover_every_word():
    passages = Passages(
        [generate_text(num_words, 1) for num_words in (0, 1, 32, 33, 70)]
    )
    offsets = passages.words.firsts[passages.owners]
    spans = zip(
        passages.owners, passages.starts - offsets, passages.ends - offsets, strict=True
    )
    longest_text_spans = [(4, 0, 32), (4, 16, 48), (4, 32, 64), (4, 48, 70)]
    assert list(spans) == [
        (1, 0, 1),
        (2, 0, 32),
        (3, 0, 32),
        (3, 16, 33),
        *longest_text_spans,
    ]


def test_latent_space_approximates_exact_svd(spark):
    topics = [generate_text(40, topic).split() for topic in range(6)]
    texts = [
        " ".join(random.Random(n).choices(topics[n % 6], k=30)) for n in range(200)
    ]
    texts_df = make_documents_df(spark, enumerate(texts)).select(
        "text", lit(1.0).alias("weight")
    )
    weights, total = compute_term_weights(texts_df)
    space = LatentSpace.fit(texts_df, weights, rank=6)

    vocabulary = sorted({word for text in texts for word in text.split()})
    counts = np.array(
        [[text.split().count(word) for word in vocabulary] for text in texts]
    )
    tfidf = counts * np.log((len(texts) + 2) / ((counts > 0).sum(axis=0) + 1))
    norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
    projected = Passages(texts).times(space.weights, space.basis) / norms
    assert total == len(texts)
    assert space.basis.T @ space.basis == pytest.approx(np.eye(6), abs=1e-4)
    singular_values = np.linalg.svd(tfidf / norms).S[:6]
    assert np.linalg.norm(projected, axis=0) == pytest.approx(singular_values, rel=0.02)


def test_latent_space_spans_outlier_documents_in_large_corpus(spark):
    outliers = [
        " ".join(f"w{n}x{position}" for position in range(20)) for n in range(12)
    ]
    common_df = spark.range(100, 200_000).select("id", expr("concat('topic', id % 40)"))
    texts_df = common_df.union(
        create_local_table(spark, list(enumerate(outliers)), "id long, text string")
    )
    items_df = create_local_table(spark, [], "text string")
    space = decontamination.fit_latent_space(
        texts_df.toDF("doc", "text"), items_df, SearchConfig(rank=64)
    )
    passages = Passages(outliers)
    norms = np.linalg.norm(
        space.weights[passages.terms].reshape(len(outliers), -1), axis=1
    )
    projected_norms = np.linalg.norm(passages.times(space.weights, space.basis), axis=1)
    assert projected_norms == pytest.approx(norms, rel=0.05)


@pytest.mark.parametrize("lengths", [(0,), (0, 1, 33, 5000)])
def test_add_transposed_matches_count_matrix_product(lengths):
    passages = Passages([generate_text(num_words, 1) for num_words in lengths])
    rng = np.random.default_rng(0)
    weights = np.append(rng.normal(size=1 << 18), 0).astype(np.float32)
    matrix = rng.standard_normal((len(passages), 3), np.float32)
    actual = np.ones((1 << 15, 3), np.float32)
    expected = np.ones((1 << 15, 3))
    rows, terms, counts = passages.term_counts
    np.add.at(
        expected, terms % (1 << 15), (counts * weights[terms])[:, None] * matrix[rows]
    )
    passages.add_transposed(weights, matrix, actual)
    np.testing.assert_allclose(actual, expected, atol=1e-3)


def test_fit_reads_each_text_exactly_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts_df = create_local_table(
        spark, [(n, generate_text(50, n)) for n in range(30)], "doc long, text string"
    )
    items_df = make_benchmark_df(spark, ITEMS)
    decontamination.fit_latent_space(
        texts_df.mapInArrow(count_rows, texts_df.schema), items_df, SearchConfig(rank=4)
    )
    assert rows_read.value == 30


def test_search_projects_only_compared_passages_once_each():
    item, unrelated = (" ".join(f"{letter}{n}" for n in range(32)) for letter in "wx")
    index = build_index([item], [ANSWER], SearchConfig())
    passages = Passages([*[unrelated] * 50, item])
    original_directions = LatentSpace.directions
    projected = []

    def record_directions(*args):
        projected.extend(vectors := original_directions(*args))
        return vectors

    with patch.object(LatentSpace, "directions", record_directions):
        assert {leak[:2] for leak in index.leaks(passages)} == {(50, 0)}
    assert len(projected) == 1


@pytest.mark.parametrize(
    "how", [SearchConfig(), SearchConfig(rank=48, block_bytes=1200)]
)
def test_flags_only_copies_and_paraphrases_with_answers(spark, how):
    paraphrase = replace_random_words(QUESTION, 0.3, 1)
    shuffled = " ".join(random.Random(1).sample(QUESTION.split(), 30))
    contaminated = {
        1: (1, pad_with_text(QUESTION, 1)),
        2: (1, pad_with_text(QUESTION.upper().replace(" ", ", "), 2)),
        3: (1, pad_with_text(f"{paraphrase} So: {ANSWER}.", 3)),
        4: (2, pad_with_text(" ".join(ITEMS[1][1].split()[100:160]), 4)),
        5: (1, generate_text(100_000, 5) + " " + QUESTION),
        None: (None, ITEMS[2][1]),
    }
    clean_rows = [
        (10, pad_with_text(paraphrase, 10)),
        (11, pad_with_text(f"{shuffled} {ANSWER}", 11)),
    ]
    clean_rows += [
        (12, None),
        (13, ""),
        (14, "ka lo"),
        *((n, generate_text(200, n)) for n in range(20, 60)),
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in contaminated.items()]
    docs_df = make_documents_df(spark, rows + rows[:1] + clean_rows)
    benchmark_df = make_benchmark_df(spark, ITEMS + EDGE_CASE_ITEMS)

    results = find_leaks(docs_df, benchmark_df, how).collect()
    assert len(results) == len(rows) + 1 + len(clean_rows)
    leaks = {row.doc_id: row.leaks for row in results if row.contaminated or row.leaks}
    item_ids = {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    }
    assert item_ids == {
        doc_id: [item_id] for doc_id, (item_id, _) in contaminated.items()
    }
    (exact_leak,), (fuzzy_leak,) = leaks[1], leaks[3]
    assert contaminated[1][1][exact_leak.start : exact_leak.end] == QUESTION
    assert (
        exact_leak.in_order,
        exact_leak.answer,
        fuzzy_leak.in_order,
        fuzzy_leak.answer,
    ) == (1.0, False, 0.7, True)


def test_retrieval_has_high_recall_against_all_pairs_search(spark):
    rng = random.Random(2)
    items = [generate_text(rng.randrange(15, 60), 2000 + n) for n in range(200)]
    texts = [
        pad_with_text(
            replace_random_words(items[n], n % 5 / 10, n), n, rng.randrange(40)
        )
        for n in range(120)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, [(*item, None) for item in enumerate(items)])
    )
    retrieved = set(
        collect_sorted_rows(leaks_df.select("doc_id", explode("leaks.item_id")))
    )

    constant_space = LatentSpace(
        compute_term_weights(docs_df.select("text"))[0],
        np.ones((1 << 15, 1), np.float32),
    )
    all_pairs_config = SearchConfig(min_cosine=-2, anchors=None)
    all_pairs_index = ItemIndex(
        range(200), items, [""] * 200, constant_space, all_pairs_config
    )
    expected = {leak[:2] for leak in all_pairs_index.leaks(Passages(texts))}
    assert retrieved <= expected <= {(n, n) for n in range(120)}
    assert len(retrieved) >= 0.95 * len(expected) > 90


def test_four_megabyte_benchmark_keeps_recall_with_one_fit_and_one_pass(spark):
    rng, leaked_ids = random.Random(3), range(300)
    items = [generate_text(rng.randrange(15, 60), 20_000 + n) for n in range(19_000)]
    texts = [
        pad_with_text(replace_random_words(items[n], 0.4, n), n, rng.randrange(40))
        for n in leaked_ids
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(
        spark, [(*item, None) for item in enumerate(items)]
    )
    with (
        patch.object(LatentSpace, "fit", wraps=LatentSpace.fit) as fit_spy,
        patch.object(
            decontamination, "_search", wraps=decontamination._search
        ) as search_spy,
    ):
        leaks_df = find_leaks(docs_df, benchmark_df)
    assert sum(len(item.encode()) for item in items) > 4e6
    assert (fit_spy.call_count, search_spy.call_count) == (1, 1)

    constant_space = LatentSpace(
        compute_term_weights(docs_df.select("text"))[0],
        np.ones((1 << 15, 1), np.float32),
    )
    all_pairs_config = SearchConfig(min_cosine=-2, anchors=None)
    all_pairs_index = ItemIndex(
        leaked_ids, items[:300], [""] * 300, constant_space, all_pairs_config
    )
    expected = {leak[:2] for leak in all_pairs_index.leaks(Passages(texts))}
    retrieved = set(
        collect_sorted_rows(leaks_df.select("doc_id", explode("leaks.item_id")))
    )
    assert len(retrieved & expected) >= 0.9 * len(expected) > 150


def test_default_blocked_and_exact_searches_find_same_leaks(spark):
    items = [generate_text(20 + n, 6000 + n) for n in range(40)]
    docs_df = make_documents_df(
        spark,
        [
            (n, pad_with_text(replace_random_words(items[n], 0.1, n), n))
            for n in range(40)
        ],
    )
    benchmark_df = make_benchmark_df(
        spark, [(*item, None) for item in enumerate(items)]
    )
    default_leaks, blocked_leaks, exact_leaks = (
        collect_sorted_rows(
            find_leaks(docs_df, benchmark_df, config).select(
                "doc_id", explode("leaks.item_id")
            )
        )
        for config in (
            SearchConfig(),
            SearchConfig(block_bytes=4000),
            SearchConfig(anchors=None),
        )
    )
    assert default_leaks == blocked_leaks == exact_leaks == [(n, n) for n in range(40)]


def test_finds_short_items_but_ignores_scattered_and_partial_matches(spark):
    items = [generate_text(5 + n % 6, 3000 + n) for n in range(300)]
    copies = [(n, pad_with_text(item, n, 40 + n % 16)) for n, item in enumerate(items)]
    scattered = [(300 + n, items[n].replace(" ", " la" * 7 + " ")) for n in range(60)]
    partial = [
        (400 + n, pad_with_text(" ".join(items[n].split()[:4]) + " la" * 30, n))
        for n in range(60)
    ]
    docs_df = make_documents_df(spark, copies + scattered + partial)
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, [(*item, None) for item in enumerate(items)])
    )
    retrieved = set(
        collect_sorted_rows(leaks_df.select("doc_id", explode("leaks.item_id")))
    )
    assert retrieved <= {(n, n) for n in range(len(items))}
    assert len(retrieved) >= 0.99 * len(items)


def test_drops_documents_quoting_thirteen_or_more_words_at_any_offset(spark):
    words = generate_text(90, 4000).split()
    quotes = [
        words[offset : offset + n]
        for n in (13, 20, 25, 30, 34)
        for offset in range(len(words) - n + 1)
    ]
    quote_rows = [
        (n, pad_with_text(" ".join(quote), n, n % 37)) for n, quote in enumerate(quotes)
    ]
    short_quote_rows = [
        (1000 + offset, " ".join(words[offset : offset + 12])) for offset in range(50)
    ]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words), ANSWER)])
    clean_df = drop_contaminated(
        make_documents_df(spark, quote_rows + short_quote_rows), benchmark_df
    )
    assert sorted(collect_sorted_rows(clean_df, "doc_id", "text")) == short_quote_rows


def test_quote_match_needs_no_candidate_reports_all_items_and_never_spans_documents():
    quote = generate_text(20, 4001)
    halves = [" ".join(quote.split()[:10]), " ".join(quote.split()[10:])]
    index = build_index(
        [pad_with_text(quote, 1), pad_with_text(quote, 2, 9)],
        [ANSWER] * 2,
        SearchConfig(min_cosine=2),
    )
    leaks = sorted(index.leaks(Passages([*halves, "", f"So: {quote.upper()}, yes"])))
    assert leaks == [
        (3, item_id, 4, 4 + len(quote), 1.0, 20 / 32, False) for item_id in (0, 1)
    ]


def test_detects_edited_excerpt_at_any_offset():
    words = [f"w{n}" for n in range(96)]
    excerpts = [words[offset : offset + 32] for offset in range(65)]
    texts = [
        " ".join("x" if n % 8 == 4 else w for n, w in enumerate(excerpt))
        for excerpt in excerpts
    ]
    leaks = build_index([" ".join(words)], [ANSWER], SearchConfig()).leaks(
        Passages(texts)
    )
    full_matches = {
        (text_index, start, end)
        for text_index, _, start, end, _, overlap, _ in leaks
        if overlap == 28 / 32
    }
    assert full_matches == {(n, 0, len(text)) for n, text in enumerate(texts)}


def test_answer_matches_anywhere_in_document_if_its_words_are_close_together():
    paraphrase = replace_random_words(QUESTION, 0.3, 1)
    filler = generate_text(5000, 4002)
    with_answer = [f"{ANSWER}: {paraphrase}", f"{ANSWER} {filler} {paraphrase}"]
    with_answer += [
        f"{paraphrase} {filler} {suffix}"
        for suffix in (ANSWER, "Forty-two red xylophones")
    ]
    scattered = f"{paraphrase} {filler} " + f" {filler} ".join(ANSWER.split())
    texts = [*with_answer, paraphrase, ANSWER, scattered]
    leaks = build_index(
        [QUESTION] * 2, [ANSWER, "forty zithers"], SearchConfig()
    ).leaks(Passages(texts))
    assert {(*leak[:2], leak[-1]) for leak in leaks} == {
        (n, 0, True) for n in range(len(with_answer))
    }


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    rows = [
        (1, pad_with_text(QUESTION, 1)),
        (1, generate_text(90, 2)),
        (None, None),
        (None, QUESTION),
    ]
    questions_df = make_benchmark_df(spark, ITEMS).drop("answer")
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), questions_df, SearchConfig(rank=16)
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[1:3]
    assert_extra_columns_preserved(clean_df)


def test_short_question_is_searched_with_answer_or_reported_unsearchable(spark, caplog):
    benchmark_df = make_benchmark_df(
        spark, [(6, "Which instruments?", ANSWER), *EDGE_CASE_ITEMS]
    )
    texts = [f"Which instruments? {ANSWER}", "Which instruments?", ANSWER, "ka lo"]
    docs_df = make_documents_df(
        spark, [(n, pad_with_text(text, n)) for n, text in enumerate(texts)]
    )
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(find_unsearchable_items(benchmark_df), "item_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert "3 benchmark items have too few words" in caplog.text


def test_empty_tables_have_no_leaks(spark):
    docs_df = make_documents_df(spark, [(1, QUESTION)])
    config = SearchConfig(rank=4)
    assert collect_sorted_rows(
        find_leaks(docs_df, make_benchmark_df(spark, []), config)
    ) == [(1, False, [])]
    assert (
        collect_sorted_rows(
            find_leaks(docs_df.limit(0), make_benchmark_df(spark, ITEMS), config)
        )
        == []
    )


def test_stored_documents_are_contaminated_iff_they_contain_most_of_an_item(spark):
    def get_trigrams(text):
        words = text.lower().split()
        return set(zip(words, words[1:], words[2:], strict=False))

    item_trigrams = [
        get_trigrams(text) for (text,) in read_table_rows("sf0.01", "benchmark", "text")
    ]
    doc_trigrams = {
        n: get_trigrams(text)
        for n, text in read_table_rows("sf0.01", "documents", "doc_id", "text")
    }
    expected = [
        (n, any(2 * len(item & doc_trigrams[n]) > len(item) for item in item_trigrams))
        for n in doc_trigrams
    ]
    leaks_df = queries.benchmark_leaks(spark, data_folder("sf0.01"))
    assert collect_sorted_rows(leaks_df, "doc_id", "contaminated") == sorted(expected)
