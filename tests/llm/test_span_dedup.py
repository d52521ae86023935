"""Span deduplication keeps the first-ranked occurrence and reports removals by original offset."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import data_folder, collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from trigauge.llm import queries
from trigauge.llm.span_dedup import SpanConfig, drop_repeated_spans


def collect_edits(deduped_df):
    rows = deduped_df.select("doc_id", "text", "removed_spans").collect()
    return Counter(
        (doc_id, text, tuple(map(tuple, spans))) for doc_id, text, spans in rows
    )


def expected_sequential_edits(rows, unit_pattern):
    """Return the edits from a sequential scan that removes every previously seen unit."""
    seen, edits = set(), Counter()
    for doc_id, text in rows:
        spans, prev_is_duplicate = [], False
        for unit in re.finditer(unit_pattern, text):
            words = tuple(unit[0].lower().split())
            if words in seen:
                spans.append(
                    (spans.pop()[0] if prev_is_duplicate else unit.start(), unit.end())
                )
            prev_is_duplicate = words in seen
            seen.add(words)
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        edits[doc_id, text, tuple(spans)] += 1
    return edits


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("kind", "pattern", "last_first"),
    [("line", r"\S+(?: +\S+)*", False), ("paragraph", r"\S+(?: *[ \n] *\S+)*", True)],
)
def test_line_and_paragraph_dedup_matches_sequential_scan(
    spark, kind, pattern, last_first
):
    parts = ["one", "ONE", "two", "😀", "É", "é", " ", "  ", " ", "\n", "\n \n"]
    rows = [(n, "".join(random.Random(n).choices(parts, k=40))) for n in range(150)]
    priority = -col("doc_id") if last_first else None
    deduped_df = drop_repeated_spans(
        make_documents_df(spark, rows), SpanConfig(kind, None, 1), priority
    )
    assert collect_edits(deduped_df) == expected_sequential_edits(
        sorted(rows, reverse=last_first), pattern
    )


def test_removes_mid_line_duplicates_and_preserves_surrounding_text(spark):
    contexts = {
        n: ["".join(f" {n}{side}{i} " for i in range(40)) for side in "<>"]
        for n in range(400)
    }
    passages = [generate_text(55, 5000 + n) for n in range(100)]
    rows = [
        (n, passages[n % 100].join(contexts[n]) if n < 300 else "".join(contexts[n]))
        for n in contexts
    ]
    for doc_id, text, spans in collect_edits(
        drop_repeated_spans(make_documents_df(spark, rows))
    ):
        assert len(spans) == (100 <= doc_id < 300)
        assert text.startswith(contexts[doc_id][0]) and text.endswith(
            contexts[doc_id][1]
        )


@pytest.mark.parametrize("units", [SpanConfig(), SpanConfig(window=4, min_words=12)])
def test_fully_removes_duplicates_of_guaranteed_length(spark, units):
    length = units.min_words + units.window
    count = 2000
    passages = [generate_text(length + n % 11, 9000 + n) for n in range(count)]
    passages[:2] = " ".join(["again"] * length), " ".join(["to", "fro"] * (length // 2))
    rows = [
        (n, f"{n}<< {n}< {passages[n % count]} >{n} >>{n}") for n in range(2 * count)
    ]
    for n, text, spans in collect_edits(
        drop_repeated_spans(make_documents_df(spark, rows), units)
    ):
        if n >= count:
            assert len(spans) == 1 and text.split() == [
                f"{n}<<",
                f"{n}<",
                f">{n}",
                f">>{n}",
            ]
        elif n >= 2:
            assert spans == ()


def assert_within_bounds(rows, spans_by_doc, units):
    """Assert that, in ``rows`` order, only duplicate spans are removed, and long ones in full."""

    def find_duplicate_positions(words, length):
        for i in range(len(words) - length + 1):
            if (ngram_hash := hash(words[i : i + length])) in seen:
                yield from range(i, i + length)
            seen.add(ngram_hash)

    seen = set()
    for doc_id, text in rows:
        words, starts = tuple(text.lower().split()), [
            m.start() for m in re.finditer(r"\S+", text)
        ]
        spans = [range(*span) for span in spans_by_doc[doc_id]]
        removed = {
            i for i, start in enumerate(starts) if any(start in span for span in spans)
        }
        must_remove = set(
            find_duplicate_positions(words, units.min_words + units.window)
        )
        assert (
            must_remove
            <= removed
            <= set(find_duplicate_positions(words, units.min_words))
        )
    assert any(spans_by_doc.values())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("last_first", [False, True])
def test_removes_nested_duplicates_matching_any_earlier_text(spark, last_first):
    rng = random.Random(4)
    texts = [generate_text(80, 6000 + n).split() for n in range(5)]
    for n in range(300):
        excerpts = [
            (source, rng.randrange(len(source))) for source in rng.choices(texts, k=4)
        ]
        texts.append(
            [f"{n}!", *(w for s, i in excerpts for w in s[i : i + rng.randint(5, 30)])]
        )
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    units = SpanConfig("line", 4, 8)
    priority = -col("doc_id") if last_first else None
    edits = collect_edits(
        drop_repeated_spans(make_documents_df(spark, rows), units, priority)
    )
    spans_by_doc = {doc_id: spans for doc_id, _, spans in edits}
    assert_within_bounds(sorted(rows, reverse=last_first), spans_by_doc, units)


@pytest.mark.parametrize("settings", [{"kind": "sentence"}, {"window": 0}])
def test_rejects_invalid_span_config(settings):
    with pytest.raises(ValueError):
        SpanConfig(**settings)


def test_handles_edge_case_rows(spark):
    line = generate_text(40, 1)
    other_line = generate_text(40, 2)
    long_text = generate_text(100_000, 3)
    cases = [
        (1, None, "", ()),
        (2, " \n", " \n", ()),
        *[(3, line, line, ())] * 2,
        *[(4, f"😀\n{line.upper()}\n", "😀\n\n", ((2, 2 + len(line)),))] * 2,
        (None, line, "", ((0, len(line)),)),
        (
            5,
            f"{other_line}\n{other_line}",
            f"{other_line}\n",
            ((len(other_line) + 1, 2 * len(other_line) + 1),),
        ),
        *((n, "too short to go", "too short to go", ()) for n in (6, 7)),
        (-8, long_text, long_text, ()),
        (9, long_text, "", ((0, len(long_text)),)),
    ]
    deduped_df = drop_repeated_spans(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert collect_edits(deduped_df) == Counter((case[0], *case[2:]) for case in cases)
    assert_extra_columns_preserved(deduped_df)
    assert collect_sorted_rows(drop_repeated_spans(make_documents_df(spark, []))) == []


def test_detects_duplicates_with_different_line_wrapping(spark):
    passages = [generate_text(120, 7000 + n) for n in range(100)]
    wrapped = [
        textwrap.fill(f"{n}< {passage} >{n}", 80) for n, passage in enumerate(passages)
    ]
    deduped_df = drop_repeated_spans(
        make_documents_df(spark, enumerate(passages + wrapped))
    )
    for doc_id, text, spans in collect_edits(deduped_df):
        assert len(spans) == (doc_id >= 100)
        assert doc_id < 100 or len(text.split()) == 2


def test_short_duplicates_from_different_sources_are_not_merged(spark):
    lines = [generate_text(20, 8000 + n) for n in range(4)]
    deduped_df = drop_repeated_spans(
        make_documents_df(spark, enumerate([*lines, "\n".join(lines)]))
    )
    assert {spans for *_, spans in collect_edits(deduped_df)} == {()}


def test_removes_only_duplicates_from_million_word_document(spark):
    words = [f"w{n}" for n in range(1_000_000)]
    rows = [(1, " ".join(words[500_003:500_071])), (2, " ".join(words + words[7:91]))]
    deduped_df = drop_repeated_spans(make_documents_df(spark, rows)).filter(
        "doc_id = 2"
    )
    assert deduped_df.first().text.split() == words[:500_003] + words[500_071:]


def test_query_removes_only_duplicates_and_fully_removes_long_ones(spark):
    result_df = queries.repeated_spans(spark, data_folder("sf0.01"))
    spans_by_doc = {
        doc_id: [tuple(map(int, span.split(":"))) for span in spans.split(",") if span]
        for doc_id, spans in collect_sorted_rows(result_df, "doc_id", "removed_spans")
    }
    rows = sorted(read_table_rows("sf0.01", "documents", "doc_id", "text"))
    assert_within_bounds(rows, spans_by_doc, SpanConfig())
