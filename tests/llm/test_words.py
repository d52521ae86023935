"""Tests for the array utilities shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import edge_case_texts, generate_text
from trigauge.llm.tasks import (
    SLICE_BYTES,
    decode_texts,
    sum_over_partitions,
    text_slices,
)
from trigauge.llm.words import Words


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(edge_case_texts, max_size=5))
def test_words_match_str_split_and_map_one_to_one_to_hashes(texts):
    words = Words(texts, fold_case=False, keep_punctuation=True)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in text.split()
    ]
    spans = zip(words.owners, words.starts, words.ends, strict=True)
    actual = [
        (n, texts[n][start - words.origins[n] : end - words.origins[n]])
        for n, start, end in spans
    ]
    assert actual == expected
    pairs = {
        (word, word_hash)
        for (_, word), word_hash in zip(actual, words.hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_case_and_punctuation_can_be_ignored_in_texts_of_any_length():
    texts = ["Été, ÉTÉ; été!", generate_text(SLICE_BYTES // 2, 1) + " (été)"]
    words = Words(texts, fold_case=True, keep_punctuation=False)
    assert len({*words.hashes[:3].tolist(), int(words.hashes[-1])}) == 1


def test_text_slices_are_size_bounded_and_preserve_all_rows():
    texts = [None, "x" * (3 * SLICE_BYTES), "", *["y" * 1000] * 1000]
    slices = [part for _, part in text_slices(iter([pa.record_batch({"text": texts})]))]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(sum(map(len, part[:-1])) < SLICE_BYTES for part in slices)


def test_invalid_utf8_bytes_are_replaced():
    assert decode_texts(pa.array([b"a\xffb"]).view(pa.string())) == ["a�b"]


def test_arrays_are_summed_over_partitions(spark):
    def compute_partial_sum(batches):
        total = sum(sum(batch["id"].to_pylist()) for batch in batches)
        return np.arange(10_000).reshape(100, 100) * total if total else None

    summed = sum_over_partitions(
        spark.range(4, numPartitions=6), compute_partial_sum, (100, 100)
    )
    assert (summed.ravel() == np.arange(10_000) * 6).all()
