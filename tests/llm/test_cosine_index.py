"""Tests that the cosine index compares exactly the pairs sharing an anchor and stays selective at scale."""

from __future__ import annotations

import numpy as np

from tests.llm.corpus import generate_text
from trigauge.llm import cosine_index
from trigauge.llm.cosine_index import CosineIndex, CosineScan, index_top_anchors
from trigauge.llm.passages import Passages


def unit_vectors(count: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).standard_normal((count, 4))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_index(passages: Passages, most: int) -> CosineIndex:
    """Build an index that weights words by length, since longer words are rarer in the test corpus."""
    weights = (passages.words.ends - passages.words.starts).astype(np.float32)
    anchors = index_top_anchors(
        passages.words.hashes, weights, passages.starts, passages.ends, most
    )
    return CosineIndex(
        unit_vectors(len(passages), 1), np.full(len(passages), 0.3), anchors
    )


def nearby_word_pairs(passages: Passages) -> list[set]:
    spans = zip(passages.starts, passages.ends, strict=True)
    word_hashes = [passages.words.hashes[start:end].tolist() for start, end in spans]
    return [
        {(a, b) for i, a in enumerate(hashes) for b in hashes[i + 1 : i + 4]}
        for hashes in word_hashes
    ]


def flatten_pairs(batches) -> list[tuple[int, int]]:
    return [
        pair
        for query_ids, indexed_ids, *_ in batches
        for pair in zip(query_ids, indexed_ids, strict=True)
    ]


def test_index_matches_exact_search_for_pairs_sharing_an_anchor(monkeypatch):
    monkeypatch.setattr(cosine_index, "_PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(cosine_index, "_PASSAGES_AT_ONCE", 7)
    indexed, queries = (
        Passages([generate_text(n, seed + n) for n in range(90)]) for seed in (0, 100)
    )
    query_anchors = nearby_word_pairs(queries)
    indexed_anchors = nearby_word_pairs(indexed)
    candidate_pairs = [
        (i, j)
        for i, a in enumerate(query_anchors)
        for j, b in enumerate(indexed_anchors)
        if a & b
    ]
    index = build_index(indexed, most=1000)
    query_vectors = unit_vectors(len(queries), 2)
    assert flatten_pairs(index.compared(queries)) == candidate_pairs

    scan = CosineScan(unit_vectors(len(indexed), 1), np.full(len(indexed), 0.3))
    expected = sorted(
        set(candidate_pairs) & set(flatten_pairs(scan.similar(queries, query_vectors)))
    )
    assert flatten_pairs(index.similar(queries, query_vectors)) == expected != []


def test_large_index_prunes_most_candidate_pairs():
    indexed = Passages([generate_text(32, n) for n in range(20_000)])
    queries = Passages([generate_text(32, 50_000 + n) for n in range(500)])
    assert (
        len(flatten_pairs(build_index(indexed, 32).compared(queries)))
        < len(indexed) * len(queries) / 200
    )


def test_common_anchors_return_all_pairs_in_bounded_batches():
    indexed = Passages(["which of these"] * 3000)
    queries = Passages(["so which of these is"] * 40)
    batch_sizes = [
        len(query_ids) for query_ids, _ in build_index(indexed, 32).compared(queries)
    ]
    assert sum(batch_sizes) == 3000 * 40
    assert max(batch_sizes) <= cosine_index._PAIRS_AT_ONCE


def test_empty_index_or_query_returns_no_pairs():
    passages = Passages([generate_text(40, 1)])
    for without_anchors in (Passages([]), Passages(["", "one"])):
        assert flatten_pairs(build_index(without_anchors, 32).compared(passages)) == []
        assert flatten_pairs(build_index(passages, 32).compared(without_anchors)) == []
