"""Cosine similarity search over latent passage vectors without an all-pairs comparison.

A paraphrased passage has a cosine similarity of only about 0.5 with its source, so partitioning
the latent space would often separate the two. Instead, vectors are indexed by features that survive
paraphrasing: their highest-weighted *anchors*, which are ordered pairs of nearby words
(skip-bigrams). A query passage looks up all of its anchors and is scored against the resulting
candidates. Each vector is indexed independently of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trigauge.llm.passages import PASSAGE_WORDS, LazyDirections, Passages
from trigauge.llm.words import BASE

# Allowed distances from an anchor's first word to its second. The key excludes the distance, so
# anchors tolerate word insertions and deletions.
_ANCHOR_OFFSETS = (1, 2, 3)
_SLOTS_PER_KEY = 16
_MIN_SLOTS = 1 << 18
_PAIRS_AT_ONCE = 1 << 13
_PASSAGES_AT_ONCE = 1 << 12
_COSINES_PER_BATCH = 1 << 20


class SimilarPairs(NamedTuple):
    """Indices of matching query (``found``) and indexed (``wanted``) passages, with cosines."""

    found: np.ndarray
    wanted: np.ndarray
    cosines: np.ndarray


class Postings:
    """Inverted index from 64-bit hash keys to ``values``, sorted by key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self.values = values[order].astype(np.int32)
        # The occupancy table filters out nearly all missing keys before the binary search.
        num_slots = max(1 << (len(keys) * _SLOTS_PER_KEY // 2).bit_length(), _MIN_SLOTS)
        self._occupied = np.zeros(num_slots, bool)
        self._occupied[self._slots(keys)] = True

    def __len__(self) -> int:
        return len(self._keys)

    def ranges(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching ``keys`` and their postings' start and end offsets."""
        candidates = np.flatnonzero(self._occupied.take(self._slots(keys)))
        starts = self._keys.searchsorted(keys[candidates])
        is_match = self._keys.take(starts, mode="clip") == keys[candidates]
        return (
            candidates[is_match],
            starts[is_match],
            self._keys.searchsorted(keys[candidates[is_match]], "right"),
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._occupied) - 1)


class CosineScan:
    """Exact brute-force search that compares each passage with all unit vectors in ``directions``.

    ``thresholds`` holds the minimum cosine similarity required to match each vector.
    """

    def __init__(self, directions: np.ndarray, thresholds: np.ndarray):
        self._directions = directions
        self._bars = thresholds

    def similar(
        self, passages: Passages, directions: LazyDirections | np.ndarray
    ) -> Iterator[SimilarPairs]:
        """Yield the pairs that meet their similarity threshold, in batches of bounded size."""
        batch_size = max(1, _COSINES_PER_BATCH // max(1, len(self._bars)))
        for start in range(0, len(passages), batch_size):
            cosines = directions[start : start + batch_size] @ self._directions.T
            query_idx, target_idx = np.nonzero(cosines >= self._bars)
            yield SimilarPairs(
                query_idx + start, target_idx, cosines[query_idx, target_idx]
            )


class CosineIndex:
    """Like :class:`CosineScan`, but compares only pairs sharing one of the indexed ``anchors``."""

    def __init__(
        self, directions: np.ndarray, thresholds: np.ndarray, anchors: Postings
    ):
        self._directions = directions
        self._bars = thresholds
        self._anchors = anchors

    def similar(
        self, passages: Passages, directions: LazyDirections | np.ndarray
    ) -> Iterator[SimilarPairs]:
        """Yield the pairs that meet their similarity threshold, in batches of bounded size."""
        for query_idx, target_idx in self.compared(passages):
            cosines = np.einsum(
                "ij,ij->i", directions[query_idx], self._directions[target_idx]
            )
            is_match = cosines >= self._bars[target_idx]
            yield SimilarPairs(
                query_idx[is_match], target_idx[is_match], cosines[is_match]
            )

    def compared(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair that shares an anchor exactly once, regardless of posting list size."""
        query_idx, posting_starts, counts = self._hits(passages)
        offsets = np.cumsum(counts) - counts
        # Keep all of a passage's hits in one batch so its candidate pairs can be deduplicated.
        batch_ids = offsets[np.searchsorted(query_idx, query_idx)] // _PAIRS_AT_ONCE
        for start, stop in pairwise(
            [*np.unique(batch_ids, return_index=True)[1], len(query_idx)]
        ):
            hit_idx = np.repeat(np.arange(start, stop), counts[start:stop])
            posting_idx = (
                posting_starts[hit_idx]
                + np.arange(len(hit_idx))
                + offsets[start]
                - offsets[hit_idx]
            )
            pairs = np.sort(
                query_idx[hit_idx] * len(self._bars) + self._anchors.values[posting_idx]
            )
            yield np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self._bars))

    def _hits(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, posting start offset and posting count for each anchor hit."""
        hashes, hits = passages.words.hashes, []
        for distance in _ANCHOR_OFFSETS:
            word_idx, posting_starts, posting_ends = self._anchors.ranges(
                _key(hashes[:-distance], hashes[distance:])
            )
            last_passage_idx = np.searchsorted(passages.starts, word_idx, "right") - 1
            for passage_idx in (last_passage_idx - 1, last_passage_idx):
                in_bounds = (passage_idx >= 0) & (
                    word_idx + distance < passages.ends[passage_idx]
                )
                hits.append(
                    np.stack(
                        [passage_idx, posting_starts, posting_ends - posting_starts]
                    )[:, in_bounds]
                )
        hits = np.concatenate(hits, axis=1)
        return tuple(hits[:, np.argsort(hits[0], kind="stable")])


def index_top_anchors(
    hashes: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    most: int,
) -> Postings:
    """Index each passage by its top ``most`` anchors, ranked by the sum of their word weights.

    ``starts`` and ``ends`` are passage offsets into the per-word ``hashes`` and ``weights`` arrays.
    """
    offsets = np.array(
        [(i, i + d) for d in _ANCHOR_OFFSETS for i in range(PASSAGE_WORDS - d)]
    ).T
    keys = [np.empty(0, np.uint64)]
    passage_indices = [np.empty(0, np.intp)]
    for start in range(0, len(starts), _PASSAGES_AT_ONCE):
        batch = slice(start, start + _PASSAGES_AT_ONCE)
        first_idx, second_idx = starts[batch, None] + offsets[:, None]
        anchor_weights = weights.take(first_idx, mode="clip") + weights.take(
            second_idx, mode="clip"
        )
        anchor_weights[second_idx >= ends[batch, None]] = -1
        top_anchors = np.argsort(-anchor_weights, axis=1, kind="stable")[:, :most]
        rows, ranks = np.nonzero(
            np.take_along_axis(anchor_weights, top_anchors, axis=1) >= 0
        )
        selected = rows, top_anchors[rows, ranks]
        keys.append(_key(hashes[first_idx[selected]], hashes[second_idx[selected]]))
        passage_indices.append(rows + start)
    return Postings(np.concatenate(keys), np.concatenate(passage_indices))


def _key(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    return firsts * np.uint64(BASE) + seconds
