"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair on its own gives the same two tokens. The last token of a prefix is therefore the
unique token ending there that is compatible with the last token of the preceding text, and the
prefix has one more token than that text. A single pass computes the counts of all prefixes, after
which truncation and budget checks are lookups.

Each prefix is counted as if the text ended there. Counts are not monotonic, because a truncated
word often needs more tokens than the full word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from operator import sub

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, least, lit, size

from trigauge.llm.documents import select_id_and_text
from trigauge.llm.tasks import to_list_array, make_text_udf, text_slices
from trigauge.llm.vocabulary import MAX_CACHE_ENTRIES, BoundedCache, Vocabulary
from trigauge.plans.tasks import Batches, map_batches


def prefix_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``prefix_tokens``, whose item i is the token count of ``text[:i]``."""
    counter_bc = docs.sparkSession.sparkContext.broadcast(PrefixCounter(vocabulary))

    def count_prefix_tokens(batches: Batches) -> Iterator[list]:
        for batch, texts in text_slices(batches):
            yield [
                batch["doc_id"],
                to_list_array([counter_bc.value.counts(text) for text in texts]),
            ]

    return map_batches(
        select_id_and_text(docs),
        count_prefix_tokens,
        "doc_id long, prefix_tokens array<int>",
    )


def tokens_in_prefix(prefix_tokens: Column | str, max_chars: Column | int) -> Column:
    """Look up the precomputed token count of the text truncated to ``max_chars`` characters."""
    return get(
        prefix_tokens, least(lit(max_chars), size(prefix_tokens) - 1).cast("int")
    )


def token_budgets(docs: DataFrame, vocabulary: Vocabulary, budget: int) -> DataFrame:
    """Compare each document's token count against ``budget``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``, and the ``fit_chars`` and
    ``fit_tokens`` of the longest prefix within the budget. Counts are zero for an empty text. No
    special tokens are added, and any that appear in the text count as one token each.
    """
    _check_budget(budget)
    counter_bc = docs.sparkSession.sparkContext.broadcast(PrefixCounter(vocabulary))

    def compute_stats(text: str) -> tuple[int, int, bool, int, int]:
        counts = counter_bc.value.counts(text)
        n_tokens = int(counts[-1])
        fit_chars = _longest_prefix_within_budget(counts, budget)
        return (
            len(text.encode()),
            n_tokens,
            n_tokens > budget,
            fit_chars,
            int(counts[fit_chars]),
        )

    def compute_batch_stats(batches: Batches) -> Iterator[list]:
        for batch, texts in text_slices(batches):
            yield [batch["doc_id"], *zip(*map(compute_stats, texts), strict=True)]

    schema = (
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean, "
        "fit_chars long, fit_tokens long"
    )
    return map_batches(select_id_and_text(docs), compute_batch_stats, schema)


def truncate_to_budget(
    docs: DataFrame, vocabulary: Vocabulary, budget: int
) -> DataFrame:
    """Truncate each ``text`` to its longest prefix of at most ``budget`` tokens."""
    _check_budget(budget)
    counter_bc = docs.sparkSession.sparkContext.broadcast(PrefixCounter(vocabulary))

    def truncate(texts: list[str]) -> list[str]:
        return [
            text[: _longest_prefix_within_budget(counter_bc.value.counts(text), budget)]
            for text in texts
        ]

    return docs.withColumn(
        "text", make_text_udf(docs.sparkSession, truncate, "string")("text")
    )


class PrefixCounter:
    """Computes prefix token counts, caching the result for each piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # An empty sentinel token that marks the start of a piece.
        self._start = len(vocabulary.spellings)
        self._spellings = [*vocabulary.spellings, b""]
        self._pairs_judged = 0
        # Truncating inside or at the end of one of these matches can change the pre-tokenization.
        space = vocabulary.space_pattern
        unstable_patterns = (
            vocabulary.special_pattern,
            f"{space}{space}(?!{space})",
            "'[rvl]",
        )
        self._fragile = [re.compile(pattern) for pattern in unstable_patterns]

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose item i is the token count of ``text[:i]``."""
        pieces = self.vocabulary.pieces(text)
        base_counts = self._running_counts(pieces)
        spans = (
            match.span()
            for pattern in self._fragile
            for match in pattern.finditer(text)
        )
        unstable_ends = [pos + 1 for span in spans for pos in range(*span)]
        if not unstable_ends:
            return base_counts
        counts = base_counts.copy()
        offsets = np.cumsum([0, *map(len, pieces)])
        # Truncation affects only the piece it falls in and the previous one.
        tail_starts = offsets[
            np.maximum(np.searchsorted(offsets, unstable_ends) - 2, 0)
        ].tolist()
        for start, end in zip(tail_starts, unstable_ends, strict=True):
            tail = self.vocabulary.pieces(text[start:end])
            counts[end] = base_counts[start] + self._running_counts(tail)[-1]
        return counts

    def _running_counts(self, pieces: list[str]) -> np.ndarray:
        deltas = np.frombuffer(
            b"".join(map(self._changes.__getitem__, pieces)), np.int16
        )
        counts = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, dtype=np.int32, out=counts[1:])
        return counts

    def _solve(self, piece: str) -> bytes:
        """Return the token count delta for each character of ``piece``, packed as int16."""
        if piece in self.vocabulary.specials:
            return array("h", [1, *[0] * (len(piece) - 1)]).tobytes()
        data, last_tokens, counts, transitions = (
            piece.encode(),
            [self._start],
            [0],
            self._moves[b""],
        )
        for byte in data:
            transitions, candidates = transitions[byte]
            for token, offset, is_compatible in candidates:
                if is_compatible[last_tokens[offset]]:
                    counts.append(counts[offset] + 1)
                    last_tokens.append(token)
                    break
        if len(data) != len(piece):
            # Keep counts at character boundaries, where no UTF-8 continuation byte follows.
            counts = [
                n for n, byte in zip(counts, data + b" ", strict=True) if byte >> 6 != 2
            ]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _move(
        self, suffix: bytes, byte: int
    ) -> tuple[BoundedCache, list[tuple[int, int, BoundedCache]]]:
        """Advance the automaton whose state is the longest ``suffix`` that is a token prefix.

        Returns the next state's transitions and the tokens that end there, longest first. Each
        token comes with its negated length and its compatibility cache, keyed by previous token.
        """
        suffix += bytes([byte])
        while suffix not in self._token_prefixes:
            suffix = suffix[1:]
        ids = self.vocabulary.ids
        offsets = range(-len(suffix), 0)
        matches = (
            (ids[suffix[offset:]], offset)
            for offset in offsets
            if suffix[offset:] in ids
        )
        candidates = [
            (token, offset, self._may_follow[token]) for token, offset in matches
        ]
        return self._moves[suffix], candidates

    def _stay_apart(self, token: int, prev_token: int) -> bool:
        self._pairs_judged += 1
        if self._pairs_judged % MAX_CACHE_ENTRIES == 0:
            for cache in self._may_follow.values():
                cache.clear()
        tokens = self.vocabulary.merge(
            self._spellings[prev_token] + self._spellings[token]
        )
        return tokens == ([token] if prev_token == self._start else [prev_token, token])

    @cached_property
    def _token_prefixes(self) -> set[bytes]:
        return {
            token[: end + 1]
            for token in self.vocabulary.ids
            for end in range(len(token))
        }

    @cached_property
    def _changes(self) -> BoundedCache:
        return BoundedCache(self._solve)

    @cached_property
    def _moves(self) -> BoundedCache:
        return BoundedCache(lambda suffix: BoundedCache(partial(self._move, suffix)))

    @cached_property
    def _may_follow(self) -> BoundedCache:
        return BoundedCache(
            lambda token: BoundedCache(partial(self._stay_apart, token))
        )


def _longest_prefix_within_budget(counts: np.ndarray, budget: int) -> int:
    return int(np.flatnonzero(counts <= budget)[-1])


def _check_budget(budget: int) -> None:
    if budget < 0:
        raise ValueError(f"a budget cannot be negative, as {budget} is")
