"""Deduplicate text spans by hashing lines or paragraphs.

Each unit (line or paragraph) is normalised and hashed, digests are grouped across the corpus, and
the earliest-ranked occurrence is kept. Other occurrences are removed and reported with their
offsets in the original text.

A passage that is pasted mid-line or rewrapped shares no complete line with its source. Units are
therefore split further by winnowing (Schleimer, Wilkerson and Aiken, 2003): each word boundary is
hashed from its two adjacent words only, and the minimum in each sliding window becomes a split
point. These parts are too short to identify a duplicate, so each is hashed together with the words
that follow it. A repeated digest then indicates a long match with a single source.

Duplicates rarely start or end at a split point. A second pass therefore hashes a run from every
word near the boundary parts of each duplicate span, in all documents containing those parts, and
groups the digests the same way. This finds the exact boundaries at a fraction of the cost of
hashing every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from trigauge.llm.documents import id_rank, text_or_empty
from trigauge.llm.tasks import make_text_udf, text_slices
from trigauge.llm.words import BASE, Words, mix_hashes, span_hashes
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.sizes import fits_broadcast
from trigauge.plans.skew import lookup
from trigauge.plans.tasks import Batches, map_batches

_SEPARATOR_NEWLINES = {"line": 1, "paragraph": 2}
_EDIT_SCHEMA = "struct<text: string, spans: array<struct<start: long, end: long>>>"


@dataclass(frozen=True)
class SpanConfig:
    """Comparison unit and minimum match length for span deduplication.

    With a window, a word is removed only if it is one of ``min_words`` consecutive words that occur
    earlier. A duplicate of ``min_words + window`` words or more is guaranteed to be removed in
    full, regardless of line breaks.

    Attributes:
        kind: the unit to compare. Lines end at a line feed, paragraphs at a blank line.
        window: the maximum number of words per part when splitting units; parts average half
            this size. None compares whole units individually.
        min_words: the minimum number of words a duplicate span must have to be removed.
    """

    kind: Literal["line", "paragraph"] = "line"
    window: int | None = 10
    min_words: int = 30

    def __post_init__(self) -> None:
        if self.kind not in _SEPARATOR_NEWLINES:
            raise ValueError(f"units are 'line' or 'paragraph', not {self.kind!r}")
        if self.window is not None and not 1 <= self.window <= self.min_words:
            raise ValueError(
                f"a window has 1 to {self.min_words} words, not {self.window}"
            )


def drop_repeated_spans(
    docs: DataFrame, units: SpanConfig = SpanConfig(), priority: Column | None = None
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add their original offsets as ``removed_spans``.

    Units match if their words match, ignoring case and whitespace. Occurrences are ranked by the
    integer ``priority`` if given, then by ``doc_id``, then by offset, with nulls last. Tied rows,
    such as duplicate rows, are not deduplicated against each other. Each span has a ``start`` and
    an exclusive ``end`` in code points, aligned to word boundaries. Everything else is unchanged.

    Digests are 64 bits, so among a trillion units about one in twenty million has a collision.
    Each text is processed whole, using up to 100 bytes of memory per character.
    """
    rank = id_rank()
    if priority is not None:
        rank_fields = priority.isNull(), priority.cast("long"), rank
        rank = struct(*rank_fields).cast(
            "struct<unranked: boolean, priority: long, id: long>"
        )
    with scratch_scope(docs.sparkSession) as keep:
        duplicates = keep(
            _duplicate_digests_by_rank(
                docs.select(rank.alias("rank"), text_or_empty()), units
            )
        )

    dedup_udf = make_text_udf(
        docs.sparkSession, partial(_remove_repeats, units=units), _EDIT_SCHEMA
    )
    rows = _join_by_rank(
        docs.select(rank.alias("rank"), struct("*").alias("row")), duplicates, "left"
    )
    rows = rows.select(
        "row", dedup_udf("row.text", coalesce("taken", array())).alias("edit")
    )
    updated_row = col("row").withField("text", col("edit.text"))
    updated_row = updated_row.withField("removed_spans", col("edit.spans"))
    return rows.select(updated_row.alias("row")).select("row.*")


def _duplicate_digests_by_rank(texts: DataFrame, units: SpanConfig) -> DataFrame:
    """For each ``rank``, collect the digests that also occur at an earlier rank as ``taken``."""
    schema = f"rank {texts.schema['rank'].dataType.simpleString()}, digest long"
    hashed = map_batches(
        texts, partial(_hash_parts, units=units), f"{schema}, start int, last int"
    )
    occurrences = materialize(hashed)
    if units.window is None:
        return (
            _find_later_occurrences(occurrences)
            .groupBy("rank")
            .agg(collect_set("digest").alias("taken"))
        )

    parts = sort_array(collect_set(struct("start", "last", "digest"))).alias("parts")
    duplicates = materialize(
        _find_later_occurrences(occurrences).groupBy("rank").agg(parts)
    )
    boundary_digests = map_batches(
        duplicates.select("parts"),
        partial(_boundary_part_digests, units=units),
        "digest long",
    )
    boundary_parts = lookup(
        occurrences, materialize(boundary_digests.distinct()), ["digest"], "left_semi"
    )
    boundary_starts = materialize(
        boundary_parts.groupBy("rank").agg(collect_set("start").alias("around"))
    )
    nearby_runs = map_batches(
        _join_by_rank(texts, boundary_starts, "inner"),
        partial(_nearby_run_digests, units=units),
        schema,
    )
    nearby_duplicates = _find_later_occurrences(materialize(nearby_runs)).select(
        "rank", "digest"
    )
    all_duplicates = nearby_duplicates.union(
        duplicates.select("rank", explode("parts.digest"))
    )
    return all_duplicates.groupBy("rank").agg(collect_set("digest").alias("taken"))


def _find_later_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return rows of a materialized table whose ``digest`` also occurs at an earlier ``rank``."""
    rank_bounds = occurrences.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("latest")
    )
    shared_digests = materialize(
        rank_bounds.filter(col("first") < col("latest")).drop("latest")
    )
    if isinstance(occurrences.schema["rank"].dataType, StructType):
        # Skewed digests are salted using long-typed columns, so expose the id of a struct rank.
        occurrences = occurrences.withColumn("id", col("rank.id"))
    return lookup(occurrences, shared_digests, ["digest"]).filter(
        col("rank") > col("first")
    )


def _join_by_rank(docs: DataFrame, by_rank: DataFrame, how: str) -> DataFrame:
    """Join on ``rank``, broadcasting ``by_rank`` if it fits.

    Arrays from duplicate documents compress very well, so the table is measured first.
    """
    return docs.join(
        by_rank.hint("broadcast" if fits_broadcast(by_rank) else "merge"), "rank", how
    )


class _Runs(NamedTuple):
    """Word ranges to hash in a batch of texts, given by ``starts`` and exclusive ``ends``."""

    words: Words
    starts: np.ndarray
    ends: np.ndarray

    def digests(self) -> np.ndarray:
        return span_hashes(self.words.hashes, self.starts, self.ends).view(np.int64)

    def owners(self) -> np.ndarray:
        return self.words.owners[self.starts]


def _words(texts: list[str]) -> Words:
    return Words(texts, fold_case=True, keep_punctuation=True)


def _build_runs(words: Words, starts: np.ndarray, length: int) -> _Runs:
    """Build a run of ``length`` words at each of ``starts``, skipping any that overrun the text."""
    starts = starts[starts + length <= words.firsts[words.owners[starts] + 1]]
    return _Runs(words, starts, starts + length)


def _split_into_runs(words: Words, units: SpanConfig) -> _Runs:
    line_feeds = np.searchsorted(
        words.starts, np.flatnonzero(words.points == ord("\n"))
    )
    is_unit_start = (
        np.bincount(line_feeds, minlength=len(words) + 1)
        >= _SEPARATOR_NEWLINES[units.kind]
    )
    is_unit_start[words.firsts] = True
    bounds = np.flatnonzero(is_unit_start)
    if units.window is None:
        return _Runs(words, bounds[:-1], bounds[1:])
    is_run_start = is_unit_start | _winnow_boundaries(words, units.window)
    # Also hash the last words of each unit, so that a match can extend to the end of the unit.
    is_run_start[bounds[bounds >= units.min_words] - units.min_words] = True
    return _build_runs(words, np.flatnonzero(is_run_start[:-1]), units.min_words)


def _winnow_boundaries(words: Words, window: int) -> np.ndarray:
    """Flag each word whose preceding boundary has the minimum hash in some sliding window."""
    boundary_hashes = np.zeros(len(words) + 1, np.uint64)
    boundary_hashes[1:-1] = mix_hashes(
        words.hashes[:-1] * np.uint64(BASE) + words.hashes[1:]
    )
    # Give both ends of a text the minimum hash, so adjacent texts cannot affect its split points.
    boundary_hashes[words.firsts] = 0
    window_minima = _reduce_windows(
        np.minimum, np.pad(boundary_hashes, window - 1), window
    )
    return boundary_hashes == _reduce_windows(np.maximum, window_minima, window)


def _reduce_windows(func: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    return reduce(func, np.lib.stride_tricks.sliding_window_view(values, window).T)


def _hash_parts(batches: Batches, units: SpanConfig) -> Iterator[list]:
    """Yield each part's rank, digest, starting word index and last valid start in its text."""
    for batch, texts in text_slices(batches):
        words, starts, ends = runs = _split_into_runs(_words(texts), units)
        doc_indices = runs.owners()
        max_starts = np.diff(words.firsts)[doc_indices] - (ends - starts)
        yield [
            batch["rank"].take(doc_indices),
            runs.digests(),
            starts - words.firsts[doc_indices],
            max_starts,
        ]


def _boundary_part_digests(batches: Batches, units: SpanConfig) -> Iterator[list]:
    """Yield the digests of duplicate parts that are within one window of an unmatched word."""

    def find_boundary_digests(parts: pa.StructArray) -> np.ndarray:
        start, max_start, digest = (field.to_numpy() for field in parts.flatten())
        covered_from = start[np.searchsorted(start, start - units.min_words)]
        covered_to = start[np.searchsorted(start, start + units.min_words, "right") - 1]
        has_gap_before = covered_from > np.maximum(start - units.window, 0)
        return digest[
            has_gap_before | (covered_to < np.minimum(start + units.window, max_start))
        ]

    for batch in filter(len, batches):
        yield [
            np.unique(
                np.concatenate(
                    [find_boundary_digests(parts.values) for parts in batch["parts"]]
                )
            )
        ]


def _nearby_run_digests(batches: Batches, units: SpanConfig) -> Iterator[list]:
    """Yield the rank and digest of each run starting within one window of a word in ``around``."""
    shifts = np.arange(-units.window, units.window + 1)
    for batch, texts in text_slices(batches):
        words = _words(texts)
        boundary_starts = batch["around"]
        doc_offsets = np.repeat(
            words.firsts[:-1], boundary_starts.value_lengths().to_numpy()
        )
        starts = np.unique(
            (doc_offsets + boundary_starts.flatten().to_numpy())[:, None] + shifts
        )
        runs = _build_runs(
            words, starts[(starts >= 0) & (starts < len(words))], units.min_words
        )
        yield [batch["rank"].take(runs.owners()), runs.digests()]


def _remove_repeats(
    texts: list[str], taken: pa.ListArray, units: SpanConfig
) -> list[dict]:
    """Remove duplicates within each text, and runs matching the earlier digests in ``taken``."""
    words = _words(texts)
    if units.window is None:
        runs = _split_into_runs(words, units)
    else:
        runs = _build_runs(words, np.arange(len(words)), units.min_words)
    digests = runs.digests()
    doc_indices = runs.owners()
    run_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    edits = []
    for i, text in enumerate(texts):
        doc_runs = slice(run_offsets[i], run_offsets[i + 1])
        duplicated = _is_duplicate(digests[doc_runs], taken[i].values.to_numpy())
        spans = _merge_intervals(
            runs.starts[doc_runs][duplicated], runs.ends[doc_runs][duplicated]
        )
        start_words, end_words = spans[spans[:, 1] - spans[:, 0] >= units.min_words].T
        starts = (words.starts[start_words] - words.origins[i]).tolist()
        ends = (words.ends[end_words - 1] - words.origins[i]).tolist()
        retained = (
            text[end:start]
            for end, start in zip([0, *ends], [*starts, None], strict=True)
        )
        edits.append(
            {"text": "".join(retained), "spans": list(zip(starts, ends, strict=True))}
        )
    return edits


def _is_duplicate(digests: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Flag each digest that occurs in ``seen`` or earlier in ``digests``."""
    duplicated = np.ones(len(seen) + len(digests), bool)
    duplicated[np.unique(np.concatenate([seen, digests]), return_index=True)[1]] = False
    return duplicated[len(seen) :]


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals into one row each. Both inputs must be sorted."""
    has_gap = starts[1:] > ends[:-1]
    merged_starts = np.r_[starts[:1], starts[1:][has_gap]]
    merged_ends = np.r_[ends[:-1][has_gap], ends[-1:]]
    return np.column_stack([merged_starts, merged_ends])
