"""Near-duplicate detection by SimHash (Charikar, 2002) and pigeonring search (Qin and Xiao, 2018).

Take two fingerprints within Hamming distance ``d`` and split their bits into a ring of ``d + 1``
segments. There is then a starting segment from which every chain of ``n`` consecutive segments
differs in at most ``n * d / (d + 1)`` bits. That first segment must match exactly, which puts the
pair in the same bucket. Within a bucket, longer chains prune most other candidate pairs before
full fingerprints are compared.

An oversized bucket is a smaller instance of the same problem, since its members differ only in the
remaining bits. Those bits form a new ring, and splitting repeats until every bucket is within the
size limit. No matching pair is missed, and no task has to hold a large group in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from trigauge.llm.documents import (
    KEY_TYPE,
    document_key,
    to_keyed_rows,
    deduplicate_keyed_rows,
    text_or_empty,
)
from trigauge.llm.linked import min_connected_positions, label_connected_components
from trigauge.llm.tasks import text_slices
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.skew import lookup
from trigauge.plans.tasks import Batches, map_batches

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 512

_BITS = 64
_HASH_SEED = 42
_BUCKET_KEY = ["ring", "segment", "agreed"]
_BUCKET_ENTRY_SCHEMA = "ring long, segment long, agreed long, fingerprint long"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in each connected component. Texts without words have
    fingerprint 0 and are linked like any others. Duplicate rows get the same result, and
    ``component_id`` is null if no row in the component has an id. ``bucket_limit`` affects only
    performance.
    """
    groups = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    return groups.select(
        "doc.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return the row with the minimum id, unchanged, from each of :func:`near_duplicate_groups`."""
    groups = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    canonical_docs = groups.filter(col("doc") == col("keeper"))
    return deduplicate_keyed_rows(
        to_keyed_rows(docs).join(canonical_docs, "doc", "left_semi")
    )


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed long.

    A bit is set if it is set in the XXH64 of more than half the shingles. Words are split on ASCII
    whitespace, and only A-Z is lowercased. A text with too few words counts as a single shingle.
    """
    words = text.encode().lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``src, dst`` edges that span the near-duplicate components of distinct fingerprints.

    Each task reduces its edges to a spanning forest, so dense clusters do not emit every pair.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"a distance must be from 0 to {_BITS - 1} bits, not {max_distance}"
        )
    # A ring of max_distance bits or fewer cannot be split, and has at most 2**max_distance members.
    bucket_limit = max(bucket_limit, 2**max_distance)
    pending = fingerprints.select(lit(-1).cast("long").alias("ring"), "fingerprint")
    small_buckets = []
    while True:
        bucketed = materialize(
            map_batches(
                pending,
                partial(_assign_buckets, distance=max_distance),
                _BUCKET_ENTRY_SCHEMA,
            )
        )
        bucket_sizes = bucketed.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > bucket_limit).drop("count")
        )
        if oversized.isEmpty():
            break
        small_buckets.append(lookup(bucketed, oversized, _BUCKET_KEY, "left_anti"))
        next_ring = col("ring").bitwiseXOR(col("segment")).alias("ring")
        pending = lookup(bucketed, oversized, _BUCKET_KEY, "left_semi").select(
            next_ring, "fingerprint"
        )
    buckets = reduce(DataFrame.unionByName, small_buckets, bucketed)
    ordered = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(*_BUCKET_KEY)
    return map_batches(
        ordered, partial(_search, distance=max_distance), "src long, dst long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, distance: int, limit: int
) -> DataFrame:
    """Return each row's ``doc`` key and ``fingerprint``, with the minimum key in its component."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs a word or more, not {shingle_words}")

    def compute_fingerprints(batches: Batches) -> Iterator[list]:
        for batch, texts in text_slices(batches):
            yield [batch["doc"], [fingerprint(text, shingle_words) for text in texts]]

    texts = docs.select(document_key().alias("doc"), text_or_empty())
    fingerprints = map_batches(
        texts, compute_fingerprints, f"doc {KEY_TYPE}, fingerprint long"
    )
    with scratch_scope(docs.sparkSession) as keep:
        # Expose doc_id as a top-level column so it can be used to salt heavily duplicated texts.
        hashed_docs = materialize(fingerprints.select("*", "doc.doc_id"))
        distinct = materialize(
            hashed_docs.groupBy("fingerprint").agg(F.min("doc").alias("least"))
        )
        edges = fingerprint_links(distinct, distance, limit)
        labels = label_connected_components(edges).toDF("fingerprint", "label")
        linked = materialize(distinct.join(labels, "fingerprint"))
        canonical = linked.groupBy("label").agg(F.min("least").alias("keeper"))
        isolated = distinct.join(labels, "fingerprint", "left_anti").toDF(
            "fingerprint", "keeper"
        )
        groups = (
            lookup(linked, canonical, ["label"])
            .select(isolated.columns)
            .unionByName(isolated)
        )
        return keep(
            lookup(hashed_docs, materialize(groups), ["fingerprint"]).drop("doc_id")
        )


@cache
def _split_mask(ring: int, distance: int) -> tuple[int, ...]:
    """Split the bitmask ``ring`` into ``distance + 1`` consecutive masks of near-equal size."""
    bits = np.left_shift(1, np.arange(_BITS, dtype=np.int64))
    return tuple(
        int(part.sum()) for part in np.array_split(bits[bits & ring != 0], distance + 1)
    )


def _assign_buckets(batches: Batches, distance: int) -> Iterator[list]:
    """Assign each fingerprint to one bucket per ring segment, keyed by the bits that must match."""
    for batch in batches:
        rings, fingerprints = (column.to_numpy() for column in batch.columns)
        for ring in np.unique(rings).tolist():
            members = fingerprints[rings == ring]
            for segment in _split_mask(ring, distance):
                masks = (np.full(len(members), mask) for mask in (ring, segment))
                yield [*masks, members & ~(ring ^ segment), members]


def _search(batches: Batches, distance: int) -> Iterator[list]:
    for rows in _iter_complete_buckets(batches):
        boundaries = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        for entries in np.split(rows, boundaries):
            ring, segment = entries[0, :2].tolist()
            segments = _split_mask(ring, distance)
            start = segments.index(segment)
            chains = np.bitwise_or.accumulate(segments[start:] + segments[:start])
            bucket_keys = entries[:, 2]
            fingerprints = np.ascontiguousarray(entries[:, 3])
            roots = min_connected_positions(
                len(entries),
                *_find_close_pairs(fingerprints, bucket_keys, chains, distance),
            )
            is_non_root = roots != np.arange(len(entries))
            yield [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield sorted rows as matrices, rebatched so that no bucket is split across matrices."""
    buffer = np.empty((0, 4), np.int64)
    for batch in batches:
        rows = np.vstack(
            [buffer, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        last_bucket_start = int((rows[:, :3] == rows[-1, :3]).all(axis=1).argmax())
        buffer = rows[last_bucket_start:]
        if last_bucket_start:
            yield rows[:last_bucket_start]
    if len(buffer):
        yield buffer


def _find_close_pairs(
    fingerprints: np.ndarray, bucket_keys: np.ndarray, chains: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of same-bucket pairs that are within every chain's distance threshold.

    ``bucket_keys`` must be sorted. The longest chain is the whole ring, so the last check is the
    full Hamming distance.
    """
    bucket_ends = np.searchsorted(bucket_keys, bucket_keys, side="right")
    active, offset = np.arange(len(bucket_keys)), 1
    left_indices = [active[:0]]
    right_indices = [active[:0]]
    while len(active := active[active + offset < bucket_ends[active]]):
        candidates = active
        diff_bits = fingerprints[active] ^ fingerprints[active + offset]
        for length, chain in enumerate(chains[1:], start=2):
            threshold = length * distance // len(chains)
            viable = np.bitwise_count((diff_bits & chain).view(np.uint64)) <= threshold
            candidates = candidates[viable]
            diff_bits = diff_bits[viable]
        left_indices.append(candidates)
        right_indices.append(candidates + offset)
        offset += 1
    return np.concatenate(left_indices), np.concatenate(right_indices)
