"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from xxhash import xxh64_intdigest

from tests import brute_force
from tests.compare import assert_rows_equal, data_folder, collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_texts,
    make_documents_df,
    generate_text,
    replace_random_words,
    read_table_rows,
)
from trigauge.llm import queries
from trigauge.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_links,
    near_duplicate_groups,
)
from trigauge.plans.scratch import create_local_table


def reference_fingerprint(text):
    normalized = "".join(
        " " if c in "\t\n\v\f\r" else c.lower() if c < "a" else c for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components(vertices, edges):
    """Map each vertex to the smallest vertex in its connected component."""
    components = brute_force.components(
        [(0, *edge) for edge in edges], {(0, v) for v in vertices}
    )
    return {vertex: component_id for (_, vertex), component_id in components.items()}


def pairs_within_distance(fingerprints, distance=3):
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance
    ).tolist()


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = connected_components(range(len(rows)), pairs_within_distance(fingerprints))
    member_ids = [
        [rows[m][0] for m in labels if labels[m] == labels[n]] for n in range(len(rows))
    ]
    component_ids = [min(set(ids) - {None}, default=None) for ids in member_ids]
    return [(rows[n][0], fingerprints[n], component_ids[n]) for n in range(len(rows))]


@settings(deadline=None, database=None, derandomize=True)
@given(edge_case_texts)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "limit"), [(3, 512), (3, 40), (1, 2), (6, 200)])
def test_bucket_splitting_preserves_connected_components(spark, distance, limit):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size, max_flips in [(250, 5), *[(5, distance + 1)] * 100]:
        centre = rng.getrandbits(64)
        flips = (
            rng.sample(range(64), rng.randint(0, max_flips))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips
        }
    fingerprints = sorted(fingerprints)
    fingerprints_df = create_local_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        edges = collect_sorted_rows(fingerprint_links(fingerprints_df, distance, limit))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    all_pairs_edges = [
        (fingerprints[a], fingerprints[b])
        for a, b in pairs_within_distance(fingerprints, distance)
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, all_pairs_edges
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_edge_case_rows_with_data_skew(spark):
    base_text = generate_text(600, 1)
    rows = [
        (n, replace_random_words(base_text, n % 4 / 200, n)) for n in range(100, 160)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE"),
        (5, "oNE"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (None, "one"),
        (None, "alone"),
        (-8, generate_text(30_000, 2)),
        (9, generate_text(30_001, 2)),
    ]
    actual = collect_sorted_rows(near_duplicate_groups(make_documents_df(spark, rows)))
    assert_rows_equal(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        expected_groups(rows),
    )
    assert (9, -8) in [(doc_id, component_id) for doc_id, _, component_id in actual]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (7, "a b c"),
        (3, "A  B c"),
        (3, "A  B c"),
        (None, "a b c"),
        (None, "z"),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [(3, "A  B c"), (None, "z"), (9, None)],
    )
    assert_extra_columns_preserved(deduplicated_df)
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_stored_document_groups_match_all_pairs_reference(spark):
    expected = expected_groups(
        read_table_rows("sf0.001", "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(queries.near_duplicates(spark, data_folder("sf0.001")))
    assert_rows_equal(
        actual,
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )
