"""Tests for pruned top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    data_folder,
    get_physical_plan,
    collect_sorted_rows,
)
from trigauge.llm import queries
from trigauge.llm.top_products import (
    HIGHEST,
    LOWEST,
    NormSortedCandidates,
    Vectors,
    leading_basis,
)
from trigauge.llm.vector_search import (
    NormIndex,
    TilingConfig,
    quantize,
    top_inner_products,
)
from trigauge.plans.scratch import create_local_table, materialize

SMALL_TILES = TilingConfig(shard_bytes=8_000, block_bytes=4_000, energy=0.7)


def expected_matches(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        products = (
            (sum(a * b for a, b in zip(query, v, strict=False)), n)
            for n, v in candidate_rows
        )
        scored = [
            (-min(max(score, LOWEST), HIGHEST), n)
            for score, n in products
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_vectors_df(spark, rows, element_type="long"):
    df = create_local_table(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return df.withColumns(dict.fromkeys(["length", "shard", "floor", "rank"], lit("x")))


def generate_skewed_vectors(count, dim, seed, spread=1.0):
    """Generate vectors with log-normal norms and most variance in a few rotated directions."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    values = rng.normal(size=(count, dim)) * 0.6 ** np.arange(dim) @ rotation
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return np.floor(300 * values * rng.lognormal(0, spread, (count, 1))).astype(
        np.int64
    )


def scored_fraction(values, k, energy):
    vectors = Vectors(np.arange(len(values)), values)
    candidates = NormSortedCandidates(
        vectors, leading_basis(values.T @ values, energy), k
    )
    query_vectors = vectors.take(slice(None, None, 10))
    matches, _ = candidates.search(
        query_vectors, np.full(len(query_vectors.ids), LOWEST)
    )
    scores = query_vectors.values @ values.T
    scores[np.arange(len(query_vectors.ids)), query_vectors.ids] = LOWEST + 1
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert matches.ids.tolist() == top_ids.ravel().tolist()
    assert (
        matches.scores.tolist()
        == np.take_along_axis(scores, top_ids, 1).ravel().tolist()
    )
    return candidates.scored / scores.size


@pytest.mark.parametrize("energy", [0, 0.5, 0.9, 1])
def test_ties_and_duplicates_are_ordered_by_id_with_any_basis(energy):
    scored_fraction(
        np.random.default_rng(1).integers(-1, 2, (3000, 5)), k=20, energy=energy
    )


@pytest.mark.parametrize("spread", [0, 1], ids=["equal_lengths", "varied_lengths"])
def test_prunes_most_pairs(spread):
    assert (
        scored_fraction(
            generate_skewed_vectors(6000, 32, seed=2, spread=spread), k=10, energy=0.99
        )
        < 0.05
    )


def test_prunes_duplicates_of_frequent_vector():
    values = generate_skewed_vectors(6000, 16, seed=3, spread=0)
    values[::3] = values[0]
    assert scored_fraction(values, k=10, energy=0.99) < 0.05


@pytest.mark.usefixtures("as_if_large")
def test_handles_frequent_vector_across_many_shards_and_blocks(spark):
    values = generate_skewed_vectors(600, 8, seed=4, spread=0.2)
    values[::3] = values[0]
    rows = list(enumerate(values.tolist(), -50))
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::20]), make_vectors_df(spark, rows), 7, SMALL_TILES
    )
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_rows_equal(
        collect_sorted_rows(result_df), expected_matches(rows[::20], rows, 7)
    )


def test_skips_low_norm_shards(spark, monkeypatch):
    rows = list(enumerate(generate_skewed_vectors(1000, 4, seed=5, spread=2).tolist()))
    searched_shards = []
    search_tiles = NormIndex._search_tiles

    def record_shards(index, active_queries, shards, *args):
        searched_shards.extend(shards)
        return search_tiles(index, active_queries, shards, *args)

    monkeypatch.setattr(NormIndex, "_search_tiles", record_shards)
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::50]), make_vectors_df(spark, rows), 3, SMALL_TILES
    )
    assert_rows_equal(
        collect_sorted_rows(result_df), expected_matches(rows[::50], rows, 3)
    )
    assert searched_shards == [0]


def collect_wave_stats(spark, monkeypatch, query_rows, candidate_rows, k, tiling):
    """Run a search, verify its result and return the shard, query and match counts per wave."""
    waves, search_tiles = [], NormIndex._search_tiles

    def record_wave_stats(index, active_queries, shards, count, k):
        matches_df = materialize(search_tiles(index, active_queries, shards, count, k))
        waves.append((len(shards), count, matches_df.count()))
        return matches_df

    with monkeypatch.context() as patch:
        patch.setattr(NormIndex, "_search_tiles", record_wave_stats)
        result_df = top_inner_products(
            make_vectors_df(spark, query_rows),
            make_vectors_df(spark, candidate_rows),
            k,
            tiling,
        )
    assert_rows_equal(
        collect_sorted_rows(result_df), expected_matches(query_rows, candidate_rows, k)
    )
    return waves


def test_full_scan_query_does_not_keep_other_queries_active(spark, monkeypatch):
    rows = list(enumerate(generate_skewed_vectors(1500, 4, seed=5, spread=2).tolist()))
    query_rows = [*rows[::25], (-1, [0, 0, 0, 0])]
    waves = collect_wave_stats(
        spark, monkeypatch, query_rows, rows, 3, TilingConfig(8_000, 2_000, growth=3)
    )
    assert [wave[:2] for wave in waves] == [(1, 61), (2, 1), (3, 1)]


def test_rising_score_thresholds_reduce_matches_per_shard_in_later_waves(
    spark, monkeypatch
):
    # All vectors have the same norm, so no shard is pruned and the shards are comparable.
    values = np.random.default_rng(7).permuted(
        [[9, -7, 6, -4, 3, -2, 1, 0]] * 1600, axis=1
    )
    rows = list(enumerate(values.tolist()))
    waves = collect_wave_stats(
        spark, monkeypatch, rows[::40], rows, 5, TilingConfig(6_400, growth=4)
    )
    assert [num_shards for num_shards, *_ in waves] == [1, 3, 12]
    first, _, last = (num_matches / num_shards for num_shards, _, num_matches in waves)
    assert last < first / 2


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, [0, 0]),
        (3, []),
        (4, [-3, 4, 9]),
        (5, [2**40 + 1, 2**22]),
        (6, [2**22 + 1, 1]),
        (HIGHEST, [HIGHEST, LOWEST]),
        (LOWEST, [LOWEST, HIGHEST]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, valid_rows[0], (7, None), (8, [1, None]), (None, [9, 9])]
    )
    index = NormIndex(vectors_df, TilingConfig(shard_bytes=60))
    query_rows = [*valid_rows, (99, [1, 1, 1, 1, 1])]
    for k in (2, 50):
        result_df = index.search(
            vectors_df.union(make_vectors_df(spark, query_rows)), k
        )
        assert_rows_equal(
            collect_sorted_rows(result_df), expected_matches(query_rows, valid_rows, k)
        )
    assert collect_sorted_rows(index.search(make_vectors_df(spark, []))) == []
    assert (
        collect_sorted_rows(top_inner_products(vectors_df, make_vectors_df(spark, [])))
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [(1, [0.5, -0.0001, 1e30]), (2, [math.nan, math.inf, None]), (3, None)]
    actual = collect_sorted_rows(
        make_vectors_df(spark, rows, "float"), "vec_id", quantize()
    )
    assert_rows_equal(actual, [(1, [512, -1, HIGHEST]), (2, [None] * 3), (3, None)])


def test_query_matches_sql(spark):
    folder = data_folder("sf0.01")
    result_df = queries.nearest_embeddings(spark, folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(result_df, folder, queries.NEAREST_EMBEDDINGS_SQL)
