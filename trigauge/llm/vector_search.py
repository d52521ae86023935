"""Exact, distributed maximum inner product search over integer vectors.

*Vectors* are rows with an integer ``vec_id`` and an ``embedding``. They are range-partitioned by
descending norm into size-bounded shards, and queries are hash-partitioned into size-bounded blocks.
Each task searches one *tile*: one shard for one block. Shards are searched in rounds of increasing
size. After each round, a query's current k-th score prunes the remaining shards whose norms are too
small. Finished queries are dropped, so later shards are replicated to fewer blocks and return fewer
matches. No vectors are collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from trigauge.functions.general import evaluate_once, is_finite
from trigauge.llm.tasks import sum_over_partitions
from trigauge.llm.top_products import (
    LOWEST,
    BOUND_TOLERANCE,
    NormSortedCandidates,
    Vectors,
    leading_basis,
)
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import lookup, get_shuffle_partitions
from trigauge.plans.tasks import Batches, map_batches

_BYTES_PER_COMPONENT = 8
_MIN_VECTORS_PER_TASK = 256
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_ACTIVE_QUERY_SCHEMA = "vec_id long, embedding array<long>, floor long, reach int"


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning and pruning settings for a search. None of them affects the result.

    Attributes:
        shard_bytes, block_bytes: approximate per-task size limits for candidates and queries.
        energy: fraction of the total squared norm that the projection basis must capture.
        growth: factor by which each round multiplies the number of shards searched so far.
    """

    shard_bytes: int = 32 << 20
    block_bytes: int = 32 << 20
    energy: float = 0.9
    growth: int = 8

    def __post_init__(self) -> None:
        if min(self.shard_bytes, self.block_bytes) < 1 or not 0 <= self.energy <= 1:
            raise ValueError(
                "sizes must be positive, and energy must lie between 0 and 1"
            )
        if self.growth < 2:
            raise ValueError(f"growth must be at least 2, not {self.growth}")


def quantize(embedding: Column | str = "embedding", scale: float = 1024) -> Column:
    """Quantize each component to a long as ``floor(x * scale)``. Non-finite values become null."""
    return transform(
        embedding, lambda x: when(is_finite(x), floor(x.cast("double") * scale))
    )


class NormIndex:
    """An index of vectors sharded by descending norm, with their leading singular vectors.

    Rows with a null id, vector or component are dropped, and the rest are deduplicated. Vectors
    are zero-padded to the maximum dimension. Other columns are ignored.
    """

    def __init__(self, vectors: DataFrame, tiling: TilingConfig = TilingConfig()):
        self._tiling, spark = tiling, vectors.sparkSession
        squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x**2)
        valid_df = materialize(
            _filter_valid_vectors(vectors).withColumn("length", sqrt(squared_norm))
        )
        num_vectors, dim, max_norm = valid_df.agg(
            count("*"), _max_dimension(), F.max("length")
        ).first()
        gram = sum_over_partitions(
            valid_df.select("embedding"),
            lambda batches: _gram_matrix(batches, dim, max_norm),
            (dim, dim),
        )
        self._basis = leading_basis(gram, tiling.energy)

        num_shards = _parts(
            num_vectors, dim, tiling.shard_bytes, get_shuffle_partitions(spark)
        )
        # Include the id in the partition key so that heavily duplicated vectors do not cause skew.
        partitioned_df = valid_df.repartitionByRange(
            num_shards, desc("length"), "vec_id"
        )
        self._shards = materialize(
            partitioned_df.withColumn("shard", spark_partition_id())
        )
        # Range partitioning may produce fewer shards than requested.
        shard_norms = dict(self._shards.groupBy("shard").max("length").collect())
        self._longest = np.array(
            [shard_norms.get(n, 0.0) for n in range(1 + max(shard_norms, default=0))]
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id, rank, vec_id, score``.

        Ranks start at 1, and ties are broken by smaller ``vec_id``. A query never matches its own
        id, and returns fewer than ``k`` rows, or none, if there are too few candidates. Queries
        follow the same rules as indexed vectors, and queries with the same id are ranked together.
        Scores that overflow a long are clamped.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        active_df = materialize(_filter_valid_vectors(queries))
        num_queries = active_df.count()
        shard_limit = len(self._longest)
        shards = range(1)
        active_df = active_df.withColumns(
            {"floor": lit(LOWEST), "reach": lit(shard_limit)}
        )
        top_k = _rank_top_k(self._search_tiles(active_df, shards, num_queries, k), k)
        while shards.stop < shard_limit:
            top_k = materialize(top_k)
            active_df = materialize(
                self._with_reach(active_df, top_k, k).filter(col("reach") > shards.stop)
            )
            num_queries, shard_limit = active_df.agg(
                count("*"), zeroifnull(F.max("reach"))
            ).first()
            if num_queries:
                shards = range(
                    shards.stop, min(shards.stop * self._tiling.growth, shard_limit)
                )
                top_k = _rank_top_k(
                    top_k.drop("rank").union(
                        self._search_tiles(active_df, shards, num_queries, k)
                    ),
                    k,
                )
        return top_k

    def _with_reach(self, queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
        """Add each query's score threshold (``floor``) and shard limit (``reach``).

        The threshold is the query's k-th score in ``top_k``. The shard limit is the number of
        leading shards whose norms are large enough to meet that threshold.
        """
        dim = len(self._basis)
        norms_asc = np.maximum.accumulate(self._longest[::-1])

        def compute_shard_limits(batches: Batches) -> Iterator[list]:
            for batch in batches:
                thresholds = batch["floor"].fill_null(LOWEST).to_numpy()
                min_norms = thresholds / (
                    _vectors(batch, dim).lengths().clip(1) * (1 + BOUND_TOLERANCE)
                )
                shard_limits = len(norms_asc) - np.searchsorted(norms_asc, min_norms)
                yield [batch["vec_id"], batch["embedding"], thresholds, shard_limits]

        thresholds_df = (
            top_k.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        joined_df = lookup(
            queries.select("vec_id", "embedding"), thresholds_df, ["vec_id"], "left"
        )
        return map_batches(joined_df, compute_shard_limits, _ACTIVE_QUERY_SCHEMA)

    def _search_tiles(
        self, active_df: DataFrame, shards: range, num_queries: int, k: int
    ) -> DataFrame:
        """Return each query's top matches from each of the ``shards`` within its shard limit."""
        basis = self._basis
        num_tasks = get_shuffle_partitions(active_df.sparkSession)

        def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            queries, candidates = (
                _vectors(table, len(basis)) for table in (query_table, candidate_table)
            )
            index = NormSortedCandidates(candidates, basis, k)
            (rows, ids, scores), _ = index.search(
                queries, query_table["floor"].to_numpy()
            )
            return pa.table(
                [queries.ids[rows], ids, scores], ["query_id", "vec_id", "score"]
            )

        # Each query also needs memory for the id and score of each match.
        num_blocks = _parts(
            num_queries,
            len(basis) + 2 * k,
            self._tiling.block_bytes,
            num_tasks // len(shards),
        )
        shard_ids = sequence(lit(shards.start), least("reach", lit(shards.stop)) - 1)
        query_df = active_df.withColumn(
            "block", pmod(F.hash("vec_id", "embedding"), num_blocks)
        )
        query_df = query_df.withColumn("shard", explode(shard_ids))
        candidate_df = self._shards.filter(
            col("shard").between(shards.start, shards.stop - 1)
        )
        candidate_df = candidate_df.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        # Tiles are small but CPU-intensive, so each gets its own task and is not coalesced.
        tile_id = ((col("shard") - shards.start) * num_blocks + col("block")).alias(
            "tile"
        )
        left, right = (
            df.select("vec_id", "embedding", *extra_columns, tile_id)
            .repartitionById(max(1, len(shards) * num_blocks), "tile")
            .groupBy("tile")
            for df, extra_columns in ((query_df, ["floor"]), (candidate_df, []))
        )
        return left.cogroup(right).applyInArrow(search_tile, _MATCH_SCHEMA)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Build a single-use index over ``vectors`` and run :meth:`NormIndex.search`."""
    return NormIndex(vectors, tiling).search(queries, k)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = matches.withColumn("rank", row_number().over(window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = evaluate_once(col("embedding").cast("array<long>")).alias("embedding")
    non_null_df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), embedding
    ).dropna()
    return non_null_df.filter(~exists("embedding", isnull)).distinct()


def _max_dimension() -> Column:
    return greatest(F.max(size("embedding")), lit(1))


def _parts(num_rows: int, dim: int, partition_bytes: int, num_tasks: int) -> int:
    """Return a partition count that meets the size limit and, given enough rows, ``num_tasks``."""
    min_partitions = math.ceil(num_rows * dim * _BYTES_PER_COMPONENT / partition_bytes)
    return max(
        1,
        min(min_partitions, num_rows),
        min(num_tasks, num_rows // _MIN_VECTORS_PER_TASK),
    )


def _gram_matrix(batches: Batches, dim: int, max_norm: float) -> np.ndarray | None:
    """Compute the Gram matrix of a partition's vectors, scaled to prevent overflow."""
    scaled: Iterator[np.ndarray] = (
        _to_matrix(batch["embedding"], dim) / max(max_norm, 1) for batch in batches
    )
    gram = sum(values.T @ values for values in scaled)
    return gram if isinstance(gram, np.ndarray) else None


def _vectors(table: pa.Table | pa.RecordBatch, dim: int) -> Vectors:
    return Vectors(table["vec_id"].to_numpy(), _to_matrix(table["embedding"], dim))


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded or truncated to ``dim``."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    if (sizes == dim).all():
        return values.reshape(len(sizes), dim)
    matrix = np.zeros((len(sizes), dim), np.int64)
    truncated = pc.list_flatten(pc.list_slice(lists, 0, dim))
    matrix[np.arange(dim) < sizes[:, None]] = truncated.to_numpy()
    return matrix
