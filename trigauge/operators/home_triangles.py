"""Partition-local triangle enumeration for small graphs (see :mod:`trigauge.plans.homes`).

Uses the same algorithm as :mod:`trigauge.operators.triangles`. One task holds all of a graph's
forward adjacency lists as slices of a sorted array, so they are neither materialized nor shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trigauge.functions.numbering import index_endpoints
from trigauge.graph import EDGE_KEY
from trigauge.plans.homes import map_graph_partitions

_WEDGES_AT_ONCE = 1_000_000


def count_by_mask(pairs: DataFrame) -> DataFrame:
    """Return ``graph_id, mask, triangles`` for distinct, co-located edges with a ``mask``."""
    return map_graph_partitions(
        pairs.dropna(), _count_by_mask, "graph_id long, mask long, triangles long"
    )


def find_heavy_pairs(pairs: DataFrame) -> DataFrame:
    """Filter distinct, co-located edges to those whose ``support`` exceeds their ``limit``."""
    schema = "graph_id long, src long, dst long, support long"
    return map_graph_partitions(pairs.dropna(), _find_heavy_pairs_locally, schema)


def _count_by_mask(pairs: pa.Table) -> Iterator[list]:
    _, _, src, dst = index_endpoints(pairs)
    graph_ids = pairs["graph_id"].to_numpy()
    masks = pairs["mask"].to_numpy()
    for ab, ac, bc in _triangles(src, dst):
        triangles = pa.table(
            {"graph_id": graph_ids[ab], "mask": masks[ab] & masks[ac] & masks[bc]}
        )
        groups = triangles.group_by(triangles.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")])
        yield [counts["graph_id"], counts["mask"], counts["count_all"]]


def _find_heavy_pairs_locally(pairs: pa.Table) -> Iterator[list]:
    _, _, src, dst = index_endpoints(pairs)
    degree = np.bincount(np.concatenate([src, dst]))
    # A heavy pair has two high-degree endpoints, so every edge of its triangles has at least one.
    is_candidate = np.maximum(degree[src], degree[dst]) - 1 > pairs["limit"].to_numpy()
    pairs, support = pairs.filter(is_candidate), np.zeros(is_candidate.sum(), np.int64)
    for edge_indices in _triangles(src[is_candidate], dst[is_candidate]):
        np.add.at(support, edge_indices.ravel(), 1)
    is_heavy = support > pairs["limit"].to_numpy()
    yield [*(pairs[name].to_numpy()[is_heavy] for name in EDGE_KEY), support[is_heavy]]


def _triangles(src: np.ndarray, dst: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each triangle once, in batches, as the input indices of its three edges."""
    degree = np.bincount(np.concatenate([src, dst]))
    num_vertices = len(degree)
    rank = np.argsort(np.argsort(degree, kind="stable"))
    keys = np.minimum(rank[src], rank[dst]) * num_vertices + np.maximum(
        rank[src], rank[dst]
    )
    order = np.argsort(keys)
    keys, indices = keys[order], np.arange(len(keys))
    lower, higher = np.divmod(keys, num_vertices)
    # An edge forms a wedge with each later edge in its lower-ranked endpoint's adjacency list.
    wedge_counts = np.cumsum(np.bincount(lower))[lower] - indices - 1
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(wedge_counts) // _WEDGES_AT_ONCE)) + 1
    )
    for batch in np.split(indices, split_points):
        batch_counts = wedge_counts[batch]
        ab = np.repeat(batch, batch_counts)
        ac = np.arange(len(ab)) + np.repeat(
            batch + 1 + batch_counts - np.cumsum(batch_counts), batch_counts
        )
        closing_keys = higher[ab] * num_vertices + higher[ac]
        bc = np.searchsorted(keys, closing_keys)
        is_closed = keys.take(bc, mode="clip") == closing_keys
        yield order[np.stack([ab[is_closed], ac[is_closed], bc[is_closed]])]
