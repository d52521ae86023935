"""Connected components of the near-duplicate graph, computed by block-wise union-find.

Each edge starts as a set of two ids. A task merges the overlapping sets in a bounded block and
labels each local component with the member that has the lowest hash. An id that appears in several
blocks ends up with a set of labels, and those sets are the input to the next iteration. A
high-degree node has at most one label per block, so its edges are never collected in one task, and
all its neighbours are merged in two iterations. Reseeding the hash in each iteration also shrinks
long chains by a roughly constant fraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, coalesce, collect_set, size

from trigauge.llm.words import BASE, mix_hashes
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import lookup
from trigauge.plans.tasks import Batches, map_batches

BLOCK_IDS = 1 << 19


def label_connected_components(
    edges: DataFrame, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Return each node ``id`` in ``edges`` with the ``label`` of its connected component.

    ``edges`` has two non-null long columns, ``src, dst``. Direction, self-loops and duplicates
    have no effect. ``block_ids`` is the approximate number of ids a task buffers at a time; it
    does not change the components found.
    """
    # Always read the sets from a materialized table so a retried task builds the same blocks.
    id_sets = materialize(edges).select(array("src", "dst").alias("members"))
    label_maps = []
    for iteration in count():
        label_blocks = partial(
            _label_block_components, block_ids=block_ids, seed=iteration
        )
        by_id = map_batches(id_sets, label_blocks, "id long, label long").groupBy("id")
        label_sets = materialize(by_id.agg(collect_set("label").alias("members")))
        label_maps.append(label_sets.select("id", array_min("members").alias("label")))
        id_sets = label_sets.select("members").filter(size("members") > 1)
        if id_sets.isEmpty():
            break
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = lookup(label_map, labels.toDF("label", "later"), ["label"], "left")
        labels = materialize(
            joined.select("id", coalesce("later", "label").alias("label"))
        )
    return labels


def min_connected_positions(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src, dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _label_block_components(
    batches: Batches, block_ids: int, seed: int
) -> Iterator[list]:
    """Yield each block's distinct ids and their local component labels."""
    for block in _iter_blocks(batches, block_ids):
        members = block.flatten().to_numpy()
        sizes = block.value_lengths().to_numpy()
        # The mixing function is bijective, so equal hashes imply equal ids.
        hashes = mix_hashes(members.view(np.uint64) + np.uint64(seed * BASE % 2**64))
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ids = members[first_indices]
        heads = np.repeat(inverse[np.cumsum(sizes) - sizes], sizes)
        yield [ids, ids[min_connected_positions(len(ids), heads, inverse)]]


def _iter_blocks(batches: Batches, block_ids: int) -> Iterator[pa.ListArray]:
    buffer, num_ids = [], 0
    for batch in batches:
        buffer.append(batch["members"])
        num_ids += len(buffer[-1].flatten())
        if num_ids >= block_ids:
            yield pa.concat_arrays(buffer)
            buffer, num_ids = [], 0
    if num_ids:
        yield pa.concat_arrays(buffer)
