"""Co-partition forward adjacency lists so that triangle enumeration scales across a cluster.

The adjacency list of a vertex ``a`` (the *probe* side) is joined to the list of each entry ``b``
(the *build* side) to find which of its later entries ``c`` appear in both. A graph's pairs ``b, c``
are partitioned into *cells* small enough for a hash table. Each probe list uses one of two schemes:

- By the *block* that ``b`` hashes to. A list is shuffled once to each block it has entries in.
  This suits short lists, but with many blocks it shuffles one ID per wedge.
- By the pair of *colours* that ``b`` and ``c`` hash to (Pagh and Silvestri, 2014). A cell needs only
  the entries of its two colours, so each entry is shuffled once per colour regardless of list
  length, and there are only about ``sqrt(2 * num_tasks)`` colours.

An entry's replication factor is therefore at most a small multiple of that square root. A
build-side entry is shuffled at most twice, unless its block is sharded to reduce skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    broadcast,
    ceil,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from trigauge.functions.general import evaluate_once
from trigauge.plans.scratch import create_local_table
from trigauge.plans.skew import (
    SHARD_COL,
    HotKeys,
    get_rows_per_shard,
    get_shuffle_partitions,
)

# Vertices up to this degree have short lists under any ordering, so they all rank equally. Only
# the few remaining vertices need a degree lookup, and that table can usually be broadcast.
LOW_DEGREE_THRESHOLD = 32
# Each task builds a hash table of its cells' build-side lists, so limit the entries per task.
ENTRIES_PER_TASK = 2_000_000

CELL_JOIN_KEY = ["task", "graph_id", "cell"]

_CELLS_PER_TASK = 2
# Probing this many entries costs about as much as shuffling a row.
_PROBES_PER_ROW = 20
# Below this many entries per colour, per-row overhead would dominate.
_ENTRIES_PER_COLOUR = 4

_BLOCK_KEY = ["graph_id", "block"]


def copartition_adjacency_lists(
    adjacency: DataFrame, entries: int, work: float
) -> tuple[DataFrame, DataFrame]:
    """Return the co-partitioned probe-side and build-side adjacency lists for every cell.

    ``adjacency`` has columns ``graph_id, id, degree, length, nbrs`` and optionally ``labels``.
    ``entries`` is the sum of the list lengths and ``work`` is the sum of their squares. Join the two
    results on :data:`CELL_JOIN_KEY`, using only probe entries that satisfy :func:`is_local_entry`.
    """
    spark = adjacency.sparkSession
    length = col("length")
    degree = col("degree")
    num_tasks = max(
        get_shuffle_partitions(spark), math.ceil(entries / ENTRIES_PER_TASK)
    )
    work_per_task = max(work / num_tasks, _PROBES_PER_ROW * get_rows_per_shard(spark))
    adjacency, any_coloured = _with_layout(
        adjacency, entries / num_tasks, work_per_task
    )

    # Entries rank above their list's source vertex, so all entries of a long list have a high degree.
    threshold = when(col("colours") > 1, _max_short_list_length()).otherwise(math.inf)
    sides = _assign_cells_by_block(
        adjacency.filter(length <= threshold), adjacency, work_per_task
    )
    if any_coloured:
        colour_sides = _assign_cells_by_colour(
            *(adjacency.filter(size > threshold) for size in (length, degree))
        )
        sides = [
            block_df.unionByName(colour_df)
            for block_df, colour_df in zip(sides, colour_sides, strict=True)
        ]
    partition_id = pmod(F.hash("graph_id") + col("cell"), num_tasks).cast("int")
    return tuple(
        df.withColumn("task", partition_id).repartitionById(num_tasks, "task")
        for df in sides
    )


def is_local_entry(entry_col: str) -> Column:
    """Return whether the build-side list of the vertex in ``entry_col`` is in the probe row's cell."""
    return pmod(F.hash(entry_col) - col("cell"), col("blocks")) == 0


def _with_layout(
    adjacency: DataFrame, entries_per_task: float, work_per_task: float
) -> tuple[DataFrame, bool]:
    """Add per-graph ``blocks`` and ``colours`` counts, and report whether any graph uses colouring.

    A count exceeds one only for graphs that take up a large fraction of a task's entries or work,
    so only a few rows per task are collected and broadcast.
    """
    spark = adjacency.sparkSession
    length = col("length")
    entries, work = F.sum(length), F.sum(length**2)
    max_cell_entries = ENTRIES_PER_TASK / _CELLS_PER_TASK
    entries_per_block = min(
        max(entries_per_task / _CELLS_PER_TASK, get_rows_per_shard(spark)),
        max_cell_entries,
    )
    graph_stats = adjacency.groupBy("graph_id").agg(
        ceil(entries / entries_per_block).cast("int").alias("blocks"),
        greatest(work / work_per_task, entries / max_cell_entries).alias("cells"),
        (work / entries / 2).alias("wedges_per_entry"),
        F.max(length).alias("longest"),
    )
    num_colours = col("colours")
    should_colour = (col("wedges_per_entry") > num_colours) & (
        col("longest") > _max_short_list_length()
    )
    layouts = (
        graph_stats.withColumn("colours", ceil(sqrt(2 * col("cells"))).cast("int"))
        .withColumn(
            "colours",
            when(should_colour & (col("cells") > 1), num_colours).otherwise(1),
        )
        .filter((col("blocks") > 1) | (num_colours > 1))
        .select("graph_id", "blocks", "colours")
    )
    layout_rows = layouts.collect()
    joined = adjacency.join(
        broadcast(create_local_table(spark, layout_rows, layouts.schema)),
        "graph_id",
        "left",
    )
    return joined.fillna(1, ["blocks", "colours"]), any(
        row.colours > 1 for row in layout_rows
    )


def _max_short_list_length() -> Column:
    return greatest(_ENTRIES_PER_COLOUR * col("colours"), lit(LOW_DEGREE_THRESHOLD))


def _assign_cells_by_block(
    probe_lists: DataFrame, build_lists: DataFrame, work_per_task: float
) -> list[DataFrame]:
    """Replicate each probe list to its entries' blocks, sliced from the first entry in each block.

    A block with more than one task's worth of work, such as a hub's, is sharded into several cells.
    Its probe lists are distributed across those cells and its build lists are replicated to each.
    """
    length = col("length")
    num_blocks = col("blocks")

    def get_block_id(vertex: Column) -> Column:
        return pmod(F.hash(vertex), num_blocks)

    nbr_blocks = when(num_blocks > 1, transform("nbrs", get_block_id)).otherwise(
        lit([0])
    )
    first_position = array_position("homes", col("block")).cast("int")
    probe_rows = (
        probe_lists.filter(length > 1)
        .withColumn("homes", nbr_blocks)
        .withColumn("block", explode(array_distinct("homes")))
        .filter(first_position < length)
        .withColumns(
            {
                name: F.slice(name, first_position, length)
                for name in _array_columns(probe_lists)
            }
        )
    )
    work = array_size("nbrs") * greatest(length / num_blocks, lit(1))
    shard_size_factor = work_per_task / get_rows_per_shard(probe_lists.sparkSession)
    hot_keys = HotKeys(
        probe_rows.select(*_BLOCK_KEY, work.alias("work")), shard_size_factor, "work"
    )
    build_rows = hot_keys.replicate(
        build_lists.withColumn("block", get_block_id(col("id"))), _BLOCK_KEY
    )
    cell = (col("block") + col(SHARD_COL).cast("long") * num_blocks).alias("cell")
    return [
        df.select("graph_id", "id", cell, "blocks", *_array_columns(df))
        for df in (hot_keys.scatter(probe_rows, _BLOCK_KEY), build_rows)
    ]


def _assign_cells_by_colour(
    probe_lists: DataFrame, build_lists: DataFrame
) -> list[DataFrame]:
    """Split probe lists into one sublist per colour pair, and build lists into one per colour."""
    current = col("piece")

    def make_probe_sublist(other: Column) -> Column:
        merged = sort_array(concat(current.places, other.places))
        indices = when(other.colour == current.colour, current.places).otherwise(merged)
        return _cell_sublist(probe_lists, current.colour, other.colour, indices)

    def make_build_sublist(piece: Column) -> Column:
        return _cell_sublist(
            build_lists, _colour_of(col("id")), piece.colour, piece.places
        )

    # Explode in two steps so that no row grows much larger than the original list.
    exploded = _with_colour_pieces(probe_lists).select(
        "*", posexplode("pieces").alias("number", "piece")
    )
    remaining_pieces = F.slice("pieces", col("number") + 1, col("colours"))
    sides = (
        (exploded, transform(remaining_pieces, make_probe_sublist)),
        (_with_colour_pieces(build_lists), transform("pieces", make_build_sublist)),
    )
    # Every entry sent to a colour cell is local to that cell, as in a single-block graph.
    return [
        df.select("graph_id", "id", inline(sublists)).withColumn("blocks", lit(1))
        for df, sublists in sides
    ]


def _colour_of(vertex: Column) -> Column:
    return pmod(xxhash64(vertex), col("colours"))


def _with_colour_pieces(adjacency: DataFrame) -> DataFrame:
    """Add ``pieces``: one struct per ``colour`` in the list, with its entry indices in ``places``."""

    def make_piece(colour: Column) -> Column:
        all_indices = sequence(lit(0), col("length") - 1)
        indices = F.filter(all_indices, lambda index: get("tints", index) == colour)
        return struct(colour.alias("colour"), indices.alias("places"))

    coloured = adjacency.withColumn(
        "tints", evaluate_once(transform("nbrs", _colour_of))
    )
    pieces = transform(array_distinct("tints"), make_piece)
    return coloured.withColumn("pieces", evaluate_once(pieces))


def _cell_sublist(
    adjacency: DataFrame, colour_a: Column, colour_b: Column, indices: Column
) -> Column:
    """Return a struct of the colour pair's cell ID (always negative) and the entries at ``indices``."""
    lower = least(colour_a, colour_b)
    higher = greatest(colour_a, colour_b)
    cell = -1 - lower - shiftright(higher * (higher + 1), 1)

    def gather_entries(name: str) -> Column:
        return transform(indices, lambda index: get(name, index)).alias(name)

    return struct(cell.alias("cell"), *map(gather_entries, _array_columns(adjacency)))


def _array_columns(adjacency: DataFrame) -> list[str]:
    return [name for name in ("nbrs", "labels") if name in adjacency.columns]
