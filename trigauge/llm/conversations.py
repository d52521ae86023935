"""Validate conversations and repair them with minimum-cost edits.

*Turns* are rows of ``conv_id, turn, role, text``. A valid conversation is either empty or has an
optional system turn followed by user/assistant pairs. Roles are matched by their first character.
Each turn is labeled with the first fault that applies:

- ``blank``: it contains only whitespace and must be deleted;
- ``duplicate``: it has the same role and text as an earlier turn and must be deleted;
- ``truncated``: it does not end in a period, exclamation mark or question mark.

A conversation that is too large for one task is split into *pages*. Each page is solved for every
pair of entry and exit states, and only those summaries are combined, so the repair does not depend
on the page boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from trigauge.llm import edit_paths
from trigauge.llm.edit_paths import (
    START_STATES,
    STATES,
    USER_OR_END,
    EditCosts,
    Lattice,
    find_best_route,
)
from trigauge.llm.tasks import to_list_array, make_sliced_udf
from trigauge.plans.ordered import preceding_rows_window, with_running_aggregate
from trigauge.plans.scratch import materialize
from trigauge.plans.skew import lookup
from trigauge.plans.tasks import Batches, map_batches

PAGE_BYTES = 8 << 20
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TERMINAL_PUNCTUATION = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Fixed overhead added to each turn's role and text size, which bounds the turns per page.
_BYTES_PER_TURN = 256
_PLAN_SCHEMA = (
    "struct<cost: long, audit: string, kept: array<struct<place: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and ``page`` (usually just page 0).

    ``messages`` holds the page's repaired ``turn, role, text``. ``audit`` lists the edits in order:
    Keep, Rerole, Delete, and Insert, which adds empty text with a null turn number. Ties between
    repairs of minimum ``cost`` are broken by the smallest audit in ASCII order. ``original`` holds
    the input turns with their ``fault``, and ``whole`` marks single-page conversations. Page
    numbers increase but may have gaps. A page holds at most ``page_bytes``, excluding its last turn.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is treated
    as a single space, and rows with a null ``conv_id`` form one conversation. Repeated rows count
    as duplicates. Other columns are ignored, and empty input produces an empty result.
    """
    if page_bytes < 1:
        raise ValueError(f"page_bytes must be at least 1, not {page_bytes}")
    keyed_turns = turns.select(
        # Wrap conv_id in a struct to make the join key null-safe.
        struct("conv_id").cast("struct<conv_id: long>").alias("key"),
        col("turn").cast("long").alias("turn"),
        *(coalesce(name, lit(" ")).alias(name) for name in ("role", "text")),
    )
    sizes = keyed_turns.groupBy("key").agg(F.sum(_weight()).alias("bytes"))
    large_keys = materialize(sizes.filter(col("bytes") > page_bytes).select("key"))
    if large_keys.isEmpty():
        return _apply_repairs(_group_into_single_pages(keyed_turns), costs)
    small_convs, large_convs = (
        lookup(keyed_turns, large_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    pages = _add_boundary_states(
        materialize(_split_into_pages(large_convs, page_bytes)), costs
    )
    return _apply_repairs(_group_into_single_pages(small_convs), costs).unionByName(
        _apply_repairs(pages, costs)
    )


def repaired_turns(pages: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into turns numbered consecutively from 0.

    ``source_turn`` is the original turn number, or null for an inserted turn. A conversation
    whose turns were all deleted produces no rows.
    """
    pages = materialize(pages.select("conv_id", "page", "whole", "messages"))
    split_pages = pages.filter("NOT whole").withColumn("key", struct("conv_id"))
    # Window over page sizes only, so a conversation's messages are not shuffled to a single task.
    turn_offset = F.sum(size("messages")).over(preceding_rows_window(["key"], ["page"]))
    offsets = split_pages.select("key", "page", turn_offset.alias("before"))
    with_offsets = split_pages.join(offsets, ["key", "page"]).unionByName(
        pages.filter("whole"), True
    )
    return with_offsets.select(
        "*", posexplode("messages").alias("place", "message")
    ).select(
        "conv_id",
        (zeroifnull("before") + col("place")).alias("turn"),
        "message.role",
        "message.text",
        col("message.turn").alias("source_turn"),
    )


def repair_report(pages: DataFrame) -> DataFrame:
    """Summarize the output of :func:`repair_conversations` with one row per conversation.

    Counts the ``gaps`` in the turn numbers, the turns with each fault, and the ``illegal`` role
    transitions, all before the repair. Also reports ``cost``, ``audit`` and ``repaired_sha256``,
    the digest of the ``role:text`` lines. Partial digests cannot be merged, so a multi-page
    conversation is streamed through a single task, one page at a time.
    """
    original = col("original")
    turn_numbers = array_distinct(array_compact("original.turn"))
    fault_counts = {name: size(F.filter(original, _has_fault(name))) for name in FAULTS}
    lines = transform("messages", lambda m: concat(m.role, lit(":"), m.text))
    page_stats = pages.select(
        "conv_id",
        "page",
        "whole",
        array_min(turn_numbers).alias("lowest"),
        array_max(turn_numbers).alias("highest"),
        size(turn_numbers).alias("numbers"),
        *(count.cast("long").alias(name) for name, count in fault_counts.items()),
        transform(original, lambda turn: substring(turn.role, 1, 1)).alias("initials"),
        "cost",
        "audit",
        array_join(lines, "\n").cast("binary").alias("lines"),
    ).withColumn("illegal", _count_illegal_transitions(col("initials")))
    single_page_stats = page_stats.filter("whole").withColumn(
        "repaired_sha256", sha2("lines", 256)
    )
    gaps = col("highest").cast("decimal(20)") - col("lowest") + 1 - col("numbers")
    gaps = when(col("numbers") > 0, gaps.try_cast("long")).otherwise(0).alias("gaps")
    columns = ["conv_id", gaps, *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    return single_page_stats.select(columns).union(
        _aggregate_page_stats(page_stats.filter("NOT whole")).select(columns)
    )


def _weight() -> Column:
    return octet_length("role").cast("long") + octet_length("text") + _BYTES_PER_TURN


def _classify_fault(is_duplicate: Column) -> Column:
    last_byte = substring(rtrim("text", lit(_WHITE_SPACE)).cast("binary"), -1, 1).cast(
        "string"
    )
    fault = when(last_byte == "", BLANK).when(is_duplicate, DUPLICATE)
    return fault.when(~last_byte.isin(*_TERMINAL_PUNCTUATION), TRUNCATED).alias("fault")


def _has_fault(fault: str) -> Callable[[Column], Column]:
    return lambda turn: turn.fault == fault


def _collect_sorted_turns(is_duplicate: Column) -> Column:
    """Collect a group's turns in sorted order, with each first occurrence before its duplicates."""
    turn = struct(
        "turn",
        "role",
        "text",
        is_duplicate.alias("is_repeat"),
        _classify_fault(is_duplicate),
    )
    return sort_array(collect_list(turn)).alias("original")


def _group_into_single_pages(turns: DataFrame) -> DataFrame:
    """Group each conversation into one page using a single shuffle."""
    dedup_window = Window.partitionBy("key", "role", "text").orderBy("turn")
    ranked = turns.repartition("key").withColumn(
        "time", row_number().over(dedup_window)
    )
    boundary_cols = {
        "entries": lit(list(START_STATES)),
        "exit": lit(USER_OR_END),
        "is_last": lit(True),
    }
    pages = ranked.groupBy("key").agg(_collect_sorted_turns(col("time") > 1))
    return pages.withColumns(
        {"page": lit(0).cast("long"), "whole": lit(True), **boundary_cols}
    )


def _split_into_pages(turns: DataFrame, page_bytes: int) -> DataFrame:
    """Split conversations of any size into pages, distributing even identical rows across tasks."""
    with_ids = materialize(turns.withColumn("row", monotonically_increasing_id()))
    with_offsets = with_running_aggregate(
        with_ids, ["key"], ["turn", "role", "text", "row"], _weight()
    )
    dedup_keys = ["key", "role", "digest"]
    with_offsets = materialize(
        with_offsets.fillna(0, "before").withColumn("digest", sha2("text", 256))
    )
    first_offsets = materialize(
        with_offsets.groupBy(dedup_keys).agg(F.min("before").alias("first"))
    )
    is_last = F.max(col("before") + _weight() == col("total")).alias("is_last")
    by_page = lookup(with_offsets, first_offsets, dedup_keys).groupBy(
        "key", expr(f"before div {page_bytes}").alias("page")
    )
    return by_page.agg(_collect_sorted_turns(col("before") > col("first")), is_last)


def _encode_symbols() -> Column:
    """Encode a page as a string with one digit per symbol."""

    def encode_turn(turn: Column) -> Column:
        role = array_position(
            lit(list(edit_paths.ROLE_INITIALS)), substring(turn.role, 1, 1)
        )
        symbol = when(turn.fault == TRUNCATED, role + edit_paths.TRUNCATED)
        return (
            symbol.when(turn.fault.isNotNull(), edit_paths.DOOMED)
            .otherwise(role)
            .cast("string")
        )

    end_symbol = when(col("is_last"), str(edit_paths.END))
    return concat_ws("", transform("original", encode_turn), end_symbol)


def _decode_symbols(symbols: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(page.encode(), np.uint8) - ord("0")
        for page in symbols.to_pylist()
    ]


def _add_boundary_states(pages: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each page's entry and exit states from the optimal repair of the full conversation."""

    def summarize_pages(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for row_idx, page in enumerate(_decode_symbols(batch["symbols"])):
                lattice = Lattice([page] * len(STATES), np.array(STATES), costs)
                summary = np.stack([lattice.costs, lattice.ranks]).ravel()
                yield [*batch.slice(row_idx, 1).columns[:2], to_list_array([summary])]

    def find_routes(batches: Batches) -> Iterator[list]:
        for conv_id, conv_pages in _group_by_conversation(batches):
            page_numbers, summaries = zip(
                *((p["page"], p["summary"]) for p in conv_pages), strict=True
            )
            matrices = np.reshape(
                summaries, (len(page_numbers), 2, len(STATES), len(STATES))
            )
            states = find_best_route(matrices[:, 0], matrices[:, 1])
            keys = [{"conv_id": conv_id}] * len(page_numbers)
            yield [keys, page_numbers, [[state] for state in states[:-1]], states[1:]]

    encoded = pages.select("key.conv_id", "page", _encode_symbols().alias("symbols"))
    summaries = map_batches(
        encoded, summarize_pages, "conv_id long, page long, summary array<long>"
    )
    schema = "key struct<conv_id: long>, page long, entries array<int>, exit int"
    routes = materialize(
        map_batches(_repartition_and_sort_pages(summaries), find_routes, schema)
    )
    return pages.join(routes, ["key", "page"]).withColumn("whole", lit(False))


def _apply_repairs(pages: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan each page's edits using only its symbols, then apply them in the JVM."""

    def build_message(step: Column) -> Column:
        source = get("original", step.place)
        role = coalesce(step.role, source.role)
        text = coalesce(source.text, lit(""))
        return struct(source.turn.alias("turn"), role.alias("role"), text.alias("text"))

    plan_udf = make_sliced_udf(
        pages.sparkSession,
        partial(_plan_repairs, costs),
        _PLAN_SCHEMA,
        slice_bytes=1 << 12,
    )
    return pages.withColumn(
        "plan", plan_udf(_encode_symbols(), "entries", "exit")
    ).select(
        "key.conv_id",
        "page",
        "whole",
        transform("original", lambda turn: turn.dropFields("is_repeat")).alias(
            "original"
        ),
        transform("plan.kept", build_message).alias("messages"),
        "plan.cost",
        "plan.audit",
    )


def _plan_repairs(
    costs: EditCosts, symbols: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.StructArray:
    """Compute each page's cost and audit, plus each message's source index and new role, if any."""
    entry_mask = np.zeros((len(symbols), len(STATES)), bool)
    entry_mask[
        entries.value_parent_indices().to_numpy(), entries.flatten().to_numpy()
    ] = True
    paths = Lattice(_decode_symbols(symbols), exits.to_numpy(), costs).paths(entry_mask)

    def compute_offsets(page_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(page_idx, np.arange(len(symbols) + 1)).astype(np.int32)

    buffers = map(
        pa.py_buffer,
        (compute_offsets(paths.sequence), edit_paths.EDIT_CODES[paths.arc]),
    )
    audit = pa.StringArray.from_buffers(len(symbols), *buffers)
    page_idx, turn_idx, state, arc = (
        steps[paths.arc != edit_paths.DELETE] for steps in paths[1:]
    )
    source_idx = pa.array(turn_idx, pa.int32(), mask=arc == edit_paths.INSERT)
    role = pa.array(edit_paths.ROLES).take(pa.array(state, mask=arc == edit_paths.KEEP))
    messages = pa.StructArray.from_arrays([source_idx, role], ["place", "role"])
    page_messages = pa.ListArray.from_arrays(compute_offsets(page_idx), messages)
    return pa.StructArray.from_arrays(
        [paths.cost, audit, page_messages], ["cost", "audit", "kept"]
    )


def _count_illegal_transitions(initials: Column) -> Column:
    next_initials = F.slice(initials, 2, size(initials))
    pairs = zip_with(
        initials, next_initials, lambda first, second: concat(first, second)
    )
    return size(
        F.filter(pairs, lambda pair: ~pair.isin(*_VALID_ROLE_TRANSITIONS))
    ).cast("long")


def _aggregate_page_stats(page_stats: DataFrame) -> DataFrame:
    """Aggregate page-level statistics into one row per conversation."""
    sum_cols = ("numbers", *FAULTS, "illegal", "cost")

    def combine(batches: Batches) -> Iterator[list]:
        for conv_id, pages in _group_by_conversation(batches):
            totals, digest, audits = dict.fromkeys(sum_cols, 0), hashlib.sha256(), []
            min_turn = None
            max_turn = None
            last_initial = None
            separator = b""
            for page in pages:
                totals = {name: total + page[name] for name, total in totals.items()}
                if audits:
                    totals["illegal"] += (
                        last_initial + page["initials"][0]
                        not in _VALID_ROLE_TRANSITIONS
                    )
                if page["numbers"]:
                    totals["numbers"] -= page["lowest"] == max_turn
                    min_turn = page["lowest"] if min_turn is None else min_turn
                    max_turn = page["highest"]
                if page["lines"]:
                    digest.update(separator + page["lines"])
                    separator = b"\n"
                last_initial = page["initials"][-1]
                audits.append(page["audit"])
            row = [
                conv_id,
                min_turn,
                max_turn,
                *totals.values(),
                "".join(audits),
                digest.hexdigest(),
            ]
            yield [[value] for value in row]

    numeric_fields = ", ".join(
        f"{name} long" for name in ("conv_id", "lowest", "highest", *sum_cols)
    )
    schema = f"{numeric_fields}, audit string, repaired_sha256 string"
    return map_batches(_repartition_and_sort_pages(page_stats), combine, schema)


def _repartition_and_sort_pages(pages: DataFrame) -> DataFrame:
    return pages.repartition("conv_id").sortWithinPartitions("conv_id", "page")


def _group_by_conversation(
    batches: Batches,
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    return groupby(rows, key=lambda row: row["conv_id"])
