"""Tests for conversation repair against a brute-force edit search. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, when

from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import read_table_rows
from trigauge.llm import edit_paths
from trigauge.llm.conversations import (
    PAGE_BYTES,
    repair_conversations,
    repair_report,
    repaired_turns,
)
from trigauge.llm.edit_paths import EditCosts, Lattice
from trigauge.plans.scratch import create_local_table

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")
WHITE_SPACE = " \t\n\x0b\x0c\r"


def brute_force_repair(turns, costs=EditCosts()):
    """Find the minimum ``(cost, audit, messages)`` for ``(role, text, fault)`` turns by uniform-cost search."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, messages = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in messages)
        state = position, role_initials[-1:], cost, len(audit)
        if state in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(state)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, messages
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ROLES]
        for role, text, fault in turns[position : position + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated * (fault == "truncated")
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [(penalty + costs.rerole, "R", 1, [(r, text)]) for r in ROLES]
        for edit_cost, edit_code, step, new_messages in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + step,
                    (*messages, *new_messages),
                ),
            )


def expected_report(rows, costs=EditCosts()):
    by_conversation = {}
    for conv_id, turn, *content in rows:
        filled_content = (" " if value is None else value for value in content)
        by_conversation.setdefault(conv_id, []).append(
            (turn is not None, turn, *filled_content)
        )
    for conv_id, conv_rows in by_conversation.items():
        turns = []
        for *_, role, text in sorted(conv_rows):
            last_char = text.rstrip(WHITE_SPACE)[-1:]
            is_duplicate = (role, text) in [turn[:2] for turn in turns]
            faults = {
                "blank": not last_char,
                "duplicate": is_duplicate,
                "truncated": last_char not in ".!?",
            }
            turns.append((role, text, next(filter(faults.get, faults), None)))
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [sum(turn[2] == fault for turn in turns) for fault in faults]
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, messages = brute_force_repair(turns, costs)
        transcript = "\n".join(f"{role}:{text}" for role, text in messages).encode()
        yield conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, hashlib.sha256(
            transcript
        ).hexdigest()


def generate_random_turns(num_conversations, seed, longest=9):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        "Hi.",
        "Why? \n",
        "Né!",
        "cut",
        "so.\xa0",
        "",
        " \t\x0b",
        None,
        "Yes.",
        "No.",
        "A.",
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, longest)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(num_conversations)]
        for _ in range(rng.randint(1, longest))
    ]


def run_repair_report(spark, rows, **options):
    turns_df = create_local_table(spark, rows, SCHEMA)
    conflicting_columns = dict.fromkeys(
        ["key", "page", "row", "before", "fault", "original"], lit("x")
    )
    return repair_report(
        repair_conversations(turns_df.withColumns(conflicting_columns), **options)
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 2, 2, 0)], ids=["usual", "many_ties"]
)
def test_lattice_matches_brute_force_for_all_short_sequences(costs):
    turn_by_symbol = {
        symbol: ("tsua"[symbol % 4], "", [None, "truncated", "blank"][symbol // 4])
        for symbol in range(edit_paths.END)
    }
    cases = [
        case for length in range(4) for case in product(turn_by_symbol, repeat=length)
    ]
    cases += product([0, 1, 2, 3], repeat=4)
    sequences = [np.array([*case, edit_paths.END]) for case in cases]
    lattice = Lattice(sequences, np.full(len(cases), edit_paths.USER_OR_END), costs)
    paths = lattice.paths(np.isin(edit_paths.STATES, edit_paths.START_STATES))
    for index, case in enumerate(cases):
        audit = (
            edit_paths.EDIT_CODES[paths.arc[paths.sequence == index]].tobytes().decode()
        )
        assert (paths.cost[index], audit) == brute_force_repair(
            [turn_by_symbol[s] for s in case], costs
        )[:2]


def test_repair_matches_hand_computed_messages(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello?"),
        (1, 2, "assistant", "Hello?"),
        (1, 4, "assistant", "Hi."),
        (2, 0, "system", "Be kind."),
        (2, 1, "user", "Well?"),
    ]
    pages_df = repair_conversations(
        create_local_table(spark, rows, SCHEMA), EditCosts(rerole=3, insert=3)
    )
    actual = {
        row.conv_id: (row.audit, list(map(tuple, row.messages)))
        for row in pages_df.collect()
    }
    assert actual == {
        1: (
            "KRDK",
            [
                (0, "system", "Be brief."),
                (1, "user", "Hello?"),
                (4, "assistant", "Hi."),
            ],
        ),
        2: (
            "KKI",
            [(0, "system", "Be kind."), (1, "user", "Well?"), (None, "assistant", "")],
        ),
    }


def test_repairs_edge_case_conversations_in_single_udf_pass(spark):
    rows = [
        *generate_random_turns(300, seed=1),
        (-1, 0, "user", "long " * 400_000 + "?"),
        (-1, 2**62, "a", "."),
    ]
    report_df = run_repair_report(spark, rows)
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1
    assert_rows_equal(collect_sorted_rows(report_df), expected_report(rows))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("page_bytes", "costs"), [(1, EditCosts()), (700, EditCosts(2, 2, 2, 0))]
)
def test_repair_is_independent_of_page_size(spark, page_bytes, costs):
    rows = [
        *generate_random_turns(60, seed=2),
        *generate_random_turns(1, seed=3, longest=25),
        *[(99, 1, "user", "Same.")] * 12,
    ]
    report_df = run_repair_report(spark, rows, costs=costs, page_bytes=page_bytes)
    assert_rows_equal(collect_sorted_rows(report_df), expected_report(rows, costs))


def test_repaired_turns_are_numbered_consecutively_across_pages(spark):
    rows = [
        *generate_random_turns(60, seed=4),
        *generate_random_turns(1, seed=3, longest=25),
        (-1, 0, "user", ""),
    ]
    pages_df = repair_conversations(
        create_local_table(spark, rows, SCHEMA), page_bytes=1000
    )
    transcripts = {}
    source_rows = {(conv_id, turn, text) for conv_id, turn, _, text in rows}
    for conv_id, turn, role, text, source_turn in (
        repaired_turns(pages_df).orderBy("turn").collect()
    ):
        assert turn == len(transcripts.setdefault(conv_id, []))
        assert (conv_id, source_turn, text) in source_rows or (source_turn, text) == (
            None,
            "",
        )
        transcripts[conv_id].append(f"{role}:{text}")
    assert -1 not in transcripts
    for conv_id, *_, digest in expected_report(rows):
        assert (
            hashlib.sha256("\n".join(transcripts.get(conv_id, [])).encode()).hexdigest()
            == digest
        )


def test_repairs_large_conversation_with_bounded_page_size(spark):
    # Half of the rows alternate roles correctly, and the other half are duplicates of one turn.
    turn = when(col("id") < 60_000, col("id")).otherwise(10)
    role = when(turn % 2 == 0, "user").otherwise("assistant")
    turns_df = spark.range(120_000).select(lit(5), turn, role, concat(turn, lit(".")))
    pages_df = repair_conversations(turns_df.toDF("conv_id", "turn", "role", "text"))
    assert pages_df.agg(F.max(size("original"))).first()[0] <= PAGE_BYTES // 256
    transcript = "\n".join(
        f"{'assistant' if n % 2 else 'user'}:{n}." for n in range(60_000)
    )
    audit = "K" * 11 + "D" * 60_000 + "K" * 59_989
    digest = hashlib.sha256(transcript.encode())
    expected = (5, 0, 0, 60_000, 0, 60_000, 120_000, audit, digest.hexdigest())
    assert collect_sorted_rows(repair_report(pages_df)) == [expected]


def test_repair_report_handles_stored_conversations_and_empty_input(spark):
    rows = read_table_rows("sf0.01", "conversations", "conv_id", "turn", "role", "text")
    assert_rows_equal(
        collect_sorted_rows(run_repair_report(spark, rows)), expected_report(rows)
    )
    assert collect_sorted_rows(run_repair_report(spark, [])) == []


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
