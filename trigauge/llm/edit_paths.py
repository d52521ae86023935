"""Find the minimum-cost edits that make a sequence of turns alternate.

A node pairs a position in the sequence with a state of the grammar ``(s?(ua)+)?``, and an arc is an
edit. Dynamic programming computes each node's minimum cost to the end, and thus the optimal arcs.
Ties are broken lexicographically by audit string, the sequence of edit codes along a path.

Nodes are ranked by the first 1, 2, 4, ... characters of their audit strings, as in suffix array
construction by prefix doubling (Manber and Myers, 1993). The ranks select among equal-cost paths,
and the jump pointers reconstruct the selected one. Every step is vectorized over all sequences,
and the number of steps is logarithmic in the length of the longest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

# Grammar states, named after the turn that each expects next.
SYSTEM, FIRST_USER, ASSISTANT, USER_OR_END = STATES = range(4)
START_STATES = (SYSTEM, USER_OR_END)
ROLES = ("system", "user", "assistant", "user")
_NEXT_STATE = np.array([FIRST_USER, ASSISTANT, USER_OR_END, ASSISTANT])

# A turn's symbol is the 1-based index of its role's initial (0 for other roles), plus TRUNCATED if
# it is truncated. DOOMED marks a turn that must be deleted; END follows a conversation's last turn.
ROLE_INITIALS = "sua"
TRUNCATED, DOOMED, END = 4, 8, 9

# Arcs in ASCII order of their edit codes. FINISH has no letter, so shorter audit strings sort first.
FINISH, DELETE, INSERT, KEEP, REROLE = _ARCS = range(5)
EDIT_CODES = np.frombuffer(b" DIKR", np.uint8)

_INFINITE_COST = 1 << 60
_CONSUMES_TURN = np.array([arc != INSERT for arc in _ARCS])
_TARGET_STATES = np.array([[q, q, n, n, n] for q, n in enumerate(_NEXT_STATE)])


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def table(self) -> np.ndarray:
        """Build the arc cost table, indexed by symbol, state and arc."""
        table = np.full((END + 1, len(STATES), len(_ARCS)), _INFINITE_COST)
        table[:, FIRST_USER:, INSERT] = self.insert
        table[:END, :, DELETE] = self.delete
        table[END, USER_OR_END, FINISH] = 0
        for symbol, state in product(range(DOOMED), STATES):
            is_truncated, role = divmod(symbol, TRUNCATED)
            if role == 1 + ROLE_INITIALS.index(ROLES[state][0]):
                table[symbol, state, KEEP] = self.truncated * is_truncated
            elif state != SYSTEM:
                table[symbol, state, REROLE] = (
                    self.truncated * is_truncated + self.rerole
                )
        return table


class EditPaths(NamedTuple):
    """One path per sequence. ``cost`` is per path; the other fields concatenate all their steps."""

    cost: np.ndarray
    sequence: np.ndarray
    place: np.ndarray
    state: np.ndarray
    arc: np.ndarray


class Lattice:
    """Optimal paths through a batch of symbol sequences, each ending in its state in ``exits``.

    Attributes:
        costs: minimum path cost, indexed by sequence and entry state.
        ranks: lexicographic ranks of those paths' audit strings, comparable across sequences.
    """

    def __init__(
        self, sequences: Sequence[np.ndarray], exits: np.ndarray, costs: EditCosts
    ):
        # Each sequence is followed by a sentinel position where its paths stop.
        lengths = np.array([len(symbols) + 1 for symbols in sequences])
        stops = np.cumsum(lengths) - 1
        self._starts = stops + 1 - lengths
        remaining = np.repeat(stops, lengths) - np.arange(lengths.sum())
        arc_costs = np.full((len(remaining), len(STATES), len(_ARCS)), _INFINITE_COST)
        arc_costs[remaining > 0] = costs.table()[np.concatenate(sequences)]

        cost_to_go = _costs_to_go(arc_costs, remaining, np.repeat(exits, lengths))
        self._arcs, pointers = _least_optimal_arcs(arc_costs, cost_to_go)
        ranks, self._steps, self._jumps = _rank_by_doubling(self._arcs, pointers)
        self.costs, self.ranks = (
            cost_to_go[self._starts],
            ranks.reshape(cost_to_go.shape)[self._starts],
        )

    def paths(self, entry_mask: np.ndarray) -> EditPaths:
        """Return each sequence's best path from any state allowed by its row of ``entry_mask``."""
        entry_costs = np.where(entry_mask, self.costs, _INFINITE_COST)
        entry_states = np.lexsort((self.ranks, entry_costs))[:, 0]
        start_nodes = self._starts * len(STATES) + entry_states
        lengths = self._steps[start_nodes]
        sequence = np.repeat(np.arange(len(start_nodes)), lengths)
        step = np.arange(len(sequence)) - (np.cumsum(lengths) - lengths)[sequence]
        nodes = start_nodes[sequence]
        for power, jump in enumerate(self._jumps):
            nodes = np.where(step >> power & 1, jump[nodes], nodes)
        position, state = np.divmod(nodes, len(STATES))
        position -= self._starts[sequence]
        return EditPaths(
            entry_costs.min(axis=1), sequence, position, state, self._arcs[nodes]
        )


def find_best_route(costs: np.ndarray, ranks: np.ndarray) -> list[int]:
    """Return the optimal states before, between and after a conversation's consecutive chunks.

    ``costs`` and ``ranks`` describe the best paths, indexed by chunk, exit state and entry state.
    """
    # Map each state to the cost and audit string rank of the rest of the conversation.
    suffix_scores, choices = {USER_OR_END: (0, 0)}, []
    for cost, rank in zip(costs[::-1].tolist(), ranks[::-1].tolist(), strict=True):
        best_paths = [
            min(
                (cost[out][q] + suffix_cost, rank[out][q], suffix_rank, out)
                for out, (suffix_cost, suffix_rank) in suffix_scores.items()
            )
            for q in STATES
        ]
        audit_keys = sorted({path[1:3] for path in best_paths})
        suffix_scores = {
            state: (path[0], audit_keys.index(path[1:3]))
            for state, path in enumerate(best_paths)
        }
        choices.append([path[-1] for path in best_paths])
    route = [min(START_STATES, key=suffix_scores.get)]
    for exits in reversed(choices):
        route.append(exits[route[-1]])
    return route


def _costs_to_go(
    arc_costs: np.ndarray, remaining: np.ndarray, exits: np.ndarray
) -> np.ndarray:
    """Compute the minimum cost of reaching the exit from each position and state.

    Each position has a transition matrix in the (min, +) algebra. The recurrence is the suffix
    product of these matrices, computed by doubling the span on each iteration.
    """
    states = np.arange(len(STATES))
    identity = np.where(states[:, None] == states, 0, _INFINITE_COST)
    transitions = np.full((len(arc_costs), *identity.shape), _INFINITE_COST)
    transitions[:, states, states] = np.minimum(
        arc_costs[..., FINISH], arc_costs[..., DELETE]
    )
    transitions[:, states, _NEXT_STATE] = np.minimum(
        arc_costs[..., KEEP], arc_costs[..., REROLE]
    )
    # Any state reachable through insertions is reachable with at most two.
    for _ in range(2):
        transitions = np.minimum(
            transitions, arc_costs[..., INSERT, None] + transitions[:, _NEXT_STATE]
        )
    transitions[remaining == 0] = identity

    span = 1
    while len(unfinished := np.flatnonzero(remaining > span)):
        left, right = transitions[unfinished], transitions[unfinished + span]
        path_costs = (
            left[:, :, state, None] + right[:, None, state] for state in STATES
        )
        transitions[unfinished] = np.minimum.reduce(
            [*path_costs], initial=_INFINITE_COST
        )
        span *= 2
    return transitions[np.arange(len(transitions)), :, exits]


def _least_optimal_arcs(
    arc_costs: np.ndarray, cost_to_go: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's optimal arc with the lowest edit code, and its target (itself if none)."""
    nodes = np.arange(cost_to_go.size)
    positions = np.arange(len(cost_to_go))[:, None, None] + _CONSUMES_TURN
    targets = (positions * len(STATES) + _TARGET_STATES).reshape(len(nodes), -1)
    arc_costs = arc_costs.reshape(targets.shape)
    cost_to_go = cost_to_go.ravel()
    is_optimal = (
        arc_costs + cost_to_go.take(targets, mode="clip") == cost_to_go[:, None]
    )
    best_arcs = is_optimal.argmax(axis=1)
    has_arc = is_optimal[nodes, best_arcs] & (cost_to_go < _INFINITE_COST)
    return np.where(has_arc, best_arcs, FINISH), np.where(
        has_arc, targets[nodes, best_arcs], nodes
    )


def _rank_by_doubling(
    arcs: np.ndarray, pointers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each node's audit string rank and length, and jump pointers over 1, 2, 4, ... arcs."""
    ranks = arcs
    steps = (arcs != FINISH).astype(np.int64)
    jumps = []
    while steps[pointers].any():
        jumps.append(pointers)
        rank_pairs = ranks * (ranks.max() + 1) + ranks[pointers]
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        steps = steps + steps[pointers]
        pointers = pointers[pointers]
    return ranks, steps, jumps
