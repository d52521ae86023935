"""Exact top-k maximum inner product search that prunes most candidates without scoring them.

Candidates are scanned by descending norm, and a query terminates once the product of the two norms
is below its k-th score (Teflioudi et al., 2015). Both sides are first projected onto the leading
singular vectors of the data. By the Cauchy-Schwarz inequality, the inner product of the projections
plus the product of the residual norms is an upper bound on the score (Li et al., 2017). Only pairs
whose bound reaches the k-th score are scored, using integer arithmetic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Upper bounds are increased by this fraction of the norm product, far more than any rounding error.
BOUND_TOLERANCE = 1e-9

_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 2048
_COMPONENTS_PER_BATCH = 1 << 18


class Vectors(NamedTuple):
    """Integer vectors stored as matrix rows, with their ids."""

    ids: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        """Return the vectors selected by ``rows``."""
        return Vectors(self.ids[rows], self.values[rows])

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each vector."""
        return np.linalg.norm(self.values.astype(np.float64), axis=1)


class Matches(NamedTuple):
    """Parallel arrays of query row indices, candidate ids and scores."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class NormSortedCandidates:
    """Candidates sorted by descending norm for top-``k`` search.

    The columns of ``basis`` are the leading singular vectors. Any orthonormal columns give the same
    matches, but a better basis reduces the number of pairs scored, tracked in :attr:`scored`.
    """

    def __init__(self, candidates: Vectors, basis: np.ndarray, k: int):
        self._k, self._basis = k, basis
        self._candidates = _sort_by_norm_desc(candidates, k)
        self._rotated = _rotated(self._candidates, basis)
        self.scored = 0

    def search(
        self, queries: Vectors, thresholds: np.ndarray
    ) -> tuple[Matches, np.ndarray]:
        """Return each query's top matches at or above its threshold, and the updated thresholds.

        A threshold is a score that ``k`` candidates are known to reach, or else :data:`LOWEST`.
        """
        thresholds = thresholds.copy()
        results = [Matches(*np.empty((3, 0), np.int64))]
        for start in range(0, len(thresholds), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            top_k = self._scan(queries.take(batch), thresholds[batch])
            results.append(top_k._replace(query=top_k.query + start))
        return Matches(*np.concatenate(results, axis=1)), thresholds

    def _scan(self, queries: Vectors, thresholds: np.ndarray) -> Matches:
        """Scan the candidates for top matches, updating ``thresholds`` in place.

        Candidate batches start small so that the thresholds tighten early.
        """
        projected = _rotated(queries, self._basis)
        norms = queries.lengths()
        top_k = Matches(*np.empty((3, 0), np.int64))
        start = 0
        while start < len(self._rotated):
            max_norm = self._candidates.take(slice(start, start + 1)).lengths()[0]
            active = np.flatnonzero(
                norms * max_norm * (1 + BOUND_TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            stop = start + min(max(start, self._k + 1), _CANDIDATES_PER_BATCH)
            min_scores = np.where(
                thresholds[active] == LOWEST, -np.inf, thresholds[active]
            )
            upper_bounds = projected[active] @ self._rotated[start:stop].T
            query_rows, candidate_rows = np.nonzero(upper_bounds >= min_scores[:, None])
            matches = self._score(
                queries, active[query_rows], candidate_rows + start, thresholds
            )
            top_k = _keep_top_k(
                Matches(*np.concatenate([top_k, matches], axis=1)), self._k, thresholds
            )
            start = stop
        return top_k

    def _score(
        self,
        queries: Vectors,
        query_rows: np.ndarray,
        candidate_rows: np.ndarray,
        thresholds: np.ndarray,
    ) -> Matches:
        self.scored += len(query_rows)
        scores = np.empty(len(query_rows), np.int64)
        ids = self._candidates.ids[candidate_rows]
        batch_size = 1 + _COMPONENTS_PER_BATCH // len(self._basis)
        for start in range(0, len(query_rows), batch_size):
            batch = slice(start, start + batch_size)
            left = queries.values[query_rows[batch]]
            right = self._candidates.values[candidate_rows[batch]]
            scores[batch] = _exact_products(left, right)
        is_match = (scores >= thresholds[query_rows]) & (ids != queries.ids[query_rows])
        return Matches(query_rows[is_match], ids[is_match], scores[is_match])


def leading_basis(gram: np.ndarray, energy: float) -> np.ndarray:
    """Return the fewest right singular vectors that capture the given fraction of ``energy``.

    The total energy is the sum of the squared vector norms.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    cumulative = np.cumsum(eigenvalues[::-1].clip(0))
    return eigenvectors[:, ::-1][
        :, : 1 + np.searchsorted(cumulative, energy * cumulative[-1])
    ].copy()


def _sort_by_norm_desc(candidates: Vectors, k: int) -> Vectors:
    """Sort by descending norm, keeping at most ``k + 1`` copies of each vector.

    Copies must have distinct ids. Dropped copies would always lose the tie-break to ``k`` retained
    ones, even if one of the retained copies is excluded as the query's own row.
    """
    hash_weights = np.random.default_rng(0).integers(
        HIGHEST, size=candidates.values.shape[1]
    )
    order = np.lexsort(
        (candidates.ids, candidates.values @ hash_weights, -candidates.lengths())
    )
    ordered = candidates.take(order)
    is_first = np.concatenate(
        [[True], (ordered.values[1:] != ordered.values[:-1]).any(axis=1)]
    )
    indices = np.arange(len(order))
    return ordered.take(
        indices - np.maximum.accumulate(indices * is_first[: len(order)]) <= k
    )


def _rotated(vectors: Vectors, basis: np.ndarray) -> np.ndarray:
    """Project onto ``basis``, then append the residual norm and a tolerance term.

    Inner products of the resulting rows are upper bounds on the exact scores.
    """
    values = vectors.values.astype(np.float64)
    projected = values @ basis
    residual = np.linalg.norm(values - projected @ basis.T, axis=1)
    return np.column_stack(
        [projected, residual, np.linalg.norm(values, axis=1) * BOUND_TOLERANCE**0.5]
    )


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, clamped to the int64 range."""
    max_abs = [max(int(side.max()), -int(side.min())) for side in (left, right)]
    if max_abs[0] * max_abs[1] * left.shape[1] <= HIGHEST:
        return np.einsum("ij,ij->i", left, right)
    unclamped = (left.astype(object) * right.astype(object)).sum(axis=1)
    return unclamped.clip(LOWEST, HIGHEST).astype(np.int64)


def _keep_top_k(matches: Matches, k: int, thresholds: np.ndarray) -> Matches:
    """Keep each query's top ``k`` matches, breaking ties by smaller id.

    Updates ``thresholds`` in place with each query's k-th score, if it has one.
    """
    order = np.lexsort((matches.ids, ~matches.scores, matches.query))
    query, ids, scores = (column[order] for column in matches)
    rank = 1 + np.arange(len(query)) - np.searchsorted(query, query)
    thresholds[query[rank == k]] = scores[rank == k]
    return Matches(query[rank <= k], ids[rank <= k], scores[rank <= k])
