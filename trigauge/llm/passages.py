"""TF-IDF vectors and latent semantic analysis (LSA) for text passages.

The latent space is spanned by the leading right singular vectors of the passage-by-term matrix
(Deerwester et al., 1990). They are computed by randomised subspace iteration (Halko, Martinsson and
Tropp, 2011). Each task multiplies by its own rows, so the full matrix is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trigauge.llm.sparse import (
    SparseRows,
    add_rows,
    aligned_zeros,
    sparse_product,
    transpose_rows,
)
from trigauge.llm.tasks import batch_slices, sum_over_partitions, text_slices
from trigauge.llm.words import Words
from trigauge.plans.tasks import Batches, map_batches

# Sliding window stride in words. A passage is two strides long, so neighbours overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# Words are hashed to terms, which are weighted and mapped to columns by signed feature hashing.
_TERM_BITS = 18
_NUM_FEATURES = 1 << 15
_PADDING_TERM = 1 << _TERM_BITS
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
# Fitting multiplies a block of words by one band of basis vectors at a time. A band fits the CPU
# cache better than the full basis, and a block reads most of the band's rows several times.
_WORDS_PER_BLOCK = 1 << 18
_AXES_PER_BAND = 48
_PACKED_TERM_DTYPE = np.dtype([("low", "<u2"), ("high", "u1")])
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-11
# Eigenvalues are floored at this fraction of the largest to limit amplification by whitening.
_MIN_MAGNITUDE = 1e-4


class TermPassages:
    """Sliding-window passages over texts. Each word is in one or two; a short text is one passage.

    Attributes:
        terms: term id of each word.
        halves: term ids in padded rows of half a passage each.
        first_halves: index into ``halves`` of each passage's first half.
        owners: index of the text containing each passage.
        starts, ends: each passage's range in ``terms``.
    """

    def __init__(self, terms: np.ndarray, offsets: np.ndarray):
        """``offsets`` holds each text's start index in ``terms``, followed by ``len(terms)``."""
        self.terms, lengths = terms, np.diff(offsets)
        half_counts = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0)
        padding = (np.cumsum(half_counts) - half_counts) * STRIDE - offsets[:-1]
        self.halves = np.full((half_counts.sum(), STRIDE), _PADDING_TERM, np.int32)
        self.halves.ravel()[np.arange(len(terms)) + np.repeat(padding, lengths)] = terms
        text_indices = np.repeat(np.arange(len(lengths)), half_counts)
        self.first_halves = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        self.owners = text_indices[self.first_halves]
        self.starts = self.first_halves * STRIDE - padding[self.owners]
        self.ends = np.minimum(self.starts + PASSAGE_WORDS, offsets[self.owners + 1])

    def __len__(self) -> int:
        return len(self.owners)

    @cached_property
    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term count matrix in COO format: passage indices, term ids and counts."""
        halves = self.halves.take(self.first_halves[:, None] + np.arange(2), axis=0)
        terms = np.sort(halves.reshape(-1, PASSAGE_WORDS), axis=1)
        is_run_start = np.ones(terms.shape, bool)
        is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
        starts = np.flatnonzero(is_run_start)
        return (
            starts // PASSAGE_WORDS,
            terms.take(starts),
            np.diff(starts, append=terms.size),
        )

    def times(
        self,
        weights: np.ndarray,
        matrix: np.ndarray,
        indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Multiply the TF-IDF rows at ``indices`` by ``matrix``, computing shared halves once."""
        first_halves = self.first_halves[indices]
        is_needed = np.zeros(len(self.halves), bool)
        is_needed[first_halves] = is_needed[first_halves + 1] = True
        half_indices = np.flatnonzero(is_needed)
        half_sums = np.empty((len(half_indices), matrix.shape[1]), np.float32)
        sparse_product(
            [_to_weighted_rows(self.halves[half_indices], weights)], matrix, half_sums
        )
        first_halves = half_indices.searchsorted(first_halves)
        return half_sums[first_halves] + half_sums[first_halves + 1]

    def add_transposed(
        self, weights: np.ndarray, matrix: np.ndarray, total: np.ndarray
    ) -> None:
        """Add ``A.T @ matrix`` to ``total``, where ``A`` has one TF-IDF row per passage."""
        by_half = np.zeros((len(self.halves), matrix.shape[1]), np.float32)
        by_half[self.first_halves] = matrix
        by_half[self.first_halves + 1] += matrix
        TfIdf(self, weights, matrix.shape[1]).add_transposed(by_half, total)


class Passages(TermPassages):
    """Passages built from raw texts, with their ``words`` (lowercased alphanumeric tokens)."""

    def __init__(self, texts: Sequence[str]):
        self.words, terms = _tokenize(texts)
        super().__init__(terms, self.words.firsts)


class TfIdf:
    """Half-passage TF-IDF rows, with buffers reused across matrix products of one ``width``."""

    def __init__(self, passages: TermPassages, weights: np.ndarray, width: int):
        self._halves = _to_weighted_rows(passages.halves, weights)
        self._firsts = passages.first_halves
        self._columns, self._places = transpose_rows(self._halves, _NUM_FEATURES)
        self._by_column = aligned_zeros(self._places.max() + 1, width)
        self._by_half = aligned_zeros(len(passages.halves), width)

    def add_transposed(self, by_half: np.ndarray, total: np.ndarray) -> None:
        """Multiply the transposed TF-IDF rows by ``by_half`` and add the result to ``total``."""
        sparse_product(self._columns, by_half, self._by_column)
        add_rows(self._by_column, self._places, total)

    def add_gram(
        self, scales: np.ndarray, bands: np.ndarray, totals: np.ndarray
    ) -> None:
        """Add ``A.T @ diag(scales) @ A @ band`` to each band's total, for passage matrix ``A``."""
        by_half = self._by_half
        # Row i is the passage made of halves i - 1 and i. Rows at text boundaries stay zero.
        factors = np.zeros((len(by_half) + 1, 1), np.float32)
        factors[self._firsts + 1, 0] = scales
        factors = np.repeat(factors, by_half.shape[1], axis=1)
        by_passage = np.zeros_like(factors)
        for band, total in zip(bands, totals, strict=True):
            sparse_product([self._halves], band, by_half)
            np.add(by_half[:-1], by_half[1:], out=by_passage[1:-1])
            by_passage *= factors
            self.add_transposed(
                np.add(by_passage[:-1], by_passage[1:], out=by_half), total
            )


@dataclass(frozen=True)
class LatentSpace:
    """LSA model: signed IDF ``weights`` per term and an orthonormal ``basis``, one row per feature.

    Coordinates are whitened by dividing by ``singular_values``. Otherwise the top few components,
    which capture little more than the language, would make most passages look similar.
    """

    weights: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray | float = 1.0

    @classmethod
    def fit(
        cls, df: DataFrame, weights: np.ndarray, rank: int, seed: int = 0
    ) -> LatentSpace:
        """Fit the space to the L2-normalized passages of ``text``, weighted by ``weight``.

        ``df`` is scanned once per iteration, so pass materialized :func:`encode_terms` output
        for large inputs.
        """
        terms_df = encode_terms(df, "weight")
        shape = (_NUM_FEATURES, rank + _OVERSAMPLING)
        sketch = np.random.default_rng(seed).standard_normal(shape, np.float32)
        for _ in range(_POWER_ITERATIONS):
            subspace = _orthonormalize(sketch)
            space_bc = df.sparkSession.sparkContext.broadcast(cls(weights, subspace))
            sketch = sum_over_partitions(
                terms_df, partial(_gram_product, shared=space_bc), shape
            )
            space_bc.destroy()
        # The Nystrom approximation recovers the components from the last sketch without a rescan.
        basis = _orthonormalize(sketch)
        projected, core = (
            (axes.T @ sketch).astype(np.float64) for axes in (basis, subspace)
        )
        core_inv = np.linalg.pinv(core, _RANK_TOLERANCE**0.5, hermitian=True)
        eigvals, eigvecs = np.linalg.eigh(
            (projected @ core_inv @ projected.T).astype(np.float32)
        )
        eigval_floor = max(_MIN_MAGNITUDE * eigvals[-1], np.finfo(np.float32).tiny)
        singular_values = np.sqrt(eigvals[::-1][:rank].clip(eigval_floor))
        return cls(weights, basis @ eigvecs[:, ::-1][:, :rank], singular_values)

    def directions(
        self, passages: Passages, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Embed the passages at ``indices`` as unit vectors, so dot products give cosines."""
        vectors = (
            passages.times(self.weights, self.basis, indices) / self.singular_values
        )
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors / np.maximum(norms, np.finfo(np.float32).tiny)[:, None]


class LazyDirections:
    """Computes and caches :meth:`LatentSpace.directions` for each passage on first access."""

    def __init__(self, space: LatentSpace, passages: Passages):
        self._space = space
        self._passages = passages
        self._numbers = np.arange(len(passages))
        self._vectors = np.empty((len(passages), space.basis.shape[1]), np.float32)
        self._known = np.zeros(len(passages), bool)

    def __getitem__(self, indices: np.ndarray | slice | int) -> np.ndarray:
        requested = np.atleast_1d(self._numbers[indices])
        if len(missing := np.unique(requested[~self._known[requested]])):
            self._vectors[missing], self._known[missing] = (
                self._space.directions(self._passages, missing),
                True,
            )
        return self._vectors[indices]


def encode_terms(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode ``text`` as packed ``terms`` (three bytes per word), passing ``extra_cols`` through.

    Input without a ``text`` column is assumed to be encoded already.
    """
    if "text" not in df.columns:
        return df.select("terms", *extra_cols)
    schema = ", ".join(["terms binary", *map(" ".join, df.select(*extra_cols).dtypes)])

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch, texts in text_slices(batches):
            yield [_pack_terms(texts), *(batch[name] for name in extra_cols)]

    return map_batches(df.select("text", *extra_cols), encode_batches, schema)


def compute_term_weights(df: DataFrame) -> tuple[np.ndarray, float]:
    """Return randomly signed IDF weights over the passages of ``text``, and the passage count."""
    counts = sum_over_partitions(
        encode_terms(df), _passage_frequencies, (_PADDING_TERM + 1,)
    )
    num_passages = float(counts[_PADDING_TERM])
    signs = np.random.default_rng(0).choice([-1, 1], _PADDING_TERM)
    weights = signs * np.log((num_passages + 2) / (counts[:_PADDING_TERM] + 1))
    return np.append(weights, 0).astype(np.float32), num_passages


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for ``columns``, zero-padded if they are rank-deficient.

    Uses the small Gram matrix, which needs a fraction of the memory of a QR decomposition.
    """
    chunks = (chunk.astype(np.float64) for chunk in np.array_split(columns, 32))
    eigvals, eigvecs = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    norms = np.sqrt(np.where(eigvals > _RANK_TOLERANCE * eigvals[-1], eigvals, np.inf))
    return columns @ (eigvecs / norms).astype(np.float32)


def _tokenize(texts: Sequence[str]) -> tuple[Words, np.ndarray]:
    words = Words(texts, fold_case=True, keep_punctuation=False)
    return words, (words.hashes >> (64 - _TERM_BITS)).astype(np.int32)


def _pack_terms(texts: Sequence[str]) -> list[bytes]:
    words, terms = _tokenize(texts)
    packed = np.empty(len(terms), _PACKED_TERM_DTYPE)
    packed["low"], packed["high"] = terms & 0xFFFF, terms >> 16
    buffer = packed.tobytes()
    offsets = (words.firsts * packed.itemsize).tolist()
    return [buffer[start:end] for start, end in pairwise(offsets)]


def _iter_passage_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TermPassages]]:
    """Split ``batches`` into blocks and yield each with the passages decoded from ``terms``."""
    for batch in batch_slices(
        batches, "terms", _WORDS_PER_BLOCK * _PACKED_TERM_DTYPE.itemsize
    ):
        encoded_texts = batch["terms"].to_pylist()
        packed = np.frombuffer(b"".join(encoded_texts), _PACKED_TERM_DTYPE)
        offsets = np.cumsum([0, *map(len, encoded_texts)]) // packed.itemsize
        yield batch, TermPassages(
            packed["high"].astype(np.int32) << 16 | packed["low"], offsets
        )


def _to_weighted_rows(terms: np.ndarray, weights: np.ndarray) -> SparseRows:
    return terms & np.intp(_NUM_FEATURES - 1), weights.take(terms)


def _split_into_bands(basis: np.ndarray) -> np.ndarray:
    """Split the basis columns into fixed-width bands, zero-padding the last one."""
    starts = range(0, basis.shape[1], _AXES_PER_BAND)
    bands = aligned_zeros(len(starts), len(basis), _AXES_PER_BAND)
    for band, axes in zip(bands, np.hsplit(basis, starts[1:]), strict=True):
        band[:, : axes.shape[1]] = axes
    return bands


def _passage_frequencies(batches: Batches) -> np.ndarray:
    """Count the passages containing each term. The last element is the total passage count."""
    counts = np.zeros(_PADDING_TERM + 1, np.int64)
    num_passages = 0
    for _, passages in _iter_passage_blocks(batches):
        counts += np.bincount(passages.term_counts[1], minlength=len(counts))
        num_passages += len(passages)
    counts[_PADDING_TERM] = num_passages
    return counts


def _gram_product(batches: Batches, shared: Broadcast) -> np.ndarray | None:
    """Compute ``A.T @ A @ basis`` for the rows ``A`` of one partition."""
    bands = products = None
    for batch, passages in _iter_passage_blocks(batches):
        space = shared.value
        if bands is None:
            bands = _split_into_bands(space.basis)
            products = aligned_zeros(*bands.shape)
        rows, terms, counts = passages.term_counts
        tfidf_values = counts.astype(np.float32) * space.weights.take(terms)
        squared_norms = np.bincount(rows, tfidf_values**2, len(passages))
        scales = batch["weight"].to_numpy()[passages.owners] / np.maximum(
            squared_norms, 1e-12
        )
        TfIdf(passages, space.weights, _AXES_PER_BAND).add_gram(scales, bands, products)
    return None if bands is None else np.hstack(products)[:, : space.basis.shape[1]]
