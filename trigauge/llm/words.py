"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from trigauge.llm.tasks import SLICE_BYTES

# The polynomial hash base (must be odd) and the two SplitMix64 finaliser multipliers.
BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_INVERSE_BASE = pow(BASE, -1, 2**64)


class Words:
    """A batch of texts tokenised into words, in input order.

    Attributes:
        points: concatenated code points of all texts, with a newline before and after each text.
        symbols: a character ID for each element of ``points``, or 0 for word separators.
        origins: start offset of each text in ``points``, followed by the length of ``points``.
        starts, ends: start and end offsets of each word in ``points``.
        firsts: index of each text's first word, followed by the total word count.
    """

    def __init__(
        self, texts: Sequence[str], *, fold_case: bool, keep_punctuation: bool
    ):
        """Split ``texts`` into alphanumeric runs, or on whitespace if ``keep_punctuation`` is set."""
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.symbols = _symbol_table(fold_case, keep_punctuation).take(self.points)
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_char = self.symbols != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.origins)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Equal words have equal hashes."""
        return span_hashes(self.symbols, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``values[start:end]`` using a single prefix sum over ``values``."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_INVERSE_BASE, len(values))[starts]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all 64 input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return hashes ^ (hashes >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    cached = _cached_powers(base)
    return (
        cached[:count]
        if count <= len(cached)
        else np.cumprod(np.full(count, base, np.uint64))
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(2 * SLICE_BYTES, base, np.uint64))


@cache
def _symbol_table(fold_case: bool, keep_punctuation: bool) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = code_points.view("U1")
    is_word_char = (
        ~np.strings.isspace(chars) if keep_punctuation else np.strings.isalnum(chars)
    )
    symbols = code_points + 1
    if fold_case:
        for code_point in np.flatnonzero(np.strings.isupper(chars)).tolist():
            symbols[code_point] = ord(chr(code_point).lower()[0]) + 1
    return symbols * is_word_char
