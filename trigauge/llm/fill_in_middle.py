"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Split points are sampled in code points, but Spark stores strings as UTF-8. To avoid decoding the
text, an index of just its multibyte characters converts between code point and byte offsets. The
segments are then sliced and concatenated as bytes in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from trigauge.llm.documents import text_or_empty
from trigauge.llm.tasks import make_sliced_udf

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Output order of the segments for each FIM format.
_SEGMENT_ORDERS = {
    PSM: ("prefix", "suffix", "middle"),
    SPM: ("suffix", "prefix", "middle"),
}
_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")
_DIGITS_PER_DRAW = 8


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the FIM transformation.

    Attributes:
        percent: percentage of documents to transform.
        spm_percent: percentage of transformed documents that use suffix-prefix-middle order.
        seed: combined with the document id to determine the split points and format.
        unit: unit in which split points are sampled uniformly. A split point inside a character
            is moved back to the start of that character.
        prefix, suffix, middle: sentinel markers inserted before each segment.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    unit: Literal["code_point", "byte"] = "code_point"
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must lie between 0 and 100")
        if self.unit not in ("code_point", "byte"):
            raise ValueError(
                f"the unit must be 'code_point' or 'byte', not {self.unit!r}"
            )
        markers = list(self.markers.values())
        has_nested = any(inner in outer for inner, outer in permutations(markers, 2))
        tails = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        if has_nested or any(
            marker.startswith(tail) for marker, tail in product(markers, tails)
        ):
            raise ValueError(
                "markers must not overlap, or a text could not be restored"
            )

    @property
    def markers(self) -> dict[str, str]:
        """Mapping from segment name to sentinel marker."""
        return {"prefix": self.prefix, "suffix": self.suffix, "middle": self.middle}


class MultibyteIndex:
    """Converts between byte and code point offsets in valid UTF-8.

    Only multibyte characters are indexed, so the index is empty for ASCII text. Between two such
    characters, the offsets differ by a constant: the number of preceding continuation bytes.
    """

    def __init__(self, data: np.ndarray):
        self._byte_starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self._byte_starts]
        continuation_counts = (
            1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0).astype(np.int64)
        )
        self._excess_before = np.concatenate([[0], np.cumsum(continuation_counts)])
        self._char_starts = self._byte_starts - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._byte_starts)

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each code point in ``char_offsets``."""
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._char_starts, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the offset of the code point containing each byte in ``byte_offsets``."""
        num_started = np.searchsorted(self._byte_starts, byte_offsets)
        offsets = byte_offsets - self._excess_before[num_started]
        # Clamp offsets inside a character, since all its continuation bytes were subtracted.
        mask = num_started > 0
        offsets[mask] = np.maximum(
            offsets[mask], self._char_starts[num_started[mask] - 1]
        )
        return offsets


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Rewrite ``text`` as marked prefix, suffix and middle segments, and add split metadata.

    Adds ``form`` (``psm``, ``spm`` or ``plain``), the original length ``n`` in code points, and
    the lengths ``prefix_chars, middle_chars, prefix_bytes, middle_bytes``, which are null for
    plain rows. A text stays plain if it is not sampled, is empty or contains a marker. Any
    segment may be empty. Requires no shuffle and is deterministic across task retries.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows with a null id
    are seeded by their text, and duplicate rows produce identical output. In addition to the text,
    a task needs one byte of memory per input byte and 40 bytes per multibyte character.
    """
    first_draw, second_draw, fim_draw, spm_draw = (_random_draw(i) for i in range(4))
    text, splits = col("text"), col("cuts")
    valid_text = make_valid_utf8(text_or_empty())
    key = concat(
        lit(f"{config.seed}:"), coalesce(col("doc_id").cast("string"), valid_text)
    )
    input_row = struct("*").withField("text", lit(""))
    hashed_df = docs.select(
        input_row.alias("row"), valid_text.alias("text"), sha2(key, 256).alias("digest")
    )

    is_plain = (text == "") | (fim_draw % 100 >= config.percent)
    for marker in config.markers.values():
        is_plain |= text.contains(marker)
    form = (
        when(is_plain, PLAIN)
        .when(spm_draw % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    split_udf = make_sliced_udf(
        docs.sparkSession,
        lambda *columns: _compute_splits(*columns, by_bytes=config.unit == "byte"),
        f"struct<{', '.join(f'{name}: long' for name in _SPLIT_FIELDS)}>",
    )
    split_df = hashed_df.withColumns(
        {"form": form, "cuts": split_udf(text, first_draw, second_draw)}
    )

    row = (
        col("row")
        .withField("text", _rearrange_text(config))
        .withField("form", col("form"))
    )
    row = row.withField("n", splits.n)
    for name in _SPLIT_FIELDS[1:]:
        row = row.withField(name, when(col("form") != PLAIN, splits[name]))
    return split_df.select(row.alias("row")).select("row.*")


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Invert :func:`fill_in_middle`, rebuilding the original from ``text`` and ``form``."""
    text, markers = col("text"), config.markers

    def restore(order: tuple[str, ...]) -> Column:
        segments = {}
        for name, next_name in zip(order, [*order[1:], None], strict=True):
            truncated = (
                substring_index(text, markers[next_name], 1) if next_name else text
            )
            segments[name] = substring_index(truncated, markers[name], -1)
        return concat(segments["prefix"], segments["middle"], segments["suffix"])

    cases = (
        when(col("form") == form, restore(order))
        for form, order in _SEGMENT_ORDERS.items()
    )
    return coalesce(*cases, text)


def _random_draw(index: int) -> Column:
    hex_digits = substring("digest", 1 + index * _DIGITS_PER_DRAW, _DIGITS_PER_DRAW)
    return conv(hex_digits, 16, 10).cast("long")


def _compute_splits(
    texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array, by_bytes: bool
) -> pa.StructArray:
    """Compute segment lengths from two random draws, with one index over the contiguous texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    index = MultibyteIndex(np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]])
    byte_bounds = bounds - bounds[0]
    char_bounds = index.to_chars(byte_bounds)

    unit_bounds = byte_bounds if by_bytes else char_bounds
    draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()])
    splits = unit_bounds[:-1] + np.sort(draws % (np.diff(unit_bounds) + 1), axis=0)
    char_offsets = np.vstack(
        [char_bounds[:-1], index.to_chars(splits) if by_bytes else splits]
    )
    lengths = [
        *np.diff(char_offsets, axis=0),
        *np.diff(index.to_bytes(char_offsets), axis=0),
    ]
    return pa.StructArray.from_arrays([np.diff(char_bounds), *lengths], _SPLIT_FIELDS)


def _rearrange_text(config: InfillingConfig) -> Column:
    data = col("text").cast("binary")
    prefix_len, middle_len = (
        col(f"cuts.{name}_bytes").cast("int") for name in ("prefix", "middle")
    )
    segments = {
        "prefix": substring(data, 1, prefix_len),
        "middle": substring(data, prefix_len + 1, middle_len),
        "suffix": substring(data, prefix_len + middle_len + 1, length(data)),
    }

    def concat_segments(order: tuple[str, ...]) -> Column:
        marked_segments = (
            (lit(config.markers[name].encode()), segments[name]) for name in order
        )
        return concat(*(part for pair in marked_segments for part in pair)).cast(
            "string"
        )

    cases = (
        when(col("form") == form, concat_segments(order))
        for form, order in _SEGMENT_ORDERS.items()
    )
    return coalesce(*cases, col("text"))
