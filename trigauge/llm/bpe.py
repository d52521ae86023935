"""BPE encoding and decoding as streaming transducers (Berglund and van der Merwe, 2023).

Future input can change only a bounded suffix of the current tokens, and the bound is derived
from the merge list. The encoder buffers that suffix and emits the rest, so its memory usage is
independent of the input, including the length of any single word. The decoder buffers at most
the first three bytes of a UTF-8 character.
"""

from __future__ import annotations

import codecs
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce

from trigauge.llm.documents import doc_id, select_id_and_text
from trigauge.llm.tasks import to_list_array, text_slices
from trigauge.llm.vocabulary import BoundedCache, Vocabulary
from trigauge.plans.tasks import Batches, map_batches

# Number of characters or tokens passed to a transducer at a time.
_CHUNK_SIZE = 1 << 13


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and token ``ids``.

    Empty text produces no tokens. Special tokens are never added, but any that appear in the
    text are encoded with their own ids.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(Transducer(vocabulary))

    def encode(batches: Batches) -> Iterator[list]:
        for batch, texts in text_slices(batches):
            yield [
                batch["doc_id"],
                to_list_array([transducer_bc.value.encode(text) for text in texts]),
            ]

    return map_batches(select_id_and_text(docs), encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``doc_id, ids`` row, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    transducer_bc = encoded.sparkSession.sparkContext.broadcast(Transducer(vocabulary))

    def decode(batches: Batches) -> Iterator[list]:
        for batch in batches:
            texts = [
                transducer_bc.value.decode(ids.values.to_numpy())
                for ids in batch["ids"]
            ]
            yield [batch["doc_id"], texts]

    ids = coalesce(array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    return map_batches(
        encoded.select(doc_id(), ids), decode, "doc_id long, text string"
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, with_text: bool = True
) -> DataFrame:
    """Tokenize like :func:`encode_documents`, adding the ``decoded`` text and a ``lossless`` flag.

    If ``with_text`` is false, the decoded text is used only for the round-trip check and never
    leaves the Python worker.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(Transducer(vocabulary))

    def round_trip(batches: Batches) -> Iterator[list]:
        for batch, texts in text_slices(batches):
            encoded = [transducer_bc.value.encode(text) for text in texts]
            decoded = [transducer_bc.value.decode(ids) for ids in encoded]
            lossless = [
                before == after for before, after in zip(texts, decoded, strict=True)
            ]
            yield [
                batch["doc_id"],
                to_list_array(encoded),
                *[decoded] * with_text,
                lossless,
            ]

    schema = (
        f"doc_id long, ids array<int>, {'decoded string, ' * with_text}lossless boolean"
    )
    return map_batches(select_id_and_text(docs), round_trip, schema)


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Return how many bytes must follow a token to guarantee that more input cannot change it.

    Changes propagate left from the end of the input: if the token at the boundary of the unstable
    suffix may be ``right``, the merge ``left + right`` extends that suffix over ``left``. Merges
    apply in rank order, so the bound is the longest chain of such steps with increasing rank.
    """
    lookahead: dict[int, int] = defaultdict(int)
    for left, right, merged in vocabulary.merges:
        lookahead[left] = max(
            lookahead[left], lookahead[right] + len(vocabulary.spellings[left])
        )
        lookahead[merged] = lookahead[left]
    return max(lookahead.values(), default=0)


class Transducer:
    """Streaming BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lookahead = sufficient_lookahead(vocabulary)
        # A piece boundary depends on the next two characters and any special token starting there.
        self._piece_lookahead = 2 + max(map(len, vocabulary.specials), default=1)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` into token ids."""
        return np.concatenate(list(self.encode_stream(_chunks(text))))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ``ids`` into text."""
        return "".join(self.decode_stream(_chunks(ids)))

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the newly stable tokens after each text chunk, then flush the buffer."""
        # Buffered text, and the number of bytes of its first character already emitted.
        buffer, emitted_bytes = "", 0
        for chunk in chunks:
            pieces = self.vocabulary.pieces(buffer + chunk)
            buffer = first_buffered_piece = ""
            while pieces and len(buffer) < self._piece_lookahead:
                first_buffered_piece = pieces.pop()
                buffer = first_buffered_piece + buffer
            if pieces:
                yield self._finish(pieces, emitted_bytes)
                emitted_bytes = 0
            if len(first_buffered_piece) > self.lookahead + 2 * self._piece_lookahead:
                stable_prefix = first_buffered_piece[: -self._piece_lookahead].encode()
                tokens, emitted_bytes = self._stable_tokens(
                    stable_prefix, emitted_bytes
                )
                consumed_text, consumed_bytes = codecs.utf_8_decode(
                    stable_prefix[:emitted_bytes]
                )
                buffer = buffer[len(consumed_text) :]
                emitted_bytes = emitted_bytes - consumed_bytes
                yield np.array(tokens, np.int32)
        yield self._finish(self.vocabulary.pieces(buffer), emitted_bytes)

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any pending bytes."""
        pending_bytes = b""
        for ids in chunks:
            tokens = self._spellings.take(
                ids[(ids >= 0) & (ids < len(self._spellings))]
            )
            data = (
                pending_bytes
                + tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
            text, consumed_bytes = codecs.utf_8_decode(data, "replace")
            pending_bytes = data[consumed_bytes:]
            yield text
        yield pending_bytes.decode("utf-8", "replace")

    def _finish(self, pieces: list[str], emitted_bytes: int) -> np.ndarray:
        """Encode complete ``pieces``, skipping the first ``emitted_bytes`` bytes."""
        packed = list(map(self._packed.__getitem__, pieces))
        if emitted_bytes:
            packed[0] = self._pack_bytes(pieces[0].encode()[emitted_bytes:])
        return np.frombuffer(b"".join(packed), np.int32)

    def _pack_piece(self, piece: str) -> bytes:
        if piece in self.vocabulary.specials:
            return array("i", [self.vocabulary.specials[piece]]).tobytes()
        return self._pack_bytes(piece.encode())

    def _pack_bytes(self, data: bytes) -> bytes:
        tokens, offset = self._stable_tokens(data, 0)
        return array("i", tokens + self.vocabulary.merge(data[offset:])).tobytes()

    def _stable_tokens(self, data: bytes, offset: int) -> tuple[list[int], int]:
        """Slide a window from ``offset``; return the stable tokens and their end offset."""
        tokens: list[int] = []
        while (window_end := offset + self._window) <= len(data):
            for token in self.vocabulary.merge(data[offset:window_end]):
                token_end = offset + len(self.vocabulary.spellings[token])
                if token_end + self.lookahead > window_end:
                    break
                tokens.append(token)
                offset = token_end
        return tokens, offset

    @cached_property
    def _window(self) -> int:
        return 2 * self.lookahead + max(map(len, self.vocabulary.spellings))

    @cached_property
    def _packed(self) -> BoundedCache:
        return BoundedCache(self._pack_piece)

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        return pa.array(self.vocabulary.spellings, pa.binary())


def _chunks(values: Sequence) -> Iterator[Sequence]:
    return (
        values[start : start + _CHUNK_SIZE]
        for start in range(0, len(values), _CHUNK_SIZE)
    )
