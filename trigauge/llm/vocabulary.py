"""The vocabulary and merge list of a byte-level BPE tokenizer (Sennrich et al., 2016).

Text is pre-tokenized into *pieces*, which are roughly words. Each piece starts as single bytes, and
adjacent tokens are merged according to the merge list, earliest rule first.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import cache
from itertools import count, repeat
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"

# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 40
_CHARACTERS_PER_CHUNK = 1 << 13


class Vocabulary:
    """Byte-level BPE tokens, merge rules and special tokens, which are matched literally.

    Attributes:
        spellings: the bytes of each token, indexed by id.
        ids: mapping from bytes to id for regular tokens.
        merges: the ``(left, right, merged)`` ids of each rule, in order of precedence.
        specials: mapping from text to id for special tokens.
        special_pattern, space_pattern: regexes matching a special token and a whitespace character.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self.ids = dict(ids)
        self.specials = dict(special_tokens)
        self.merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        id_to_bytes = {token: token_bytes for token_bytes, token in ids.items()}
        id_to_bytes |= {token: text.encode() for text, token in special_tokens.items()}
        self.spellings = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)
        ]
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks: list[dict[int, int]] = [{} for _ in self.spellings]
        for rank, (left, right, _) in enumerate(self.merges):
            self._ranks[left][right] = rank
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._around_specials = re.compile(f"({self.special_pattern})")
        self._piece, self.space_pattern = _piece_and_space_patterns()
        self._check_merge_order()

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to the one in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        code_points = count(0x100)
        byte_decoder = {
            b if b in _PRINTABLE_BYTES else next(code_points): b for b in range(256)
        }

        def to_bytes(token_text: str) -> bytes:
            return token_text.translate(byte_decoder).encode("latin-1")

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        rules = (
            r.split(" ") if isinstance(r, str) else r for r in spec["model"]["merges"]
        )
        ids = {
            to_bytes(s): token
            for s, token in spec["model"]["vocab"].items()
            if s not in special_tokens
        }
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in rules],
            special_tokens,
        )

    def pieces(self, text: str) -> list[str]:
        """Split ``text`` into special tokens and pieces. Merges never cross their boundaries."""
        parts = self._around_specials.split(text)
        pieces = self._piece.findall(parts[0])
        for special_token, segment in zip(parts[1::2], parts[2::2], strict=True):
            pieces += [special_token, *self._piece.findall(segment)]
        return pieces

    def merge(self, data: bytes) -> list[int]:
        """BPE-encode a short byte string into token ids. Runtime is quadratic in its length."""
        pair_ranks = self._ranks
        no_merge = len(self.merges)
        tokens = [self._byte_ids[byte] for byte in data]
        ranks = list(
            map(
                dict.get,
                map(pair_ranks.__getitem__, tokens),
                tokens[1:],
                repeat(no_merge),
            )
        )
        while ranks and (min_rank := min(ranks)) != no_merge:
            pos = ranks.index(min_rank)
            tokens[pos] = merged = self.merges[min_rank][2]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = pair_ranks[tokens[pos - 1]].get(merged, no_merge)
            if pos < len(ranks):
                ranks[pos] = pair_ranks[merged].get(tokens[pos + 1], no_merge)
        return tokens

    def _check_merge_order(self) -> None:
        defined_ids = set(self._byte_ids)
        for left, right, merged in self.merges:
            if (
                left not in defined_ids
                or right not in defined_ids
                or merged in defined_ids
            ):
                raise ValueError("each merge must make a new token of two earlier ones")
            defined_ids.add(merged)


class BoundedCache(dict):
    """A memoization cache that evicts all entries when it is full."""

    def __init__(self, func: Callable):
        self._compute = func

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


@cache
def _piece_and_space_patterns() -> tuple[re.Pattern, str]:
    """Build the pre-tokenization regex and the whitespace character class.

    A piece is a contraction or a run of letters, digits, other symbols or whitespace. Character
    classes depend on the Unicode version, so they are derived from the ``tokenizers`` library,
    which defines the file format, by running its pre-tokenizer over all characters.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    bmp, astral = ({"a": "", "1": "", "\t": ""} for _ in range(2))
    for chunk_start in range(0, sys.maxunicode, _CHARACTERS_PER_CHUNK):
        characters = "".join(
            map(chr, range(chunk_start, chunk_start + _CHARACTERS_PER_CHUNK))
        )
        characters = re.sub("[ \ud800-\udfff]", "", characters)
        ranges = bmp if chunk_start <= 0xFFFF else astral
        for _, (start, end) in pre_tokenize(characters):
            for example in ranges:
                if len(pre_tokenize(example + characters[start])) == 1:
                    ranges[example] += f"{characters[start]}-{characters[end - 1]}"

    def build_run_pattern(bmp_class: str, astral_class: str) -> str:
        # Only BMP character classes match in constant time, so match astral characters separately.
        return f" ?(?:[{bmp_class}]++|(?=[^\0-\uffff])[{astral_class}])++"

    spaces = " " + bmp["\t"]
    letters, digits = (
        build_run_pattern(bmp[example], astral[example]) for example in "a1"
    )
    symbols = build_run_pattern(
        f"^{spaces}{bmp['a']}{bmp['1']}\U00010000-\U0010ffff",
        f"^{astral['a']}{astral['1']}",
    )
    whitespace = f"[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    return (
        re.compile(f"'(?:s|t|re|ve|m|ll|d)|{letters}|{digits}|{symbols}|{whitespace}"),
        f"[{spaces}]",
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token.get(name)
            for token in spec["added_tokens"]
            for name in unsupported_flags
        )
    )
