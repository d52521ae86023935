"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, product

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.compare import data_folder
from trigauge.llm.vocabulary import DEFAULT_FILE, Vocabulary
from trigauge.plans.scratch import create_local_table

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vas",
    "ché",
    "do",
    "sil",
    "pa",
    "nur",
    "be",
    "go",
]
_WORDS = [
    "".join(parts) for n in (1, 2, 3, 4) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc row rank digest position lines dropped keeper fingerprint bucket content member label "
    "weight taken edit leaks spans hex kind given repeat _shard a.b"
).split()

# Fragments used to generate tokenizer edge cases.
_EDGE_CASE_FRAGMENTS = [
    *"a Z ' s re ll ve 12 ! = é 漢 😀 the <|endoftext|> <| |>".split(),
    *[" ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "\0", "\U000323b0"],
]
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=2)
).map("".join)


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    )


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Return ``text`` with the given ``fraction`` of its words replaced by random words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = rng.choice(_WORDS)
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame plus ``CONFLICTING_COLUMNS``, each set to its own name."""
    df = create_local_table(spark, list(rows), "doc_id long, text string")
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select([f"`{name}`" for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    assert [list(row) for row in distinct_rows] == [CONFLICTING_COLUMNS]


def read_table_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_folder(scale)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
