"""Tests that the BPE transducers match the tokenizers library regardless of input chunking."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from itertools import count, islice, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, data_folder, collect_sorted_rows
from tests.llm.corpus import (
    edge_case_texts,
    make_documents_df,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    read_table_rows,
    vocabulary,
)
from trigauge.llm import queries
from trigauge.llm.bpe import (
    Transducer,
    decode_documents,
    encode_and_decode,
    encode_documents,
    sufficient_lookahead,
)
from trigauge.llm.vocabulary import Vocabulary
from trigauge.plans.scratch import create_local_table


@pytest.fixture(scope="module")
def transducer():
    return Transducer(vocabulary())


def chunks(values, size):
    return (values[start : start + size] for start in range(0, len(values), size))


def encode_in_chunks(transducer, text, size):
    return np.concatenate(list(transducer.encode_stream(chunks(text, size)))).tolist()


def make_vocabulary(merges):
    """Build a synthetic byte-level vocabulary with only the given merge rules."""
    tokens = [*(bytes([value]) for value in range(256)), *(a + b for a, b in merges)]
    return Vocabulary(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, {}
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(edge_case_texts, st.integers(1, 40))
def test_encoding_matches_reference_for_any_chunk_size(transducer, text, size):
    assert encode_in_chunks(transducer, text, size) == reference_token_ids(text)


@pytest.mark.parametrize(
    "alphabet", ["a", "the", "é漢", "=-", "'!", " ", " \n", "01", "😀"]
)
def test_encoding_matches_reference_for_words_longer_than_lookahead(
    transducer, alphabet
):
    word = "".join(random.Random(1).choices(alphabet, k=3000))
    for text, size in product(
        [word, f"x {word}'s", f"{word}<|endoftext|>"], [37, 1000, 9000]
    ):
        assert encode_in_chunks(transducer, text, size) == reference_token_ids(text)


def test_encoder_lag_is_bounded_for_infinite_word(transducer):
    chunk_counter = count()
    stream = transducer.encode_stream("abracadabra" for _ in chunk_counter)
    emitted = transducer.decode(np.concatenate(list(islice(stream, 5000))))
    assert 0 < 11 * next(chunk_counter) - len(emitted) < 4 * transducer.lookahead


def test_lookahead_covers_merge_chain_of_increasing_rank():
    chained_vocab = make_vocabulary(
        [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    )
    assert chained_vocab.merge(b"abcd")[0] != chained_vocab.merge(b"abcde")[0]
    assert sufficient_lookahead(chained_vocab) == 4
    assert (
        sufficient_lookahead(
            make_vocabulary([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")])
        )
        == 1
    )


def test_tokens_with_sufficient_lookahead_are_stable():
    for seed in range(100):
        rng = random.Random(seed)
        tokens = [b"a", b"b", b"c"]
        merges = []
        while len(merges) < 8:
            if b"".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        vocab = make_vocabulary(merges)
        text = bytes(rng.choices(b"abc", k=80))
        lookahead = sufficient_lookahead(vocab)
        for prefix_length in range(len(text)):
            prefix_ids = vocab.merge(text[:prefix_length])
            end_offsets = np.cumsum(
                [len(vocab.spellings[token_id]) for token_id in prefix_ids]
            )
            num_stable = np.count_nonzero(end_offsets + lookahead <= prefix_length)
            assert vocab.merge(text)[:num_stable] == prefix_ids[:num_stable]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)), st.integers(1, 5))
def test_decoding_matches_reference_for_arbitrary_ids(transducer, ids, size):
    text = "".join(transducer.decode_stream(chunks(np.array(ids, np.int32), size)))
    assert text == library_tokenizer().decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier"):
        make_vocabulary([(b"ab", b"c"), (b"a", b"b")])


def test_edge_case_documents_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é<|endoftext|>"),
        (4, "a"),
        (4, "a"),
        (5, generate_text(80_000, 1)),
    ]
    encoded_df = encode_documents(make_documents_df(spark, rows), vocabulary())
    assert_rows_equal(
        collect_sorted_rows(encoded_df),
        [(doc_id, reference_token_ids(text)) for doc_id, text in rows],
    )
    decoded_df = decode_documents(encoded_df, vocabulary())
    assert_rows_equal(
        collect_sorted_rows(decoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )
    assert (
        collect_sorted_rows(
            encode_and_decode(make_documents_df(spark, []), vocabulary())
        )
        == []
    )


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, [64, None, -1, 10**6, 65])]
    encoded_df = create_local_table(spark, rows, "doc_id int, ids array<long>")
    assert collect_sorted_rows(decode_documents(encoded_df, vocabulary())) == [
        (1, ""),
        (2, "ab"),
    ]


def test_token_round_trip_query_matches_reference_digests(spark):
    expected = []
    for doc_id, text in read_table_rows("sf0.001", "documents", "doc_id", "text"):
        ids = reference_token_ids(text)
        texts = ",".join(map(str, ids)), library_tokenizer().decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts), True)
        )
    assert_rows_equal(
        collect_sorted_rows(queries.token_round_trip(spark, data_folder("sf0.001"))),
        expected,
    )
