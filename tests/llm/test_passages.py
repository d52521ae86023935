"""Test packed terms, blocked and banded products, and lazy projection against a dense matrix."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents_df, generate_text
from trigauge.llm import passages as module
from trigauge.llm.passages import LazyDirections, LatentSpace, Passages, encode_terms

TEXTS = [
    "",
    "one",
    "la " * 700,
    "?!",
    generate_text(33, 1),
    "Été, ÉTÉ",
    generate_text(1500, 2),
    "",
]
WEIGHTS = np.append(np.random.default_rng(0).normal(size=1 << 18), 0).astype(np.float32)
BASIS = np.random.default_rng(1).standard_normal((1 << 15, 70), np.float32)


def dense_tfidf(passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Return the TF-IDF matrix and each row's squared norm before terms are bucketed into columns."""
    matrix = np.zeros((len(passages), len(BASIS)))
    squared_norms = np.zeros(len(passages))
    for row, (start, end) in enumerate(
        zip(passages.starts, passages.ends, strict=True)
    ):
        terms, counts = np.unique(passages.terms[start:end], return_counts=True)
        np.add.at(matrix[row], terms % len(BASIS), counts * WEIGHTS[terms])
        squared_norms[row] = ((counts * WEIGHTS[terms]) ** 2).sum()
    return matrix, squared_norms


@pytest.mark.parametrize("words_per_block", [1, 720, 1 << 18])
def test_gram_product_matches_dense_reference_for_any_block_size(
    spark, monkeypatch, words_per_block
):
    monkeypatch.setattr(module, "_WORDS_PER_BLOCK", words_per_block)
    docs_df = make_documents_df(spark, enumerate([*TEXTS, None])).withColumn(
        "weight", col("doc_id") + 0.5
    )
    batches = encode_terms(docs_df, "weight").toArrow().combine_chunks().to_batches()
    actual = module._gram_product(
        batches, SimpleNamespace(value=LatentSpace(WEIGHTS, BASIS))
    )

    passages = Passages(TEXTS)
    matrix, squared_norms = dense_tfidf(passages)
    expected = matrix.T * ((passages.owners + 0.5) / squared_norms) @ (matrix @ BASIS)
    np.testing.assert_allclose(actual, expected, rtol=1e-4, atol=1e-4)


def test_lazy_directions_are_independent_of_access_order():
    space = LatentSpace(WEIGHTS, BASIS)
    passages = Passages(TEXTS)
    vectors = dense_tfidf(passages)[0] @ BASIS
    expected = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = LazyDirections(space, passages)
    for indices in (
        np.arange(0),
        50,
        np.array([90, 0, 51, 90, 50]),
        slice(40, 60),
        slice(None),
    ):
        np.testing.assert_allclose(directions[indices], expected[indices], atol=1e-5)
