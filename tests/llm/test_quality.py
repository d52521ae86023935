"""Test that the quality classifier uses only training labels and generalizes to unseen documents."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import data_folder, collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from trigauge.llm import queries
from trigauge.llm.quality import (
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    score_quality,
    subword_buckets,
)
from trigauge.llm.tables import read_training_labels
from trigauge.plans.scratch import create_local_table

SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=14)


def generate_low_quality_text(num_words: int, seed: int) -> str:
    return generate_text(num_words, seed).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, label int")


def get_buckets(text: str, bits: int = 40) -> list[int]:
    return np.concatenate(
        [buckets for _, buckets in subword_buckets([text], bits)]
    ).tolist()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(80, n) if n % 3 else generate_low_quality_text(80, n))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    edge_case_rows = [rows[0], (90, None), (91, ""), (None, "no id"), (92, "disputed")]
    edge_case_labels = [
        labels[1],
        (90, 1),
        (91, None),
        (None, 0),
        (92, 0),
        (92, 1),
        (93, 1),
        (4, 7),
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows)
    return QualityModel.train(
        docs_df, make_labels_df(spark, labels + edge_case_labels), SMALL_TRAINING_CONFIG
    )


def test_features_are_unigrams_bigrams_and_character_ngrams():
    words = "a día, de  día\nextraordinario de".split()
    delimited_words = [f"<{word}>" for word in words]
    char_ngrams = [
        w[i : i + n]
        for w in delimited_words
        for n in (3, 4, 5)
        for i in range(len(w) - n + 1)
    ]
    features = [
        *((word,) for word in words),
        *zip(words, words[1:], strict=False),
        *char_ngrams,
    ]
    bucket_counts = Counter(get_buckets("a día, de  día\nextraordinario de"))
    assert sorted(bucket_counts.values()) == sorted(Counter(features).values())


def test_scores_are_softmax_of_mean_embedding_logits(spark, model):
    rows = [
        (1, generate_text(30, 101)),
        (1, generate_text(30, 101)),
        (None, generate_low_quality_text(30, 102)),
        (3, None),
        (4, " "),
    ]
    rows += [(5, generate_text(20, 1) + " " + generate_low_quality_text(100_000, 103))]
    scored_df = score_quality(make_documents_df(spark, rows), model)
    embeddings = model.parameters[:-3]
    output_weights = model.parameters[-3:-1]
    biases = model.parameters[-1]
    results = collect_sorted_rows(scored_df, "text", "score", "predicted")
    assert len(results) == len(rows)
    for text, score, predicted in results:
        text_embeddings = embeddings[
            get_buckets(text or "", SMALL_TRAINING_CONFIG.bucket_bits)
        ].astype(np.float64)
        exp_logits = np.exp(
            output_weights
            @ (text_embeddings.sum(axis=0) / max(1, len(text_embeddings)))
            + biases[:2]
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
        assert predicted == (score >= 0.3)
    assert_extra_columns_preserved(scored_df)


def test_drops_unseen_low_quality_text_even_with_high_quality_prefix(spark, model):
    rows = [(n, generate_text(60, n)) for n in range(200, 220)] + [
        (n, generate_low_quality_text(60, n)) for n in (300, 301)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (302, generate_text(500, 1) + " " + generate_low_quality_text(50_000, 2)),
        ],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(200, 220)]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, tmp_path)
    assert np.array_equal(
        QualityModel.load(spark, tmp_path).parameters, model.parameters
    )


def test_model_without_training_examples_predicts_equal_probabilities(spark):
    untrained = QualityModel.train(
        make_documents_df(spark, []),
        make_labels_df(spark, [(1, 0)]),
        SMALL_TRAINING_CONFIG,
    )
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, [(1, "any")]), untrained), "score"
    ) == [(0.5,)]
    assert (
        collect_sorted_rows(score_quality(make_documents_df(spark, []), untrained))
        == []
    )


def test_training_respects_example_limit(spark):
    rows = [(n, chr(0x4E00 + n)) for n in range(50)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n, _ in rows])
    parameters = QualityModel.train(
        make_documents_df(spark, rows), labels_df, TrainingConfig(10, epochs=1)
    ).parameters
    assert sum(parameters[get_buckets(text, 18)].any() for _, text in rows) == 10


def test_held_out_documents_are_excluded_from_training_and_classified_accurately(spark):
    folder = data_folder("sf0.01")
    labels = dict(read_table_rows("sf0.01", "labels", "doc_id", "quality"))
    scores = collect_sorted_rows(queries.quality_scores(spark, folder))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    ids = [doc_id for (doc_id,) in read_table_rows("sf0.01", "documents", "doc_id")]
    assert held_out_ids == {
        doc_id for doc_id in ids if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert (
        dict(collect_sorted_rows(read_training_labels(spark, folder))).keys()
        == labels.keys() - held_out_ids
    )
    is_correct = [
        predicted == labels[n]
        for n, is_held_out, _, predicted in scores
        if is_held_out and n in labels
    ]
    assert len(scores) == len(ids) and np.mean(is_correct) >= 0.97


def test_training_matches_finite_difference_gradient_descent(spark):
    config = TrainingConfig(bucket_bits=6, dimensions=3, epochs=2, least_steps=2)
    text = generate_text(9, 1)
    docs_df = make_documents_df(spark, [(1, text)])
    schema = "doc_id long, label int"
    untrained = QualityModel.train(
        docs_df, create_local_table(spark, [], schema), config
    )
    expected = untrained.parameters.astype(float)
    buckets = np.concatenate(
        [bucket_ids for _, bucket_ids in subword_buckets([text], config.bucket_bits)]
    )
    frequencies = np.bincount(buckets, minlength=64) / len(buckets)

    def compute_loss(parameters):
        logits = (
            parameters[64:66] @ (frequencies @ parameters[:64]) + parameters[66, :2]
        )
        return np.logaddexp(*logits) - logits[1]

    perturbations = 1e-6 * np.eye(expected.size).reshape(-1, *expected.shape)
    for step in range(4):
        partials = [
            (compute_loss(expected + delta) - compute_loss(expected - delta)) / 2e-6
            for delta in perturbations
        ]
        gradient = np.reshape(partials, expected.shape)
        gradient[:64] /= frequencies @ frequencies
        expected -= config.learning_rate * (1 - step / 4) * gradient
    trained = QualityModel.train(
        docs_df, create_local_table(spark, [(1, 1)], schema), config
    )
    assert trained.parameters == pytest.approx(expected, abs=1e-5)
