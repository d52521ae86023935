"""A fastText-style document quality classifier using subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a fixed-size embedding table. A text is
represented by its mean embedding, which a softmax layer maps to class probabilities. The embeddings
and output layer are trained jointly by stochastic gradient descent (SGD): each task trains on its
own shard of the examples, and the parameters are averaged across shards after every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from trigauge.functions.draws import keyed_hash
from trigauge.llm.documents import doc_id, select_id_and_text
from trigauge.llm.tasks import (
    to_list_array,
    sum_over_partitions,
    make_text_udf,
    text_slices,
)
from trigauge.llm.words import BASE, Words, mix_hashes
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.tasks import Batches
from trigauge.sources.store import read_written_table, write_table

ACCEPT_THRESHOLD = 0.3

_NUM_CLASSES = 2
_MAX_NGRAM_LENGTH = 5
_MAX_BUFFERED_BUCKETS = 1 << 22
# All bigrams of two identical words share this hash, regardless of the word.
_REPEATED_WORD_HASH = np.uint64(1)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a :class:`QualityModel`.

    Attributes:
        max_examples: maximum number of labelled documents; larger inputs are downsampled.
        bucket_bits: n-grams are hashed into ``2 ** bucket_bits`` buckets.
        dimensions: embedding size.
        epochs: number of rounds of per-shard training and parameter averaging.
        learning_rate: initial learning rate, which decays linearly to zero.
        seed: random seed for sampling, example order and parameter initialization.
        examples_per_shard: approximate maximum number of examples per task.
        least_steps: approximate minimum number of SGD steps per shard and epoch, reached by
            repeating full passes over the shard. With 1, each example is seen once per epoch.
    """

    max_examples: int = 12_000
    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 2
    learning_rate: float = 0.3
    seed: int = 0
    examples_per_shard: int = 2_000
    least_steps: int = 2_000


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is high quality from its text alone.

    ``parameters`` has one embedding row per bucket, one weight row per class, then a row of biases.
    """

    parameters: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, how: TrainingConfig = TrainingConfig()
    ) -> QualityModel:
        """Train on the documents that have a ``doc_id, label`` row in ``labels``.

        Labels are 1 for high quality and 0 for low quality. Other labels, null ids and ids with
        conflicting labels are ignored, and duplicate rows count once. If there are no examples,
        the model scores every text 0.5.
        """
        spark = docs.sparkSession
        parameters = _init_parameters(how)
        with scratch_scope(spark):
            examples = materialize(_sample_examples(docs, labels, how))
            num_examples = examples.count()
            if not num_examples:
                return cls(parameters)
            num_shards = math.ceil(num_examples / how.examples_per_shard)
            for epoch in range(how.epochs):
                shuffle_key = keyed_hash(how.seed, "epoch", epoch, "doc_id")
                sharded_df = examples.repartitionById(
                    num_shards, pmod(shuffle_key, num_shards).cast("int")
                )
                params_bc = spark.sparkContext.broadcast(parameters)
                train_shard = partial(
                    _run_sgd_epoch,
                    start=params_bc,
                    how=how,
                    epoch=epoch,
                    size=num_examples / num_shards,
                )
                delta_sum = sum_over_partitions(
                    sharded_df.sortWithinPartitions(shuffle_key),
                    train_shard,
                    parameters.shape,
                )
                parameters = parameters + delta_sum / num_shards
                params_bc.destroy()
        return cls(parameters)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Texts without words are scored by the biases alone."""
        embeddings, output_weights, biases = _parts(self.parameters)
        # Averaging commutes with the linear layer, so tasks need only one scalar per bucket.
        margins = spark.sparkContext.broadcast(
            embeddings @ (output_weights[1] - output_weights[0])
        )
        bias = float(biases[1] - biases[0])
        return make_text_udf(
            spark, partial(_score_texts, margins=margins, bias=bias), "double"
        )(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        data = {
            "position": np.arange(len(self.parameters)),
            "vector": to_list_array(self.parameters),
        }
        write_table(spark.createDataFrame(pa.table(data)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written to ``path`` by :meth:`save`."""
        table = read_written_table(spark, path).toArrow().sort_by("position")
        values = table["vector"].combine_chunks().flatten().to_numpy()
        return cls(values.reshape(len(table), -1))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
    scored = docs.withColumn("score", model.score(docs.sparkSession))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def subword_buckets(
    texts: Sequence[str], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the text index and hash bucket of every occurrence.

    The types are words, word bigrams, and character 3- to 5-grams of each word padded with boundary
    markers. Case and punctuation are preserved because they help identify low-quality text.
    """
    words = Words(texts, fold_case=False, keep_punctuation=True)
    yield words.owners, _top_bits(words.hashes, bits)

    left, right = words.hashes[:-1], words.hashes[1:]
    bigrams = mix_hashes(
        np.where(left == right, _REPEATED_WORD_HASH, left * np.uint64(BASE) + right)
    )
    is_same_text = words.owners[:-1] == words.owners[1:]
    yield words.owners[1:][is_same_text], _top_bits(bigrams[is_same_text], bits)

    symbols = words.symbols.astype(np.uint64)
    is_word_char = words.symbols != 0
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.origins))
    ngrams = (symbols[:-1] * np.uint64(BASE) + symbols[1:] + np.uint64(1)) * np.uint64(
        BASE
    )
    is_within_word = np.ones(len(ngrams), bool)
    for length in range(3, _MAX_NGRAM_LENGTH + 1):
        ngrams = (ngrams[:-1] + symbols[length - 1 :]) * np.uint64(BASE)
        is_within_word = is_within_word[:-1] & is_word_char[length - 2 : -1]
        positions = np.flatnonzero(is_within_word)
        yield text_indices.take(positions), _top_bits(ngrams.take(positions), bits)


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def _score_texts(texts: list[str], margins: Broadcast, bias: float) -> np.ndarray:
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for text_indices, buckets in subword_buckets(
        texts, len(margins.value).bit_length() - 1
    ):
        totals += np.bincount(text_indices, margins.value.take(buckets), len(texts))
        counts += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    return np.exp(-np.logaddexp(0, -(totals / np.maximum(counts, 1) + bias)))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, how: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash and return ``doc_id, label, text``."""
    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    sampled_labels = (
        consistent_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(keyed_hash(how.seed, "example", "doc_id"))
        .limit(how.max_examples)
    )
    examples = select_id_and_text(docs).join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _init_parameters(how: TrainingConfig) -> np.ndarray:
    """Initialize random output weights and zero embeddings, so unseen n-grams add no signal."""
    parameters = np.zeros(
        (2**how.bucket_bits + _NUM_CLASSES + 1, how.dimensions), np.float32
    )
    _, weights, _ = _parts(parameters)
    weights[:] = np.random.default_rng(how.seed).normal(
        0, how.dimensions**-0.5, weights.shape
    )
    return parameters


def _parts(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the embeddings, output weights and biases."""
    return (
        parameters[: -_NUM_CLASSES - 1],
        parameters[-_NUM_CLASSES - 1 : -1],
        parameters[-1, :_NUM_CLASSES],
    )


def _run_sgd_epoch(
    batches: Batches, start: Broadcast, how: TrainingConfig, epoch: int, size: float
) -> np.ndarray:
    """Run one SGD epoch on a shard of about ``size`` examples and return the parameter delta.

    Small shards get multiple passes so the model still trains when there are few labels.
    """
    parameters = start.value.copy()
    embeddings, output_weights, biases = _parts(parameters)
    num_passes = math.ceil(how.least_steps / size)
    examples = _repeat_examples(_iter_examples(batches, how.bucket_bits), num_passes)
    for step, (buckets, freqs, label) in enumerate(examples):
        lr = how.learning_rate * (
            1 - (epoch + min(1, step / (size * num_passes))) / how.epochs
        )
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        logits = output_weights @ mean_embedding + biases
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[label] -= 1
        if len(buckets):
            # Scale the update so the change in the mean embedding is independent of text length.
            embeddings[buckets] = vectors - np.outer(
                freqs / (freqs @ freqs), lr * errors @ output_weights
            )
        output_weights -= lr * np.outer(errors, mean_embedding)
        biases -= lr * errors
    return parameters - start.value


def _repeat_examples(examples: Iterator[Example], num_passes: int) -> Iterator[Example]:
    """Yield the examples ``num_passes`` times, in chunks if they exceed the buffer limit."""
    buffer, num_buckets = [], 0
    for example in examples:
        buffer.append(example)
        num_buckets += len(example[0])
        if num_buckets > _MAX_BUFFERED_BUCKETS:
            yield from buffer * num_passes
            buffer, num_buckets = [], 0
    yield from buffer * num_passes


def _iter_examples(batches: Batches, bits: int) -> Iterator[Example]:
    """Yield each document's distinct n-gram buckets, their relative frequencies and its label."""
    for batch, texts in text_slices(batches):
        packed_keys = [
            text_indices << bits | buckets
            for text_indices, buckets in subword_buckets(texts, bits)
        ]
        keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << bits)
        for start, end, label in zip(
            bounds, bounds[1:], batch["label"].to_pylist(), strict=False
        ):
            buckets = (keys[start:end] % 2**bits).astype(np.int32)
            freqs = counts[start:end] / max(1, counts[start:end].sum())
            yield buckets, freqs.astype(np.float32), label
