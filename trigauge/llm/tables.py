"""Schemas and readers for the Parquet tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string, answer string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}

_NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema. Missing columns are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id`` and ``quality`` (as ``label``) for the labelled training documents."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", col("quality").alias("label"))
