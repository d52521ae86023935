"""Document column expressions shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

KEY_TYPE = "struct<anonymous: boolean, doc_id: long, content: long>"

_MAX_RANK = 2**63 - 1


def doc_id() -> Column:
    """Return the document id cast to long, regardless of its stored integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id(), text_or_empty())


def id_rank() -> Column:
    """Return a non-null sort key that orders documents by id.

    Rows with a null id are spread over the highest ranks by a hash of their text, to avoid skew
    on a single key.
    """
    null_id_rank = _MAX_RANK - shiftrightunsigned(xxhash64(text_or_empty()), 16)
    return coalesce(col("doc_id").cast("long"), null_id_rank)


def document_key() -> Column:
    """Return a non-null join key that is equal for duplicate rows and sorts by id.

    The key includes a hash of the text, so results for one text are never joined to a different
    text when their ids are equal or both null.
    """
    # Match the stored type, or a join would add a cast and lose the existing partitioning.
    return struct(col("doc_id").isNull(), doc_id(), xxhash64(text_or_empty())).cast(
        KEY_TYPE
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Key each row by ``doc``, nesting its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def deduplicate_keyed_rows(keyed_rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`to_keyed_rows` output by ``doc`` and restore the original columns."""
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return (
        keyed_rows.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .select("row.*")
    )
