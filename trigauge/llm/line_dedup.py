"""Cross-document line deduplication for boilerplate such as menus, notices and licences."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from trigauge.functions.general import evaluate_once
from trigauge.llm.documents import document_key, to_keyed_rows, text_or_empty
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.skew import lookup


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds; an empty text counts as one empty line. Lines are compared after
    trimming ASCII whitespace and lowercasing A-Z. A line is common if it has at least
    ``min_length`` characters and appears in at least ``min_documents`` documents. Only the document
    with the largest id keeps it, including any repeats. Remaining lines keep their order and text.

    Documents are counted by distinct ``doc_id``, so duplicate rows count once and get the same
    edits. Rows with a null id are not counted and lose all common lines.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        lines = materialize(_line_digests(docs, min_length))
        line_stats = lines.groupBy("digest").agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        common_lines = materialize(
            line_stats.filter(col("documents") >= min_documents).drop("documents")
        )
        dropped_positions = persist_result(
            lookup(lines, common_lines, ["digest"])
            .filter(~col("doc_id").eqNullSafe(col("keeper")))
            .groupBy("doc")
            .agg(collect_set("position").alias("dropped"))
        )
    return _reassemble_text(to_keyed_rows(docs).join(dropped_positions, "doc", "left"))


def _line_digests(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc, doc_id, position, digest`` for each trimmed line that meets ``min_length``."""
    # Compute the key before exploding to avoid rehashing the full text for every line.
    keyed_docs = docs.select(document_key().alias("doc"), text_or_empty())
    lines = keyed_docs.select(
        "doc", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_lines = lines.withColumn(
        "line", evaluate_once(btrim("line", lit(whitespace)))
    )
    digest = unhex(md5(_ascii_lower(col("line"))))
    return trimmed_lines.filter(length("line") >= min_length).select(
        "doc", "doc.doc_id", "position", digest.alias("digest")
    )


def _ascii_lower(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _reassemble_text(df: DataFrame) -> DataFrame:
    lines = split(coalesce("row.text", lit("")), "\n")
    dropped_positions = coalesce("dropped", array())
    df = df.select(
        "row", dropped_positions.alias("dropped"), evaluate_once(lines).alias("lines")
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    updated_row = (
        col("row")
        .withField(
            "text",
            array_join(transform(kept_positions, lambda i: get("lines", i)), "\n"),
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", size("dropped").cast("long"))
    )
    return df.select(updated_row.alias("row")).select("row.*")
