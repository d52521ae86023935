"""Predefined ``(spark, sf_dir)`` queries that run each text operator on a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trigauge.llm.bpe import encode_and_decode
from trigauge.llm.decontamination import find_leaks
from trigauge.llm.exact_dedup import exact_duplicate_groups
from trigauge.llm.fill_in_middle import fill_in_middle, restore_text
from trigauge.llm.line_dedup import drop_common_lines
from trigauge.llm.quality import QualityModel, score_quality
from trigauge.llm.secret_scan import find_secrets
from trigauge.llm.simhash import near_duplicate_groups
from trigauge.llm.span_dedup import drop_repeated_spans
from trigauge.llm.tables import is_held_out, read_table, read_training_labels
from trigauge.llm.token_counts import token_budgets
from trigauge.llm.vector_search import quantize, top_inner_products
from trigauge.llm.vocabulary import Vocabulary

TOKEN_BUDGET = 512


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_texts(spark, sf_dir)
    scored = score_quality(
        docs, QualityModel.train(docs, read_training_labels(spark, sf_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as ``item:start:end``."""
    leaks = find_leaks(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.in_order"), lit(0.0)).alias("best_overlap"),
        _listed("leaks", "item_id", "start", "end").alias("spans"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits in a 512-token context."""
    return token_budgets(_read_texts(spark, sf_dir), Vocabulary.load(), TOKEN_BUDGET)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and hash the pattern-matched spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    return find_secrets(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(_listed(pattern_spans, "kind", "start", "end"), 256).alias("base_sha256"),
        _listed("spans", "kind", "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained."""
    return exact_duplicate_groups(_read_texts(spark, sf_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    cleaned = drop_common_lines(_read_texts(spark, sf_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _kept_digest())


COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    return encode_and_decode(_read_texts(spark, sf_dir), Vocabulary.load()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "lossless",
    )


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's duplicate spans as ``start:end`` and hash the remaining text."""
    lengths = transform("removed_spans", lambda span: span.end - span.start)
    return drop_repeated_spans(_read_texts(spark, sf_dir)).select(
        "doc_id",
        size("removed_spans").cast("long").alias("n_removed"),
        aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "removed_chars"
        ),
        _listed("removed_spans", "start", "end").alias("removed_spans"),
        _kept_digest(),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantize()
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's infilling split, with digests of the example and restored text."""
    return fill_in_middle(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           '<P>' || substr(whole, 1, a) AS p, '<M>' || substr(whole, a + 1, b - a) AS m,
           '<S>' || substr(whole, b + 1) AS s,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
       if(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END)
           AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _listed(spans: Column | str, *fields: str) -> Column:
    """Format an array of structs with colons between ``fields`` and commas between structs."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(entries, ",")


def _kept_digest() -> Column:
    return sha2("text", 256).alias("kept_sha256")
