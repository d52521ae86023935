"""Detect passwords, keys and other random strings in text using only Spark built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    get,
    inline,
    least,
    lit,
    nvl,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from trigauge.functions.general import evaluate_once
from trigauge.llm.documents import document_key, text_or_empty
from trigauge.llm.randomness import run_randomness_tests, compute_grade_thresholds
from trigauge.plans.scratch import materialize

# Regex for each kind of secret that has a known format.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
KINDS = (*PATTERNS, "random")

# A candidate random string is a run of letters, digits and the symbols from one of these sets.
_ENCODING_SYMBOLS = {"base62": "", "base64": "+/", "base64url": "_-"}
_MIN_RUN_LENGTH = 16
_RUN_PATTERNS = {
    name: f"[A-Za-z0-9{symbols}]{{{_MIN_RUN_LENGTH},}}"
    for name, symbols in _ENCODING_SYMBOLS.items()
}
_ALL_PATTERNS = PATTERNS | _RUN_PATTERNS
# Matches short lowercase path segments or prefixes, such as "org/v1/" or "key_".
_NAME_PREFIX_PATTERN = r"\A(?:[a-z0-9]{0,15}+[/_-])*+"

_MIN_ASSIGNED_VALUE_LENGTH = 8


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans``: structs of ``kind``, ``start`` and ``end``.

    An ``assign`` span runs from a name such as ``password`` to the end of a value of 8 or more
    characters. ``access`` is a cloud access key, and ``hex`` is a long lowercase hex string.
    These are matched by regex, leftmost first, and only spans of different kinds can overlap.

    Any other run of 16 or more encoding characters is a ``random`` span if it passes the tests in
    :mod:`trigauge.llm.randomness` with a high enough grade. Thresholds are computed over the whole
    corpus, per encoding and length, so that about ``false_discovery_rate`` of the findings are
    ordinary text. Each encoding's runs are tested with and without their lowercase prefixes and
    suffixes, so keys are also detected inside a path or after a prefix. A finding contained in
    another is dropped, so a span may include part of the path around its key.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind,
    and the array is empty for a text without secrets. Duplicate rows are reported once. Secret
    values never leave the scan: only offsets and test results are stored or shuffled.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError(
            f"a rate must lie between 0 and 1, unlike {false_discovery_rate}"
        )
    matches = materialize(_extract_matches(docs).distinct())
    test_results = matches.filter(col("test").isNotNull()).select("test.*")
    # Small enough to broadcast: at most 12 encodings x 62 length classes.
    thresholds = broadcast(compute_grade_thresholds(test_results, false_discovery_rate))
    joined = matches.select("*", "test.*").join(
        thresholds, ["encoding", "length_class"], "left"
    )

    kind_window = Window.partitionBy("doc", "kind").orderBy("number")
    doc_window = Window.partitionBy("doc").orderBy(
        "start", ~col("by_shape"), desc("end"), "kind"
    )
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_random = col("passed") & (col("grade") >= col("least_grade"))
    secret_end = when(col("by_shape") | is_random, col("end"))
    with_offsets = (
        joined.repartition("doc")
        .withColumn("end", F.sum("advance").over(kind_window) - col("left_over"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("covered", F.max(secret_end).over(preceding_window))
        .withColumn("kind", least("kind", lit(len(PATTERNS))))
    )
    should_report = col("by_shape") | is_random & (col("end") > nvl("covered", lit(0)))
    findings = sort_array(
        collect_list(when(should_report, struct("start", "kind", "end")))
    )
    spans = transform(findings, _named_span).alias("spans")
    return with_offsets.groupBy("doc").agg(spans).select("doc.doc_id", "spans")


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match and per trimmed match, or a row of nulls if a document has none.

    Spark does not expose match positions, so offsets are relative: ``advance`` is the distance
    from the end of the previous match to the end of this one, and ``left_over`` is the number of
    characters trimmed from the end of the match.
    """

    def extract_all(name: str) -> Column:
        values = regexp_extract_all("text", lit(_ALL_PATTERNS[name]), 0)
        return values if name in PATTERNS else when(col("has_run"), values)

    any_run_pattern = (
        f"[A-Za-z0-9{''.join(_ENCODING_SYMBOLS.values())}]{{{_MIN_RUN_LENGTH}}}"
    )
    texts = docs.select(document_key().alias("doc"), text_or_empty())
    texts = texts.withColumn("has_run", col("text").rlike(any_run_pattern))
    matches = texts.withColumns(
        {name: extract_all(name) for name in _ALL_PATTERNS}
    ).select(
        "doc",
        posexplode_outer(concat(*map(_matches_with_gaps, _ALL_PATTERNS))).alias(
            "number", "match"
        ),
    )
    candidates = matches.select(
        "doc", "number", "match.kind", inline(_parts(col("match")))
    )

    kind, value = col("kind"), col("value")
    assigned_length = F.length(regexp_extract(value, PATTERNS["assign"], 2))
    meets_min_length = (kind != KINDS.index("assign")) | (
        assigned_length >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    # An alphanumeric run matches all three run patterns, so test it only for the first.
    should_test = (kind == len(PATTERNS)) | (kind > len(PATTERNS)) & value.rlike(
        "[^A-Za-z0-9]"
    )
    return candidates.select(
        "doc",
        "number",
        "kind",
        "advance",
        "left_over",
        F.length(value).alias("length"),
        ((kind < len(PATTERNS)) & meets_min_length).alias("by_shape"),
        evaluate_once(when(should_test, run_randomness_tests(value))).alias("test"),
    )


def _matches_with_gaps(name: str) -> Column:
    def build_match(value: Column, gap: Column) -> Column:
        kind_index = lit(list(_ALL_PATTERNS).index(name))
        return struct(
            kind_index.alias("kind"), F.length(gap).alias("gap"), value.alias("value")
        )

    gaps = F.slice(split("text", _ALL_PATTERNS[name]), 1, size(name))
    return when(size(name) > 0, zip_with(name, gaps, build_match)).otherwise(array())


def _parts(match: Column) -> Column:
    """Return the full match and, for a run, a copy trimmed of lowercase prefixes and suffixes."""

    def build_candidate(value: Column, advance: Column, left_over: Column) -> Column:
        fields = {"value": value, "advance": advance, "left_over": left_over}
        return array(struct(*(column.alias(name) for name, column in fields.items())))

    value, length = match.value, F.length(match.value)
    prefix_len, suffix_len = (
        F.length(regexp_extract(text, _NAME_PREFIX_PATTERN, 0))
        for text in (value, reverse(value))
    )
    trimmed_len = length - prefix_len - suffix_len
    full_match = build_candidate(value, match.gap + length, lit(0))
    trimmed = build_candidate(
        substring(value, prefix_len + 1, trimmed_len), lit(0), suffix_len
    )
    can_trim = (match.kind >= len(PATTERNS)) & trimmed_len.between(
        _MIN_RUN_LENGTH, length - 1
    )
    return when(can_trim, concat(full_match, trimmed)).otherwise(full_match)


def _named_span(span: Column) -> Column:
    kind = get(lit(list(KINDS)), span.kind).alias("kind")
    return struct(kind, span.start.alias("start"), span.end.alias("end"))
