"""Test secret scanning against regex and NumPy references. All secrets in this file are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, inline

from tests.compare import (
    assert_rows_equal,
    data_folder,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import make_documents_df, generate_text, read_table_rows
from trigauge.llm import queries, secret_scan
from trigauge.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    compute_grade_thresholds,
)
from trigauge.llm.secret_scan import find_secrets
from trigauge.plans.scratch import create_local_table

SECRET_PATTERNS = [
    ("assign", secret_scan.PATTERNS["assign"], 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_pattern_matches(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_token(encoding: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def run_battery(spark, tokens):
    tokens_df = create_local_table(
        spark, [(token,) for token in tokens], "token string"
    )
    return dict(tokens_df.select("token", run_randomness_tests(col("token"))).collect())


def test_pattern_spans_match_regex_reference(spark):
    fragments = [
        "TOKEN",
        "api_key",
        "Passwd",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "x",
    ]
    fragments += ["AKIA" + "Q7" * 6, "0f" * 8, "ab" * 16, "hunter2", "hunter22"]
    rows = [(n, "".join(random.Random(n).choices(fragments, k=60))) for n in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (202, "token=token = abcdefghij"),
        (None, "f" * 32),
    ]
    rows += [(0, "another text with that id"), (203, "é token='abcdefgh' " * 20_000)]
    results = find_secrets(make_documents_df(spark, rows + rows[:5])).collect()
    pattern_spans = [
        (n, tuple(tuple(s) for s in spans if s.kind != "random"))
        for n, spans in results
    ]
    assert Counter(pattern_spans) == Counter(
        (n, tuple(find_pattern_matches(text))) for n, text in rows
    )
    assert collect_sorted_rows(find_secrets(make_documents_df(spark, []))) == []


def test_randomness_statistics_match_standard_formulas(spark):
    encoding_by_token = {
        generate_token(encoding, 500, 1): encoding for encoding in ENCODINGS
    }
    for token, result in run_battery(spark, encoding_by_token).items():
        alphabet = ENCODINGS[encoding_by_token[token]]
        values = np.array([alphabet.index(symbol) for symbol in token])
        k = len(alphabet)
        n = 500
        chi_squared = ((np.bincount(values, minlength=k) - n / k) ** 2 / (n / k)).sum()
        variance = 2 / (9 * (k - 1))
        uniformity = (np.cbrt(chi_squared / (k - 1)) - 1 + variance) / math.sqrt(
            variance
        )
        in_upper_half = values >= k / 2
        mean_runs = 2 * in_upper_half.sum() * (~in_upper_half).sum() / n + 1
        runs = (np.diff(in_upper_half).sum() + 1 - mean_runs) / math.sqrt(
            (mean_runs - 1) * (mean_runs - 2) / (n - 1)
        )
        standardized = (values - (k - 1) / 2) / np.arange(k).std()
        serial = standardized[1:] @ standardized[:-1] / math.sqrt(n - 1)
        assert (result.encoding, result.passed) == (encoding_by_token[token], True)
        expected = pytest.approx((uniformity, runs, serial))
        assert (result.uniformity, result.runs, result.serial) == expected


def test_each_randomness_test_rejects_its_target_pattern(spark):
    skewed = "ababcabd" * 8
    sequential = ENCODINGS["base62"]
    alternating = "081f293a4b5c6d7e" * 4
    results = run_battery(
        spark, [skewed, sequential, alternating, "a" * 40, "a+b-c", "7"]
    )
    assert (
        min(
            results[skewed].uniformity,
            results[sequential].serial,
            results[alternating].runs,
        )
        > 4
    )
    assert not any(
        results[token].passed for token in (skewed, sequential, alternating, "a" * 40)
    )
    assert results["a+b-c"] is None and results["7"].grade <= 20


def test_grade_threshold_per_class_matches_benjamini_hochberg(spark):
    rng, false_discovery_rate = random.Random(1), 0.05
    rows = [
        ("hex", length, True, max(0, round(rng.gauss(60 if n < num_keys else 0, 20))))
        for length, num_keys in ((8, 0), (9, 30), (10, 280))
        for n in range(300)
    ]
    expected = []
    for length in (8, 9, 10):
        grades = sorted((row[3] for row in rows if row[1] == length), reverse=True)
        p_values = (math.erfc(grade / 20 / math.sqrt(2)) / 2 for grade in grades)
        significant_grades = [
            grades[n]
            for n, p in enumerate(p_values)
            if p <= false_discovery_rate * (n + 1) / 300
        ]
        expected += (
            [("hex", length, significant_grades[-1])] if significant_grades else []
        )
    schema = "encoding string, length_class int, passed boolean, grade int"
    assert (
        collect_sorted_rows(
            compute_grade_thresholds(
                create_local_table(spark, rows, schema), false_discovery_rate
            )
        )
        == expected
    )
    assert expected[-2][2] > expected[-1][2]


def test_flags_random_keys_but_not_long_words(spark):
    keys = [
        generate_token(["base62", "base64", "base64url"][n % 3], 40, n)
        for n in range(150)
    ]
    words = [
        generate_text(3 + n % 9, n).title().replace(" ", "").replace("é", "e")
        for n in range(1500)
    ]
    texts = [f"see {token} here" for token in [*keys, *words, *map(str.lower, words)]]
    rows = [
        *enumerate(texts),
        (-1, f"secret = {keys[0]}"),
        (-2, generate_token("base64", 200_000, 1)),
    ]
    spans_df = find_secrets(make_documents_df(spark, rows)).select(
        "doc_id", inline("spans")
    )
    spans = {doc_id: tuple(span) for doc_id, *span in collect_sorted_rows(spans_df)}
    assert (spans.pop(-1), spans.pop(-2)) == (("assign", 0, 49), ("random", 0, 200_000))
    assert sum(spans.get(n) == ("random", 4, 44) for n in range(150)) >= 145
    assert sum(doc_id >= 150 for doc_id in spans) <= 3


def test_finds_keys_within_paths_and_after_prefixes(spark):
    templates = [
        "see {} here",
        "use key_{} now",
        "get https://example.org/api/v1/customers/account-settings/{}/download?all=1",
        "get https://example.org/files_of_the_team/{}",
        "my-service-production-access-{}-backup",
    ]
    keys = [
        generate_token(["base62", "base64", "base64url"][n % 3], 40, n)
        for n in range(600)
    ]
    texts = [templates[n % len(templates)].format(key) for n, key in enumerate(keys)]
    paths = [
        generate_text(4 + n % 9, n).replace(" ", "/_-"[n % 3]).replace("é", "e")
        for n in range(900)
    ]
    spans = dict(
        find_secrets(make_documents_df(spark, enumerate(texts + paths))).collect()
    )
    detections_by_template = Counter(
        n % len(templates)
        for n, key in enumerate(keys)
        if any(key in texts[n][start:end] for _, start, end in spans[n])
    )
    assert min(detections_by_template[i] for i in range(len(templates))) >= 0.9 * len(
        keys
    ) / len(templates)
    assert sum(bool(spans[len(keys) + n]) for n in range(len(paths))) <= 6
    assert all(
        a.end < b.end for doc_spans in spans.values() for a, b in pairwise(doc_spans)
    )


def test_physical_plan_has_no_python_operators(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "materialize", lambda df: df)
    plan = get_physical_plan(queries.secret_spans(spark, data_folder("sf0.001")))
    assert not re.search("Python|Pandas|Arrow|RDD", plan)


def test_stored_documents_have_expected_span_counts_and_digests(spark):
    expected = []
    for doc_id, text in read_table_rows("sf0.01", "documents", "doc_id", "text"):
        spans = find_pattern_matches(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(
        collect_sorted_rows(queries.secret_spans(spark, data_folder("sf0.01"))),
        expected,
    )
