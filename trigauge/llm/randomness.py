"""Statistical randomness tests for strings, implemented as column expressions.

Each string is interpreted in the smallest common encoding whose alphabet covers it, then tested
for uniformity (chi-squared), runs of low and high symbols (Wald and Wolfowitz, 1940) and serial
correlation. Passing is weak evidence on its own, because short strings pass almost any test, so
the result also estimates how often ordinary text of the same length would score as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    cbrt,
    coalesce,
    col,
    desc,
    floor,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    octet_length,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

# The alphabet of each encoding, ordered from smallest to largest.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "upper letters": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "mixed letters": ascii_letters,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# In ordinary text, the probability p that two symbols match (index of coincidence) is at least
# _TEXT_COINCIDENCE and at least _TEXT_EXCESS times that of random symbols. Three symbols match
# with probability p**2 * _TEXT_TRIPLES.
_TEXT_COINCIDENCE = 0.055
_TEXT_EXCESS = 1.8
_TEXT_TRIPLES = 1.35

# A grade is a z-score in steps of 1/20 standard deviation, rounded down to be conservative.
_GRADES_PER_DEVIATION = 20
_MAX_GRADE = 10 * _GRADES_PER_DEVIATION


def run_randomness_tests(token: Column, significance: float = 0.001) -> Column:
    """Test a non-empty ``token``. Return null if no encoding matches, otherwise a struct of:

    - ``encoding`` and ``length_class``, which buckets lengths within a factor of sqrt(2);
    - ``uniformity``, ``runs`` and ``serial``, each roughly standard normal for a random string;
    - ``passed``: true if no test rejects randomness at the ``significance`` level;
    - ``grade``: how much more random the token is than ordinary text; see :func:`p_value`.
    """
    encoding_candidates = (
        when(
            btrim(token, lit(alphabet)) == "",
            struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
        )
        for name, alphabet in ENCODINGS.items()
    )

    def run_tests(encoding: Column) -> Column:
        values = transform(
            split(token, ""), lambda symbol: instr(encoding.alphabet, symbol)
        )
        statistics = _evaluate_once(
            values, lambda values: _compute_statistics(token, values, encoding.alphabet)
        )
        result = _evaluate_once(
            statistics,
            lambda stats: _build_test_result(stats, encoding["name"], significance),
        )
        return when(encoding.isNotNull(), result)

    return _evaluate_once(coalesce(*encoding_candidates), run_tests)


def p_value(grade: Column | str) -> Column:
    """Return an upper bound on the probability that ordinary text reaches ``grade``."""
    z_scores = (grade / _GRADES_PER_DEVIATION for grade in range(1, _MAX_GRADE + 1))
    return get(lit([1.0, *(math.erfc(z / math.sqrt(2)) / 2 for z in z_scores)]), grade)


def compute_grade_thresholds(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the minimum significant grade, ``least_grade``, per ``encoding`` and ``length_class``.

    Applies the step-up procedure of Benjamini and Hochberg (1995) to each class in
    ``test_results``. The threshold is high where most strings are long words and low where most
    are keys. The procedure runs on counts per grade, so no step grows with the number of strings.
    Classes with no discoveries are omitted.
    """
    group_cols = ["encoding", "length_class"]
    grade = when(col("passed"), col("grade")).otherwise(0).alias("grade")
    counts = test_results.groupBy(*group_cols, grade).count()
    window = Window.partitionBy(*group_cols)
    cume_dist = F.sum("count").over(window.orderBy(desc("grade"))) / F.sum(
        "count"
    ).over(window)
    return (
        counts.withColumn("allowed", cume_dist * false_discovery_rate)
        .filter(p_value("grade") <= col("allowed"))
        .groupBy(*group_cols)
        .agg(F.min("grade").alias("least_grade"))
    )


def _compute_statistics(token: Column, values: Column, alphabet: Column) -> Column:
    """Compute the three test statistics. ``values`` are the symbols' 1-based alphabet indices."""
    n = size(values).cast("double")
    k = length(alphabet).cast("double")
    counts = transform(
        split(alphabet, ""), lambda s: n - octet_length(replace(token, s))
    )
    chi_squared = _array_sum(counts, lambda count: count * count) * k / n - n

    median = (k + 1) / 2
    shifted = F.slice(values, 2, size(values))
    products = zip_with(
        values, shifted, lambda a, b: zeroifnull((a - median) * (b - median))
    )
    stddev = (k * k - 1) / 12 * sqrt(greatest(n - 1, lit(1)))
    serial = _array_sum(products, lambda product: product) / stddev

    n_high = _array_sum(values, lambda value: (value > median).cast("int"))
    n_changes = _array_sum(products, lambda product: (product < 0).cast("int"))
    runs = _evaluate_once(
        _evaluate_once(n_high, lambda n_high: 2 * n_high * (n - n_high) / n),
        lambda mean: try_divide(
            n_changes - mean, sqrt(try_divide(mean * (mean - 1), n - 1))
        ),
    )
    # Symbols all on one side of the median form a single run, which is unlikely if they are random.
    runs = coalesce(runs, -sqrt(n - 1))
    fields = {
        "n": n,
        "k": k,
        "chi_squared": chi_squared,
        "runs": runs,
        "serial": serial,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_test_result(stats: Column, encoding: Column, significance: float) -> Column:
    n, k = stats.n, stats.k
    uniformity = _chi_squared_to_z_score(stats.chi_squared, k - 1, 2 * (k - 1))
    critical_value = NormalDist().inv_cdf(1 - significance / 2)
    passed = (
        greatest(uniformity, F.abs(stats.runs), F.abs(stats.serial)) <= critical_value
    )

    # Derive the combined statistic's moments for ordinary text from those of its equal-pair count.
    p_match = greatest(lit(_TEXT_COINCIDENCE), _TEXT_EXCESS / k)
    mean = k + 1 + (n - 1) * (k * p_match - 1)
    pair_variance = (
        p_match * (1 - p_match) + 2 * (n - 2) * (_TEXT_TRIPLES - 1) * p_match * p_match
    )
    variance = 2 * k * k * (n - 1) / n * pair_variance + 4
    z_score = -_chi_squared_to_z_score(
        stats.chi_squared + stats.runs**2 + stats.serial**2, mean, variance
    )
    grade = least(floor(z_score * _GRADES_PER_DEVIATION), lit(_MAX_GRADE))
    return struct(
        encoding.alias("encoding"),
        floor(2 * log2(n)).cast("int").alias("length_class"),
        uniformity.alias("uniformity"),
        stats.runs.alias("runs"),
        stats.serial.alias("serial"),
        passed.alias("passed"),
        greatest(grade, lit(0)).cast("int").alias("grade"),
    )


def _chi_squared_to_z_score(
    statistic: Column, mean: Column, variance: Column
) -> Column:
    """Convert a scaled chi-squared statistic to a z-score (Wilson and Hilferty, 1931)."""
    cbrt_variance = variance / (9 * mean * mean)
    return (cbrt(statistic / mean) - 1 + cbrt_variance) / sqrt(cbrt_variance)


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
