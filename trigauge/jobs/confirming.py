"""Validate a study's best settings by rerunning them with new seeds.

A study picks the best of dozens of trials per graph, so the reported error has selection bias.
Independent samples with the same setting give an unbiased estimate of its error.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, collect_list, lit, sort_array

from trigauge.analysis.calibration import attach_rho, estimate_triangles
from trigauge.analysis.scoring import estimation_error
from trigauge.graph import Graph
from trigauge.grid import CELL_KEY, DEFAULT_SEED
from trigauge.operators.reruns import rerun_triangle_counts
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.sources.store import read_written_table, write_table

RERUNS = 5


def rerun_seed(seed: int, rerun_no: int) -> int:
    """Derive a rerun seed that is unrelated to any seed a study is likely to use."""
    return int.from_bytes(
        hashlib.sha256(f"rerun:{seed}:{rerun_no}".encode()).digest()[:7]
    )


def confirm_best_settings(
    corpus: Graph,
    study: str,
    output: str,
    *,
    reruns: int = RERUNS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample each graph ``reruns`` times using its best setting from a completed ``study``.

    Writes the new trials to ``<output>/fresh_trials``, each with the seed that reproduces it.
    Writes and returns ``<output>/comparison``, with one row per graph in ``corpus`` that has a best
    setting: its ``study_error``, the new ``results`` in ascending order and their mean error,
    ``fresh_error``. The study's tables are not modified, and its calibration is applied unchanged.
    """
    if reruns < 1:
        raise ValueError(f"reruns must be at least 1, not {reruns}")
    spark = corpus.spark
    best, calibration = (
        read_written_table(spark, f"{study}/{t}") for t in ("best", "calibration")
    )
    best = best.select(*CELL_KEY, "exact_count", col("error").alias("study_error"))
    seeds = [rerun_seed(seed, rerun_no) for rerun_no in range(1, reruns + 1)]
    with scratch_scope(spark):
        best_with_rho = materialize(attach_rho(best, calibration))
        counts = rerun_triangle_counts(corpus, best_with_rho, seeds)
        scored = estimation_error(
            estimate_triangles(best_with_rho.join(counts, "graph_id"))
        )
        trials = write_table(scored, f"{output}/fresh_trials")
    comparison = trials.groupBy(*CELL_KEY, "rho", "exact_count", "study_error").agg(
        sort_array(collect_list("result")).alias("results"),
        sort_array(collect_list("error")).alias("errors"),
    )
    # Sum in sorted order so that floating-point rounding does not depend on partitioning.
    mean_error = aggregate("errors", lit(0.0), lambda acc, error: acc + error) / reruns
    comparison = comparison.withColumn("fresh_error", mean_error).drop("errors")
    return write_table(comparison, f"{output}/comparison")
