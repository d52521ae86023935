"""Sampling queries over ``graph_edges``, for a single setting or a full parameter grid.

Samples are returned in the format of :func:`trigauge.operators.structure.to_adjacency_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph
from trigauge.grid import CELL_KEY, DEFAULT_RATIO, METHODS, Grid
from trigauge.jobs.confirming import confirm_best_settings
from trigauge.jobs.study import sampling_study, work_study
from trigauge.operators import samplers, sweeps
from trigauge.operators.structure import to_adjacency_rows
from trigauge.operators.subgraphs import drop_isolated, reinduce
from trigauge.plans.scratch import materialize, new_scratch_path
from trigauge.sources.tables import read_graphs


def sample_random_vertex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample half of each graph's vertices and return the induced subgraph."""
    return to_adjacency_rows(
        samplers.sample_random_vertex(read_graphs(spark, sf_dir), DEFAULT_RATIO)
    )


def sample_random_edge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample half of each graph's edges, keeping all vertices."""
    sample = samplers.sample_random_edge(read_graphs(spark, sf_dir), DEFAULT_RATIO)
    return to_adjacency_rows(sample).withColumnRenamed("copies", "kept_copies")


def sample_random_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample vertices with nine-step random walks and return the induced subgraph."""
    return _adjacency_rows_with_steps(
        samplers.sample_random_walk(read_graphs(spark, sf_dir), DEFAULT_RATIO)
    )


def sample_snowball(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run snowball sampling (two waves, fan-out three) and return the induced subgraph."""
    return _adjacency_rows_with_steps(
        samplers.sample_snowball(read_graphs(spark, sf_dir), DEFAULT_RATIO)
    )


def sample_walk_with_jump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run nine-step random walks with uniform jumps and return the induced subgraph."""
    return _adjacency_rows_with_steps(
        samplers.sample_walk_with_jump(read_graphs(spark, sf_dir), DEFAULT_RATIO)
    )


def sample_mhrw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample vertices with two-step Metropolis-Hastings walks and return the induced subgraph."""
    return _adjacency_rows_with_steps(
        samplers.sample_mhrw(read_graphs(spark, sf_dir), DEFAULT_RATIO)
    )


def reinduce_edge_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of the edges and return all edges of the subgraph induced by their endpoints."""
    graph = read_graphs(spark, sf_dir)
    sampled_edges_df = materialize(samplers.sample_random_edge(graph, 0.1).edges)
    induced_edges_df = reinduce(
        graph, drop_isolated(graph.with_edges(sampled_edges_df))
    ).edges
    return (
        induced_edges_df.unionByName(
            sampled_edges_df.toDF(*EDGE_KEY, "drawn_copies"), allowMissingColumns=True
        )
        .groupBy(*EDGE_KEY)
        .agg(
            F.sum("copies").alias("copies"), F.sum("drawn_copies").alias("drawn_copies")
        )
        .fillna(0, subset="drawn_copies")
    )


def sweep_triangle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each graph's sample size and triangle count for all six methods at nine ratios."""
    return sweeps.sweep_triangle_counts(
        read_graphs(spark, sf_dir), Grid(METHODS).settings
    )


def sampling_study_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full study: exact counts, grid sweep, calibration, scoring and best cell per graph."""
    study_df = sampling_study(
        read_graphs(spark, sf_dir), new_scratch_path(spark, "study")
    )
    count_columns = ("full_edges", "exact_count", "sampled_edges", "result")
    return study_df.select(*CELL_KEY, *count_columns, "rho", "error", "lam_1", "best")


def sweep_work_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sweep all six samplers at nine ratios, using triangle-counting work as the cost metric."""
    study_df = work_study(read_graphs(spark, sf_dir), new_scratch_path(spark, "work"))
    count_columns = ("sampled_vertices", "sampled_edges", "result", "work", "full_work")
    return study_df.select(*CELL_KEY, *count_columns, "cost_ratio")


def confirm_best_setting_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a study, then measure the error of each graph's best setting on five new samples."""
    corpus = read_graphs(spark, sf_dir)
    study_path = new_scratch_path(spark, "study")
    sampling_study(corpus, study_path)
    return confirm_best_settings(
        corpus, study_path, new_scratch_path(spark, "confirmed")
    )


def _adjacency_rows_with_steps(sample: Graph) -> DataFrame:
    return sample.join_end(
        to_adjacency_rows(sample), "id", sample.vertices.select(*VERTEX_KEY, "steps")
    )
