"""Triangle queries on ``graph_edges``: exact counts, sampling theory and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trigauge.analysis.calibration import calibrate
from trigauge.jobs.estimating import calibrated_estimates
from trigauge.operators import estimators, profiles, triangles
from trigauge.queries.calibration import read_measured_trials
from trigauge.queries.shared_sql import (
    GRID_RATIOS_CTE,
    ADJACENCY_CTE,
    TRIANGLES_CTE,
    VERTICES_CTE,
)
from trigauge.sources.tables import read_graphs

HEAVY_SUPPORT_THRESHOLD = 10


def triangle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact triangle count of each graph."""
    return triangles.triangle_count(read_graphs(spark, sf_dir))


TRIANGLE_COUNT_SQL = f"""
WITH {TRIANGLES_CTE}
SELECT graph_id, count(a) AS triangles FROM graphs LEFT JOIN triangles USING (graph_id) GROUP BY ALL
"""


def triangles_per_vertex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the triangles that contain each vertex."""
    return triangles.triangles_per_vertex(read_graphs(spark, sf_dir))


TRIANGLES_PER_VERTEX_SQL = f"""
WITH {VERTICES_CTE}, {TRIANGLES_CTE}
SELECT graph_id, id, coalesce(triangles, 0) AS triangles
FROM vertices LEFT JOIN corners USING (graph_id, id)
"""


def edge_triangle_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each edge's support: the number of triangles lost if a sample drops the edge."""
    return triangles.edge_support(read_graphs(spark, sf_dir))


EDGE_TRIANGLE_SUPPORT_SQL = f"""
WITH {TRIANGLES_CTE}
SELECT graph_id, src, dst, coalesce(support, 0) AS support
FROM pairs LEFT JOIN sides USING (graph_id, src, dst)
"""


def heavy_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find edges in more than ten triangles without computing support for every edge."""
    graph = read_graphs(spark, sf_dir)
    return triangles.heavy_edges(
        graph, graph.ids.withColumn("limit", lit(HEAVY_SUPPORT_THRESHOLD))
    )


HEAVY_EDGES_SQL = f"""
WITH {TRIANGLES_CTE}
SELECT graph_id, src, dst, support FROM sides WHERE support > {HEAVY_SUPPORT_THRESHOLD}
"""


def clustering_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each graph's global and mean local clustering coefficients."""
    return profiles.clustering_summary(read_graphs(spark, sf_dir))


CLUSTERING_SUMMARY_SQL = f"""
WITH {ADJACENCY_CTE}, {TRIANGLES_CTE},
per_vertex AS (
    SELECT graph_id, d * (d - 1) // 2 AS wedges, coalesce(triangles, 0) AS closed
    FROM (SELECT graph_id, id, count(DISTINCT nbr) FILTER (nbr <> id) AS d FROM slots GROUP BY ALL)
    LEFT JOIN corners USING (graph_id, id)
)
SELECT graph_id, (sum(closed) // 3)::BIGINT AS triangles, sum(wedges)::BIGINT AS wedges,
       sum(closed) / nullif(sum(wedges), 0) AS transitivity,
       avg(if(wedges = 0, 0, closed / wedges)) AS mean_clustering
FROM per_vertex GROUP BY ALL
"""


def sampling_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact standard errors of the vertex and edge sampling estimators.

    Use these to choose a sampling ratio without running trials.
    """
    return estimators.sampling_variance(read_graphs(spark, sf_dir))


SAMPLING_VARIANCE_SQL = f"""
WITH {TRIANGLES_CTE}, {GRID_RATIOS_CTE},
overlap AS (
    SELECT graph_id,
           (SELECT count(*) FROM triangles x WHERE x.graph_id = g.graph_id) AS t,
           (SELECT coalesce(sum(support * (support - 1) // 2), 0)::BIGINT
            FROM sides x WHERE x.graph_id = g.graph_id) AS e,
           (SELECT coalesce(sum(triangles * (triangles - 1) // 2), 0)::BIGINT
            FROM corners x WHERE x.graph_id = g.graph_id) AS at_corners
    FROM graphs g
)
SELECT graph_id, ratio, t AS triangles, e AS edge_pairs, at_corners - 2 * e AS vertex_pairs,
       sqrt(t * (1 / ratio ^ 3 - 1) + 2 * e * (1 / ratio ^ 2 - 1)
            + 2 * vertex_pairs * (1 / ratio - 1)) AS vertex_sd,
       sqrt(t * (1 / ratio ^ 3 - 1) + 2 * e * (1 / ratio - 1)) AS edge_sd
FROM overlap, ratios
"""


def expected_edge_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute expected triangle retention under edge sampling, accounting for duplicate edges."""
    return estimators.expected_edge_retention(read_graphs(spark, sf_dir))


EXPECTED_EDGE_RETENTION_SQL = f"""
WITH {TRIANGLES_CTE}, {GRID_RATIOS_CTE}
SELECT graph_id, ratio, count(a) AS triangles,
       coalesce(sum((1 - (1 - ratio) ^ ab) * (1 - (1 - ratio) ^ bc) * (1 - (1 - ratio) ^ ac)), 0)
           AS expected_result,
       expected_result / nullif(count(a), 0) AS expected_rho
FROM (graphs LEFT JOIN triangles USING (graph_id)), ratios GROUP BY graph_id, ratio
"""


def estimate_by_vertex_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each graph's triangle count from a 50% vertex sample."""
    return estimators.estimate_by_vertex_sample(read_graphs(spark, sf_dir), ratio=0.5)


def estimate_by_edge_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each graph's triangle count and its standard error from five 20% edge samples."""
    return estimators.estimate_by_edge_samples(
        read_graphs(spark, sf_dir), ratio=0.2, repeats=5
    )


def estimate_to_target_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each graph's triangle count to within 10%, using the smallest sufficient sample."""
    return estimators.estimate_to_target_error(
        read_graphs(spark, sf_dir), target_error=0.1
    )


def estimate_vertex_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-vertex triangle counts from a 50% edge sample."""
    return estimators.estimate_vertex_triangles(read_graphs(spark, sf_dir), ratio=0.5)


def estimate_by_calibrated_walks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate triangle counts from walk and snowball samples.

    Sample counts are scaled by each method's retention rate on archived graphs.
    """
    calibration = calibrate(read_measured_trials(spark, sf_dir))
    estimates = calibrated_estimates(read_graphs(spark, sf_dir), calibration)
    return estimates.select("graph_id", "method", "rho", "result", "estimate")
