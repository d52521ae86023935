"""PageRank, connected components and sample fidelity metrics for ``graph_edges``.

The ``subgraph_*`` queries use the vertex sample in ``keep_vertices``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigauge.graph import Graph
from trigauge.operators import components, fidelity
from trigauge.operators import pagerank as ranking
from trigauge.operators.subgraphs import induced_subgraph, filter_known_vertices
from trigauge.queries.shared_sql import (
    INDUCED_SUBGRAPH_CTE,
    ADJACENCY_CTE,
    TRIANGLES_CTE,
)
from trigauge.sources.tables import read_graphs, read_vertex_list


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the PageRank of each vertex."""
    return ranking.pagerank(read_graphs(spark, sf_dir))


def connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each vertex with its connected component."""
    return components.connected_components(read_graphs(spark, sf_dir))


def sampler_degree_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the six samplers' coverage of each graph and bias towards high-degree vertices."""
    return fidelity.sampler_degree_bias(read_graphs(spark, sf_dir))


def subgraph_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare PageRank in the sampled subgraph with PageRank in the full graph."""
    graph = read_graphs(spark, sf_dir)
    sampled_vertices_df = filter_known_vertices(
        graph, read_vertex_list(spark, sf_dir, "keep_vertices")
    )
    return ranking.compare_subgraph_pagerank(graph, sampled_vertices_df)


def subgraph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the fragmentation of each sampled subgraph into connected components."""
    _, sample = _load_graph_and_sample(spark, sf_dir)
    return fidelity.fragmentation(sample)


def subgraph_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles retained in each graph's sample."""
    return fidelity.retention(*_load_graph_and_sample(spark, sf_dir))


SUBGRAPH_RETENTION_SQL = f"""
WITH {INDUCED_SUBGRAPH_CTE}, {TRIANGLES_CTE},
things AS (
    SELECT graph_id, 'vertex' AS thing FROM vertices
    UNION ALL SELECT graph_id, 'edge' FROM graph_edges
    UNION ALL SELECT graph_id, 'triangle' FROM triangles
    UNION ALL SELECT graph_id, 'kept vertex' FROM kept
    UNION ALL SELECT graph_id, 'kept edge' FROM kept_edges
    UNION ALL SELECT t.graph_id, 'kept triangle' FROM triangles t
        JOIN kept x ON x.graph_id = t.graph_id AND x.id = t.a
        JOIN kept y ON y.graph_id = t.graph_id AND y.id = t.b
        JOIN kept z ON z.graph_id = t.graph_id AND z.id = t.c
)
SELECT graph_id,
       count(*) FILTER (thing = 'vertex') AS num_vertices,
       count(*) FILTER (thing = 'edge') AS num_edges,
       count(*) FILTER (thing = 'triangle') AS triangles,
       count(*) FILTER (thing = 'kept vertex') AS kept_vertices,
       count(*) FILTER (thing = 'kept edge') AS kept_edges,
       count(*) FILTER (thing = 'kept triangle') AS kept_triangles,
       kept_triangles / nullif(triangles, 0) AS result_ratio
FROM things GROUP BY graph_id
"""


def subgraph_degree_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between sample and full-graph degree distributions."""
    return fidelity.degree_distance(*_load_graph_and_sample(spark, sf_dir))


SUBGRAPH_DEGREE_DISTANCE_SQL = f"""
WITH {INDUCED_SUBGRAPH_CTE}, {ADJACENCY_CTE},
populations AS (
    SELECT graph_id, degree, 'whole' AS population FROM degrees
    UNION ALL SELECT graph_id, degree, 'selection' FROM degrees JOIN kept USING (graph_id, id)
    UNION ALL SELECT graph_id, count(present), 'subgraph'
        FROM kept LEFT JOIN (
            SELECT graph_id, unnest([src, dst]) AS id, 1 AS present FROM kept_edges
        ) USING (graph_id, id)
        GROUP BY graph_id, id
),
shares AS (
    SELECT graph_id, count(*) FILTER (population = 'selection') AS kept_vertices,
           avg((degree <= bound)::INT) FILTER (population = 'whole') AS whole,
           avg((degree <= bound)::INT) FILTER (population = 'selection') AS selection,
           avg((degree <= bound)::INT) FILTER (population = 'subgraph') AS subgraph
    FROM populations
    JOIN (SELECT DISTINCT graph_id, degree AS bound FROM populations) USING (graph_id)
    GROUP BY graph_id, bound
)
SELECT graph_id, kept_vertices, max(abs(selection - whole)) AS selection_distance,
       max(abs(subgraph - whole)) AS subgraph_distance
FROM shares WHERE kept_vertices > 0 GROUP BY ALL
"""


def _load_graph_and_sample(spark: SparkSession, sf_dir: str) -> tuple[Graph, Graph]:
    graph = read_graphs(spark, sf_dir)
    return graph, induced_subgraph(
        graph, read_vertex_list(spark, sf_dir, "keep_vertices")
    )
