"""Structural queries over the graphs in ``graph_edges`` and their subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trigauge.graph import EDGE_KEY
from trigauge.jobs.adjacency import AdjacencyStore
from trigauge.jobs.baselines import describe_graphs
from trigauge.operators import profiles, structure, subgraphs
from trigauge.plans.scratch import new_scratch_path
from trigauge.queries.shared_sql import (
    EDGE_LINES_CTE,
    INDUCED_SUBGRAPH_CTE,
    ADJACENCY_CTE,
    VERTICES_CTE,
)
from trigauge.sources.edge_lists import validate_edge_lines
from trigauge.sources.tables import read_graphs, read_table, read_vertex_list


def validate_edge_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each file in ``edge_lines`` is loadable and, if not, its first malformed line."""
    return validate_edge_lines(read_table(spark, sf_dir, "edge_lines"))


VALIDATE_EDGE_FILES_SQL = f"""
WITH {EDGE_LINES_CTE}
SELECT graph_id, count(*) AS total_lines,
       count(*) FILTER (kind = 'edge') AS edge_count,
       count(*) FILTER (kind = 'skipped') AS skipped_count,
       count(*) FILTER (kind = 'bad') AS bad_count,
       min(line_no) FILTER (kind = 'bad') AS first_bad_line_no,
       arg_min(line, line_no) FILTER (kind = 'bad') AS first_bad_line,
       bad_count = 0 AS loadable
FROM classified GROUP BY graph_id
"""


def graph_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each graph's vertices, derived from its distinct edge endpoints."""
    return read_graphs(spark, sf_dir).vertices


GRAPH_VERTICES_SQL = f"WITH {VERTICES_CTE} SELECT * FROM vertices"


def num_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the vertices in each graph."""
    return structure.num_vertices(read_graphs(spark, sf_dir))


NUM_VERTICES_SQL = f"""
WITH {VERTICES_CTE}
SELECT graph_id, count(*) AS num_vertices FROM vertices GROUP BY ALL
"""


def canonical_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orient each edge from its lower to its higher vertex id, keeping self-loops and duplicates."""
    return structure.canonicalize_edges(read_graphs(spark, sf_dir)).edges.select(
        *EDGE_KEY
    )


CANONICAL_EDGES_SQL = """
SELECT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst FROM graph_edges
"""


def simplify_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each graph's simple undirected edges with their original multiplicity."""
    return structure.simple_edges(read_graphs(spark, sf_dir))


SIMPLIFY_GRAPH_SQL = """
SELECT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst,
       count(*) AS copies, count(DISTINCT e.src) = 2 AS mutual
FROM graph_edges e WHERE src <> dst GROUP BY 1, 2, 3
"""


def vertex_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of each vertex."""
    return structure.degrees(read_graphs(spark, sf_dir))


VERTEX_DEGREES_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT graph_id, id, count(*) FILTER (NOT outgoing) AS in_degree,
       count(*) FILTER (outgoing) AS out_degree, count(*) AS degree
FROM slots GROUP BY ALL
"""


def out_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outgoing adjacency list of each vertex."""
    return structure.out_neighbors(read_graphs(spark, sf_dir))


OUT_NEIGHBORS_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT graph_id, id, coalesce(list(nbr ORDER BY nbr) FILTER (outgoing), []) AS neighbors
FROM slots GROUP BY ALL
"""


def all_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the undirected adjacency list of each vertex."""
    return structure.all_neighbors(read_graphs(spark, sf_dir))


ALL_NEIGHBORS_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT graph_id, id, list(nbr ORDER BY nbr) AS neighbors FROM slots GROUP BY ALL
"""


def neighbor_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paginate undirected adjacency lists at 100 neighbours per page to bound row size for hubs."""
    return structure.neighbor_pages(read_graphs(spark, sf_dir), "either", page_size=100)


NEIGHBOR_PAGES_SQL = f"""
WITH {ADJACENCY_CTE},
entries AS (
    SELECT graph_id, id, nbr, count(*) AS times,
           (row_number() OVER (PARTITION BY graph_id, id ORDER BY nbr) - 1) // 100 AS page
    FROM slots GROUP BY graph_id, id, nbr
)
SELECT graph_id, id, page, list(nbr ORDER BY nbr) AS neighbors, list(times ORDER BY nbr) AS slots
FROM entries GROUP BY ALL
"""


def adjacency_store_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the outgoing and undirected adjacency lists of ``hub_edges`` in pages of 100 entries."""
    corpus = read_graphs(spark, sf_dir, "hub_edges")
    path = new_scratch_path(spark, "adjacency")
    return AdjacencyStore.build(corpus, path, page_size=100).pages()


ADJACENCY_STORE_SQL = """
WITH entries AS (
    SELECT graph_id, unnest(['out', 'out', 'either', 'either']) AS direction,
           unnest([src, dst, src, dst]) AS id, unnest([dst, NULL, dst, src]) AS nbr
    FROM hub_edges
),
placed AS (
    SELECT *, count(nbr) OVER list AS degree,
           (row_number() OVER (list ORDER BY nbr NULLS LAST) - 1) // 100 AS page
    FROM entries WINDOW list AS (PARTITION BY graph_id, direction, id)
)
SELECT graph_id, direction, id, if(nbr IS NULL, 0, page) AS page_no, degree,
       coalesce(list(nbr ORDER BY nbr) FILTER (nbr IS NOT NULL), []) AS neighbors
FROM placed GROUP BY ALL
"""


def induced_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the subgraph induced by ``keep_vertices`` for each graph."""
    keep_vertices_df = read_vertex_list(spark, sf_dir, "keep_vertices")
    return structure.to_adjacency_rows(
        subgraphs.induced_subgraph(read_graphs(spark, sf_dir), keep_vertices_df)
    )


INDUCED_SUBGRAPH_SQL = f"""
WITH {INDUCED_SUBGRAPH_CTE}
SELECT v.graph_id, v.id, e.dst AS nbr, count(e.dst) AS copies
FROM kept v LEFT JOIN kept_edges e ON e.graph_id = v.graph_id AND e.src = v.id GROUP BY ALL
"""


def edge_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter each graph to the edges with ``src < dst``, keeping all vertices."""
    is_ascending = col("src") < col("dst")
    return structure.to_adjacency_rows(
        subgraphs.edge_subgraph(read_graphs(spark, sf_dir), is_ascending)
    )


EDGE_SUBGRAPH_SQL = f"""
WITH {VERTICES_CTE}
SELECT v.graph_id, v.id, e.dst AS nbr, count(e.dst) AS copies
FROM vertices v
LEFT JOIN graph_edges e ON e.graph_id = v.graph_id AND e.src = v.id AND e.src < e.dst
GROUP BY ALL
"""


def graph_properties_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the graph properties table: vertex and edge counts, maximum degree and sink count."""
    return describe_graphs(
        read_graphs(spark, sf_dir), new_scratch_path(spark, "properties")
    )


GRAPH_PROPERTIES_SQL = f"""
WITH {ADJACENCY_CTE},
per_vertex AS (
    SELECT graph_id, id, count(*) AS degree, count(*) FILTER (outgoing) AS out_degree,
           count(DISTINCT nbr) FILTER (nbr > id) AS higher_neighbors
    FROM slots GROUP BY ALL
)
SELECT graph_id, count(*) AS num_vertices, sum(out_degree)::BIGINT AS num_edges,
       sum(higher_neighbors)::BIGINT AS simple_edges, max(degree) AS max_degree,
       count(*) FILTER (out_degree = 0) AS sinks
FROM per_vertex GROUP BY ALL
"""


def approx_graph_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a fast approximate profile of each graph, for sizing a sweep."""
    return profiles.approx_graph_properties(read_graphs(spark, sf_dir))


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each graph's degree histogram and CCDF to reveal hubs that bias random-walk samples."""
    return profiles.degree_distribution(read_graphs(spark, sf_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT graph_id, degree, count(*) AS vertices,
       sum(count(*)) OVER (PARTITION BY graph_id ORDER BY degree DESC)
           / sum(count(*)) OVER (PARTITION BY graph_id) AS tail_share
FROM degrees GROUP BY graph_id, degree
"""
