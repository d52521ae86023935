"""Single walk steps on ``graph_edges``, and analysis of walks from ``start_vertices``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, collect_list, expr, lit, size, sort_array

from trigauge.graph import VERTEX_KEY, Graph
from trigauge.grid import DEFAULT_RATIO
from trigauge.operators import steps, walk_theory, walks
from trigauge.operators.subgraphs import filter_known_vertices
from trigauge.queries.shared_sql import ADJACENCY_CTE, START_VERTICES_CTE, VERTICES_CTE
from trigauge.sources.tables import read_graphs, read_vertex_list


def seed_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the seed vertices for a walk at ratio 0.5, each with probability ratio / 10."""
    fraction = DEFAULT_RATIO / walks.RATIO_PER_SEED_RATE
    return steps.sample_seed_vertices(read_graphs(spark, sf_dir), fraction)


def take_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniformly sample exactly 10% of each graph's vertices, rounded up."""
    return steps.take_vertices(
        read_graphs(spark, sf_dir), expr("(num_vertices + 9) div 10")
    )


def expand_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the neighbors of the start vertices, along out-edges and in both directions."""
    graph, starts = _load_graph_and_starts(spark, sf_dir)
    outgoing, undirected = (
        steps.expand_frontier(graph, starts, direction).withColumn(
            "direction", lit(direction)
        )
        for direction in ("out", "either")
    )
    return outgoing.unionByName(undirected).select(
        "graph_id", "direction", "id", "nbr", "slots"
    )


EXPAND_FRONTIER_SQL = f"""
WITH {START_VERTICES_CTE}, {ADJACENCY_CTE}
SELECT graph_id, direction, id, nbr, count(*) AS slots
FROM slots JOIN starts USING (graph_id, id), (VALUES ('out'), ('either')) d(direction)
WHERE outgoing OR direction = 'either' GROUP BY ALL
"""


def pick_neighbor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one random-walk step from the start vertices."""
    return steps.pick_neighbor(*_load_graph_and_starts(spark, sf_dir))


def pick_k_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample up to three out-edges per start vertex without replacement (one snowball wave)."""
    graph, starts = _load_graph_and_starts(spark, sf_dir)
    neighbors = steps.pick_k_neighbors(graph, starts, walks.SNOWBALL_FAN_OUT)
    return (
        neighbors.unionByName(
            filter_known_vertices(graph, starts), allowMissingColumns=True
        )
        .groupBy(*VERTEX_KEY)
        .agg(sort_array(collect_list("nbr")).alias("nbrs"))
        .select(*VERTEX_KEY, size("nbrs").alias("picked"), "nbrs")
    )


def jump_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one random-jump step from the start vertices.

    Uniform jumps compensate for walkers that do not follow an edge.
    """
    graph, starts = _load_graph_and_starts(spark, sf_dir)
    return steps.jump_step(graph, filter_known_vertices(graph, starts))


def mh_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one Metropolis-Hastings step from the start vertices."""
    graph, starts = _load_graph_and_starts(spark, sf_dir)
    return steps.mh_step(graph, filter_known_vertices(graph, starts))


def visited_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run nine-step random walks from the start vertices.

    Returns each visited vertex with the steps at which it was visited.
    """
    graph, starts = _load_graph_and_starts(spark, sf_dir)
    visits = walks.random_walk(graph, walks.listed_seeds(graph, starts))
    return visits.select(*VERTEX_KEY, array_min("steps").alias("first_step"), "steps")


def mh_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Metropolis-Hastings transition probabilities and their cumulative sum per vertex."""
    return steps.mh_transitions(read_graphs(spark, sf_dir))


_MH_TRANSITIONS_CTE = f"""{ADJACENCY_CTE},
moves AS (
    SELECT s.graph_id, s.id, s.nbr, count(*) / greatest(x.degree, y.degree) AS prob
    FROM slots s
    JOIN degrees x ON x.graph_id = s.graph_id AND x.id = s.id
    JOIN degrees y ON y.graph_id = s.graph_id AND y.id = s.nbr
    GROUP BY s.graph_id, s.id, s.nbr, x.degree, y.degree
)"""

MH_TRANSITIONS_SQL = f"""
WITH {_MH_TRANSITIONS_CTE}
SELECT *, sum(prob) OVER (PARTITION BY graph_id, id ORDER BY nbr) AS cum_prob FROM moves
"""


def mh_expected_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute expected visits for two-step Metropolis-Hastings walks from the start vertices."""
    graph, starts = _load_graph_and_starts(spark, sf_dir)
    return walk_theory.mh_expected_visits(graph, filter_known_vertices(graph, starts))


MH_EXPECTED_VISITS_SQL = f"""
WITH RECURSIVE {START_VERTICES_CTE}, {_MH_TRANSITIONS_CTE},
chain AS (
    SELECT * FROM moves UNION ALL SELECT graph_id, id, id, 1 - sum(prob) FROM moves GROUP BY ALL
),
walkers AS (
    SELECT 0 AS step, graph_id, id, 1::DOUBLE AS expected FROM starts
    UNION ALL
    SELECT step + 1, graph_id, nbr, sum(expected * prob)
    FROM walkers JOIN chain USING (graph_id, id) WHERE step < 2 GROUP BY ALL
)
SELECT graph_id, id, sum(expected) AS visits FROM walkers GROUP BY ALL
"""


def reachable_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all vertices reachable within nine steps of the start vertices."""
    graph, starts = _load_graph_and_starts(spark, sf_dir)
    return walk_theory.reachable_vertices(graph, filter_known_vertices(graph, starts))


REACHABLE_VERTICES_SQL = f"""
WITH RECURSIVE {START_VERTICES_CTE},
frontiers AS (
    SELECT 0 AS step, graph_id, id FROM starts
    UNION
    SELECT step + 1, e.graph_id, e.dst
    FROM frontiers f JOIN graph_edges e ON e.graph_id = f.graph_id AND e.src = f.id WHERE step < 9
)
SELECT graph_id, id, min(step) AS first_step FROM frontiers GROUP BY ALL
"""


def walk_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the probability that a walk from each vertex survives nine steps.

    This shows where sink vertices reduce the sample size.
    """
    return walk_theory.walk_survival(read_graphs(spark, sf_dir))


WALK_SURVIVAL_SQL = f"""
WITH RECURSIVE {VERTICES_CTE},
lasting AS (
    SELECT 0 AS steps, graph_id, id, 1::DOUBLE AS chance FROM vertices
    UNION ALL
    SELECT steps + 1, e.graph_id, e.src, sum(chance / out_degree)
    FROM lasting l
    JOIN (SELECT *, count(*) OVER (PARTITION BY graph_id, src) AS out_degree FROM graph_edges) e
      ON e.graph_id = l.graph_id AND e.dst = l.id
    WHERE steps < 9 GROUP BY ALL
)
SELECT graph_id, id, sum(if(steps = 9, chance, 0)) AS survival,
       sum(if(steps > 0, chance, 0)) AS expected_steps
FROM lasting GROUP BY ALL
"""


def _load_graph_and_starts(spark: SparkSession, sf_dir: str) -> tuple[Graph, DataFrame]:
    """Load the graphs and deduplicated start vertices, which may include unknown vertices."""
    return (
        read_graphs(spark, sf_dir),
        read_vertex_list(spark, sf_dir, "start_vertices").distinct(),
    )
