"""Exact reachability and expected values for random walks, computed without sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset
from trigauge.operators.diffusion import UpdateRule, diffuse
from trigauge.operators.links import Links
from trigauge.operators.steps import expand_part
from trigauge.operators.structure import degrees
from trigauge.operators.walks import METROPOLIS_HASTINGS_STEPS, WALK_STEPS
from trigauge.plans.scratch import materialize


def reachable_vertices(
    graph: Graph, start_vertices: DataFrame, steps: int = WALK_STEPS
) -> DataFrame:
    """Return the vertices within ``steps`` outgoing hops of the distinct ``start_vertices``.

    ``first_step`` is the minimum number of hops needed to reach each vertex.
    """
    edges = (
        graph.distinct_edges().toDF(*VERTEX_KEY, "receiver", "copies").drop("copies")
    )
    initial_state = start_vertices.select(
        *VERTEX_KEY, lit(0).alias("first_step"), lit(True).alias("is_new")
    )
    messages = {
        "known": when(col("own"), col("first_step")),
        "offered": when(col("is_new"), col("first_step") + 1),
    }
    update_exprs = {
        "first_step": coalesce("known", "offered"),
        "is_new": col("known").isNull(),
    }
    with Links(graph, edges) as links:
        return links.propagate(
            initial_state, steps, messages, F.min, update_exprs
        ).drop("is_new")


def walk_survival(graph: Graph, steps: int = WALK_STEPS) -> DataFrame:
    """Compute the probability that a single walk from each vertex completes all ``steps``.

    A walk terminates early at a sink. Returns the probability as ``survival``, along with the
    walk's ``expected_steps``. Both values for ``k`` steps are derived from the mean of the
    out-neighbours' values for ``k - 1``, so they propagate backwards along the edges.
    """
    initial_values = {"survival": 1.0, "expected_steps": 0.0}
    edges = graph.edges.select(
        *EDGE_KEY, *(col("copies").alias(name) for name in initial_values)
    )
    return diffuse(
        graph,
        edges,
        UpdateRule(
            initial_values, steps, tolls={"expected_steps": 1.0}, backwards=True
        ),
    )


def mh_expected_visits(
    graph: Graph, start_vertices: DataFrame, steps: int = METROPOLIS_HASTINGS_STEPS
) -> DataFrame:
    """Compute the expected ``visits`` per vertex for Metropolis-Hastings walkers that do not merge.

    One walker starts at each of the distinct ``start_vertices``, and its start counts as a visit.
    """
    vertex_degrees = materialize(degrees(graph).select(*VERTEX_KEY, "degree"))
    initial_visits = materialize(
        start_vertices.select(*VERTEX_KEY, lit(1.0).alias("visits"))
    )
    visits = initial_visits
    for _ in range(steps):
        # Visits over k steps = initial visits + visits over k - 1 steps propagated by one step.
        contributions = initial_visits.unionByName(
            _propagate_visits(graph, visits, vertex_degrees)
        )
        visits = contributions.groupBy(*VERTEX_KEY).agg(F.sum("visits").alias("visits"))
    return visits


def _propagate_visits(
    graph: Graph, visits: DataFrame, vertex_degrees: DataFrame
) -> DataFrame:
    """Return rows that sum to the ``visits`` after one step.

    These are the current values, plus an inflow row and an outflow row for each transition.
    """
    senders = materialize(
        visits.join(
            vertex_degrees.withColumnRenamed("degree", "own_degree"), VERTEX_KEY
        )
    )
    flow = col("visits") * col("slots") / greatest("own_degree", "degree")
    inflow = struct(col("nbr").alias("id"), flow.alias("visits"))
    outflow = struct("id", (-flow).alias("visits"))

    def compute_flows(subset: GraphSubset) -> DataFrame:
        transitions = subset.join_end(
            expand_part(subset, senders, "either"), "nbr", vertex_degrees
        )
        return transitions.select("graph_id", inline(array(inflow, outflow)))

    flows = graph.in_parts(compute_flows, senders, vertex_degrees)
    return senders.select(*flows.columns).unionByName(flows)
