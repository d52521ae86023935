"""Subgraph extraction by vertex or edge filtering."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trigauge.graph import VERTEX_KEY, Graph, GraphSubset, graph_from_edges
from trigauge.plans.scratch import materialize

VertexCondition = Callable[[Column], Column]


def filter_known_vertices(graph: Graph, vertex_ids: DataFrame) -> DataFrame:
    """Return the vertices of ``graph`` in ``vertex_ids``, ignoring null, unknown and duplicate ids."""
    return graph.join_end(
        graph.vertices, "id", vertex_ids.select(*VERTEX_KEY).distinct(), "left_semi"
    )


def induced_subgraph(graph: Graph, vertex_filter: DataFrame | VertexCondition) -> Graph:
    """Keep the selected vertices and every edge with both endpoints among them.

    ``vertex_filter`` is a DataFrame of ``graph_id, id``, or a function from an id column to a
    predicate, which may also reference ``graph_id``. A predicate must be deterministic and requires
    no join.
    """
    if isinstance(vertex_filter, DataFrame):
        return induce_on_vertices(
            graph, materialize(filter_known_vertices(graph, vertex_filter))
        )
    return replace(
        graph,
        vertices=graph.vertices.filter(vertex_filter(col("id"))),
        edges=graph.edges.filter(vertex_filter(col("src")) & vertex_filter(col("dst"))),
    )


def induce_on_vertices(graph: Graph, vertices: DataFrame) -> Graph:
    """Return the subgraph induced by ``vertices``, preserving their additional columns.

    The vertices must be distinct and exist in ``graph``. The DataFrame is read once for each of the
    two endpoint joins, so it should be materialized.
    """
    vertex_ids = vertices.select(*VERTEX_KEY)

    def filter_induced_edges(subset: GraphSubset) -> DataFrame:
        return subset.join_both_ends(
            subset.edges_to_join(vertex_ids), vertex_ids, "left_semi"
        )

    return replace(
        graph, vertices=vertices, edges=graph.in_parts(filter_induced_edges, vertex_ids)
    )


def edge_subgraph(graph: Graph, condition: Column | str) -> Graph:
    """Filter edges by ``condition``, keeping all vertices, even those that become isolated."""
    return replace(
        graph, edges=graph.homes.each(graph.edges, lambda df: df.filter(condition))
    )


def drop_isolated(graph: Graph) -> Graph:
    """Drop vertices that have no incident edges."""
    return replace(graph, vertices=graph_from_edges(graph.edges).vertices)


def reinduce(graph: Graph, sample: Graph) -> Graph:
    """Return the subgraph of ``graph`` induced by the vertices of one of its samples."""
    return induce_on_vertices(graph, materialize(sample.vertices))
