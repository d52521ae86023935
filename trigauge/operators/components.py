"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration labels every vertex with the ID that has the lowest hash among itself and its
neighbours, then merges vertices with the same label. This removes a constant fraction of the vertices
regardless of topology, so the iteration count is logarithmic in graph size and independent of diameter.

A graph that fits in one partition (:mod:`trigauge.plans.homes`) is processed locally, with no
shuffle per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when

from trigauge.functions.draws import keyed_hash
from trigauge.functions.numbering import index_endpoints
from trigauge.graph import EDGE_KEY, VERTEX_KEY, Graph, GraphSubset, graph_from_edges
from trigauge.grid import DEFAULT_SEED
from trigauge.operators.structure import aggregate_adjacent_pairs, slots
from trigauge.plans.homes import GRAPH_PARTITION_COL, map_graph_partitions
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.skew import lookup


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``component`` (the minimum vertex ID in it) and ``component_size``.

    Edge direction is ignored. The result is exact; randomisation only affects convergence speed.
    """
    labels = component_labels(graph)
    components = labels.groupBy("graph_id", "label").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return lookup(labels, components, ["graph_id", "label"]).drop("label")


def component_labels(graph: Graph) -> DataFrame:
    """Assign each vertex a ``label`` that uniquely identifies its component within the graph."""

    def label_subset(subset: GraphSubset) -> DataFrame:
        edges = subset.rows(graph.edges).dropna(subset=EDGE_KEY)
        if subset.at_home:
            schema = "graph_id long, id long, label long"
            return map_graph_partitions(
                edges.select(GRAPH_PARTITION_COL, *EDGE_KEY),
                _label_components_locally,
                schema,
            )
        return _labels_by_contraction(graph_from_edges(edges.select(*EDGE_KEY)))

    with scratch_scope(graph.spark) as keep:
        labelled = graph.vertices.join(graph.in_parts(label_subset), VERTEX_KEY, "left")
        return keep(
            labelled.select(*VERTEX_KEY, coalesce("label", "id").alias("label"))
        )


def _label_components_locally(edges: pa.Table) -> Iterator[list]:
    """Run union-find, linking each tree to its lowest adjacent root until no edge spans two trees."""
    graph_ids, ids, src, dst = index_endpoints(edges)
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        spans_trees = roots[src] != roots[dst]
        src = roots[src[spans_trees]]
        dst = roots[dst[spans_trees]]
    yield [graph_ids, ids, ids[roots]]


def _labels_by_contraction(graph: Graph) -> DataFrame:
    *earlier_mappings, labels = _contract_until_converged(graph)
    # Compose the mappings in reverse, from smallest to largest, so that each is read only once.
    for mapping in reversed(earlier_mappings):
        later_labels = labels.toDF("graph_id", "label", "later_label")
        joined = lookup(mapping, later_labels, ["graph_id", "label"], "left")
        label = coalesce("later_label", "label").alias("label")
        labels = materialize(joined.select(*VERTEX_KEY, label))
    return labels


def _contract_until_converged(graph: Graph) -> list[DataFrame]:
    """Contract every component to a single vertex and return each iteration's label mapping."""
    mappings: list[DataFrame] = []
    while True:
        mappings.append(materialize(_min_neighbor_labels(graph, len(mappings))))
        contracted_edges = materialize(_contract(graph, mappings[-1]))
        if contracted_edges.isEmpty():
            return mappings
        graph = graph_from_edges(contracted_edges)
        if not graph.homes.layout.large:
            return [*mappings, component_labels(graph)]


def _min_neighbor_labels(graph: Graph, iteration: int) -> DataFrame:
    """Set each non-isolated vertex's ``label`` to the lowest-hash ID among itself and its neighbours."""
    vertex_hash, nbr_hash = (
        keyed_hash(DEFAULT_SEED, "rename", iteration, name) for name in ("id", "nbr")
    )
    label = when(F.min(nbr_hash) < vertex_hash, min_by("nbr", nbr_hash)).otherwise(
        col("id")
    )
    return slots(graph.edges).groupBy(*VERTEX_KEY).agg(label.alias("label"))


def _contract(graph: Graph, labels: DataFrame) -> DataFrame:
    edges = GraphSubset(graph).join_both_ends(graph.edges_to_join(labels), labels)
    return aggregate_adjacent_pairs(
        edges.withColumns({"src": col("src_label"), "dst": col("dst_label")})
    )
