"""Graph sampling, triangle counting and per-graph sampler selection on Spark."""

from trigauge.graph import Graph, graph_from_edges
from trigauge.grid import METHODS, RATIOS, Grid
from trigauge.operators.samplers import sample_graph
from trigauge.operators.triangles import triangle_count
from trigauge.session import build_session

__all__ = [
    "METHODS",
    "RATIOS",
    "Graph",
    "Grid",
    "build_session",
    "graph_from_edges",
    "sample_graph",
    "triangle_count",
]
