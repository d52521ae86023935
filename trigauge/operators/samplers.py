"""The six graph samplers. Each is deterministic for a given seed, regardless of row order.

The four walk samplers return the subgraph induced on the vertices they visit, including edges
that no walk traversed. For them ``ratio`` controls how many walks start, not the sample size.
Their vertices keep the ``steps`` column of :mod:`trigauge.operators.walks`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least

from trigauge import grid
from trigauge.functions.draws import Key, uniform
from trigauge.graph import EDGE_KEY, Graph
from trigauge.grid import DEFAULT_SEED, validate_method, validate_ratio
from trigauge.operators import walks
from trigauge.operators.steps import FOLLOW_PROBABILITY
from trigauge.operators.structure import explode_edge_copies
from trigauge.operators.subgraphs import induced_subgraph, induce_on_vertices


def vertex_draw(seed: int, vertex: Key) -> Column:
    """Return a uniform draw per vertex. The vertex is sampled at any ratio above it."""
    return uniform(seed, "vertex", "graph_id", vertex)


def edge_copy_draw(seed: int) -> Column:
    """Return a uniform draw per edge copy. The copy is sampled at any ratio above it."""
    return uniform(seed, "edge", *EDGE_KEY, "copy_no")


def pair_draw(
    seed: int, src: Column | str = "src", dst: Column | str = "dst", repeat: int = 0
) -> Column:
    """Return a uniform draw per unordered vertex pair, for sampling edges of the simple graph."""
    endpoints = (least(src, dst), greatest(src, dst))
    return uniform(seed, "pair", "graph_id", *endpoints, repeat)


def sample_random_vertex(graph: Graph, ratio: float, seed: int = DEFAULT_SEED) -> Graph:
    """Sample each vertex with probability ``ratio`` and return the induced subgraph.

    Endpoint draws are recomputed on each edge row, so selecting edges is a filter on the scan.
    """
    validate_ratio(ratio)
    return induced_subgraph(graph, lambda vertex: vertex_draw(seed, vertex) < ratio)


def sample_random_edge(graph: Graph, ratio: float, seed: int = DEFAULT_SEED) -> Graph:
    """Sample each edge copy independently with probability ``ratio``, keeping all vertices."""
    validate_ratio(ratio)
    sampled_edges = explode_edge_copies(graph.distinct_edges()).filter(
        edge_copy_draw(seed) < ratio
    )
    return graph.with_edges(sampled_edges.drop("copy_no"))


def sample_random_walk(
    graph: Graph, ratio: float, seed: int = DEFAULT_SEED, steps: int = walks.WALK_STEPS
) -> Graph:
    """Sample by random walks along out-edges."""
    seed_vertices = walks.random_seeds(graph, ratio, seed)
    return induce_on_vertices(
        graph, walks.random_walk(graph, seed_vertices, seed, steps)
    )


def sample_snowball(
    graph: Graph,
    ratio: float,
    seed: int = DEFAULT_SEED,
    fan_out: int = walks.SNOWBALL_FAN_OUT,
    waves: int = walks.SNOWBALL_WAVES,
) -> Graph:
    """Sample in waves, following ``fan_out`` random out-edges from each reached vertex."""
    seed_vertices = walks.random_seeds(graph, ratio, seed)
    return induce_on_vertices(
        graph, walks.snowball(graph, seed_vertices, seed, fan_out, waves)
    )


def sample_walk_with_jump(
    graph: Graph,
    ratio: float,
    seed: int = DEFAULT_SEED,
    follow_probability: float = FOLLOW_PROBABILITY,
    steps: int = walks.WALK_STEPS,
) -> Graph:
    """Sample by random walks mixed with uniform jumps."""
    return induce_on_vertices(
        graph, walks.walk_with_jumps(graph, ratio, seed, follow_probability, steps)
    )


def sample_mhrw(
    graph: Graph,
    ratio: float,
    seed: int = DEFAULT_SEED,
    steps: int = walks.METROPOLIS_HASTINGS_STEPS,
) -> Graph:
    """Sample by Metropolis-Hastings walks, which ignore direction and do not favour hubs."""
    seed_vertices = walks.random_seeds(graph, ratio, seed)
    return induce_on_vertices(
        graph, walks.metropolis_hastings_walk(graph, seed_vertices, seed, steps)
    )


_SAMPLERS: dict[str, Callable[[Graph, float, int], Graph]] = {
    grid.RANDOM_VERTEX: sample_random_vertex,
    grid.RANDOM_EDGE: sample_random_edge,
    grid.RANDOM_WALK: sample_random_walk,
    grid.SNOWBALL: sample_snowball,
    grid.WALK_WITH_JUMP: sample_walk_with_jump,
    grid.METROPOLIS_HASTINGS: sample_mhrw,
}


def sample_graph(
    graph: Graph, method: str, ratio: float, seed: int = DEFAULT_SEED
) -> Graph:
    """Run the sampler whose name exactly matches ``method``, or raise ``ValueError`` if unknown."""
    validate_method(method)
    return _SAMPLERS[method](graph, ratio, seed)
