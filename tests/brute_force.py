"""Pure Python reference implementations for validating the Spark operators on small graphs.

The samplers reproduce the hash-based random draws, but process each ratio separately,
one step at a time, over in-memory lists.
"""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import xxhash

from tests.samples import Edge

Vertex = tuple[int, int]

_SPARK_HASH_SEED = 42


def uniform_draw(seed: int, salt: str, *keys: int) -> float:
    hash_value = xxhash.xxh64_intdigest(f"{salt}:{seed}".encode(), _SPARK_HASH_SEED)
    for key in keys:
        hash_value = xxhash.xxh64_intdigest(struct.pack("<q", key), hash_value)
    return (hash_value >> 11) / 2**53


def vertices(edges: Iterable[Edge]) -> set[Vertex]:
    return {
        (graph_id, vertex_id)
        for graph_id, *endpoints in edges
        for vertex_id in endpoints
    }


def degrees(edges: Iterable[Edge]) -> Counter[Vertex]:
    return Counter(
        (graph_id, vertex_id)
        for graph_id, *endpoints in edges
        for vertex_id in endpoints
    )


def neighbors(
    edges: Iterable[Edge], both_ways: bool = False
) -> dict[Vertex, Counter[int]]:
    adjacency: dict[Vertex, Counter[int]] = defaultdict(Counter)
    for graph_id, src, dst in edges:
        adjacency[graph_id, src][dst] += 1
        if both_ways:
            adjacency[graph_id, dst][src] += 1
    return adjacency


def triangles(edges: Iterable[Edge]) -> list[tuple[int, int, int, int]]:
    adjacency = neighbors(edges, both_ways=True)
    return [
        (graph_id, a, b, c)
        for (graph_id, a), neighbor_ids in list(adjacency.items())
        for b, c in combinations(
            sorted(neighbor for neighbor in neighbor_ids if neighbor > a), 2
        )
        if c in adjacency[graph_id, b]
    ]


def induced_edges(edges: Iterable[Edge], subset: Iterable[Vertex]) -> list[Edge]:
    subset = set(subset)
    return [
        (g, src, dst)
        for g, src, dst in edges
        if (g, src) in subset and (g, dst) in subset
    ]


def components(edges: list[Edge], all_vertices: Iterable[Vertex]) -> dict[Vertex, int]:
    adjacency = neighbors(edges, both_ways=True)
    component_ids = {}
    for graph_id, root_id in sorted(all_vertices):
        stack = [root_id]
        while stack:
            vertex = (graph_id, stack.pop())
            if vertex not in component_ids:
                component_ids[vertex] = root_id
                stack.extend(adjacency[vertex])
    return component_ids


def pagerank(edges: list[Edge], all_vertices: set[Vertex]) -> dict[Vertex, float]:
    adjacency, ranks = neighbors(edges), {}
    for graph_id in {graph_id for graph_id, _ in all_vertices}:
        graph_vertices = sorted(
            vertex for vertex in all_vertices if vertex[0] == graph_id
        )
        size = len(graph_vertices)
        transitions = np.full((size, size), 1 / size)
        for column, vertex in enumerate(graph_vertices):
            if adjacency[vertex]:
                transitions[:, column] = [
                    adjacency[vertex][dst] / adjacency[vertex].total()
                    for _, dst in graph_vertices
                ]
        scores = np.linalg.solve(
            np.eye(size) - 0.85 * transitions, np.full(size, 0.15 / size)
        )
        ranks.update(zip(graph_vertices, scores.tolist(), strict=True))
    return ranks


def sampler_frontiers(
    edges: list[Edge], method: str, ratio: float, seed: int
) -> list[set[Vertex]]:
    """Return the frontier at each step of a walk-based sampler."""
    seed_vertices = {
        v for v in vertices(edges) if uniform_draw(seed, "land", *v, 0) * 10 < ratio
    }
    if method == "randomWalkWithJump":
        return _jump_frontiers(edges, seed_vertices, seed)
    return walk_frontiers(edges, method, seed_vertices, seed)


def walk_frontiers(
    edges: list[Edge], method: str, seed_vertices: set[Vertex], seed: int
) -> list[set[Vertex]]:
    frontiers = [seed_vertices]
    for step in range(1, 10 if method == "randomWalk" else 3):
        frontiers.append(
            {
                (g, dst)
                for g, _, dst in step_transitions(
                    edges, method, frontiers[-1], seed, step
                )
            }
        )
    return frontiers


def step_transitions(
    edges: list[Edge], method: str, frontier: set, seed: int, step: int
) -> list[Edge]:
    """Return the ``(graph_id, src, dst)`` transitions from ``frontier`` for one step."""
    adjacency = neighbors(edges, both_ways=method == "MHRW")
    degree = degrees(edges)
    transitions = []
    for vertex in frontier:
        for target in _sample_weighted_neighbors(
            vertex, adjacency, 3 if method == "snowball" else 1, seed, step
        ):
            draw = uniform_draw(seed, "accept", *vertex, step)
            rejected = method == "MHRW" and draw * degree[target] >= degree[vertex]
            transitions.append((*vertex, vertex[1] if rejected else target[1]))
    return transitions


def shuffled_vertices(
    edges: list[Edge], graph_id: int, seed: int, step: int
) -> list[Vertex]:
    graph_vertices = [vertex for vertex in vertices(edges) if vertex[0] == graph_id]
    return sorted(
        graph_vertices, key=lambda vertex: uniform_draw(seed, "land", *vertex, step)
    )


def sample(
    edges: list[Edge], method: str, ratio: float, seed: int
) -> tuple[set, list[Edge]]:
    """Return the sampled vertices and edge rows."""
    if method == "randomEdge":
        numbered_edges = [
            (edge, n) for edge, count in Counter(edges).items() for n in range(count)
        ]
        return vertices(edges), [
            e for e, n in numbered_edges if uniform_draw(seed, "edge", *e, n) < ratio
        ]
    if method == "random":
        sampled_vertices = {
            v for v in vertices(edges) if uniform_draw(seed, "vertex", *v) < ratio
        }
    else:
        sampled_vertices = set().union(*sampler_frontiers(edges, method, ratio, seed))
    return sampled_vertices, induced_edges(edges, sampled_vertices)


def sample_sizes(
    edges: list[Edge], settings: Iterable[tuple], seed: int
) -> list[tuple]:
    """Return the sampled vertex, edge row and triangle counts for each graph and setting."""
    rows = []
    for method, ratio in settings:
        sampled_vertices, sampled_edges = sample(edges, method, ratio, seed)
        sizes = [
            Counter(item[0] for item in items)
            for items in (sampled_vertices, sampled_edges, triangles(sampled_edges))
        ]
        for graph_id in {edge[0] for edge in edges}:
            rows.append((graph_id, method, ratio, *(size[graph_id] for size in sizes)))
    return rows


def _sample_weighted_neighbors(
    vertex: Vertex, adjacency: dict, num_samples: int, seed: int, step: int
) -> list[Vertex]:
    arrivals = []
    for target, multiplicity in adjacency[vertex].items():
        arrival_time = 0.0
        for copy_index in range(multiplicity):
            draw = uniform_draw(seed, "pick", *vertex, target, step, copy_index)
            arrival_time -= math.log1p(-draw) / (multiplicity - copy_index)
            arrivals.append((arrival_time, target))
    return [(vertex[0], target) for _, target in sorted(arrivals)[:num_samples]]


def _jump_frontiers(
    edges: list[Edge], seed_vertices: set[Vertex], seed: int
) -> list[set[Vertex]]:
    adjacency = neighbors(edges)
    frontiers = [set() for _ in range(10)]
    for graph_id, num_walkers in Counter(
        graph_id for graph_id, _ in seed_vertices
    ).items():
        positions: list[Vertex] = []
        for step in range(10):
            next_positions = shuffled_vertices(edges, graph_id, seed, step)[
                :num_walkers
            ]
            for walker_id, vertex in enumerate(positions):
                is_first_at_vertex = positions.index(vertex) == walker_id
                if (
                    is_first_at_vertex
                    and adjacency[vertex]
                    and uniform_draw(seed, "follow", *vertex, step) < 0.5
                ):
                    (next_positions[walker_id],) = _sample_weighted_neighbors(
                        vertex, adjacency, 1, seed, step
                    )
            positions = next_positions
            frontiers[step].update(positions)
    return frontiers
