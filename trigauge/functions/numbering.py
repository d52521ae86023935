"""Map the vertices of a task's edges to contiguous array indices."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def index_endpoints(
    edges: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each vertex's ``graph_id`` and ``id``, and each edge's ``src`` and ``dst`` indices."""
    graph_codes, graph_ids = pd.factorize(edges["graph_id"].to_numpy())
    endpoint_codes, vertex_ids = pd.factorize(
        np.concatenate([edges[col_name].to_numpy() for col_name in ("src", "dst")])
    )
    endpoint_indices, vertex_keys = pd.factorize(
        np.tile(graph_codes, 2) * len(vertex_ids) + endpoint_codes
    )
    return (
        graph_ids[vertex_keys // len(vertex_ids)],
        vertex_ids[vertex_keys % len(vertex_ids)],
        *np.split(endpoint_indices, 2),
    )
