"""Small synthetic test inputs. The malformed text is intentional."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trigauge.graph import Graph, graph_from_edges
from trigauge.plans.scratch import create_local_table
from trigauge.sources.tables import SCHEMAS

Edge = tuple[int, int, int]

LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def with_graph_id(graph_id: int, pairs: Iterable[tuple[int, int]]) -> list[Edge]:
    return [(graph_id, src, dst) for src, dst in pairs]


def clique(size: int) -> list[tuple[int, int]]:
    return list(combinations(range(size), 2))


def path(size: int) -> list[tuple[int, int]]:
    return [(i, i + 1) for i in range(size - 1)]


def wheel(num_spokes: int) -> list[tuple[int, int]]:
    """Return a wheel graph with hub 0, alternating spoke directions and one triangle per spoke."""
    rim = [(i, i % num_spokes + 1) for i in range(1, num_spokes + 1)]
    return rim + [(0, i) if i % 2 else (i, 0) for i in range(1, num_spokes + 1)]


def random_edges(num_vertices: int, num_edges: int, seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]


# One triangle plus a reversed edge, a duplicate edge, a self-loop and a sink.
MULTIGRAPH_EDGES = with_graph_id(
    0, [(1, 2), (2, 3), (3, 1), (2, 1), (1, 2), (3, 3), (3, 4), (4, 5)]
)

MIXED_EDGES = [
    *MULTIGRAPH_EDGES,
    *with_graph_id(1, random_edges(60, 420, seed=1)),
    *with_graph_id(2, wheel(150) + [(0, 1)] * 40),
    *with_graph_id(3, path(70)),
    *with_graph_id(4, [(7, 7), (7, 7)]),
    *with_graph_id(
        5,
        [
            (LONG_MIN, LONG_MAX),
            (LONG_MAX, LONG_MAX - 1),
            (LONG_MAX - 1, LONG_MIN),
            (-1, -2),
        ],
    ),
    *with_graph_id(-6, random_edges(200, 260, seed=2)),
]

# Vertex lists for MIXED_EDGES, with null, unknown and duplicate ids, a hub, a self-loop and a sink.
_VERTICES = sorted(
    {(graph_id, vertex) for graph_id, *endpoints in MIXED_EDGES for vertex in endpoints}
)
_EDGE_CASE_VERTICES = [
    (0, None),
    (0, 99),
    (99, 1),
    (5, LONG_MAX),
    (5, LONG_MAX),
    (2, 0),
    (4, 7),
    (0, 5),
]
START_VERTICES = random.Random(6).sample(_VERTICES, 25) + _EDGE_CASE_VERTICES
KEEP_VERTICES = [
    v for v in random.Random(7).sample(_VERTICES, 300) if v[0] != 3
] + _EDGE_CASE_VERTICES


def make_table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, list(rows), SCHEMAS[name])


def make_graph(spark: SparkSession, edges: Iterable[Edge]) -> Graph:
    return graph_from_edges(make_table(spark, "graph_edges", edges))


def make_vertices_df(spark: SparkSession, vertices: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, list(vertices), "graph_id long, id long")


def write_files(folder: Path, files: Mapping[object, str]) -> str:
    for name, text in files.items():
        file = folder / str(name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    return str(folder)


def format_edge_list(pairs: Iterable[tuple[int, int]]) -> str:
    return "".join(f"{src} {dst}\n" for src, dst in pairs)


def write_parquet(file: Path, name: str, rows: Iterable[tuple]) -> None:
    fields = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), file)


def write_edge_case_tables(folder: Path) -> str:
    """Write all eleven tables with nulls, duplicates, ties, extreme ids and malformed lines."""
    tables = {
        "graph_edges": MIXED_EDGES,
        "hub_edges": MIXED_EDGES
        + [(2, 0, 0)] * 130
        + [(2, 0, LONG_MIN), (2, LONG_MAX, 0)],
        "start_vertices": START_VERTICES,
        "keep_vertices": KEEP_VERTICES,
        "edge_lines": _dirty_edge_lines(),
        "edge_feed": edge_case_feed(),
        "trials": edge_case_trials(),
        "exact_counts": [
            (0, 900),
            (0, 900),
            (1, 2000),
            (2, 0),
            (3, None),
            (4, 50),
            (6, 700),
        ],
        "full_runtimes": [
            (run_no, *run)
            for run_no, run in enumerate(
                [
                    (0, 5.0),
                    (0, 9.0),
                    (0, math.nan),
                    (1, 20.0),
                    (1, None),
                    (2, 4.0),
                    (4, 0.0),
                ]
            )
        ],
        "graph_properties": [
            (0, 100, 900, 700, 40, 3, " Web "),
            (1, 300, 2500, 2500, 200, 0, "WEB"),
            (2, 0, 0, 0, 0, 0, ""),
            (4, None, 80, 60, None, 2, "Réseau"),
            (9, None, None, None, None, None, None),
        ],
        "result_lines": _dirty_result_lines(),
    }
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rows)
    return str(folder)


def edge_case_trials() -> list[tuple]:
    rng = random.Random(11)
    methods = [
        "random",
        "randomEdge",
        "randomWalk",
        "snowball",
        "MHRW",
        "Random",
        "zigzag",
    ]
    rows = []
    for i in range(400):
        values = [
            rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6]),
            rng.choice(methods),
            rng.choice([0.1, 0.5, 0.9, 0.25, 0.1 * 3]),
            rng.choice([0, rng.randrange(200), rng.randrange(200)]),
            rng.choice([0.0, 0.5, 1.25, 3.0]),
            rng.choice([0.0, 0.25]),
        ]
        if i < 2 or i > 397 or rng.random() < 0.2:
            values = [None] * 6
        elif rng.random() < 0.1:
            values[rng.choice([2, 4, 5])] = rng.choice(
                [None, math.nan, math.inf, -math.inf]
            )
        rows.append(
            (i * 3 - 50, *values, START_TIME + timedelta(minutes=rng.randrange(600)))
        )
    rng.shuffle(rows)
    return rows


def edge_case_feed() -> list[tuple]:
    rng = random.Random(13)
    rows = []
    for i in range(300):
        endpoints = [
            None if rng.random() < 0.04 else rng.randrange(14) for _ in range(2)
        ]
        seen_at = (
            None
            if rng.random() < 0.05
            else START_TIME + timedelta(hours=rng.randrange(120))
        )
        rows.append((i, rng.choice([0, 1, 3, 77]), *endpoints, seen_at))
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _dirty_edge_lines() -> list[tuple]:
    files = {
        0: [
            "# comment",
            "1 2",
            "2\t3",
            " +3 001 \r",
            "",
            "2\r1",
            "3 3",
            "3 4 0.5 x",
            "  #4 5",
        ],
        1: ["1 2", "\N{ZERO WIDTH NO-BREAK SPACE}2 3", "7", f"1 {LONG_MAX + 1}", "3 4"],
        2: ["# nothing here"],
        8: [f"{LONG_MIN} {LONG_MAX}", f"{'0' * 30}5 -0"],
        9: [
            "\N{ZERO WIDTH NO-BREAK SPACE}1 2",
            "1\N{NO-BREAK SPACE}2",
            "1 2#x",
            "1.0 2",
            "1 2\v",
        ],
        10: [f"{src} {dst}" for src, dst in random_edges(30, 200, seed=3)],
    }
    return [
        (graph_id, index * 40_000 - 70_000, line)
        for graph_id, lines in files.items()
        for index, line in enumerate(lines)
        if graph_id != 10
    ] + [(10, index, line) for index, line in enumerate(files[10])]


def _dirty_result_lines() -> list[tuple]:
    files = {
        "trials": [
            "\N{ZERO WIDTH NO-BREAK SPACE}0 random 0.5 10 2.0 0.01",
            "0 random 0.5 10 2.0 0.01",
            " 0\trandomEdge 5e-1 +19 8 0.01\r",
            "Error occurred",
            " Error \t occurred ",
            "error occurred",
            "1 random 0.5 30 4.0 0.02",
            "1 random 0.5 31 4.0 0.02",
            "1 randomEdge 0.5 42 10.0 0.01",
            "2 randomEdge 0.5 0 1.0 0.01",
            "2 random 0.5 0 1.0 0.01",
            "3 random 0.25 5 1.0 0.01",
            "3 Random 0.5 5 1.0 0.01",
            "3 random NaN 5 1.0 0.01",
            "3 random .5 5 1.0 0.01",
            "3 random 0.5 5 1e999 0.01",
            "3 random 0.5 5.0 1.0 0.01",
            "3 random 0.5 5 1.0",
            " \t",
        ],
        "counts": [
            "count,db_index",
            "0,90",
            " 0 , 100\r",
            "0,",
            "1,200",
            "1,n/a",
            "2,0",
            "4,",
            "5",
        ],
        "runtimes": [
            "Data: 0 Runtime: 3",
            "x 0 y 10",
            "Data: 1 Runtime: 20",
            "a 2 b 4",
            "a 2 b NaN",
        ],
        "exports": [
            "Data: 0 random 0.1 Runtime: 7",
            "Data: 0 random 0.10 Runtime: 8",
            "Data: 0 snowball 0.1 Runtime: 2",
            "Data: 1 randomEdge 0.1 Runtime: 1.5",
            "Data: 1 Runtime: 4",
        ],
        "properties": [
            "0,5,8,5,5,1,old",
            "0,5,8,,5,1, Réseau  Web ",
            "6,,,,,,",
            "7,1,x,1,1,1,web",
        ],
        "Trials": ["0 random 0.5 999 2.0 0.01"],
    }
    lines = [(kind, line) for kind, texts in files.items() for line in texts]
    return [(index * 9_000, kind, line) for index, (kind, line) in enumerate(lines)]
