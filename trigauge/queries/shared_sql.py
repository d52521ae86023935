"""Common table expressions shared by the SQL equivalents of several queries."""

VERTICES_CTE = """
vertices AS (
    SELECT graph_id, src AS id FROM graph_edges UNION SELECT graph_id, dst FROM graph_edges
)"""

ADJACENCY_CTE = """
slots AS (
    SELECT graph_id, src AS id, dst AS nbr, true AS outgoing FROM graph_edges
    UNION ALL SELECT graph_id, dst, src, false FROM graph_edges
),
degrees AS (SELECT graph_id, id, count(*) AS degree FROM slots GROUP BY ALL)"""

TRIANGLES_CTE = """
graphs AS (SELECT DISTINCT graph_id FROM graph_edges),
pairs AS (
    SELECT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS copies
    FROM graph_edges WHERE src <> dst GROUP BY 1, 2, 3
),
triangles AS (
    SELECT x.graph_id, x.src AS a, x.dst AS b, y.dst AS c,
           x.copies AS ab, y.copies AS bc, z.copies AS ac
    FROM pairs x
    JOIN pairs y ON y.graph_id = x.graph_id AND y.src = x.dst
    JOIN pairs z ON z.graph_id = x.graph_id AND z.src = x.src AND z.dst = y.dst
),
corners AS (
    SELECT graph_id, id, count(*) AS triangles
    FROM (SELECT graph_id, unnest([a, b, c]) AS id FROM triangles) GROUP BY ALL
),
sides AS (
    SELECT graph_id, src, dst, count(*) AS support
    FROM (SELECT graph_id, unnest([a, b, a]) AS src, unnest([b, c, c]) AS dst FROM triangles)
    GROUP BY ALL
)"""

START_VERTICES_CTE = f"""{VERTICES_CTE},
starts AS (
    SELECT graph_id, id FROM vertices INTERSECT SELECT graph_id, vertex_id FROM start_vertices
)"""

INDUCED_SUBGRAPH_CTE = f"""{VERTICES_CTE},
kept AS (SELECT graph_id, id FROM vertices INTERSECT SELECT graph_id, vertex_id FROM keep_vertices),
kept_edges AS (
    SELECT e.* FROM graph_edges e
    JOIN kept s ON s.graph_id = e.graph_id AND s.id = e.src
    JOIN kept d ON d.graph_id = e.graph_id AND d.id = e.dst
)"""

GRID_RATIOS_CTE = """
ratios AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS ratio)"""

GRID_METHODS = "['random', 'randomEdge', 'randomWalk', 'snowball']"

METHOD_ORDER = f"""
coalesce(list_position({GRID_METHODS} || ['randomWalkWithJump', 'MHRW'], method), 7), method"""

IS_COMPLETE = """
coalesce(graph_id IS NOT NULL AND method IS NOT NULL AND result IS NOT NULL AND isfinite(ratio)
         AND isfinite(count_seconds) AND isfinite(sample_seconds), false)"""

MEASURED_TRIALS_CTE = f"""
complete AS (SELECT * FROM trials WHERE {IS_COMPLETE}),
full_times AS (
    SELECT graph_id, arg_max(full_seconds, run_no) AS full_seconds
    FROM full_runtimes WHERE isfinite(full_seconds) GROUP BY ALL
),
measured AS (
    SELECT *,
           result / nullif(exact_count, 0) AS result_ratio,
           count_seconds / nullif(full_seconds, 0) AS cost_ratio
    FROM complete
    LEFT JOIN (SELECT DISTINCT * FROM exact_counts) USING (graph_id)
    LEFT JOIN full_times USING (graph_id)
),
calibration AS (SELECT method, ratio, avg(result_ratio) AS rho FROM measured GROUP BY ALL),
scored AS (
    SELECT *,
           abs(result / nullif(rho, 0) - exact_count) AS error,
           abs(result_ratio / nullif(rho, 0) - 1) AS relative_error
    FROM measured JOIN calibration USING (method, ratio)
)"""

WHITESPACE_SEPARATED_FIELDS = r"regexp_extract_all(line, '[^ \t\r]+')"
COMMA_SEPARATED_FIELDS = (
    "[trim(piece, ' ' || chr(9) || chr(13)) FOR piece IN string_split(line, ',')]"
)


def parse_integer_sql(field: str) -> str:
    """Build a SQL expression that parses a text field as an integer, or null if invalid."""
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"


def number(field: str) -> str:
    """Build a SQL expression that parses a text field as a finite double, or null if invalid."""
    cast_expr = f"try_cast({field} AS DOUBLE)"
    is_numeric_expr = (
        rf"regexp_full_match({field}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    )
    return f"if({is_numeric_expr} AND isfinite({cast_expr}), {cast_expr}, NULL)"


EDGE_LINES_CTE = f"""
split_edge_lines AS (
    SELECT *, {parse_integer_sql("f[1]")} AS src, {parse_integer_sql("f[2]")} AS dst
    FROM (SELECT *, {WHITESPACE_SEPARATED_FIELDS} AS f FROM edge_lines)
),
classified AS (
    SELECT *, CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'edge'
                   WHEN len(f) = 0 OR starts_with(f[1], '#') THEN 'skipped'
                   ELSE 'bad' END AS kind
    FROM split_edge_lines
)"""

LOGGED_TRIALS_CTE = f"""
logged_trials AS (
    SELECT * FROM (
        SELECT line_no, {parse_integer_sql("f[1]")} AS graph_id, f[2] AS method, {number("f[3]")} AS ratio,
               {parse_integer_sql("f[4]")} AS result, {number("f[5]")} AS count_seconds,
               {number("f[6]")} AS sample_seconds
        FROM (SELECT *, {WHITESPACE_SEPARATED_FIELDS} AS f FROM result_lines WHERE file_kind = 'trials')
        WHERE len(f) = 6
    ) WHERE COLUMNS(*) IS NOT NULL
)"""

LOGGED_EXPORTS_CTE = f"""
logged_exports AS (
    SELECT * FROM (
        SELECT line_no, {parse_integer_sql("f[2]")} AS graph_id, f[3] AS method, {number("f[4]")} AS ratio,
               {number("f[6]")} AS seconds
        FROM (SELECT *, {WHITESPACE_SEPARATED_FIELDS} AS f FROM result_lines WHERE file_kind = 'exports')
        WHERE len(f) = 6
    ) WHERE COLUMNS(*) IS NOT NULL
)"""

LOGGED_PROPERTIES_CTE = f"""
logged_properties AS (
    SELECT line_no, n[1] AS graph_id, n[2] AS num_vertices, n[3] AS num_edges,
           n[4] AS simple_edges, n[5] AS max_degree, n[6] AS sinks, nullif(f[7], '') AS family
    FROM (
        SELECT *, [{parse_integer_sql("piece")} FOR piece IN f] AS n
        FROM (SELECT *, {COMMA_SEPARATED_FIELDS} AS f FROM result_lines WHERE file_kind = 'properties')
    )
    WHERE len(f) = 7 AND n[1] IS NOT NULL
      AND len([i FOR i IN range(2, 7) IF f[i] <> '' AND n[i] IS NULL]) = 0
)"""
