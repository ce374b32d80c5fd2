"""Graph preparation operators over a weighted edge list ``(src, dst, weight)``.

Rows with a NULL target or weight are skipped; the rest count as given:
repeats, parallel edges, self-loops, zero and negative weights.  Vertices
are the distinct endpoints of counted rows.  Ids are compared byte for byte.

Most operators here need one shuffle: both endpoints of an edge are emitted
from a single scan (``explode`` of a two-element array) and grouped once by
vertex, instead of unioning two scans and joining their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.functions.order import with_ordinal
from cograph.functions.text import java_split
from cograph.sources.tables import counted_edges

START = "N0"


def _start_label(start: str) -> Column:
    """0 when the row's source is the start vertex, else NULL."""
    return F.when(F.col("src") == F.lit(start), F.lit(0)).cast("bigint")


def seeded_edges(edges: DataFrame, start: str = START) -> DataFrame:
    """Each counted edge with its source's initial distance (0 for the start)."""
    return counted_edges(edges).select("src", _start_label(start).alias("dist"), "dst", "weight")


def edge_endpoints(edges: DataFrame, start: str = START) -> DataFrame:
    """Both endpoints of every counted edge, labelled 0 when the edge leaves the start."""
    ends = F.array(
        F.struct(F.lit("src").alias("side"), F.col("src").alias("node")),
        F.struct(F.lit("dst").alias("side"), F.col("dst").alias("node")),
    )
    return (counted_edges(edges)
            .select(F.explode(ends).alias("e"), _start_label(start).alias("dist"))
            .select("e.side", "e.node", "dist"))


def endpoint_union(edges: DataFrame, start: str = START) -> DataFrame:
    """Distinct (node, dist) labels of the source side plus those of the target side.

    One aggregation over (side, node, dist) does both de-duplications; a
    label present on both sides stays twice.
    """
    return edge_endpoints(edges, start).distinct().select("node", "dist")


def vertices(edges: DataFrame) -> DataFrame:
    """The distinct endpoints of counted edges, as ``node``."""
    return (counted_edges(edges).select(F.explode(F.array("src", "dst")).alias("node")).distinct())


def initial_distances(edges: DataFrame, start: str = START) -> DataFrame:
    """Every vertex with dist 0 for the start and NULL for the rest."""
    return vertices(edges).select(
        "node", F.when(F.col("node") == F.lit(start), F.lit(0)).cast("bigint").alias("dist"))


def distinct_vertices(edges: DataFrame, start: str = START) -> DataFrame:
    """The endpoint labels, relabelled by vertex identity and de-duplicated.

    The endpoint union can hold a vertex twice (once per side, or with 0 and
    with NULL); relabelling each row 0 for the start and NULL otherwise and
    removing duplicate rows leaves one row per vertex.
    """
    labelled = endpoint_union(edges, start).select(
        "node", F.when(F.col("node") == F.lit(start), F.lit(0)).cast("bigint").alias("dist"))
    return labelled.distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Per source: all counted out-edges ``(dst, weight)`` sorted, repeats kept."""
    return (counted_edges(edges).groupBy(F.col("src").alias("node"))
            .agg(F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("adj"))
            .withColumn("n_out", F.size("adj").cast("bigint")))


def _vertex_adjacency(edges: DataFrame, start: str) -> DataFrame:
    """(node, dist, adj) with an empty ``adj`` for vertices without out-edges.

    Each edge contributes its out-entry to the source and a NULL to the
    target; ``collect_list`` skips NULLs, so one grouping yields every vertex
    and its list without a separate vertex set and outer join.
    """
    out_entry = F.struct("dst", "weight")
    rows = F.array(
        F.struct(F.col("src").alias("node"), out_entry.alias("entry")),
        F.struct(F.col("dst").alias("node"), F.lit(None).cast("struct<dst:string,weight:int>").alias("entry")),
    )
    grouped = (counted_edges(edges).select(F.explode(rows).alias("r"))
               .groupBy(F.col("r.node").alias("node"))
               .agg(F.sort_array(F.collect_list("r.entry")).alias("adj")))
    return grouped.select("node", F.when(F.col("node") == F.lit(start), F.lit(0)).cast("bigint").alias("dist"), "adj")


def vertex_adjacency_join(edges: DataFrame, start: str = START) -> DataFrame:
    """Every vertex with its initial distance and out-edges; ``adj`` NULL when none."""
    va = _vertex_adjacency(edges, start)
    return va.select("node", "dist", F.when(F.size("adj") > 0, F.col("adj")).alias("adj"))


def graph_state(edges: DataFrame, start: str = START) -> DataFrame:
    """Initial shortest-path state: distance, empty route and sorted adjacency."""
    va = _vertex_adjacency(edges, start)
    return va.select("node", "dist", F.array().cast("array<string>").alias("path"), "adj")


def sort_by_distance(edges: DataFrame, start: str = START) -> DataFrame:
    """Initial distances with their 1-based position by (dist, nulls last; node)."""
    return with_ordinal(initial_distances(edges, start), [F.asc_nulls_last("dist"), F.asc("node")])


def min_weight_edges(edges: DataFrame) -> DataFrame:
    """One edge per (src, dst) with the least weight and the number of rows folded."""
    return (counted_edges(edges).groupBy("src", "dst")
            .agg(F.min("weight").alias("weight"), F.count(F.lit(1)).alias("n_rows")))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: out and in rows, distinct out and in neighbours.

    Rows are counted per pair of ends first, once for both of them.
    """
    pairs = counted_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    none, one, n = F.lit(0).cast("bigint"), F.lit(1).cast("bigint"), F.col("n")
    names = ["out_rows", "in_rows", "out_distinct", "in_distinct"]
    side = lambda end, *values: F.struct(F.col(end).alias("node"), *[v.alias(c) for c, v in zip(names, values)])
    sides = F.array(side("src", n, none, one, none), side("dst", none, n, none, one))
    return pairs.select(F.inline(sides)).groupBy("node").agg(*[F.sum(c).alias(c) for c in names])


def sink_vertices(edges: DataFrame) -> DataFrame:
    """Targets that are the source of no counted edge, with their in-row count."""
    sides = F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    per_node = (counted_edges(edges).select(F.explode(sides).alias("s"))
                .groupBy("s.node").agg(F.sum("s.o").alias("o"), F.sum("s.i").alias("in_rows")))
    return per_node.where((F.col("o") == 0) & (F.col("in_rows") > 0)).select(
        "node", F.col("in_rows").cast("bigint"))


def in_row_counts(edges: DataFrame) -> DataFrame:
    """Every vertex with the number of counted rows pointing to it (0 allowed)."""
    sides = F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("i")),
    )
    return (counted_edges(edges).select(F.explode(sides).alias("s"))
            .groupBy("s.node").agg(F.sum("s.i").cast("bigint").alias("in_rows")))


_ID_FORM = r"\AN[0-9]+\z"


def edges_validate(edges: DataFrame) -> DataFrame:
    """Every edge row with the first problem found, or NULL when clean."""
    bad_id = ~F.coalesce(F.col("src").rlike(_ID_FORM), F.lit(False)) | ~F.col("dst").rlike(_ID_FORM)
    problem = (F.when(F.col("dst").isNull(), F.lit("dst_missing"))
               .when(F.col("weight").isNull(), F.lit("weight_missing"))
               .when(bad_id, F.lit("id_form")))
    return edges.select("src", "dst", "weight", problem.alias("problem"))


def edge_tokens(edge_lines: DataFrame) -> DataFrame:
    """Every comma-separated token of every raw edge line, with its position."""
    return edge_lines.select(
        "path", "offset", F.posexplode(java_split(F.col("line"), ",")).alias("position", "token")
    ).select("path", "offset", F.col("position").cast("int"), "token")


def token_groups(edge_lines: DataFrame) -> DataFrame:
    """How often each token occurs across all raw edge lines."""
    return (edge_lines.select(F.explode(java_split(F.col("line"), ",")).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def prefixed_vertices(edge_lines: DataFrame, prefix: str = "N") -> DataFrame:
    """Distinct tokens starting with the ASCII capital ``prefix``.

    The prefix filter runs before the de-duplication, so only candidate
    tokens are shuffled.
    """
    return (edge_lines.select(F.explode(java_split(F.col("line"), ",")).alias("token"))
            .where(F.col("token").startswith(prefix)).distinct())


# Oracle for the per-vertex degrees, over a view ``edges``.
VERTEX_DEGREES_SQL = """
WITH e AS (SELECT src, dst FROM edges WHERE dst IS NOT NULL AND weight IS NOT NULL),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
o AS (SELECT src AS node, count(*) AS out_rows, count(DISTINCT dst) AS out_distinct FROM e GROUP BY 1),
i AS (SELECT dst AS node, count(*) AS in_rows, count(DISTINCT src) AS in_distinct FROM e GROUP BY 1)
SELECT v.node, coalesce(out_rows, 0) AS out_rows, coalesce(in_rows, 0) AS in_rows,
       coalesce(out_distinct, 0) AS out_distinct, coalesce(in_distinct, 0) AS in_distinct
FROM v LEFT JOIN o ON o.node = v.node LEFT JOIN i ON i.node = v.node
"""

# Oracle for the initial graph state, over a view ``edges``.
GRAPH_STATE_SQL = """
WITH e AS (SELECT src, dst, weight FROM edges WHERE dst IS NOT NULL AND weight IS NOT NULL),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
a AS (SELECT src AS node, list({'dst': dst, 'weight': weight} ORDER BY dst, weight) AS adj FROM e GROUP BY 1)
SELECT v.node, CASE WHEN v.node = 'N0' THEN CAST(0 AS BIGINT) END AS dist,
       CAST([] AS VARCHAR[]) AS path,
       coalesce(a.adj, CAST([] AS STRUCT(dst VARCHAR, weight INTEGER)[])) AS adj
FROM v LEFT JOIN a ON a.node = v.node
"""

# Oracle for the token counts, over a view ``edge_lines``.
TOKEN_GROUPS_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM edge_lines)
SELECT token, count(*) AS n FROM (SELECT unnest(toks) AS token FROM t) GROUP BY token
"""

# Shared prefix of the graph oracles: counted edges of a view ``edges``.
_COUNTED = "WITH e AS (SELECT src, dst, weight FROM edges WHERE dst IS NOT NULL AND weight IS NOT NULL)"

# Oracle for the seeded edges.
SEEDED_EDGES_SQL = _COUNTED + """
SELECT src, CASE WHEN src = 'N0' THEN CAST(0 AS BIGINT) END AS dist, dst, weight FROM e
"""

# Oracle for the edge endpoints.
EDGE_ENDPOINTS_SQL = _COUNTED + """
SELECT 'src' AS side, src AS node, CASE WHEN src = 'N0' THEN CAST(0 AS BIGINT) END AS dist FROM e
UNION ALL
SELECT 'dst', dst, CASE WHEN src = 'N0' THEN CAST(0 AS BIGINT) END FROM e
"""

# Oracle for the endpoint union.
ENDPOINT_UNION_SQL = _COUNTED + """
SELECT * FROM (SELECT DISTINCT dst AS node, CASE WHEN src = 'N0' THEN CAST(0 AS BIGINT) END AS dist FROM e)
UNION ALL
SELECT * FROM (SELECT DISTINCT src AS node, CASE WHEN src = 'N0' THEN CAST(0 AS BIGINT) END AS dist FROM e)
"""

# Oracle for the initial distances.
INITIAL_DISTANCES_SQL = _COUNTED + """
SELECT node, CASE WHEN node = 'N0' THEN CAST(0 AS BIGINT) END AS dist
FROM (SELECT src AS node FROM e UNION SELECT dst FROM e)
"""

# Oracle for the adjacency lists.
ADJACENCY_LISTS_SQL = _COUNTED + """
SELECT src AS node, list({'dst': dst, 'weight': weight} ORDER BY dst, weight) AS adj, count(*) AS n_out
FROM e GROUP BY src
"""

# Oracle for the vertex-adjacency join.
VERTEX_ADJACENCY_JOIN_SQL = _COUNTED + """,
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
a AS (SELECT src AS node, list({'dst': dst, 'weight': weight} ORDER BY dst, weight) AS adj FROM e GROUP BY 1)
SELECT v.node, CASE WHEN v.node = 'N0' THEN CAST(0 AS BIGINT) END AS dist, a.adj
FROM v LEFT JOIN a ON a.node = v.node
"""

# Oracle for the distance order of the initial state.
SORT_BY_DISTANCE_SQL = _COUNTED + """,
v AS (SELECT node, CASE WHEN node = 'N0' THEN CAST(0 AS BIGINT) END AS dist
      FROM (SELECT src AS node FROM e UNION SELECT dst FROM e))
SELECT node, dist, row_number() OVER (ORDER BY dist ASC NULLS LAST, node) AS ordinal FROM v
"""

# Oracle for the least-weight edges.
MIN_WEIGHT_EDGES_SQL = _COUNTED + """
SELECT src, dst, min(weight) AS weight, count(*) AS n_rows FROM e GROUP BY src, dst
"""

# Oracle for the sink vertices.
SINK_VERTICES_SQL = _COUNTED + """
SELECT dst AS node, count(*) AS in_rows FROM e WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""

# Oracle for the edge validation labels.
EDGES_VALIDATE_SQL = """
SELECT src, dst, weight,
  CASE WHEN dst IS NULL THEN 'dst_missing' WHEN weight IS NULL THEN 'weight_missing'
       WHEN NOT regexp_full_match(src, 'N[0-9]+') OR NOT regexp_full_match(dst, 'N[0-9]+') THEN 'id_form' END AS problem
FROM edges
"""

# Oracle for the raw-line tokens, over a view ``edge_lines``.
EDGE_TOKENS_SQL = """
WITH t AS (
  SELECT path, "offset",
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM edge_lines)
SELECT path, "offset", CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
"""

# Oracle for the vertex-like tokens, over a view ``edge_lines``.
PREFIXED_VERTICES_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM edge_lines)
SELECT DISTINCT token FROM (SELECT unnest(toks) AS token FROM t) WHERE starts_with(token, 'N')
"""
