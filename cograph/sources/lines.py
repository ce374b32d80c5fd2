"""Parsers for the four line formats, with quarantine.

Each parser takes a DataFrame of ``(path, offset, line)`` -- one row per text
line, identified by its file and byte offset -- and returns the typed
columns plus ``reason``: NULL for a valid line, otherwise a short label of
what is wrong.  ``valid_rows`` and ``quarantine_rows`` split the result.
Parsing is a narrow projection (regex and casts only), so it runs in the
scan's stage with no shuffle.

Formats:

* rating line  ``user::movie::rating[::more...]``
* edge line    ``src,dst,weight[,more...]``
* history line ``user<TAB>[movie,rating, movie,rating, ...]``
* state line   ``node,dist.path|(dst,w), (dst,w);``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.functions.text import INT_TOKEN, NO_DISTANCE, int32_field

LINE_COLUMNS = ["path", "offset", "line"]


def _three_field_line(lines: DataFrame, sep: str, first: str, second: str, third: str) -> DataFrame:
    parts = F.split(F.col("line"), sep, -1)
    raw = F.get(parts, 2)
    value = int32_field(raw)
    reason = (
        F.when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(~raw.rlike(INT_TOKEN), F.lit(f"{third}_not_integer"))
        .when(value.isNull(), F.lit(f"{third}_beyond_32_bits"))
    )
    return lines.select(
        "path", "offset", "line",
        F.get(parts, 0).alias(first), F.get(parts, 1).alias(second), value.alias(third), reason.alias("reason"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user::movie::rating``: split on ``::`` untrimmed, three or more fields.

    The third field must be an optional sign and digits within 32 bits; a
    trailing carriage return stays in its field and so makes it invalid.
    Later fields are ignored.  Ids are kept verbatim, empty ones included.
    """
    return _three_field_line(lines, "::", "user_id", "movie_id", "rating")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """``src,dst,weight``: split on ``,`` untrimmed, three or more fields."""
    return _three_field_line(lines, ",", "src", "dst", "weight")


_HISTORY = r"(?s)\A([^\t]*)\t\[(.*)\]\z"
_HISTORY_ENTRY = r"\A[^,]*,[+-]?[0-9]+\z"


def parse_history_entries(text: Column) -> Column:
    """``movie,rating, movie,rating`` as ``array<struct<movie_id, rating>>`` in written order."""
    return F.transform(
        F.split(text, ", ", -1),
        lambda e: F.struct(
            F.regexp_extract(e, r"\A([^,]*),", 1).alias("movie_id"),
            int32_field(F.regexp_extract(e, r",([^,]*)\z", 1)).alias("rating"),
        ),
    )


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """``user<TAB>[movie,rating, ...]`` with one or more entries.

    A cut-off line or any malformed entry (such as ``M5,4.5``) makes the whole
    line malformed.  The user id is the text before the tab, of any length.
    """
    shaped = F.col("line").rlike(_HISTORY)
    inner = F.regexp_extract("line", _HISTORY, 2)
    raw_entries = F.split(inner, ", ", -1)
    entries_ok = F.forall(raw_entries, lambda e: e.rlike(_HISTORY_ENTRY))
    history = parse_history_entries(inner)
    ratings_ok = F.forall(history, lambda e: e["rating"].isNotNull())
    reason = (
        F.when(~shaped, F.lit("not_a_history_line"))
        .when(~entries_ok, F.lit("malformed_entry"))
        .when(~ratings_ok, F.lit("rating_beyond_32_bits"))
    )
    return lines.select(
        "path", "offset", "line",
        F.regexp_extract("line", _HISTORY, 1).alias("user_id"),
        F.when(reason.isNull(), history).alias("history"),
        reason.alias("reason"),
    )


_STATE = r"(?s)\A([^,]*),(-?[0-9]+)\.([^|]*)\|(.*);\z"
_ADJ_ENTRY = r"\A\(([^,]*),([+-]?[0-9]+)\)\z"


def parse_state_lines(lines: DataFrame, signed: bool = False) -> DataFrame:
    """``node,dist.path|(dst,w), (dst,w);`` -- saved graph state.

    ``node`` is the text before the first comma, ``dist`` digits within 64
    bits (2147483647 means no distance and becomes NULL), ``path`` empty or
    ids joined by ``-``, the adjacency empty or ``(dst,weight)`` entries
    joined by ``, ``.  Lines cut off mid-way are malformed.  With ``signed`` a
    distance may be negative, as in the state of a run over negative weights.

    Lists are split first and checked entry by entry: one pattern over a whole
    list would recurse once per entry and overflow the stack at a hub vertex.
    """
    shaped = F.col("line").rlike(_STATE)
    dist_text = F.regexp_extract("line", _STATE, 2)
    route_text = F.regexp_extract("line", _STATE, 3)
    adj_text = F.regexp_extract("line", _STATE, 4)
    dist = F.when(F.lit(signed) | ~dist_text.startswith("-"), dist_text.try_cast("bigint"))
    listed = lambda text, sep: F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, sep, -1))
    route, entries = listed(route_text, "-"), listed(adj_text, ", ")
    adj = F.transform(entries, lambda e: F.struct(
        F.regexp_extract(e, _ADJ_ENTRY, 1).alias("dst"), int32_field(F.regexp_extract(e, _ADJ_ENTRY, 2)).alias("weight")))
    reason = (
        F.when(~shaped, F.lit("not_a_state_line"))
        .when(dist.isNull(), F.lit("malformed_distance"))
        .when(F.exists(route, lambda v: v == ""), F.lit("malformed_route"))
        .when(~F.forall(entries, lambda e: e.rlike(_ADJ_ENTRY)), F.lit("malformed_adjacency"))
        .when(F.exists(adj, lambda e: e["weight"].isNull()), F.lit("weight_beyond_32_bits"))
    )
    ok = reason.isNull()
    return lines.select(
        "path", "offset", "line",
        F.regexp_extract("line", _STATE, 1).alias("node"),
        F.when(ok & (dist != NO_DISTANCE), dist).alias("dist"),
        F.when(ok, route).alias("route"),
        F.when(ok, adj).alias("adj"),
        reason.alias("reason"),
    )


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The parsed rows of valid lines, with ``columns``."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their position and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "offset", "line", "reason")


# Oracle for the rating-line scan, over a view ``rating_lines``.
RATINGS_SCAN_SQL = """
WITH p AS (SELECT path, "offset", string_split(line, '::') AS f FROM rating_lines)
SELECT path, "offset", f[1] AS user_id, f[2] AS movie_id, CAST(f[3] AS INTEGER) AS rating
FROM p WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

# Oracle for the edge-line scan, over a view ``edge_lines``.
EDGES_SCAN_SQL = """
WITH p AS (SELECT path, "offset", string_split(line, ',') AS f FROM edge_lines)
SELECT path, "offset", f[1] AS src, f[2] AS dst, CAST(f[3] AS INTEGER) AS weight
FROM p WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

# Oracle for the history-line scan, over a view ``history_lines``.
HISTORIES_SCAN_SQL = r"""
WITH h AS (
  SELECT path, "offset", regexp_extract(line, '(?s)^([^\t]*)\t\[(.*)\]$', 1) AS user_id,
         string_split(regexp_extract(line, '(?s)^([^\t]*)\t\[(.*)\]$', 2), ', ') AS entries
  FROM history_lines WHERE regexp_full_match(line, '(?s)[^\t]*\t\[.*\]'))
SELECT path, "offset", user_id,
       list_transform(entries, lambda e: {'movie_id': regexp_extract(e, '^([^,]*),', 1),
                                     'rating': TRY_CAST(regexp_extract(e, ',([^,]*)$', 1) AS INTEGER)}) AS history
FROM h
WHERE list_bool_and(list_transform(entries, lambda e: regexp_full_match(e, '[^,]*,[+-]?[0-9]+')
                                        AND TRY_CAST(regexp_extract(e, ',([^,]*)$', 1) AS INTEGER) IS NOT NULL))
"""
