"""Column expressions for the line formats.

All of them are Spark built-ins, so they run inside whole-stage code
generation.  Fields are never trimmed or case-folded: ids are opaque strings
compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, anchored at the very start and end of the
# field.  ``\z`` (not ``$``) so that a trailing carriage return does not match.
INT_TOKEN = r"\A[+-]?[0-9]+\z"

# Text written for "no distance yet" in graph state and path reports.
NO_DISTANCE = 2147483647


def int32_field(field: Column) -> Column:
    """The field as an INT when it is a sign and digits within 32 bits, else NULL."""
    return F.when(field.rlike(INT_TOKEN), field.try_cast("int"))


def java_split(line: Column, sep: str) -> Column:
    """Split like ``String.split(sep)``: trailing empty tokens are dropped.

    An empty line gives one empty token; a line of separators only gives none.
    ``sep`` is a literal separator (no regex metacharacters).
    """
    stripped = F.regexp_replace(line, f"({sep})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def render_history(user: Column, history: Column) -> Column:
    """``user<TAB>[movie,rating, movie,rating]`` from a sorted history array."""
    entries = F.transform(history, lambda e: F.concat(e["movie_id"], F.lit(","), e["rating"].cast("string")))
    return F.concat(user, F.lit("\t["), F.array_join(entries, ", "), F.lit("]"))


def render_coratings(movie_a: Column, movie_b: Column, raters: Column) -> Column:
    """``(a,b)<TAB>[(user,ra,rb), ...]`` from a sorted raters array."""
    entries = F.transform(
        raters,
        lambda e: F.concat(F.lit("("), e["user_id"], F.lit(","), e["rating_a"].cast("string"), F.lit(","),
                           e["rating_b"].cast("string"), F.lit(")")),
    )
    return F.concat(F.lit("("), movie_a, F.lit(","), movie_b, F.lit(")\t["), F.array_join(entries, ", "), F.lit("]"))


def distance_text(dist: Column) -> Column:
    """A distance as written in state and report text; NULL becomes 2147483647."""
    return F.coalesce(dist, F.lit(NO_DISTANCE).cast("bigint")).cast("string")


def render_state(node: Column, dist: Column, path: Column, adj: Column) -> Column:
    """``node,dist.path|(dst,w), (dst,w);`` -- the saved graph state line."""
    entries = F.transform(adj, lambda e: F.concat(F.lit("("), e["dst"], F.lit(","), e["weight"].cast("string"), F.lit(")")))
    return F.concat(node, F.lit(","), distance_text(dist), F.lit("."), F.array_join(path, "-"), F.lit("|"),
                    F.array_join(entries, ", "), F.lit(";"))


def render_report(node: Column, dist: Column, path: Column) -> Column:
    """``(node,dist) n1-n2-n3`` -- the shortest-path report line; no route, no suffix."""
    head = F.concat(F.lit("("), node, F.lit(","), distance_text(dist), F.lit(")"))
    return F.when(F.size(path) > 0, F.concat(head, F.lit(" "), F.array_join(path, "-"))).otherwise(head)


def contains_any(text: Column, chars: str) -> Column:
    """True when ``text`` holds any of the characters in ``chars``."""
    cls = "".join("\\" + c if c in r"\^]-[" else c for c in chars)
    return text.rlike(f"[{cls}]")


def fail_if(df, condition: Column, message: Column | str):
    """Keep all rows, but fail the job when a row meets ``condition``.

    The check is a filter, so column pruning cannot drop it.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(condition, F.raise_error(msg)).otherwise(F.lit(True)))
