"""Co-rating operators: histories, movie pairs per user and pair statistics.

Input is a rating log ``(user_id, movie_id, rating, ...)``.  Rows with a NULL
movie or rating are skipped; everything else counts as given -- repeated
rows, re-ratings and out-of-range ratings.  Ids are compared byte for byte.

Pairing is quadratic per user.  Jobs that return every pair of every user join
with ``user_self_pairs``, those that sum up or list per pair of movies use
``per_pair`` (both in ``meetings``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.operators.meetings import Pairs, common_users, per_pair, user_self_pairs
from cograph.sources.tables import counted_ratings

def rating_entries(ratings: DataFrame) -> DataFrame:
    """Each counted rating keyed by user, with ``entry = (movie_id, rating)``."""
    return counted_ratings(ratings).select(
        "user_id", F.struct("movie_id", "rating").alias("entry"))


def histories_from_entries(rows: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating)`` rows to one sorted history per user.

    The list keeps repeats and is sorted by movie then rating.  Lists never
    shrink, so map-side partial collection would only add work: rows are
    shuffled by user first and collected after the exchange.
    """
    return (rows.repartition("user_id").groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("history"))
            .withColumn("n_ratings", F.size("history").cast("bigint")))


def user_histories(ratings: DataFrame) -> DataFrame:
    """One row per user: every counted rating as a sorted ``history`` list."""
    return histories_from_entries(counted_ratings(ratings))


def pairs_from_rows(rows: DataFrame) -> DataFrame:
    """All-pairs rule over ``(user_id, movie_id, rating)`` rows.

    Any two rows of a user with different movies give one entry, oriented so
    ``movie_a < movie_b``; repeats multiply entries.
    """
    pairs = user_self_pairs(rows, ["movie_id", "rating"], lambda a, b: a["movie_id"] < b["movie_id"])
    return pairs.select(
        "user_id",
        F.col("a_movie_id").alias("movie_a"), F.col("b_movie_id").alias("movie_b"),
        F.col("a_rating").alias("rating_a"), F.col("b_rating").alias("rating_b"),
    )


def item_pairs(ratings: DataFrame) -> DataFrame:
    """Every unordered pair of different movies a user rated, with both ratings."""
    return pairs_from_rows(counted_ratings(ratings))


def positional_pairs_from_rows(rows: DataFrame) -> DataFrame:
    """The original pairing rule over ``(user_id, movie_id, rating)`` rows.

    Per user the rows are sorted by movie then rating and numbered from 0;
    only even positions are kept, and kept positions ``i != j`` with
    ``j != 0`` give the entry (movie at i, movie at j).  Equal rows are
    interchangeable, so the rule is computed on distinct (movie, rating)
    keys with counts: a key holding positions ``[s, s + c)`` keeps ``k`` even
    ones, ``k'`` of them other than 0, and key pair ``(A, B)`` yields
    ``k_A * k'_B`` entries, or ``k'_A * (k_A - 1)`` when ``A = B``.  The
    per-user window runs over distinct keys only, which the movie catalog
    bounds, never over a user's raw rows.
    """
    keys = rows.groupBy("user_id", "movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    before = Window.partitionBy("user_id").orderBy("movie_id", "rating").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("c").over(before), F.lit(0))
    placed = keys.select("user_id", "movie_id", "rating", "c", start.alias("s"))
    first_even = F.col("s") + F.pmod(F.col("s"), F.lit(2))
    last = F.col("s") + F.col("c") - 1
    kept = F.when(last >= first_even, F.floor((last - first_even) / 2) + 1).otherwise(F.lit(0)).cast("long")
    kept_keys = (placed.select("user_id", "movie_id", "rating", kept.alias("k"),
                               (kept - F.when(F.col("s") == 0, 1).otherwise(0)).alias("kj"))
                 .where(F.col("k") > 0))
    pairs = user_self_pairs(kept_keys, ["movie_id", "rating", "k", "kj"])
    same = (F.col("a_movie_id") == F.col("b_movie_id")) & (F.col("a_rating") == F.col("b_rating"))
    times = F.when(same, F.col("a_kj") * (F.col("a_k") - 1)).otherwise(F.col("a_k") * F.col("b_kj"))
    return (pairs.where(times > 0)
            .select("user_id",
                    F.col("a_movie_id").alias("movie_a"), F.col("b_movie_id").alias("movie_b"),
                    F.col("a_rating").alias("rating_a"), F.col("b_rating").alias("rating_b"),
                    F.explode(F.sequence(F.lit(1), times.cast("int"))).alias("_copy"))
            .drop("_copy"))


def positional_item_pairs(ratings: DataFrame) -> DataFrame:
    """Movie pairs per user by the original even-position, asymmetric rule."""
    return positional_pairs_from_rows(counted_ratings(ratings))


def corating_lists_from_pairs(pairs: DataFrame) -> DataFrame:
    """One row per movie pair: every (user, rating_a, rating_b) entry, sorted.

    Entries are shuffled by pair and collected after the exchange (partial
    lists would not be smaller than the entries they hold).
    """
    return (pairs.repartition("movie_a", "movie_b").groupBy("movie_a", "movie_b")
            .agg(F.sort_array(F.collect_list(F.struct("user_id", "rating_a", "rating_b"))).alias("raters"))
            .withColumn("n_raters", F.size("raters").cast("bigint")))


def corating_lists_from_rows(rows: DataFrame) -> DataFrame:
    """``corating_lists_from_pairs(pairs_from_rows(rows))``, put together where each pair's ratings meet."""
    return per_pair(rows.select("user_id", "movie_id", F.col("rating").alias("value")), _raters,
                    "raters array<struct<user_id:string,rating_a:int,rating_b:int>>, n_raters bigint", in_order=True)


def _raters(pairs: Pairs) -> dict[str, pa.Array]:
    entries = pa.StructArray.from_arrays([pairs.user.take(pa.array(pairs.row)), pa.array(pairs.a_value), pa.array(pairs.b_value)],
                                         ["user_id", "rating_a", "rating_b"])
    offsets = pa.array(np.append(pairs.starts, len(pairs.row)), pa.int32())
    return {"raters": pa.ListArray.from_arrays(offsets, entries), "n_raters": pa.array(pairs.sizes())}


def corating_lists(ratings: DataFrame) -> DataFrame:
    """For every pair of movies, the users who rated both with both ratings."""
    return corating_lists_from_rows(counted_ratings(ratings))


def _user_movie_counts(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, c): how many counted rows a user has for a movie."""
    return counted_ratings(ratings).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))


def corating_support(ratings: DataFrame) -> DataFrame:
    """Per movie pair: distinct users who rated both and co-rating entries.

    Repeats are folded first: a user with ``c_a`` rows of movie a and
    ``c_b`` of b gives ``c_a * c_b`` entries, so the pairing runs over
    distinct (user, movie) keys.
    """
    return per_pair(_user_movie_counts(ratings).withColumnRenamed("c", "value"), _support, "n_users bigint, n_entries bigint")


def _support(pairs: Pairs) -> dict[str, pa.Array]:
    return {"n_users": pa.array(pairs.sizes()), "n_entries": pa.array(pairs.total(pairs.a_value * pairs.b_value))}


def pair_load_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies and the entries the all-pairs rule yields.

    ``n_pairs = (n(n-1) - sum_m c_m(c_m-1)) / 2``, computed without pairing.
    """
    per_user = (_user_movie_counts(ratings).groupBy("user_id")
                .agg(F.sum("c").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"),
                     F.sum(F.col("c") * (F.col("c") - 1)).alias("_same")))
    n = F.col("n_ratings")
    return per_user.select(
        "user_id", n.cast("bigint").alias("n_ratings"), F.col("n_movies").cast("bigint"),
        ((n * (n - 1) - F.col("_same")) / 2).cast("bigint").alias("n_pairs"))


def pair_user_counts(ratings: DataFrame) -> DataFrame:
    """Per movie pair (a < b): the number of distinct users who rated both."""
    return common_users(_user_movie_counts(ratings).select("user_id", "movie_id"))


def top_corating_pairs(ratings: DataFrame, k: int = 100, seed_movies: int = 64) -> DataFrame:
    """The ``k`` movie pairs rated together by the most distinct users.

    A pair's distinct co-raters cannot exceed either movie's distinct raters.
    Exact counts among the ``seed_movies`` most-rated movies give a lower
    bound ``L`` on the k-th best count, so only movies with at least ``L``
    raters are paired; the result is exact, ties included.  Ranking uses a
    distributed top-k (``orderBy().limit(k)``), so the numbering window below
    sees at most ``k`` rows.
    """
    keys = _user_movie_counts(ratings).select("user_id", "movie_id")
    raters = keys.groupBy("movie_id").agg(F.count(F.lit(1)).alias("u"))
    seeds = raters.orderBy(F.desc("u"), "movie_id").limit(seed_movies).select("movie_id")
    seed_counts = common_users(keys.join(F.broadcast(seeds), "movie_id", "left_semi"))
    kth = (seed_counts.orderBy(F.desc("n_users")).limit(k)
           .agg(F.min("n_users").alias("low"), F.count(F.lit(1)).alias("n")).first())
    low = int(kth["low"]) if kth["n"] == k else 0
    candidates = raters.where(F.col("u") >= F.lit(low)).select("movie_id")
    counts = common_users(keys.join(candidates, "movie_id", "left_semi"))
    top = counts.orderBy(F.desc("n_users"), "movie_a", "movie_b").limit(k)
    ranked = Window.orderBy(F.desc("n_users"), "movie_a", "movie_b")
    return top.select(F.row_number().over(ranked).alias("rank"), "movie_a", "movie_b",
                      F.col("n_users").cast("bigint"))


# Oracle for the all-pairs co-rating lists, over a view ``ratings``.
CORATING_LISTS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       list({'user_id': a.user_id, 'rating_a': a.rating, 'rating_b': b.rating}
            ORDER BY a.user_id, a.rating, b.rating) AS raters,
       count(*) AS n_raters
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2
"""

# Oracle for the user histories, over a view ``ratings``.
USER_HISTORIES_SQL = """
SELECT user_id,
       list({'movie_id': movie_id, 'rating': rating} ORDER BY movie_id, rating) AS history,
       count(*) AS n_ratings
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id
"""

# Oracle for the rating entries, over a view ``ratings``.
RATING_ENTRIES_SQL = """
SELECT user_id, {'movie_id': movie_id, 'rating': rating} AS entry
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
"""

# Oracle for the all-pairs entries, over a view ``ratings``.
ITEM_PAIRS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS rating_a, b.rating AS rating_b
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""

# Oracle for the positional pairing rule, over a view ``ratings``.
POSITIONAL_ITEM_PAIRS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating) - 1 AS pos FROM r) t
  WHERE pos % 2 = 0)
SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS rating_a, b.rating AS rating_b
FROM kept a JOIN kept b ON a.user_id = b.user_id AND b.pos > 0 AND a.pos <> b.pos
"""

# Oracle for the pair support counts, over a view ``ratings``.
CORATING_SUPPORT_SQL = """
WITH r AS (SELECT user_id, movie_id FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       count(DISTINCT a.user_id) AS n_users, count(*) AS n_entries
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2
"""

# Oracle for the per-user pair load, over a view ``ratings``.
PAIR_LOAD_PER_USER_SQL = """
WITH c AS (SELECT user_id, movie_id, count(*) AS c FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2)
SELECT user_id, CAST(sum(c) AS BIGINT) AS n_ratings, count(*) AS n_movies,
       CAST((sum(c) * (sum(c) - 1) - sum(c * (c - 1))) / 2 AS BIGINT) AS n_pairs
FROM c GROUP BY user_id
"""

# Oracle for the 100 pairs with most distinct co-raters, over a view ``ratings``.
TOP_CORATING_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_users
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, movie_a, movie_b) AS INTEGER) AS rank,
       movie_a, movie_b, n_users
FROM p QUALIFY rank <= 100
"""
