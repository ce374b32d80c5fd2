"""Bounded-memory estimates over the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.ratings import user_self_pairs
from cograph.session import save_table, scratch_path
from cograph.sources.tables import counted_ratings


def approx_movie_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct raters per movie from a HyperLogLog++ sketch.

    With ``rsd = 0.01`` the sketch has 2^14 registers per movie; small
    counts are estimated by linear counting and are near exact.  Sketches
    are built per partition and merged, so memory stays fixed per movie.
    """
    return (ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est")))


def _pair_entries(counts: DataFrame) -> DataFrame:
    """Exact entries per movie pair over (user_id, movie_id, c) rows."""
    pairs = user_self_pairs(counts, ["movie_id", "c"], lambda a, b: a["movie_id"] < b["movie_id"])
    return (pairs.groupBy(F.col("a_movie_id").alias("movie_a"), F.col("b_movie_id").alias("movie_b"))
            .agg(F.sum(F.col("a_c") * F.col("b_c")).alias("c")))


def approx_corating_support(ratings: DataFrame, k: int = 100, seed_movies: int = 64) -> DataFrame:
    """The ``k`` heaviest movie pairs by co-rating entries, without pairing every movie.

    A pair's entries are ``sum_u c_ua * c_ub``, at most ``sum_u c_ua * t_u``
    where ``t_u`` is the largest count user ``u`` has for one movie.  Exact
    counts among the ``seed_movies`` most-rated movies give a lower bound on
    the k-th largest pair count; only movies whose own bound reaches it can be
    in a top pair, so pairs are built among those alone.  The returned counts
    are exact.
    """
    counts = save_table(counted_ratings(ratings).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c")),
                        scratch_path(ratings.sparkSession, "user-movie-counts"))
    most = counts.groupBy("user_id").agg(F.max("c").alias("t"))
    per_movie = counts.join(most, "user_id").groupBy("movie_id").agg(
        F.sum("c").alias("rows"), F.sum(F.col("c") * F.col("t")).alias("bound"))
    seeds = per_movie.orderBy(F.desc("rows"), "movie_id").limit(seed_movies).select("movie_id")
    seed_pairs = _pair_entries(counts.join(F.broadcast(seeds), "movie_id", "left_semi"))
    kth = seed_pairs.orderBy(F.desc("c")).limit(k).agg(F.min("c").alias("low"), F.count(F.lit(1)).alias("n")).first()
    low = int(kth["low"]) if kth["n"] == k else 0
    candidates = per_movie.where(F.col("bound") >= F.lit(low)).select("movie_id")
    exact = _pair_entries(counts.join(candidates, "movie_id", "left_semi"))
    top = exact.orderBy(F.desc("c"), "movie_a", "movie_b").limit(k)
    out = top.select("movie_a", "movie_b", F.col("c").cast("double").alias("est_entries"))
    return out
