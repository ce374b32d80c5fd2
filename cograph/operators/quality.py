"""Checks and clean-ups of the typed rating log against the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ratings_validate(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row, unchanged, with the first problem found (NULL when clean).

    Problems, in order: ``movie_missing``, ``movie_unknown`` (no catalog id
    equals it byte for byte), ``rating_missing``, ``rating_range`` (outside
    1..5), ``time_missing``.  The catalog is one bounded table; adaptive
    execution broadcasts it when its measured size allows.
    """
    known = movies.select("movie_id", F.lit(True).alias("_known")).distinct()
    joined = ratings.join(known, "movie_id", "left")
    problem = (F.when(F.col("movie_id").isNull(), F.lit("movie_missing"))
               .when(F.col("_known").isNull(), F.lit("movie_unknown"))
               .when(F.col("rating").isNull(), F.lit("rating_missing"))
               .when(~F.col("rating").between(1, 5), F.lit("rating_range"))
               .when(F.col("rated_at").isNull(), F.lit("time_missing")))
    return joined.select("user_id", "movie_id", "rating", "rated_at", "ingested_at", problem.alias("problem"))


def ratings_latest(ratings: DataFrame) -> DataFrame:
    """Each user's current row per movie.

    The latest ``rated_at`` wins (NULL counts as earliest), then the latest
    ``ingested_at``, then the larger rating.  ``max`` over a struct in that
    field order does this in one partially aggregated grouping.
    """
    pick = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_p")
    return (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id").agg(pick)
            .select("user_id", "movie_id", "_p.rating", "_p.rated_at", "_p.ingested_at"))


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids in the log that the catalog lacks, with row and user counts."""
    rows = ratings.where(F.col("movie_id").isNotNull()).join(movies.select("movie_id"), "movie_id", "left_anti")
    return rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.countDistinct("user_id").alias("n_users"))


# Oracle for the validation labels, over views ``ratings`` and ``movies``.
RATINGS_VALIDATE_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.ingested_at,
  CASE WHEN r.movie_id IS NULL THEN 'movie_missing'
       WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'movie_unknown'
       WHEN r.rating IS NULL THEN 'rating_missing'
       WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_range'
       WHEN r.rated_at IS NULL THEN 'time_missing' END AS problem
FROM ratings r
"""

# Oracle for the latest rating per user and movie, over a view ``ratings``.
RATINGS_LATEST_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
            ORDER BY rated_at DESC NULLS LAST, ingested_at DESC, rating DESC) AS rn
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL) t
WHERE rn = 1
"""

# Oracle for the unknown movie ids, over views ``ratings`` and ``movies``.
UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""
