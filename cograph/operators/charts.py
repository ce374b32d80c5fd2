"""Charts of the best-rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.sources.tables import usable_ratings

NO_GENRE = "(no genres listed)"


def genre_charts(ratings: DataFrame, movies: DataFrame, k: int = 10, min_users: int = 10) -> DataFrame:
    """The ``k`` best-rated movies of every genre of the catalog.

    A user counts once for a movie, with their latest rating: by ``rated_at``
    (null is earliest), then ``ingested_at``, then the larger rating.  Movies
    rated by fewer than ``min_users`` users are left out.  Order is by mean
    rating, then by the number of users, then by id.

    Ratings are reduced to one row per movie before they meet the catalog, so
    a popular movie is never one task's work.
    """
    latest = F.max(F.struct("rated_at", "ingested_at", "rating"))
    means = (usable_ratings(ratings).groupBy("user_id", "movie_id").agg(latest["rating"].alias("rating"))
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating"))
             .where(F.col("n_users") >= min_users))
    genres = F.array_except(F.array_distinct(F.split("genres", r"\|")), F.array(F.lit(""), F.lit(NO_GENRE)))
    best = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("n_users"), "movie_id")
    return (means.join(movies.select("movie_id", "title", F.explode(genres).alias("genre")), "movie_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("genre", "rank", "movie_id", "title", "n_users", "mean_rating"))


# The charts in SQL, over views ``ratings`` and ``movies``.
GENRE_CHARTS_SQL = """
WITH latest AS (SELECT movie_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5 AND movie_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                                           ORDER BY rated_at DESC NULLS LAST, ingested_at DESC, rating DESC) = 1),
means AS (SELECT movie_id, count(*) AS n_users, avg(rating) AS mean_rating FROM latest GROUP BY 1 HAVING count(*) >= 10),
genres AS (SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_users DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_users, mean_rating
FROM means JOIN genres USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)')
QUALIFY rank <= 10
"""
