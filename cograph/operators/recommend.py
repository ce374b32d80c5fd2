"""Movie recommendations from what the same people like.

Movies are similar when many of the users who like one of them like both.
Every movie a user likes votes for its nearest neighbours; the user gets the
movies with most votes among those they have not rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.operators.meetings import common_users
from cograph.session import save_table, scratch_path

LIKED = (4, 5)  # ratings that mean a user likes a movie


def liked_neighbours(liked: DataFrame, likers: DataFrame, k: int, min_common: int) -> DataFrame:
    """(movie_id, neighbour_id): each movie's ``k`` most similar movies, ties by id.

    ``liked`` is (user_id, movie_id) without repeats, ``likers`` the number of
    users per movie, ``n``.  Similarity is users liking both over users liking
    at least one; equal shares are equal doubles, so ties are exact.
    """
    common = (common_users(liked, min_common).toDF("a_movie_id", "b_movie_id", "both")
              .join(likers.select(F.col("movie_id").alias("a_movie_id"), F.col("n").alias("na")), "a_movie_id")
              .join(likers.select(F.col("movie_id").alias("b_movie_id"), F.col("n").alias("nb")), "b_movie_id"))
    share = F.col("both") / (F.col("na") + F.col("nb") - F.col("both"))
    sides = F.explode(F.array(F.struct(F.col("a_movie_id").alias("movie_id"), F.col("b_movie_id").alias("neighbour_id")),
                              F.struct(F.col("b_movie_id").alias("movie_id"), F.col("a_movie_id").alias("neighbour_id"))))
    nearest = Window.partitionBy("movie_id").orderBy(F.desc("share"), "neighbour_id")
    return (common.select(share.alias("share"), sides.alias("p")).select("share", "p.*")
            .withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k)
            .select("movie_id", "neighbour_id"))


def movie_recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10, neighbours: int = 20,
                          min_common: int = 3) -> DataFrame:
    """Up to ``k`` movies for every user that they have not rated.

    Only movies of the catalog count.  Order is by votes, then by the number
    of users who like the movie, then by id; users whose liked movies have no
    neighbours left to offer get no row.
    """
    spark = ratings.sparkSession
    catalog = movies.select("movie_id", "title")
    likes = F.max(F.coalesce(F.col("rating").isin(*LIKED), F.lit(False)))
    known = save_table(ratings.join(catalog, "movie_id", "left_semi").groupBy("user_id", "movie_id").agg(likes.alias("likes")),
                       scratch_path(spark, "known-movies"))
    liked = known.where("likes").select("user_id", "movie_id")
    likers = save_table(liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")), scratch_path(spark, "likers"))
    near = save_table(liked_neighbours(liked, likers, neighbours, min_common), scratch_path(spark, "liked-neighbours"))
    votes = (liked.join(near, "movie_id").groupBy("user_id", F.col("neighbour_id").alias("movie_id"))
             .agg(F.count(F.lit(1)).alias("votes"))
             .join(known.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.desc("votes"), F.desc("n"), "movie_id")
    return (votes.join(likers, "movie_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(catalog, "movie_id").select("user_id", "rank", "movie_id", "title", "votes"))


# The recommendations in SQL, over views ``ratings`` and ``movies``.
MOVIE_RECOMMENDATIONS_SQL = """
WITH known AS (SELECT user_id, movie_id, max(coalesce(rating IN (4, 5), false)) AS likes
               FROM ratings SEMI JOIN movies USING (movie_id) GROUP BY 1, 2),
liked AS (SELECT user_id, movie_id FROM known WHERE likes),
likers AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY 1),
common AS (SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_both
           FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
           GROUP BY 1, 2 HAVING count(*) >= 3),
near AS (SELECT c.movie_id, c.neighbour_id
         FROM common c JOIN likers a ON a.movie_id = c.movie_id JOIN likers b ON b.movie_id = c.neighbour_id
         QUALIFY row_number() OVER (PARTITION BY c.movie_id ORDER BY n_both / (a.n + b.n - n_both) DESC, neighbour_id) <= 20),
votes AS (SELECT user_id, neighbour_id AS movie_id, count(*) AS votes FROM liked JOIN near USING (movie_id) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, n DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, votes
FROM votes ANTI JOIN known USING (user_id, movie_id) JOIN likers USING (movie_id) JOIN movies USING (movie_id)
QUALIFY rank <= 10
"""
