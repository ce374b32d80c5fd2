"""Which movie people also like who like a given set of movies."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.recommend import LIKED
from cograph.session import save_table, scratch_path

MIN_PERCENT = 3  # of the users who like any movie


def movie_rules(ratings: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row for every frequent set of movies and every movie in it, the ``consequent`` of the others.

    A set is frequent if ``min_percent`` percent of the users who like any
    movie like all of it.  ``confidence`` is the share of the users liking
    ``antecedent`` who like ``consequent`` too, ``lift`` how many times
    greater that is than the share among all users.

    Only movies that are frequent by themselves enter the search for larger
    sets, and their number does not grow with that of the users.
    """
    spark = ratings.sparkSession
    likes = (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isin(*LIKED))
             .groupBy("user_id").agg(F.collect_set("movie_id").alias("items")))
    likes = save_table(likes, scratch_path(spark, "likes"))
    users = likes.count()
    least = max(1, -(-min_percent * users // 100))
    # Half a user below the bound: rounding of the share can't move it.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(1, users)).fit(likes).freqItemsets
    sets = save_table(found.select(F.sort_array("items").alias("movies"), F.col("freq").alias("n_users")),
                      scratch_path(spark, "frequent-sets"))
    single = sets.where(F.size("movies") == 1).select(F.col("movies")[0].alias("consequent"), F.col("n_users").alias("n_consequent"))
    rules = (sets.where(F.size("movies") > 1).withColumn("consequent", F.explode("movies"))
             .withColumn("antecedent", F.array_remove("movies", F.col("consequent"))).drop("movies"))
    confidence = F.col("n_users") / F.col("n_antecedent")
    return (rules.join(sets.select(F.col("movies").alias("antecedent"), F.col("n_users").alias("n_antecedent")), "antecedent")
            .join(single, "consequent")
            .select("antecedent", "consequent", "n_users", confidence.alias("confidence"),
                    (confidence / (F.col("n_consequent") / F.lit(users))).alias("lift")))
