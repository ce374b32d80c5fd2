"""Communities of movies that the same people like.

Two movies are linked by the number of users who like both.  A grouping scores
the share of link weight inside its groups less the share expected if the same
weights were linked by chance.  Each movie starts alone; in every round half of
the movies may move to the neighbouring group that raises the score most.  When
moves no longer help, each group becomes one vertex and the rounds go on with
whole groups, until the score stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.meetings import common_users
from cograph.operators.recommend import LIKED
from cograph.session import save_table, scratch_path

MIN_COMMON = 3    # users who must like both movies of a link
MIN_RISE = 1e-3   # of the score; rounds that gain less end


def _score(links: DataFrame, groups: DataFrame, total: float) -> float:
    """The share of link weight within groups, less that expected by chance."""
    ends = [groups.select(F.col("node").alias(n), F.col("grp").alias(f"{n}_grp")) for n in ("a", "b")]
    inside = (links.join(ends[0], "a").join(ends[1], "b").where("a_grp = b_grp").agg(F.sum("weight").alias("w")).first()["w"] or 0) / total
    chance = groups.groupBy("grp").agg(F.sum("strength").alias("s")).agg(F.sum((F.col("s") / total) ** 2).alias("c")).first()["c"]
    return inside - chance


def _moved(links: DataFrame, groups: DataFrame, total: float, turn: int) -> DataFrame:
    """The groups after every second node took the best place it can find.

    Of two single nodes only the greater may join the other, so that they don't swap places.
    """
    may_move = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
    sizes = groups.groupBy("grp").agg(F.sum("strength").alias("size"), (F.count(F.lit(1)) == 1).alias("single"))
    places = (links.where("a != b").join(groups.where(may_move).select(F.col("node").alias("a")), "a")
              .join(groups.select(F.col("node").alias("b"), "grp"), "b")
              .select(F.col("a").alias("node"), "grp", "weight")
              .unionByName(groups.where(may_move).select("node", "grp", F.lit(0).cast("long").alias("weight")))
              .groupBy("node", "grp").agg(F.sum("weight").alias("weight")))
    own = (groups.join(sizes.select("grp", F.col("single").alias("alone")), "grp")
           .select("node", "strength", "alone", F.col("grp").alias("old")))
    others = F.col("size") - F.when(F.col("grp") == F.col("old"), F.col("strength")).otherwise(0)
    gain = F.round(F.col("weight") - F.col("strength") * others / total, 6)
    best = (places.join(own, "node").join(sizes, "grp").where("not (alone and single and grp > old)")
            .groupBy("node").agg(F.max_by("grp", F.struct(gain, F.col("grp") == F.col("old"), "grp")).alias("new")))
    return groups.join(best, "node", "left").select("node", "strength", F.coalesce("new", "grp").alias("grp"))


def communities(links: DataFrame) -> DataFrame:
    """(node, community) for all nodes of the links (a, b, weight), each pair given once; named by the least node within."""
    spark = links.sparkSession
    save = lambda df: save_table(df, scratch_path(spark, "communities"))
    links = save(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
    total = float(links.agg(F.sum("weight").alias("w")).first()["w"] or 1)
    member = links.select("a").distinct().select(F.col("a").alias("node"), F.col("a").alias("community"))
    reached = None
    while True:
        groups = save(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength")).withColumn("grp", F.col("node")))
        if groups.isEmpty():
            return member
        score = first = _score(links, groups, total)
        turn = idle = 0
        while idle < 2:
            moved = save(_moved(links, groups, total, turn))
            new = _score(links, moved, total)
            idle = 0 if new > score + MIN_RISE else idle + 1
            if new > score:
                groups, score = moved, new
            turn += 1
        if reached is not None and score <= first:
            break
        reached = score
        into = groups.groupBy("grp").agg(F.min("node").alias("name")).join(groups.select("node", "grp"), "grp").select("node", "name")
        member = save(member.join(into.withColumnRenamed("node", "community"), "community").select("node", F.col("name").alias("community")))
        ends = [into.select(F.col("node").alias(n), F.col("name").alias(f"new_{n}")) for n in ("a", "b")]
        links = save(links.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                     .agg(F.sum("weight").alias("weight")))
    return member


def movie_communities(ratings: DataFrame, min_common: int = MIN_COMMON) -> DataFrame:
    """(movie_id, community, n_movies) for every movie that somebody likes.

    ``community`` is the least movie id of the group.  Movies that no
    ``min_common`` users like together with another one are groups of their own.
    """
    spark = ratings.sparkSession
    liked = save_table(ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isin(*LIKED)).select("user_id", "movie_id").distinct(),
                       scratch_path(spark, "liked"))
    links = common_users(liked, min_common).toDF("a", "b", "weight")
    found = communities(links).withColumnRenamed("node", "movie_id")
    out = save_table(liked.select("movie_id").distinct().join(found, "movie_id", "left")
                     .withColumn("community", F.coalesce("community", "movie_id")), scratch_path(spark, "movie-communities"))
    return out.join(out.groupBy("community").agg(F.count(F.lit(1)).alias("n_movies")), "community").select("movie_id", "community", "n_movies")
