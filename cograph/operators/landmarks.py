"""Many distance questions answered from a few landmarks.

Distances from and to each landmark are found once, all landmarks in the same
relaxation rounds.  By the triangle inequality they bracket the distance
between any two vertices, so a trip costs a lookup instead of a search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.paths import distances_from_each
from cograph.sources.tables import counted_edges


def landmark_distances(edges: DataFrame, landmarks: list[str]) -> DataFrame:
    """(node, away, back): for every vertex connected with a landmark its distances from and to each of them.

    Both arrays follow ``landmarks`` and hold null where there is no path.
    Fails on a negative cycle that a landmark reaches or that leads to one.
    """
    edges = counted_edges(edges)
    turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    both = (distances_from_each(edges, landmarks).withColumn("leaves", F.lit(True))
            .unionByName(distances_from_each(turned, landmarks).withColumn("leaves", F.lit(False))))
    pick = lambda leaves: F.array(*[F.min(F.when((F.col("start") == h) & (F.col("leaves") == leaves), F.col("dist"))) for h in landmarks])
    return both.groupBy("node").agg(pick(True).alias("away"), pick(False).alias("back"))


def bracket_trips(trips: DataFrame, distances: DataFrame, landmarks: list[str]) -> DataFrame:
    """(start, target, n_trips, lower, upper, hub) for each distinct trip of (start, target).

    The distance lies between ``lower`` and ``upper``, the length of the way
    over ``hub``.  Trips without a target are left out.  A bound that no
    landmark gives is null.
    """
    side = lambda end: distances.select(F.col("node").alias(end), F.col("away").alias(f"_{end}_away"), F.col("back").alias(f"_{end}_back"))
    asked = trips.where("target is not null").groupBy("start", "target").agg(F.count(F.lit(1)).alias("n_trips"))
    known = asked.join(side("start"), "start", "left").join(side("target"), "target", "left")
    less = lambda a, b: F.zip_with(a, b, lambda x, y: x - y)
    over = F.zip_with("_start_back", "_target_away", lambda x, y: x + y)
    under = F.concat(less("_start_back", "_target_back"), less("_target_away", "_start_away"))
    names = F.array(*[F.lit(h) for h in landmarks])
    return (known.withColumn("_over", over).withColumn("upper", F.array_min("_over"))
            .select("start", "target", "n_trips", F.array_max(under).alias("lower"), "upper",
                    F.get(names, (F.array_position("_over", F.col("upper")) - 1).cast("int")).alias("hub")))
