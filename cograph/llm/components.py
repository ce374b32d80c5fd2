"""Connected components of an undirected graph, for any size of component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.session import save_table, scratch_path


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """(u, m): each vertex with the least of itself and its neighbours in (u, v)."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every vertex of the links (a, b); ``root`` is the component's least vertex.

    Alternating star contraction: each round links every vertex's larger
    neighbours, then its smaller ones, to its least neighbour, until only
    stars are left; that takes a logarithmic number of rounds.  Minima are
    combined before the shuffle and no neighbour list is ever collected, so a
    vertex may have any number of neighbours.  Each round is written to the
    shared work folder.  No links give no rows.
    """
    spark = links.sparkSession
    edges = save_table(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .where("u != v").distinct(), scratch_path(spark, "links"))
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _least_neighbour(large)
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = save_table(small, scratch_path(spark, "links"))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select("v", "v").distinct().toDF("node", "root"))
        seen = state
