"""The cheapest set of links that keeps everything connected.

Each round, every component picks its least link to another one, and the
components so joined become one.  Links are strictly ordered by weight and
ends, so the picks never form a cycle.  At least every second component
disappears per round; links within a component, and all but the least between
two components, are dropped, so the rounds shrink quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.session import save_table, scratch_path
from cograph.sources.tables import counted_edges


def _merged(picks: DataFrame) -> DataFrame:
    """(c, root): the least component that each component of the picks (c, other) is joined with."""
    spark = picks.sparkSession
    other = picks.select(F.col("c").alias("other"), F.col("other").alias("_back"))
    # Picks lead from component to component and end in two that picked each other; the lesser of those stays.
    up = picks.select("c", "other").join(other, "other").select(
        "c", F.when((F.col("_back") == F.col("c")) & (F.col("c") < F.col("other")), F.col("c")).otherwise(F.col("other")).alias("up"))
    while True:
        up = save_table(up, scratch_path(spark, "network-roots"))
        further = up.join(up.select(F.col("c").alias("up"), F.col("up").alias("_next")), "up")
        if further.where("_next != up").isEmpty():
            break
        up = further.select("c", F.col("_next").alias("up"))
    least = up.groupBy("up").agg(F.min("c").alias("root"))
    return up.join(least, "up").select("c", "root")


def cheapest_links(edges: DataFrame) -> DataFrame:
    """(src, dst, weight, component) of the links that connect whatever the edges connect at the least total weight.

    Edges count in both directions; of several between two vertices the least
    weight counts, and self-loops don't.  A link is chosen exactly if no links
    before it, by weight, ``src`` and ``dst``, connect its ends; ``src`` is the
    lesser end.  ``component`` is the least vertex connected with it.
    """
    spark = edges.sparkSession
    save = lambda df: save_table(df, scratch_path(spark, "network"))
    links = save(counted_edges(edges).where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                 .agg(F.min("weight").alias("weight")).select(F.col("a").alias("ca"), F.col("b").alias("cb"), "weight", "a", "b"))
    chosen = None
    while not links.isEmpty():
        ends = links.select("ca", "cb", "weight", "a", "b").unionByName(
            links.select(F.col("cb").alias("ca"), F.col("ca").alias("cb"), "weight", "a", "b"))
        picks = save(ends.groupBy(F.col("ca").alias("c")).agg(F.min(F.struct("weight", "a", "b", "cb")).alias("pick"))
                     .select("c", "pick.weight", "pick.a", "pick.b", F.col("pick.cb").alias("other")))
        roots = save(_merged(picks))
        new = picks.select("weight", "a", "b", F.col("c").alias("component"))
        new = new.groupBy("weight", "a", "b").agg(F.min("component").alias("component"))  # two components may pick one link
        chosen = save((new if chosen is None else chosen.unionByName(new))
                      .join(roots.withColumnRenamed("c", "component"), "component", "left")
                      .select("weight", "a", "b", F.coalesce("root", "component").alias("component")))
        side = lambda c: roots.select(F.col("c").alias(c), F.col("root").alias(f"_{c}"))
        links = save(links.join(side("ca"), "ca").join(side("cb"), "cb").where("_ca != _cb")
                     .groupBy(F.least("_ca", "_cb").alias("ca"), F.greatest("_ca", "_cb").alias("cb"))
                     .agg(F.min(F.struct("weight", "a", "b")).alias("link")).select("ca", "cb", "link.*"))
    if chosen is None:
        return links.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight", F.col("ca").alias("component"))
    return chosen.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight", "component")
