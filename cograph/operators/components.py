"""Strongly connected components as DataFrame rounds.

Vertices are numbered in random order, well connected ones first.  Each sweep carries two labels along
the edges until nothing changes: the least number that reaches a vertex, and
the least number it reaches.  Where both are the same number, that vertex and
this one reach each other: its whole component is found.  All vertices of one
component always carry equal labels, so edges between different labels are
cut before the next sweep.  Random numbers keep the sweeps few on any graph;
low numbers for well connected vertices mostly settle the largest component
in the first one.

Vertices without an incoming or without an outgoing edge are components of
their own and drop out before each sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.order import with_ordinal
from cograph.operators.paths import least_label
from cograph.session import save_table, scratch_path
from cograph.sources.tables import counted_edges


def _labels(links: DataFrame) -> DataFrame:
    """(node, low, high): the least node that reaches each node of (src, dst), and the least it reaches.

    Both come from one search, in which every node stands twice: as ``2 * node``
    along the edges, and as ``2 * node + 1`` against them.
    """
    twice = lambda src, dst, side: F.struct((2 * F.col(src) + side).alias("src"), (2 * F.col(dst) + side).alias("dst"))
    both = links.select(F.inline(F.array(twice("src", "dst", 0), twice("dst", "src", 1))))
    own = both.select(F.col("src").alias("node")).union(both.select("dst")).distinct()
    found = least_label(both, own.select("node", F.shiftright("node", 1).alias("label")), "component-labels")
    side = lambda i: F.min(F.when(F.col("node") % 2 == i, F.col("label")))
    return found.groupBy(F.shiftright("node", 1).alias("no")).agg(side(0).alias("low"), side(1).alias("high")).withColumnRenamed("no", "node")


def _between(links: DataFrame, ends: DataFrame, *same: str) -> DataFrame:
    """The links whose two ends are in ``ends`` (node, ...) and agree in the columns ``same``."""
    side = lambda end: ends.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in same])
    joined = links.join(side("src"), "src").join(side("dst"), "dst")
    for c in same:
        joined = joined.where(F.col(f"src_{c}") == F.col(f"dst_{c}"))
    return joined.select("src", "dst")


def strong_components(edges: DataFrame) -> DataFrame:
    """(node, component, size): vertices that reach each other share a component.

    ``component`` is the least vertex id in it, in binary order.
    """
    spark = edges.sparkSession
    links = counted_edges(edges).select("src", "dst").distinct()
    other = (F.col("src") != F.col("dst")).cast("int")
    ends = F.explode(F.array(F.struct(F.col("src").alias("node"), other.alias("out"), F.lit(0).alias("into")),
                             F.struct(F.col("dst").alias("node"), F.lit(0).alias("out"), other.alias("into"))))
    degrees = links.select(ends.alias("e")).groupBy("e.node").agg(F.least(F.sum("e.out"), F.sum("e.into")).alias("through"))
    degrees = save_table(degrees, scratch_path(spark, "vertex-degrees"))  # sorting reads its input twice
    order = [F.desc(F.floor(F.log2(F.col("through") + 1))), F.xxhash64("node"), F.col("node")]
    numbered = save_table(with_ordinal(degrees, order, "no").select("node", "no"), scratch_path(spark, "numbered-vertices"))
    code = lambda end: numbered.select(F.col("node").alias(end), F.col("no").alias(f"{end}_no"))
    links = (links.where("src != dst").join(code("src"), "src").join(code("dst"), "dst")
             .select(F.col("src_no").alias("src"), F.col("dst_no").alias("dst")))
    found = None
    while True:
        links = save_table(links, scratch_path(spark, "component-links"))
        passed = links.select(F.col("src").alias("node")).intersect(links.select(F.col("dst").alias("node")))
        links = save_table(_between(links, passed), scratch_path(spark, "component-links"))
        if not links.head(1):
            break
        labels = save_table(_labels(links), scratch_path(spark, "component-labels"))
        settled = labels.where("low = high").select(F.col("node").alias("no"), F.col("low").alias("root"))
        found = settled if found is None else found.unionByName(settled)
        links = _between(links, labels.where("low != high"), "low", "high")
    if found is None:
        return numbered.select("node", F.col("node").alias("component"), F.lit(1).cast("bigint").alias("size"))
    placed = numbered.join(found, "no", "left").withColumn("root", F.coalesce("root", "no"))
    placed = save_table(placed.select("node", "root"), scratch_path(spark, "components"))
    groups = placed.groupBy("root").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return placed.join(groups, "root").select("node", "component", "size")
