"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes linearly over the course of training.
The integral of that schedule is the source's demand: its overall weight sets
how many words the source gives, and inverting the cumulative demand tells at
which moment of training each of its documents is due.  Sorting documents by
that position gives the training order.

A source gives at most ``limit`` copies of each document.  What a small source
cannot give is shared out among the others by weight.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.llm.running import with_running_totals
from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

# Weight at the start and at the end of training, handed to the sources in turn; the means are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (1.0, 3.0))
SHARE = 1.5      # words of the mix per word of the sources
LIMIT = 2        # copies of a document, at most
MIXED_ROUNDS = 2  # rounds that fill the gap before a target with documents of any size; then the smallest come first
FEW_SOURCES = 100_000  # up to so many, the table of sources is sent to every task instead of sorting documents by source
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = SHARE, limit: int = LIMIT) -> DataFrame:
    """(source, source_no, source_size, first, last, target) for (source, source_size), one row per source.

    Sources take the schedules in turn, by code point, null last.  Targets are
    in proportion to the mean weights and stop at ``limit`` times the source's
    size; the level of the others rises until the whole share is given out.
    """
    spark = sizes.sparkSession
    ranked = with_running_totals(sizes, [F.asc_nulls_last("source")], "source_size")
    turn = (F.col("row_before") % len(schedules) + 1).cast("int")
    pick = lambda i: F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), turn)
    table = save_table(ranked.select("source", F.col("row_before").alias("source_no"), "source_size", "total",
                                     pick(0).alias("first"), pick(1).alias("last")), scratch_path(spark, "sources"))
    weight, most = (F.col("first") + F.col("last")) / 2, F.col("source_size") * float(limit)
    level = 0.0
    while True:
        full = weight * F.lit(level) >= most
        row = table.agg(F.max("total").alias("total"), F.sum(F.when(full, most).otherwise(0.0)).alias("given"),
                        F.sum(F.when(full, 0.0).otherwise(weight)).alias("open")).first()
        if not row["open"]:
            break
        raised = (share * row["total"] - row["given"]) / row["open"]
        if raised <= level:
            break
        level = raised
    return table.drop("total").withColumn("target", F.least(weight * F.lit(level), most))


def due(part: Column, first: Column, last: Column) -> Column:
    """The moment (0 to 1) by which a source has given ``part`` (0 to 1) of its words.

    Solves ``first * t + (last - first) * t^2 / 2 = part * (first + last) / 2``.
    """
    root = F.sqrt(first * first + (last * last - first * first) * part)
    return part * (first + last) / F.greatest(first + root, F.lit(1e-12))


def _within_source(rows: DataFrame, order: list, value: str, per_source) -> DataFrame:
    """``rows`` plus ``before``: the sum of ``value`` over the source's earlier rows."""
    runs = with_running_totals(rows, [F.col("source_no"), *order], value)
    starts = runs.groupBy("source_no").agg(F.min("total_before").alias("_start"))
    return (runs.join(per_source(starts), "source_no").withColumn("before", F.col("total_before") - F.col("_start"))
            .drop("_start", "row_before", "total_before", "total"))


def _content() -> Column:
    """Tells rows apart that share a doc_id, or have none."""
    return F.xxhash64("text", "source")


def plan_mix(docs: DataFrame, schedules=SCHEDULES, share: float = SHARE, limit: int = LIMIT) -> DataFrame:
    """(doc_id, content, size, source_size, target, taken, positions), one row for every row of (doc_id, text, source).

    ``content`` is a hash of text and source, ``size`` the number of words (0 for null).  Each source's documents lie
    end to end in a fixed pseudo-random order, repeated ``limit`` times, and the
    mix takes the whole documents within the source's target; smaller ones then
    fill the gap before it until none fits any more.  ``positions`` holds a moment of training, 0 to 1,
    for each copy taken.  Documents without a source form a source of their
    own; repeated rows are documents of their own; an empty table gives an
    empty plan.
    """
    spark = docs.sparkSession
    sized = save_table(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                                   .cast("long").alias("size"), _content().alias("content")), scratch_path(spark, "sizes"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, share, limit)
    per_source = F.broadcast if targets.count() <= FEW_SOURCES else lambda table: table
    rows = (sized.join(per_source(targets.withColumnRenamed("source", "_of")), F.col("source").eqNullSafe(F.col("_of")))
            .drop("_of", "source").withColumn("mark", F.xxhash64("doc_id")))
    rows = _within_source(rows, ["mark", "doc_id", "content"], "size", per_source)
    begins = F.array(*[F.col("before") + F.col("source_size") * k for k in range(limit)])
    rows = rows.withColumn("begins", F.filter(begins, lambda b: b + F.col("size") <= F.col("target")).cast("array<double>"))
    for turn in count():
        rows = save_table(rows.drop("before"), scratch_path(spark, "mix"))
        gaps = rows.groupBy("source_no").agg(
            (F.first("target") - F.sum(F.col("size") * F.size("begins"))).alias("gap"))
        fits = (F.size("begins") < limit) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
        open_rows = rows.join(per_source(gaps), "source_no")
        if open_rows.where(fits).isEmpty():
            break
        # By size, a round leaves out only what no longer fits, so at most ``limit`` such rounds follow.
        first = F.size("begins") if turn < MIXED_ROUNDS else F.col("size")
        rows = _within_source(open_rows.withColumn("_fill", F.when(fits, F.col("size")).otherwise(0)),
                              [first, "mark", "doc_id", "content"], "_fill", per_source)
        more = (F.col("_fill") > 0) & (F.col("before") + F.col("_fill") <= F.col("gap"))
        extra = F.array(F.col("target") - F.col("gap") + F.col("before"))
        rows = rows.withColumn("begins", F.when(more, F.concat("begins", extra)).otherwise(F.col("begins"))).drop("_fill", "gap")
    middle = lambda b: (b + F.col("size") / 2) / F.greatest("target", F.lit(1.0))
    return rows.select("doc_id", "content", "size", "source_size", "target", (F.col("size") * F.size("begins")).alias("taken"),
                       F.transform("begins", lambda b: due(F.least(middle(b), F.lit(1.0)), F.col("first"), F.col("last")))
                       .alias("positions"))


def in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents the plan takes, each as often as it says, sorted by position.

    Keeps the columns of ``docs``.  Every row gets its own row of the plan,
    also if it has no ``doc_id`` or shares it with others.
    """
    same = Window.partitionBy("_row")
    nth = F.row_number().over(same.orderBy("_row"))
    # Structs are equal if they hold null in the same places.
    planned = save_table(plan.select(F.struct("doc_id", "content").alias("_row"), F.col("positions").alias("_positions"))
                         .withColumn("_nth", nth).withColumn("_rows", F.count(F.lit(1)).over(same)),
                         scratch_path(docs.sparkSession, "planned"))
    docs_by_row = docs.withColumn("_row", F.struct("doc_id", _content().alias("content")))
    rows = docs_by_row.join(planned.where("_rows = 1 and size(_positions) > 0").select("_row", "_positions"), "_row")
    copies = planned.where("_rows > 1").select("_row", "_nth", "_positions")
    if not copies.isEmpty():
        numbered = docs_by_row.join(copies.select("_row").distinct(), "_row", "left_semi").withColumn("_nth", nth)
        rows = rows.unionByName(numbered.join(copies, ["_row", "_nth"]).drop("_nth"))
    rows = rows.withColumn("_position", F.explode("_positions"))
    return rows.orderBy("_position", "doc_id").select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times the corpus, and when they are due."""
    return plan_mix(read_table(spark, tables_dir, "documents")).drop("content")
