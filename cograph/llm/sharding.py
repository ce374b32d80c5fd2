"""Contiguous shards of near-equal byte size.

Documents keep a given order.  A global prefix sum of their sizes, built from
per-partition totals, is cut at equal byte targets: shard ``s`` takes the
documents whose middle byte lies in the ``s``-th of ``n`` equal stretches, so
shards differ by at most about one document, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.running import with_running_totals
from cograph.sources.tables import read_table

SHARDS = 8


def stored_size(text: Column) -> Column:
    """Bytes a document takes: its UTF-8 text (none for null) and one separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(sized: DataFrame, order: list, shards: int = SHARDS) -> DataFrame:
    """``sized`` (with a ``size`` column) plus ``shard`` and ``slot``.

    ``slot`` counts from 0 within the shard in the given order.  An empty
    table gives an empty result; with fewer documents than shards, or one
    document above a shard's share, some shards stay empty.  Equal order keys
    and repeated rows each get a slot of their own.
    """
    placed = with_running_totals(sized, order, "size")
    middle = F.col("total_before") + F.col("size") / 2
    placed = placed.withColumn("shard", F.floor(middle * shards / F.col("total")).cast("int"))
    starts = placed.groupBy("shard").agg(F.min("row_before").alias("_first"))
    return (placed.join(F.broadcast(starts), "shard")
            .withColumn("slot", F.col("row_before") - F.col("_first"))
            .drop("_first", "row_before", "total_before", "total"))


def shard_in_order(docs: DataFrame, order: list[Column], shards: int = SHARDS) -> DataFrame:
    """``docs`` plus ``shard``, cut in the given order without moving a text.

    Contiguous shards are ranges of the order, so the first key of each shard
    (at most ``shards`` rows) is enough to place every document where it lies.
    Documents with equal keys stay in one shard.  Needs the column ``text``
    and what ``order`` reads; other columns pass through.
    """
    names = [f"k{i}" for i in range(len(order))]
    keys = docs.select(*[c.alias(k) for c, k in zip(order, names)], stored_size(F.col("text")).alias("size"))
    cuts = (assign_shards(keys, names, shards).groupBy("shard")
            .agg(F.min(F.struct(*names)).alias("start")).orderBy(F.desc("shard")).collect())
    kinds = [keys.schema[k].dataType for k in names]
    here = F.struct(*[c.alias(k) for c, k in zip(order, names)])
    starts = [F.struct(*[F.lit(v).cast(t).alias(k) for v, t, k in zip(cut["start"], kinds, names)]) for cut in cuts]
    placed = [F.when(here >= start, F.lit(cut["shard"])) for start, cut in zip(starts, cuts)]
    return docs.withColumn("shard", F.coalesce(*placed, F.lit(0)))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents into eight contiguous shards of near-equal bytes, by ascending doc_id."""
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", stored_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(sized, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
