"""A global 1-based ordinal without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row to a
single task.  Instead: sort with a range-partitioned ``orderBy`` (each
partition holds one key range, in order), tag rows with
``monotonically_increasing_id`` (partition index in the high bits, row
position in the low 33 bits), materialise once so the tags are stable, then
add to each row the number of rows in all earlier partitions.  The table of
per-partition counts has one row per partition, so it is small by
construction and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.session import save_table, scratch_path

_LOW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: list, name: str = "ordinal") -> DataFrame:
    """``df`` plus ``name``: each row's 1-based position under ``order``.

    ``order`` must be a total order over the rows (ties get arbitrary,
    distinct positions).
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    saved = save_table(tagged, scratch_path(spark, "ordinal"))
    part = F.shiftright(F.col("_rid"), 33)
    counts = saved.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = saved.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_before") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return out.withColumn(name, position.cast("bigint")).drop("_rid", "_part", "_before")
