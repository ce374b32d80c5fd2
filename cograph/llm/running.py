"""Running totals over a whole table without sending it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.session import save_table, scratch_path

_ROW_BITS = 33


def with_running_totals(df: DataFrame, order: list, value: str) -> DataFrame:
    """``df`` plus ``row_before`` and ``total_before``: the rows, and the sum of ``value``, that precede each row.

    ``total`` is the sum over all rows.

    The rows are range-sorted by ``order`` and written once, so that every
    later step sees the same partitions even if an executor is lost.  Totals
    of whole partitions (one row each, a bounded table) give each partition's
    start; a window inside the partition adds the rest.  Rows equal under
    ``order`` get an arbitrary but fixed sequence.
    """
    # Partition number in the high bits, position within it in the low bits.
    tagged = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    saved = save_table(tagged, scratch_path(df.sparkSession, "running")).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    totals = saved.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
                           F.sum("_sum").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    in_row = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (saved.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(starts), "_part")
            .withColumn("row_before", F.col("_rows_before") + in_row)
            .withColumn("total_before", F.col("_sum_before") + F.col("_inside"))
            .drop("_part", "_row", "_rows_before", "_sum_before", "_inside"))
