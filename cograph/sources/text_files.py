"""Reading raw text files as lines and writing text outputs.

``read_text_lines`` turns files on disk into the ``(path, offset, line)``
shape the parsers take; large files are read in several pieces at once.

``write_sorted_text`` writes one text line per row in a global order: a range
partitioned sort, so part files hold consecutive key ranges and are named in
key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, subfolders included, with its file and byte offset.

    ``path`` of a row is the file's name relative to the folder.  Only a
    newline byte ends a line, so a carriage return before it stays part of the
    line.  A line belongs to the split in which it begins; its offset is the
    bytes of all earlier splits of the file plus those of earlier lines in its
    own, so the result does not depend on how files are split.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getRawPath()
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
             .select(file.alias("file"), start.alias("start"), F.monotonically_increasing_id().alias("row"),
                     (F.octet_length("value") + 1).alias("size"), F.col("value").alias("line")))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = (lines.groupBy("file", "start").agg(F.sum("size").alias("size"))
              .select("file", "start", earlier(Window.partitionBy("file").orderBy("start")).alias("before")))
    placed = lines.withColumn("inside", earlier(Window.partitionBy("file", "start").orderBy("row")))
    name = F.expr("substring(file, locate(root, file) + length(root) + 1)")
    return (placed.join(splits, ["file", "start"]).withColumn("root", F.lit(root.rstrip("/")))
            .select(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("path"),
                    (F.col("before") + F.col("inside")).cast("bigint").alias("offset"), "line"))


def line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The lines called ``name`` in a folder: the table ``<name>.parquet``, or else the text files in ``<name>/``."""
    table = f"{tables_dir.rstrip('/')}/{name}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parquet = hadoop.Path(f"{table}.parquet")
    if parquet.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(parquet):
        return spark.read.parquet(f"{table}.parquet")
    return read_text_lines(spark, table)


def split_file_lines(files: DataFrame) -> DataFrame:
    """``(path, value)`` rows holding whole files to ``(path, offset, line)`` rows."""
    exploded = files.select(
        "path",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n", -1)).alias("n"),
        F.col("value").endswith("\n").alias("ends_nl"),
    )
    # A final newline ends the last line; it does not start an empty one.
    kept = exploded.where(~((F.col("pos") == F.col("n") - 1) & F.col("ends_nl")))
    w = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return kept.select(
        "path",
        F.coalesce(F.sum(F.octet_length("line") + 1).over(w), F.lit(0)).cast("bigint").alias("offset"),
        "line",
    )


def write_sorted_text(df: DataFrame, line: str | Column, order: list, path: str) -> None:
    """Write the ``line`` column as text files at ``path``, ordered by ``order``."""
    line_col = F.col(line) if isinstance(line, str) else line
    df.orderBy(*order).select(line_col.alias("value")).write.mode("errorifexists").text(path)

