"""Continuous ingestion of rating and edge text as it lands.

Input is a streaming DataFrame of ``(path, offset, line)`` rows -- for
example a parquet landing table of lines, or raw text files read whole and
split by ``split_file_lines`` inside each batch.  Each micro-batch is parsed
once; valid rows are appended to ``<out>/table`` and malformed lines to
``<out>/quarantine``, both partitioned by batch id (see ``batches``), and the
stream's progress lives in ``<out>/_checkpoint``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.sources.lines import parse_edge_lines, parse_rating_lines, quarantine_rows, valid_rows
from cograph.sources.text_files import split_file_lines
from cograph.streaming.batches import BATCH, read_batches, run_to_end, write_batch

RATING_COLUMNS = ["path", "offset", "user_id", "movie_id", "rating"]
EDGE_COLUMNS = ["path", "offset", "src", "dst", "weight"]


def text_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """New text files under ``landing_dir`` as ``(path, value)`` rows, one per file."""
    return (spark.readStream.text(landing_dir, wholetext=True)
            .select(F.input_file_name().alias("path"), "value"))


def ingest_lines(lines: DataFrame, parser: Callable[[DataFrame], DataFrame], columns: list[str], out_dir: str,
                 whole_files: bool = False, trigger: dict | None = None):
    """Start ingesting ``lines``; returns the streaming query.

    With ``whole_files`` the input rows are ``(path, value)`` whole files,
    split into lines with byte offsets inside each batch.  ``trigger`` is
    passed to ``DataStreamWriter.trigger`` (default: process what is
    available, then stop).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = split_file_lines(batch) if whole_files else batch
        parsed = parser(rows).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(valid_rows(parsed, columns), f"{out_dir}/table", batch_id)
        write_batch(quarantine_rows(parsed), f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(handle)
    if trigger:
        query = writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(**trigger).start()
        return query
    return run_to_end(writer, f"{out_dir}/_checkpoint")


def ingest_rating_lines(lines: DataFrame, out_dir: str, **kw):
    """Rating lines to a typed ratings table and a quarantine table."""
    return ingest_lines(lines, parse_rating_lines, RATING_COLUMNS, out_dir, **kw)


def ingest_edge_lines(lines: DataFrame, out_dir: str, **kw):
    """Edge lines to a typed edge table and a quarantine table."""
    return ingest_lines(lines, parse_edge_lines, EDGE_COLUMNS, out_dir, **kw)


def ingested_table(spark: SparkSession, out_dir: str, columns: list[str], schema: str) -> DataFrame:
    """The typed table an ingestion has built so far."""
    return read_batches(spark, f"{out_dir}/table", schema).select(*columns)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed lines an ingestion has set aside so far."""
    return read_batches(spark, f"{out_dir}/quarantine",
                        "path string, offset bigint, line string, reason string").drop(BATCH)
