"""Tables kept current from the rating log read as a stream.

* histories: a streaming aggregation holds every user's history in its state;
  each batch emits the users it touched, whose rows go to a table of changes.
  The current table is the latest change per user.
* co-rating support: the state holds every user's movies with their counts.
  A touched user's movies, before and after the batch, give the deltas of
  entries and distinct users per pair; the current table sums the deltas.
* daily counts: each batch appends per-day counts of on-time and late rows
  and the late rows themselves.

A batch thus reads its own rows and the state of the users in them, never the
log of earlier rows.  All writes replace the batch's own partition, so replays
are harmless, and changes are folded as they grow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cograph.operators.meetings import Pairs, per_pair
from cograph.sources.tables import counted_ratings
from cograph.streaming.batches import BATCH, fold_changes, read_batches, read_changes, run_to_end, write_batch

# Rows arriving more than this many seconds after they were rated are late.
LATE_AFTER_SECONDS = 2 * 24 * 3600
_HISTORIES = "user_id string, history array<struct<movie_id:string,rating:int>>, n_ratings bigint"
_LOWER = (1 << 32) - 1
_DELTAS = "movie_a string, movie_b string, d_entries bigint, d_users bigint"


def _start(stream: DataFrame, handle, checkpoint: str, trigger: dict | None, mode: str = "append"):
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle)
    if trigger:
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    return run_to_end(writer, checkpoint)


def maintain_histories(ratings: DataFrame, out_dir: str, trigger: dict | None = None):
    """Keep ``<out>/changes`` (user histories, upserted per batch) current."""
    changes = f"{out_dir}/changes"
    histories = (counted_ratings(ratings).groupBy("user_id")
                 .agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("history"))
                 .withColumn("n_ratings", F.size("history").cast("bigint")))

    def handle(touched: DataFrame, batch_id: int) -> None:
        write_batch(touched, changes, batch_id)
        fold_changes(touched.sparkSession, changes, batch_id, _HISTORIES, _latest_histories)

    return _start(histories, handle, f"{out_dir}/_checkpoint", trigger, "update")


def _latest_histories(changes: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("history", "n_ratings"), F.col(BATCH)).alias("h")
    return changes.groupBy("user_id").agg(latest).select("user_id", "h.history", "h.n_ratings")


def current_histories(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history table: each user's latest upserted row."""
    return _latest_histories(read_changes(spark, f"{out_dir}/changes", _HISTORIES))


def _count_movies(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All movies of a user with their counts before (c0) and after (c1) the batch; the catalog bounds them."""
    before = dict(zip(*state.get)) if state.exists else {}
    new = Counter()
    for part in parts:
        new.update(part["movie_id"])
    after = Counter(before) + new
    state.update((list(after), list(after.values())))
    yield pd.DataFrame({"user_id": key[0], "movie_id": list(after), "c0": [before.get(m, 0) for m in after],
                        "c1": list(after.values())})


def _entry_gain(pairs: Pairs) -> np.ndarray:
    before, after = (pairs.a_value >> 32) * (pairs.b_value >> 32), (pairs.a_value & _LOWER) * (pairs.b_value & _LOWER)
    return pairs.total(after - before)


def _gains(pairs: Pairs) -> dict[str, pa.Array]:
    new = (pairs.a_value >> 32 == 0) | (pairs.b_value >> 32 == 0)
    return {"d_entries": pa.array(_entry_gain(pairs)), "d_users": pa.array(pairs.total(new.astype(np.int64)))}


def maintain_corating_support(ratings: DataFrame, out_dir: str, trigger: dict | None = None):
    """Keep per-pair co-rating deltas current; see ``current_corating_support``.

    For a user whose count of movie m goes from ``c_m`` to ``c'_m``, pair
    (a, b) gains ``c'_a c'_b - c_a c_b`` entries, and one distinct user when
    one of ``c_a``, ``c_b`` was 0.  Only pairs that gain entries are written.
    """
    deltas = f"{out_dir}/deltas"
    counts = (counted_ratings(ratings).select("user_id", "movie_id").groupBy("user_id").applyInPandasWithState(
        _count_movies, "user_id string, movie_id string, c0 long, c1 long",
        "movies array<string>, counts array<long>", "update", GroupStateTimeout.NoTimeout))

    def handle(touched: DataFrame, batch_id: int) -> None:
        # Both counts travel as one number, the earlier one in its upper half.
        counted = touched.select("user_id", "movie_id", (F.shiftleft("c0", 32) + F.col("c1")).alias("value"))
        write_batch(per_pair(counted, _gains, "d_entries bigint, d_users bigint", keep=lambda pairs: _entry_gain(pairs) > 0), deltas, batch_id)
        fold_changes(touched.sparkSession, deltas, batch_id, _DELTAS, _summed)

    return _start(counts, handle, f"{out_dir}/_checkpoint", trigger, "update")


def _summed(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("movie_a", "movie_b").agg(F.sum("d_entries").alias("d_entries"), F.sum("d_users").alias("d_users"))


def current_corating_support(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pair table: distinct users and entries per movie pair so far."""
    return _summed(read_changes(spark, f"{out_dir}/deltas", _DELTAS)).select(
        "movie_a", "movie_b", F.col("d_users").alias("n_users"), F.col("d_entries").alias("n_entries"))


def maintain_daily_counts(ratings: DataFrame, out_dir: str, trigger: dict | None = None):
    """Per-day on-time and late counts, plus the late rows, per batch.

    A row is late when it arrived more than two days after it was rated;
    days are UTC calendar days of ``rated_at``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("rated_at").isNotNull())
        late = (F.unix_micros("ingested_at") - F.unix_micros("rated_at")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
        day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
        tagged = rows.select("*", day.alias("day"), late.alias("late")).persist(StorageLevel.MEMORY_AND_DISK)
        counts = tagged.groupBy("day").agg(
            F.sum(F.when(~F.col("late"), 1).otherwise(0)).cast("bigint").alias("n_on_time"),
            F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("n_late"))
        write_batch(counts, f"{out_dir}/counts", batch_id)
        write_batch(tagged.where(F.col("late")).drop("late"), f"{out_dir}/late", batch_id)
        tagged.unpersist()

    return _start(ratings, handle, f"{out_dir}/_checkpoint", trigger)


def current_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The day table: on-time and late rows per day so far."""
    counts = read_batches(spark, f"{out_dir}/counts", "day date, n_on_time bigint, n_late bigint")
    return counts.groupBy("day").agg(F.sum("n_on_time").cast("bigint").alias("n_on_time"),
                                     F.sum("n_late").cast("bigint").alias("n_late"))


# Oracle for the daily counts, over a view ``ratings``.
DAILY_RATING_COUNTS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(rated_at) / 86400000000) AS INTEGER) AS DATE) AS day,
       sum(CASE WHEN epoch_us(ingested_at) - epoch_us(rated_at) > 172800000000 THEN 0 ELSE 1 END) AS n_on_time,
       sum(CASE WHEN epoch_us(ingested_at) - epoch_us(rated_at) > 172800000000 THEN 1 ELSE 0 END) AS n_late
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""
