"""What the same users rated: their pairs of rows, and statistics and lists per pair of movies.

``user_self_pairs`` returns every pair of every user.  It splits each user's
pairing work over several join keys sized from the user's row count, so no task
receives the whole square of a heavy user.

``per_pair`` sums up without shuffling a row per pair and user.  The users who rated many movies make far more pairs than the log has rows.  A
rating therefore travels once, to the tasks of its movie, and takes along the
codes and values of the user's more popular movies as two arrays.  There
all pairs of that movie are complete: they are sorted and summed up as arrays.

Leading from the rarer movie to the more popular one keeps the work of popular
movies small: no movie meets more partners than the log has rows, as only
so many movies can have as many raters.  Long histories travel in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.functions.order import with_ordinal
from cograph.session import save_table, scratch_path

# Ordered pairs one join task should produce for a single user at most.
PAIRS_PER_TASK = 2_000_000
# Ratings of one user that travel together at most.
BLOCK = 1024
# Pairs that a task sorts at once, and that a partition gets on average.
CHUNK_PAIRS = 2_000_000
PARTITION_PAIRS = 8_000_000
# Movies up to which their names are looked up in a broadcast table.
BROADCAST_MOVIES = 10_000_000


def user_self_pairs(rows: DataFrame, values: list[str],
                    condition: Callable[[Column, Column], Column] | None = None,
                    key: str = "user_id", pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Join every row of a user with every row of the same user.

    Returns ``key`` plus ``a_<v>`` and ``b_<v>`` for each value column, one
    row per ordered pair of input rows (a row also meets itself) for which
    ``condition(a, b)`` holds; ``a`` and ``b`` map a value name to its column.

    A user with ``n`` rows gets ``k = ceil(n^2 / (2 * pairs_per_task))``
    slots (at most ``n``): each left row goes to one slot by hash, each right
    row is copied to every slot, so every ordered pair meets exactly once and
    the user's pairs spread over ``k`` join keys.  Light users keep one slot
    and are not copied; only users with more slots are written to a table, so
    in general both sides look them up without a shuffle.
    """
    n = F.col("_n")
    slots = F.least(n, F.ceil(n * n / F.lit(2.0 * pairs_per_task))).cast("int")
    heavy = save_table(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).select(key, slots.alias("_k")).where("_k > 1"),
                       scratch_path(rows.sparkSession, "heavy-users"))
    sized = rows.join(heavy, key, "left").withColumn("_k", F.coalesce("_k", F.lit(1)))
    # Both sides are hash-distributed on (user, slot), the join key: the pair
    # work spreads over all partitions whatever join the planner picks and
    # however few splits the input had.
    left = sized.select(
        key, F.pmod(F.xxhash64(*[F.col(v) for v in values]), F.col("_k").cast("long")).cast("int").alias("_slot"),
        *[F.col(v).alias(f"a_{v}") for v in values],
    ).repartition(key, "_slot")
    right = sized.select(
        key, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_slot"),
        *[F.col(v).alias(f"b_{v}") for v in values],
    ).repartition(key, "_slot")
    joined = left.join(right, [key, "_slot"])
    if condition is not None:
        a = {v: F.col(f"a_{v}") for v in values}
        b = {v: F.col(f"b_{v}") for v in values}
        joined = joined.where(condition(a, b))
    return joined.drop("_slot")


class Pairs(NamedTuple):
    """Pairs of different movies, ``a`` before ``b`` in byte order of their ids, sorted by pair, user and values."""

    a: np.ndarray
    b: np.ndarray
    a_value: np.ndarray
    b_value: np.ndarray
    user: pa.Array
    row: np.ndarray  # of each entry in ``user``
    starts: np.ndarray  # where each pair begins

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.row))

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def per_pair(rows: DataFrame, summary: Callable[[Pairs], dict[str, pa.Array]], schema: str, *,
             keep: Callable[[Pairs], np.ndarray] | None = None, in_order: bool = False) -> DataFrame:
    """(movie_a, movie_b) and the columns ``schema`` that ``summary`` gives for each pair of movies of a user.

    ``rows`` is ``(user_id, movie_id, value)``.  Any two rows of a user with
    different movies meet once.  ``summary`` gets many complete pairs at once,
    and so does ``keep``, which tells whether a pair is returned.  With
    ``in_order`` each pair's entries are sorted by user and values.
    """
    spark = rows.sparkSession
    rows = save_table(rows.where("user_id is not null"), scratch_path(spark, "pair-rows"))
    movies = save_table(with_ordinal(rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")), ["movie_id"], "code")
                        .withColumn("code", F.col("code").cast("int")), scratch_path(spark, "pair-movies"))
    known = F.broadcast(movies) if movies.count() <= BROADCAST_MOVIES else movies
    blocks = save_table(_blocks(rows.join(known, "movie_id")), scratch_path(spark, "pair-histories"))
    size = F.size("codes").cast("double")
    load = blocks.agg(F.sum(size * (size / 2 + F.col("block") * BLOCK)).alias("pairs"), F.max("block").alias("block")).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int((load["pairs"] or 0) // PARTITION_PAIRS))
    sent = _within(blocks).unionByName(_across(blocks)) if load["block"] else _within(blocks)
    sent = sent.repartition(parts, "code").sortWithinPartitions("code", *["user_id"] * in_order)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _whole_movies(batches):
            pairs = _sorted_pairs(found, in_order)
            if len(pairs.row):
                first = {"_a": pa.array(pairs.a[pairs.starts]), "_b": pa.array(pairs.b[pairs.starts])}
                out = pa.RecordBatch.from_pydict(first | summary(pairs))
                yield out.filter(pa.array(keep(pairs))) if keep else out

    result = sent.mapInArrow(summed, f"_a int, _b int, {schema}")
    values = result.columns[2:]
    for side in "ab":
        result = result.join(known.select(F.col("code").alias(f"_{side}"), F.col("movie_id").alias(f"movie_{side}")), f"_{side}")
    return result.select("movie_a", "movie_b", *values)


def common_users(liked: DataFrame, min_common: int = 1) -> DataFrame:
    """(movie_a, movie_b, n_users) from distinct ``(user_id, movie_id)`` rows."""
    return per_pair(liked.select("user_id", "movie_id", F.lit(1).alias("value")), lambda pairs: {"n_users": pa.array(pairs.sizes())},
                    "n_users bigint", keep=lambda pairs: pairs.sizes() >= min_common)


def _blocks(rows: DataFrame) -> DataFrame:
    """(user_id, block, codes, values): every user's rows from the rarest movie to the most popular, in blocks."""
    histories = rows.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("n", "code", "value"))).alias("h"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("h") - 1) / BLOCK).cast("int")),
                         lambda i: F.struct(i.alias("block"), F.slice("h", i * BLOCK + 1, BLOCK).alias("h")))
    return histories.select("user_id", F.inline(blocks)).select(
        "user_id", "block", F.col("h.code").alias("codes"), F.col("h.value").alias("values"))


def _within(blocks: DataFrame) -> DataFrame:
    """(code, value, user_id, codes, values): each rating with the later ones of its block."""
    later = lambda name: F.slice(name, F.col("at") + 2, BLOCK).alias(name)
    return (blocks.select("user_id", "codes", "values", F.posexplode("codes").alias("at", "code")).where(F.col("at") + 1 < F.size("codes"))
            .select("code", F.col("values")[F.col("at")].alias("value"), "user_id", later("codes"), later("values")))


def _across(blocks: DataFrame) -> DataFrame:
    """The same with each later block of the user."""
    long = blocks.join(blocks.where("block = 1").select("user_id"), "user_id", "left_semi")
    met = user_self_pairs(long, ["block", "codes", "values"], lambda a, b: a["block"] < b["block"], pairs_per_task=8)
    return (met.select("user_id", "a_values", "b_codes", "b_values", F.posexplode("a_codes").alias("at", "code"))
            .select("code", F.col("a_values")[F.col("at")].alias("value"), "user_id", F.col("b_codes").alias("codes"), F.col("b_values").alias("values")))


def _whole_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by movie, in tables of about ``CHUNK_PAIRS`` pairs that hold all rows of their movies."""
    held, pairs = [], 0
    for batch in batches:
        held.append(batch)
        pairs += len(batch.column("codes").flatten())
        if pairs >= CHUNK_PAIRS:
            last = batch.column("code")[-1].as_py()
            table = pa.Table.from_batches(held)
            whole = int(np.searchsorted(table["code"].to_numpy(), last))
            if whole:
                yield table.slice(0, whole)
                held = table.slice(whole).to_batches()
                pairs = sum(len(b.column("codes").flatten()) for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _sorted_pairs(table: pa.Table, in_order: bool) -> Pairs:
    code, value, user, codes, values = (table[c].combine_chunks() for c in ("code", "value", "user_id", "codes", "values"))
    row = np.repeat(np.arange(len(code)), codes.value_lengths().to_numpy())
    one, other, mine, its = code.to_numpy()[row], codes.flatten().to_numpy(), value.to_numpy()[row], values.flatten().to_numpy()
    meet = one != other  # several ratings of one movie don't
    if not meet.all():
        row, one, other, mine, its = (x[meet] for x in (row, one, other, mine, its))
    turned = other < one
    a, b = np.where(turned, other, one), np.where(turned, one, other)
    a_value, b_value = np.where(turned, its, mine), np.where(turned, mine, its)
    pair = a.astype(np.int64) << 32 | b
    if in_order:  # rows come sorted by movie and user
        place = np.append(0, np.cumsum(pc.not_equal(user[1:], user[:-1]).to_numpy(zero_copy_only=False)))
        order = np.lexsort((b_value, a_value, place[row], pair))
    else:
        order = np.argsort(pair)
    pair = pair[order]
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    return Pairs(a[order], b[order], a_value[order], b_value[order], user, row[order], starts)
