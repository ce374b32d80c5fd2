"""Benchmark passages in training documents, found with suffix arrays.

Documents are read in shards.  Each shard gets a sorted array of its word
suffixes; every suffix of every benchmark item is looked up in it by binary
search, which yields all places where the item's next words stand verbatim.
Neighbouring hits on one diagonal join into the longest match.

Only suffixes that begin with enough words known to the benchmark can match,
so only those enter the array.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.texts import slices, utf8_texts
from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

WINDOW = 10                  # words in a row that count as copied
BLOCK_TEXT_BYTES = 4 << 20   # benchmark text that is searched for at once; its windows take about 50 times as much
SHARD_BYTES = 8 << 20        # document text under one suffix array

# Digits, lower-case letters and everything beyond ASCII belong to words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return (text or b"").translate(_WORDS).split()


class Passages:
    """The windows of a set of items, ready to be looked up: at most BLOCK_TEXT_BYTES of text."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window, self.known = window, {}
        rows, lengths, owners, offsets = [], [], [], []
        self.items = sorted({item for item, _ in items})
        number = {item: i for i, item in enumerate(self.items)}
        for item, text in items:
            ids = [self.known.setdefault(w, len(self.known) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                rows.append(ids[at:at + size] + [0] * (window - size))
                lengths.append(size)
                owners.append(number[item])
                offsets.append(at)
        self.rows = np.array(rows, np.uint32).reshape(-1, window)
        self.lengths, self.owners, self.offsets = (np.array(x, np.int64) for x in (lengths, owners, offsets))

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort alike."""
        return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (0: unknown word or end of a document) -> (position, window number) of every occurrence."""
        none = np.empty(0, np.int64)
        if not len(self.rows):
            return none, none
        stops = np.append(np.flatnonzero(ids == 0), len(ids))
        run = stops[np.searchsorted(stops, np.arange(len(ids)))] - np.arange(len(ids))
        at = np.flatnonzero(run >= self.lengths.min())
        if not len(at):
            return none, none
        padded = np.concatenate([ids, np.zeros(self.window, np.uint32)])
        suffixes = self._keys(padded[at[:, None] + np.arange(self.window)])
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        beyond = np.where(np.arange(self.window) < self.lengths[:, None], self.rows, np.uint32(0xFFFFFFFF))
        first = np.searchsorted(suffixes, self._keys(self.rows), "left")
        count = np.searchsorted(suffixes, self._keys(beyond), "right") - first
        window = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        return at[order[first[window] + nth]], window

    def matches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, item number) of every longest verbatim match."""
        at, window = self.find(ids)
        owner, diagonal = self.owners[window], at - self.offsets[window]
        order = np.lexsort((at, diagonal, owner))
        at, owner, diagonal, size = at[order], owner[order], diagonal[order], self.lengths[window[order]]
        new = np.ones(len(at), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (diagonal[1:] != diagonal[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1 if len(at) else first
        return at[first], at[last] + size[last] - at[first], owner[first]


MATCHES = "array<struct<start:long,length:long,item:string>>"
COUNTED, MATCHED = "_benchmark_words", "_benchmark_matches"  # columns that with_matches adds


def _search(passages):
    def run(batches):
        tests = passages.value
        for batch in batches:
            texts, words, found = utf8_texts(batch, "text"), [], []
            for lo, hi in slices(texts, SHARD_BYTES):
                own = [words_of(t) for t in texts[lo:hi]]
                counts = np.array([len(w) for w in own], np.int64)
                ids = [np.fromiter(map(tests.known.get, w + [None], repeat(0)), np.uint32, len(w) + 1) for w in own]
                starts = np.cumsum(counts + 1) - counts - 1
                at, length, item = tests.matches(np.concatenate(ids))
                doc = np.searchsorted(starts, at, "right") - 1
                hits = [[] for _ in own]
                for d, s, n, i in zip(doc.tolist(), (at - starts[doc]).tolist(), length.tolist(), item.tolist()):
                    hits[d].append({"start": s, "length": n, "item": tests.items[i]})
                words += counts.tolist()
                found += hits
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item", pa.string())]))
            before = batch.column(MATCHED).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(words, pa.int64()),
                                              pa.array([a + b for a, b in zip(before, found)], kind)], batch.schema.names)
    return run


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with COUNTED, the number of words in ``text``, and MATCHED, its matches with the benchmark.

    The latter lists the longest verbatim matches of ``window`` words or more
    with the texts of (item_id, text): first word, number of words, item.  An
    item of fewer words matches whole.  Null and wordless texts match nothing,
    on either side; items that share an id count as one; every row stays where
    it is with all its columns, whatever they are called.  Texts of any length
    are searched whole.

    The benchmark is a stated query set: it is split into blocks of bounded
    size, and only one block at a time is sent to the executors.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_TEXT_BYTES + 1
    out = docs.select("*", F.lit(0).cast("long").alias(COUNTED), F.array().cast(MATCHES).alias(MATCHED))
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        passages = spark.sparkContext.broadcast(
            Passages([(r["item"] or "", r["text"].encode()) for r in part.toLocalIterator()], window))
        out = out.mapInArrow(_search(passages), out.schema)
        if i + 1 < blocks:
            out = save_table(out, scratch_path(spark, "matches"))
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, matches) for every row of (doc_id, text); see ``with_matches``."""
    return with_matches(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id", F.col(COUNTED).alias("n_words"), F.col(MATCHED).alias("matches"))


def contamination(matches: DataFrame) -> DataFrame:
    """Sum up ``benchmark_matches``: words hit, items found, and whether a document is contaminated."""
    ends = F.transform(F.sort_array("matches"), lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b")))
    hit = F.aggregate(
        ends, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, m: F.struct(F.greatest(s["end"], m["b"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(m["a"], s["end"]))).alias("n")))["n"]
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return matches.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                          F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the words of every document that stand in a ten-word passage of the benchmark."""
    return contamination(benchmark_matches(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark")))
