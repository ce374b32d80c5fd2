"""Ranked lexical search for many queries at once.

Scores are BM25 in whole numbers, so that equal documents tie exactly.  A set
of queries shares much of its work:

1. Terms that several queries have in common are mined from the queries: where
   two of them stand together more than once, their sum becomes a node of its
   own, which can again be part of a larger one.
2. The nodes form a graph in which every query is one node.  For a slice of
   documents each node's accumulator is filled once, from two earlier ones,
   whatever number of queries uses it.
3. A task keeps only the best documents of each query; the final ranking
   compares those.

Documents are read twice, first to count in how many of them each term occurs.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.llm.decontamination import words_of
from cograph.llm.texts import slices, utf8_texts
from cograph.sources.tables import read_table

TOP = 50
BLOCK_TEXT_BYTES = 1 << 20  # query text answered in one pass over the documents
SLICE_BYTES = 4 << 20       # document text worked on at once
CELLS = 1 << 22             # accumulators held at once
_DOCS, _WORDS = -1, -2      # rows of the statistics that count documents and words instead of a term
_NO_ID = np.iinfo(np.int64).max


def shared_sums(sets: list[list[int]], leaves: int) -> tuple[list[tuple[int, int]], list[int]]:
    """(sums, roots): how to add up every set of leaf numbers with common parts added once.

    The i-th sum has the number ``leaves + i`` and adds two lower numbers; the
    root of a set is the number that stands for all of it, -1 for an empty set.
    """
    sums: dict[tuple[int, int], int] = {}
    while any(len(s) > 1 for s in sets):
        often = Counter(n for s in sets for n in s)
        sets = [sorted(s, key=lambda n: (-often[n], n)) for s in sets]
        together = Counter(pair for s in sets for pair in pairwise(s))
        least = 2 if max(together.values()) > 1 else 1
        merged = []
        for s in sets:
            out, at = [], 0
            while at < len(s):
                pair = tuple(s[at:at + 2])
                if together[pair] >= least and together[pair] >= together[tuple(s[at + 1:at + 3])]:
                    out.append(sums.setdefault(pair, leaves + len(sums)))
                    at += 2
                else:
                    out.append(s[at])
                    at += 1
            merged.append(out)
        sets = merged
    return list(sums), [s[0] if s else -1 for s in sets]


class Queries:
    """A block of queries with the order in which their accumulators are filled."""

    def __init__(self, items: list[tuple[object, bytes]]):
        self.terms: dict[bytes, int] = {}
        own: dict[object, set[int]] = {}
        for item, text in items:
            own.setdefault(item, set()).update(self.terms.setdefault(w, len(self.terms)) for w in words_of(text))
        self.items = list(own)
        sums, roots = shared_sums([sorted(s) for s in own.values()], len(self.terms))
        self.roots = np.array(roots, np.int64)
        self.size = len(self.terms) + len(sums)
        depth = [0] * self.size
        for i, (a, b) in enumerate(sums, len(self.terms)):
            depth[i] = max(depth[a], depth[b]) + 1
        parts, depth = np.array(sums, np.int64).reshape(-1, 2), np.array(depth[len(self.terms):], np.int64)
        self.levels = [(len(self.terms) + at, *parts[at].T) for at in
                       (np.flatnonzero(depth == d) for d in range(1, int(depth.max(initial=0)) + 1))]

    def count(self, texts: list[bytes | None]):
        """(number of words, how often each term occurs) for some texts, the latter as a table of term by text."""
        words = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        term = np.concatenate([np.fromiter(map(self.terms.get, w, repeat(-1)), np.int64, len(w)) for w in words])
        cell = (term * len(texts) + np.repeat(np.arange(len(texts)), sizes))[term >= 0]
        return sizes, np.bincount(cell, minlength=len(self.terms) * len(texts)).reshape(len(self.terms), len(texts))

    def parts(self, texts: list[bytes | None]):
        """Index ranges of the texts that fit in memory together with their accumulators."""
        most = max(1, CELLS // max(1, self.size))
        for lo, hi in slices(texts, SLICE_BYTES):
            for at in range(lo, hi, most):
                yield at, min(at + most, hi)


def _statistics(queries):
    def run(batches):
        own = queries.value
        docs, words, held = 0, 0, np.zeros(len(own.terms), np.int64)
        for batch in batches:
            texts = utf8_texts(batch, "text")
            for lo, hi in own.parts(texts):
                sizes, times = own.count(texts[lo:hi])
                docs, words, held = docs + int((sizes > 0).sum()), words + int(sizes.sum()), held + (times > 0).sum(axis=1)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([_DOCS, _WORDS], seen)), pa.array(np.append([docs, words], held[seen]))],
                                         ["term", "n"])
    return run


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Rows of the ``top`` highest scores of each item, ties by document."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < top]


def _search(queries, weights: np.ndarray, docs: int, words: int, top: int):
    def run(batches):
        own = queries.value
        item, score, doc = (np.empty(0, np.int64) for _ in range(3))
        enough = np.ones(len(own.items), np.int64)
        asked = np.flatnonzero(own.roots >= 0)
        for batch in batches:
            texts, ids = utf8_texts(batch, "text"), batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for lo, hi in own.parts(texts):
                sizes, times = own.count(texts[lo:hi])
                length = 100 - 50 + 50 * sizes * docs // words
                sums = np.empty((own.size, hi - lo), np.int64)
                sums[:len(times)] = weights[:, None] * (1_000_000_000 * times // np.maximum(1, 1000 * times + 20 * length))
                for at, a, b in own.levels:
                    sums[at] = sums[a] + sums[b]
                found = sums[own.roots[asked]]
                row, col = np.nonzero(found >= enough[asked, None])
                item, score, doc = (np.append(*x) for x in (
                    (item, asked[row]), (score, found[row, col]), (doc, ids[lo:hi][col])))
                kept = _best(item, score, doc, top)
                item, score, doc = item[kept], score[kept], doc[kept]
                last = np.flatnonzero(np.append(item[1:] != item[:-1], True)) if len(item) else np.empty(0, np.int64)
                full = last[np.bincount(item, minlength=len(enough))[item[last]] == top]
                enough[item[full]] = score[full]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == _NO_ID), pa.array(score)],
                                         ["item", "doc_id", "score"])
    return run


def _answers(docs: DataFrame, items: list, kind: str, top: int) -> DataFrame:
    spark, own = docs.sparkSession, Queries(items)
    queries = spark.sparkContext.broadcast(own)
    counted = docs.select("text").mapInArrow(_statistics(queries), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = {r["term"]: r["n"] for r in counted.collect()}  # one row per term of the block
    n, words = held.get(_DOCS, 0), held.get(_WORDS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(own.terms))], np.int64)
    found = docs.mapInArrow(_search(queries, weights, n, max(1, words), top), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(i, item) for i, item in enumerate(own.items)], f"item long, item_id {kind}")
    return (found.withColumn("rank", rank).where(F.col("rank") <= top)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of (doc_id, text) for each query of (item_id, text).

    ``doc_id`` is a long.  Words are ASCII letters, lowered, digits and
    everything beyond ASCII; a query's repeated terms count once.  Equal scores
    rank by ascending ``doc_id``, null last; repeated documents rank each on
    their own.  Rows that share an ``item_id`` are one query with all their
    terms.  Null and wordless texts find nothing and are not found; an empty
    table on either side gives an empty result.  Texts of any length are read
    whole, in slices of bounded size.

    The queries are a stated set: blocks of bounded size are sent to the
    executors, and each takes one search through the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.where(F.col("text").isNotNull()).select("item_id", "text")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT_BYTES + 1
    kind = items.schema["item_id"].dataType.simpleString()
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [
        _answers(docs, [(r["item_id"], r["text"].encode()) for r in asked.where(block == i).orderBy("item_id", "text").toLocalIterator()],
                 kind, top)
        for i in range(blocks)])


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the fifty best documents for every benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
