"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each phrase is the shortest piece
that was not a phrase before.  Texts that compress well together share many
phrases, so the overlap of their phrase sets works like a compression
distance.  The set is kept as a signature of minimum hashes, whose agreement
estimates the overlap.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

BINS = 128  # minimum hashes in a signature
_NONE = np.uint64(2**64 - 1)


def parse(data: bytes, known: set[bytes]) -> tuple[list[bytes], int]:
    """Parse ``data`` on from the phrases ``known``; returns the new phrases and where the unfinished one begins.

    New phrases are added to ``known``.  Each phrase is an earlier one plus a
    byte, so a known piece's beginnings are known too: the search may start at
    three bytes and only steps back when those are new.
    """
    new, start, size = [], 0, len(data)
    while start < size:
        end = start + 3
        if end > size or data[start:end] not in known:
            end = start + 1
        while end <= size and data[start:end] in known:
            end += 1
        if end > size:
            break
        phrase = data[start:end]
        known.add(phrase)
        new.append(phrase)
        start = end
    return new, start


def _minima(phrases: list[bytes]) -> np.ndarray:
    """The least hash in each bin; a bin without a phrase holds the greatest number."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, phrases), np.uint64, len(phrases))
    least = np.full(BINS, _NONE)
    np.minimum.at(least, (hashes % np.uint64(BINS)).astype(np.intp), hashes)
    return least


def _signature(least: np.ndarray) -> bytes:
    """One byte per bin; an empty bin borrows from the next filled one.  No phrases, no bytes."""
    filled = np.flatnonzero(least != _NONE)
    if not len(filled):
        return b""
    lender = filled[np.searchsorted(filled, np.arange(BINS)) % len(filled)]
    return ((least[lender] >> np.uint64(32)) + (lender != np.arange(BINS)) * lender.astype(np.uint64)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated overlap of two phrase sets, 0 to 1; two empty texts are alike, one is like no other text."""
    if not a or not b:
        return float(a == b)
    agree = float(np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)))
    return max(0.0, (agree - 1 / 256) / (1 - 1 / 256))  # less the share of bytes that agree by chance


class Reading(NamedTuple):
    """A parsed text, and the state in which its first half left the parser."""

    text: str
    signature: bytes
    known: set[bytes]
    pending: bytes
    least: np.ndarray


def read(text: str) -> Reading:
    """Parse a text once, remembering the state in the middle, from where an edited text goes on."""
    half = len(text) - len(text) // 2
    head, known = text[:half].encode(), set()
    new, at = parse(head, known)
    least = _minima(new)
    rest, _ = parse(head[at:] + text[half:].encode(), known.copy())
    return Reading(text, _signature(np.minimum(least, _minima(rest))), known, head[at:], least)


def fingerprint(text: str) -> str:
    """The signature of a text as lower-case hex."""
    return read(text).signature.hex()


def _edited(own: Reading, following: str) -> tuple[str, bytes]:
    """Checksum and signature of a text whose second half gave way to the start of the following one."""
    half = len(own.text) // 2
    tail = following[:half]
    text = own.text[:len(own.text) - half] + tail
    rest, _ = parse(own.pending + tail.encode(), own.known)  # nobody goes on from here again
    return hashlib.sha256(text.encode()).hexdigest(), _signature(np.minimum(own.least, _minima(rest)))


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
          "near_edited double, near_next double"
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def _compare(doc_id: int, own: Reading, following: Reading) -> tuple:
    checksum, edited = _edited(own, following.text)
    return (doc_id, len(own.text), checksum, own.signature.hex(), edited.hex(),
            likeness(own.signature, edited), likeness(own.signature, following.signature))


def _table(rows: list[tuple], names=_COLUMNS, kinds=_KINDS) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _along(batches):
    """Compare each document of a sorted partition with its successor; mark both ends of the partition."""
    names, kinds = [*_COLUMNS, "is_first", "is_last"], [*_KINDS, pa.bool_(), pa.bool_()]
    held, first = None, True
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            now = read(text or "")
            if held:
                rows.append((*_compare(*held, now), first, False))
                first = False
            held = (doc_id, now)
        yield _table(rows, names, kinds)
    if held:
        yield _table([(held[0], *[None] * 6, first, True)], names, kinds)


def _in_pairs(batches):
    for batch in batches:
        yield _table([_compare(i, read(a or ""), read(b or "")) for i, a, b in zip(
            *(batch.column(c).to_pylist() for c in ("doc_id", "text", "next_text")))])


def compare_with_successors(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of (doc_id, text), its edited text, and compare both and the successor.

    The successor is the next document by ascending ``doc_id`` (after the last,
    the first); the edited text has its last half replaced by the successor's
    beginning.  Null counts as empty.  A single document succeeds itself.  Of
    rows that share a ``doc_id``, an arbitrary order counts, and each gets a row.

    Texts are range-partitioned once and walked through in order.  Only the
    last document of each partition lacks its successor; these few pairs are
    brought together afterwards.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    walked = save_table(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                        .mapInArrow(_along, f"{_SCHEMA}, is_first boolean, is_last boolean"),
                        scratch_path(docs.sparkSession, "fingerprints"))
    # One first and one last row per partition: a table bounded by the number of partitions.
    ends = walked.where("is_first or is_last").select("doc_id", "is_first", "is_last")
    order = Window.orderBy("doc_id", F.desc("is_first"))
    starts = F.when(F.col("is_first"), F.col("doc_id"))
    following = F.coalesce(F.min(starts).over(order.rowsBetween(1, Window.unboundedFollowing)),
                           F.min(starts).over(Window.partitionBy()))
    pairs = ends.withColumn("next_id", following).where("is_last").select("doc_id", "next_id")
    wanted = pairs.select("doc_id").union(pairs.select("next_id")).distinct()
    texts = save_table(docs.join(F.broadcast(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                       scratch_path(docs.sparkSession, "fingerprint-ends"))
    closing = (pairs.join(texts, "doc_id")
               .join(texts.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text")), "next_id")
               .select("doc_id", "text", "next_text").mapInArrow(_in_pairs, _SCHEMA))
    return walked.where("not is_last").drop("is_first", "is_last").unionByName(closing)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and see how it withstands an edit of half its text."""
    return compare_with_successors(read_table(spark, tables_dir, "documents"))
