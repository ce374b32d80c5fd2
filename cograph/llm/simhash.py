"""Near-duplicate groups by SimHash, with pivot distance tables.

A document's 64-bit fingerprint keeps, per bit, the majority over the hashes
of its word shingles.  Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.  Links are found exactly:

1. Equal fingerprints are folded to one row first, so copies cost nothing.
2. The 64 bits are cut into blocks.  ``d`` differing bits leave at least
   ``blocks - d`` blocks untouched, so fingerprints in reach of each other
   meet under at least one combination of that many blocks.
3. Where they meet, precomputed distances to reference fingerprints (pivots)
   discard most pairs: by the triangle inequality two fingerprints are at
   least as far apart as their distances to any one pivot differ.  Survivors
   are verified bit by bit.
4. A task returns a spanning forest of its links, never all pairs; very large
   meeting places are split into tiles.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.components import connected_components
from cograph.llm.texts import utf8_texts
from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TILE_ROWS = 2048     # fingerprints compared with each other in one place
PAIRS_AT_ONCE = 1 << 20
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 8, dtype=np.uint64)


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 when it has no words.

    ASCII capitals are lowered and words are split at ASCII white space.  A
    text of fewer words than a shingle is one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
        starts = np.concatenate(([0], ends[:-words])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(words: int):
    def run(batches):
        for batch in batches:
            marks = np.array([fingerprint(t, words) for t in utf8_texts(batch, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks)], ["doc_id", "mark"])
    return run


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least linked index of each of n items."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _links(place: np.ndarray, mark: np.ndarray, max_bits: int) -> np.ndarray:
    """Spanning forest of the links between marks of the same place; rows are sorted by place."""
    n = len(mark)
    last = np.searchsorted(place, place, side="right") - 1
    table = np.bitwise_count(mark[:, None] ^ PIVOTS).astype(np.int8)
    held, count, root = [], 0, np.arange(n)
    left = np.flatnonzero(last > np.arange(n))
    step = 1
    while len(left):
        a, b = left, left + step
        for pivot in table.T:
            near = np.abs(pivot[a] - pivot[b]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(mark[a] ^ mark[b]) <= max_bits
        held.append((a[near], b[near]))
        count += int(near.sum())
        step += 1
        left = left[left + step <= last[left]]
        if count and (count >= PAIRS_AT_ONCE or not len(left)):
            own = np.flatnonzero(root != np.arange(n))
            a = np.concatenate([x for x, _ in held] + [own])
            b = np.concatenate([x for _, x in held] + [root[own]])
            held, count, root = [], 0, _forest(n, a, b)
    return root


def _link_places(max_bits: int):
    """Rows (place, tile, mark, node) sorted by place and tile -> links (a, b) between nodes."""
    def linked(rows: pa.Table):
        place = rows["group"].to_numpy()
        node, mark = rows["node"].to_numpy(), rows["mark"].to_numpy().view(np.uint64)
        root = _links(place, mark, max_bits)
        own = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]])], ["a", "b"])

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            place = rows["group"].to_numpy()
            whole = int(np.searchsorted(place, place[-1]))  # the last place may go on in the next batch
            if whole:
                yield linked(rows.slice(0, whole))
            held = rows.slice(whole)
        if held:
            yield linked(held)
    return run


def _blocks(distinct: int, max_bits: int) -> int:
    """The least number of bit blocks under which a random fingerprint meets about eight others at most."""
    blocks = max_bits + 2
    while blocks < 16 and distinct / 2 ** (64 * (blocks - max_bits) / blocks) > 8:
        blocks += 1
    return blocks


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all nodes of (mark, node) within ``max_bits`` of each other.

    ``mark`` and ``node`` are longs, one row per distinct mark.
    """
    n = _blocks(marks.count(), max_bits)
    edges = [round(i * 64 / n) for i in range(n + 1)]
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    block = [signed(((1 << hi) - 1) ^ ((1 << lo) - 1)) for lo, hi in zip(edges, edges[1:])]
    places = F.array(*[
        F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(sum(block[j] for j in kept))))
        for i, kept in enumerate(combinations(range(n), n - max_bits))])
    meet = marks.select("mark", "node", F.explode(places).alias("place"))
    # A place of more than TILE_ROWS marks is cut into parts, and every two parts meet in a tile of their own.
    full = (meet.groupBy("place").count().where(F.col("count") > TILE_ROWS)
            .select("place", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")))
    tiled = meet.join(full, "place", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    tiled = tiled.select("place", "mark", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tiled = tiled.select(F.xxhash64("place", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "mark", "node")
    return (tiled.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_link_places(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of (doc_id, text).

    ``doc_id`` is a long; ``component_id`` is the least one that can be reached
    over links.  Null, empty and blank texts have fingerprint 0 and link like
    any other; repeated rows stay and share a component.  An empty table gives
    an empty result.
    """
    marked = save_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .mapInArrow(_fingerprints(words), "doc_id long, mark long"),
                        scratch_path(docs.sparkSession, "simhash"))
    distinct = save_table(marked.groupBy("mark").agg(F.min("doc_id").alias("node")),
                          scratch_path(docs.sparkSession, "simhash-distinct"))
    roots = connected_components(near_links(distinct, max_bits))
    groups = distinct.join(roots, "node", "left").select("mark", F.coalesce("root", "node").alias("component_id"))
    return marked.join(groups, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over four-word shingles differ in four bits or fewer."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
