"""Near-duplicate documents by word shingles, found with a multi-index join of MinHash signatures.

Documents are linked if their sets of shingles are similar enough, and linked
documents form groups:

1. Documents with equal sets are folded to one, so copies cost nothing.
2. A signature holds the least hash of a set under several orders, cut to 16
   bits.  It is split into chunks: two signatures that differ in at most
   ``2 * CHUNKS - 1`` values have a chunk in which at most one value differs.
   Each chunk is therefore looked up once for every place where the error may
   stand, with that value left out, and no pair within the distance is missed.
3. Where documents meet, signatures of one bit per order discard most pairs.
   What remains linked is a cluster of candidates.
4. Clusters are compared on full sets of shingles.

Whoever has joined a group is not compared with it again, so a group of many
near copies takes about one comparison per document, not one per pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.components import connected_components
from cograph.llm.texts import slices, utf8_texts, whole_groups
from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 85           # least share of common shingles
CHUNKS, PER_CHUNK = 8, 4   # 32 values; sets in reach differ in 15 or fewer but for about 3 pairs in a million
MAX_BITS = 25              # of 128; 5 standard deviations above the 9.6 expected at 85 percent
SLICE_BYTES = 1 << 19      # text hashed at once
CLUSTER_SHINGLES = 1 << 20  # shingles compared in one place; larger clusters are split
PLACE_ROWS = 1 << 17       # documents whose signatures are compared in one place
_SAMPLE = 64               # one document in so many tells which places hold more than that
_HUBS = 4                  # documents that every part of a large cluster is compared with

_rng = np.random.default_rng(5)
_ORDERS = _rng.integers(0, 2**63, 128, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes | None, hashes: dict, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted, distinct shingle hashes of a UTF-8 text; ``hashes`` remembers those of words.

    ASCII capitals are lowered and words are split at ASCII white space.  A
    text of fewer words than a shingle is one shingle, one without words none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(own))
    mixed = np.full(len(own) - size + 1, size, np.uint64)
    for i in range(size):
        mixed += own[i:i + len(mixed)] * _PLACES[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(chunks, bits) of some sets, none of them empty: rows of CHUNKS numbers, and of two with one bit per order."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(flat * order, starts) for order in _ORDERS], axis=1) >> np.uint64(20)
    values = least[:, :CHUNKS * PER_CHUNK].astype(np.uint16)
    return values.view(np.int64), np.packbits((least & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def _sign(words: int):
    def run(batches):
        hashes = _WordHashes()
        for batch in batches:
            texts, ids = utf8_texts(batch, "text"), batch.column("doc_id")
            for lo, hi in slices(texts, SLICE_BYTES):
                sets = [shingles(t, hashes, words) for t in texts[lo:hi]]
                full = [i for i, s in enumerate(sets) if len(s)]
                chunks, bits = np.zeros((len(sets), CHUNKS), np.int64), np.zeros((len(sets), 2), np.int64)
                if full:
                    chunks[full], bits[full] = signatures([sets[i] for i in full])
                marks = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
                offsets = pa.array(np.arange(len(sets) + 1) * CHUNKS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids[lo:hi], pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(chunks.ravel())), pa.array(bits[:, 0]), pa.array(bits[:, 1])],
                    ["doc_id", "n_shingles", "mark", "chunks", "low", "high"])
    return run


def grouped(label: np.ndarray, near) -> np.ndarray:
    """The first item that each item is linked to, directly or over others.

    Items with the same label are linked from the start.  ``near(i, rest)``
    tells which items of ``rest`` item i is linked to; it is only asked about
    items outside i's group, and ``rest`` never grows.
    """
    root, rest = np.arange(len(label)), np.arange(len(label))
    while len(rest):
        first = rest[0]
        own = label[rest] == label[first]
        queue, rest = rest[own].tolist(), rest[~own]
        root[queue] = first
        while queue and len(rest):
            found = near(queue.pop(), rest)
            if found.any():
                found = np.isin(label[rest], label[rest[found]])
                root[rest[found]] = first
                queue += rest[found].tolist()
                rest = rest[~found]
    return root


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=-1) <= MAX_BITS  # counts of signed numbers leave out the sign


def _meet(batches):
    """Rows (group, node, low, high), sorted by group -> links (a, b) between nodes with near signatures."""
    for rows in whole_groups(batches, "group"):
        place, node = rows["group"].to_numpy(), rows["node"].to_numpy()
        bits = np.stack([rows["low"].to_numpy(), rows["high"].to_numpy()], axis=1)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        size = np.diff(first, append=len(place))
        pair = first[size == 2]
        pair = pair[_near(bits[pair], bits[pair + 1])]
        a, b = [node[pair + 1]], [node[pair]]
        for at, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            own = bits[at:at + n]
            root = grouped(np.arange(n), lambda i, rest: _near(own[rest], own[i]))
            linked = np.flatnonzero(root != np.arange(n))
            a.append(node[at + linked])
            b.append(node[at + root[linked]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def candidate_links(signed: DataFrame) -> DataFrame:
    """(a, b): links that connect all nodes of (node, chunks, low, high) with near signatures, and maybe a few more."""
    value = (1 << 64 // PER_CHUNK) - 1
    known = [F.lit(np.uint64(~(value << (64 // PER_CHUNK * i)) & (2**64 - 1)).astype(np.int64).item()) for i in range(PER_CHUNK)]
    keys = F.array(*[F.xxhash64(F.lit(c * PER_CHUNK + i), F.col("chunks")[c].bitwiseAND(known[i]))
                     for c in range(CHUNKS) for i in range(PER_CHUNK)])
    at = lambda rows: rows.select(F.explode(keys).alias("group"), "node", "low", "high")
    # Places with very many documents would overload a task: all who meet there count as linked without a look.
    full = (at(signed.where(F.pmod(F.xxhash64("node"), F.lit(_SAMPLE)) == 0)).groupBy("group").count()
            .where(F.col("count") > PLACE_ROWS // _SAMPLE).select("group"))
    full = save_table(full, scratch_path(signed.sparkSession, "full-places"))
    meeting, crowd = at(signed), None
    if not full.isEmpty():
        crowd = meeting.join(F.broadcast(full), "group").select("group", "node")
        least = crowd.groupBy("group").agg(F.min("node").alias("b"))
        crowd = crowd.join(F.broadcast(least), "group").select(F.col("node").alias("a"), "b")
        meeting = meeting.join(F.broadcast(full), "group", "left_anti")
    links = meeting.repartition("group").sortWithinPartitions("group").mapInArrow(_meet, "a long, b long")
    return links if crowd is None else links.unionByName(crowd)


def _compare(words: int, percent: int):
    """Rows (group, node, label, text), sorted by group -> links (a, b) between nodes with similar sets."""
    def linked(node, label, sets):
        size = np.array([len(s) for s in sets], np.int64)
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum(size) - size
        held = np.zeros(number.max(initial=0) + 1, bool)
        left = {"n": len(sets), "number": number, "starts": starts}

        def near(i, rest):
            if len(rest) != left["n"]:
                left.update(n=len(rest), number=np.concatenate([number[starts[j]:starts[j] + size[j]] for j in rest]),
                            starts=np.cumsum(size[rest]) - size[rest])
            own = number[starts[i]:starts[i] + size[i]]
            held[own] = True
            common = np.add.reduceat(held[left["number"]].astype(np.int64), left["starts"])
            held[own] = False
            return 100 * common >= percent * (size[rest] + size[i] - common)

        root = grouped(label, near)
        own = np.flatnonzero(node != node[root])
        return node[own], node[root[own]]

    def run(batches):
        hashes = _WordHashes()
        for rows in whole_groups(batches, "group"):
            group, node, label = (rows[c].to_numpy() for c in ("group", "node", "label"))
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            text = rows["text"].cast(pa.large_binary())
            for lo, hi in zip(first.tolist(), np.append(first[1:], len(group)).tolist()):
                if hi - lo > 1:
                    a, b = linked(node[lo:hi], label[lo:hi], [shingles(t.as_py(), hashes, words) for t in text[lo:hi]])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _parts(shingles_in_all: Column) -> Column:
    return F.ceil(shingles_in_all / F.lit(CLUSTER_SHINGLES)).cast("int")


def confirmed_links(texts: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(a, b): links that connect all similar nodes within each cluster of (cluster, node, n_shingles, text).

    A cluster too large for one place is split.  Each part is compared within
    itself and with a few hubs, which usually connects it all.  Only what is
    then left outside the cluster's largest group is compared with every part.
    """
    spark = texts.sparkSession
    compare = lambda rows: save_table(rows.repartition("group").sortWithinPartitions("group").mapInArrow(
        _compare(words, percent), "a long, b long"), scratch_path(spark, "similar"))
    sizes = texts.groupBy("cluster").agg(_parts(F.sum("n_shingles")).alias("parts")).where("parts > 1")
    large = save_table(sizes, scratch_path(spark, "large-clusters"))
    if large.isEmpty():
        return compare(texts.select(F.col("cluster").alias("group"), "node", F.col("node").alias("label"), "text"))
    mark = F.xxhash64("node")
    rows = texts.join(large, "cluster", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    hubs = (rows.where("parts > 1").groupBy("cluster", F.pmod(mark, F.lit(_HUBS))).agg(F.min("node").alias("node"))
            .select("cluster", "node", F.lit(True).alias("hub")))
    own = F.array(F.pmod(mark, F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    spread = rows.join(hubs, ["cluster", "node"], "left").withColumn("part", F.explode(F.when(F.col("hub"), every).otherwise(own)))
    links = compare(spread.select(F.xxhash64("cluster", "part").alias("group"), "node", F.col("node").alias("label"), "text"))
    # Who is still apart from the largest group of a split cluster?
    placed = (rows.where("parts > 1").join(connected_components(links).withColumnRenamed("root", "label"), "node", "left")
              .withColumn("label", F.coalesce("label", "node")))
    groups = placed.groupBy("cluster", "label").agg(F.sum("n_shingles").alias("n"))
    main = groups.groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                         _parts(F.sum("n") - F.max("n")).alias("strays")).where("strays > 0")
    placed = placed.join(save_table(main, scratch_path(spark, "strays")), "cluster")
    stray = F.pmod(mark, F.col("strays")).cast("int")
    group = lambda a, b: F.xxhash64("cluster", a, b).alias("group")
    as_part = placed.withColumn("s", F.explode(F.sequence(F.lit(0), F.col("strays") - 1))).select(
        group(F.col("s"), own[0]), "node", "label", "text")
    as_stray = placed.where("label != main").withColumn("p", F.explode(every)).select(
        group(stray, F.col("p")), "node", "label", "text")
    return links.unionByName(compare(as_part.unionByName(as_stray)))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    ``doc_id`` is a long; ``component_id`` is the least one that can be
    reached over links, and ``kept`` marks the documents that have it.  Null,
    empty and blank texts have no shingles and are linked with nothing; copies
    of a row all stay and share its component.  A document without ``doc_id``
    has no component, is linked with nothing and kept.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = save_table(docs.mapInArrow(
        _sign(words), "doc_id long, n_shingles long, mark binary, chunks array<long>, low long, high long"), scratch_path(spark, "minhash"))
    distinct = save_table(
        signed.where("doc_id is not null and mark is not null").groupBy("mark")
        .agg(F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "chunks", "low", "high")]),
        scratch_path(spark, "minhash-distinct"))
    clusters = connected_components(candidate_links(distinct)).withColumnRenamed("root", "cluster")
    members = distinct.select("node", "n_shingles").join(clusters, "node")
    texts = save_table(docs.join(members, F.col("doc_id") == F.col("node")).select("cluster", "node", "n_shingles", "text"),
                       scratch_path(spark, "candidates"))
    roots = connected_components(confirmed_links(texts, words, percent))
    groups = distinct.join(roots, "node", "left").select("mark", F.coalesce("root", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.select("doc_id", "n_shingles", "mark").join(groups, "mark", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share 85 percent of their five-word shingles, and keep the first of each group."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
