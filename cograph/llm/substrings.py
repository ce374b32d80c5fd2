"""Removal of repeated substrings with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also occurs in an
earlier document.  To find those strings over any number of documents:

1. Every window of LENGTH bytes has a key, the least hash among its 8-byte
   pieces.  Neighbouring windows mostly share it, so a text falls into short
   overlapping pieces of one key each.  Equal windows have equal keys, hence
   pieces go to shards by key and equal windows always meet.  The windows of a
   very frequent key are told apart by a second one.
2. A shard drops the pieces that share too little with other documents and
   builds the suffix array of the rest by induced sorting.
3. Common prefixes of neighbours, computed in text order, tell which windows
   are equal; each class's first document keeps the text, all others lose it.
4. The spans found come back to their documents and are cut out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.texts import slices, utf8_texts
from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

LENGTH = 50              # bytes in a row that count as repeated
SLICE_BYTES = 2 << 20    # text cut into pieces at once
SHARD_BYTES = 4 << 20    # text per shard; its pieces take about three times as much
_SAMPLE = 64             # one document in so many tells which keys stand in more text than a shard should hold
_HALF = (LENGTH + 8) // 2
_ONES = np.uint64(2**64 - 1)
_END = b"\xff"           # never part of UTF-8, and above all that is
_SECOND = 0x5851F42D4C957F2D  # turns the hash into a second order


# --- suffix arrays -------------------------------------------------------

def _words(text: np.ndarray, order: str = "<") -> np.ndarray:
    """The 8 bytes from each position on as one number; positions past the end count as 0xFF."""
    padded = np.concatenate([text, np.full(8, 0xFF, np.uint8)])
    return np.ndarray(len(text), order + "u8", padded, strides=(1,))


def _refine(rank: np.ndarray, rows: np.ndarray, key: np.ndarray) -> None:
    """Break ties of ``rank`` by ``key`` for ``rows``, which hold every member of their ties.

    A rank is the number of items that sort before the tie.  Keys under 2^32
    are packed together with the rank, which sorts much faster than two keys.
    """
    if not rank[rows].any():
        order = np.argsort(key)
    elif int(key.max()) < 1 << 32:
        order = np.argsort((rank[rows] << 32) | key.astype(np.int64))
    else:
        order = np.lexsort((key, rank[rows]))
    rows, key = rows[order], key[order]
    at, old = np.arange(len(rows)), rank[rows]
    tie = np.ones(len(rows), bool)
    tie[1:] = old[1:] != old[:-1]
    new = tie.copy()
    new[1:] |= key[1:] != key[:-1]
    start = np.maximum.accumulate(np.where(tie, at, 0))
    rank[rows] = old + np.maximum.accumulate(np.where(new, at, 0)) - start


def _sort_leftmost(text: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost-smaller suffixes ``left`` in the order of their first ``depth`` bytes.

    Substrings from one such position to the next are ranked first; then the
    sequence of ranks is sorted, doubling the number of substrings compared
    each time, as long as suffixes tie on fewer than ``depth`` bytes.
    """
    n = len(left)
    words = _words(text, ">")
    stop = np.append(left[1:], len(text) - 1) + 1
    rank = np.zeros(n, np.int64)
    longest = int((stop - left).max(initial=0))
    for skip in range(0, min(longest, depth), 8):
        going_on = np.zeros(n, bool)
        going_on[rank[stop - left > skip]] = True
        rows = np.flatnonzero(going_on[rank])
        inside = np.clip((stop - left)[rows] - skip, 0, 8).astype(np.uint64)
        # What lies beyond a substring counts as 0xFF, after the last one as 0.
        beyond = np.where(inside == 8, 0, _ONES >> np.minimum(inside * np.uint64(8), np.uint64(63))).astype(np.uint64)
        key = words[np.minimum(left[rows] + skip, len(text) - 1)] | beyond
        if rows[-1] == n - 1:
            key[-1] &= ~beyond[-1]
        _refine(rank, rows, key)
    step, ends = 1, np.append(left, len(text))
    while True:
        tied = np.bincount(rank, minlength=n)[rank] > 1
        short = np.zeros(n, bool)
        short[rank[tied & (ends[np.minimum(np.arange(n) + step, n)] - left < depth)]] = True
        rows = np.flatnonzero(tied & short[rank])
        if not len(rows) or step > n:
            return left[np.argsort(rank, kind="stable")]
        _refine(rank, rows, np.append(rank + 1, 0)[np.minimum(rows + step, n)])
        step *= 2


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """All suffixes of a byte array in the order of at least their first ``depth`` bytes, by induced sorting.

    A suffix is smaller or larger than the one after it.  Once the leftmost
    smaller ones are sorted, one sweep up the alphabet puts all larger suffixes
    in place and one sweep down all smaller ones.  Each step of a sweep handles
    all suffixes that begin with the same byte at once.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    runs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[runs[:-1]] < text[runs[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(runs, prepend=-1))
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    left = _sort_leftmost(text, left, depth)
    left = np.split(left, np.searchsorted(text[left], np.arange(1, 256)))

    def sweep(letters, queue, kind, follow_up):
        """Fill each letter's bucket from the suffixes before it; ``follow_up`` gives those that end its turn."""
        filled = [queue[0][0][:0]] * 256 if queue[0] else [np.empty(0, np.int64)] * 256

        def hand_on(suffixes, letter):
            before = suffixes[suffixes > 0] - 1
            before = before[smaller[before] == kind]
            own = text[before]
            order = np.argsort(own, kind="stable")
            own, sorted_before = own[order], before[order]
            cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
            again = before[:0]
            for group in np.split(sorted_before, cuts):
                if len(group):
                    to = int(text[group[0]])
                    if to == letter:
                        again = group
                    else:
                        queue[to].append(group)
            return again

        for letter in letters:
            done, now = [], np.concatenate(queue[letter]) if queue[letter] else np.empty(0, np.int64)
            while len(now):
                done.append(now)
                now = hand_on(now, letter)
            filled[letter] = np.concatenate(done) if done else np.empty(0, np.int64)
            hand_on(follow_up(letter), letter)
        return filled

    queue = [[] for _ in range(256)]
    queue[text[-1]].append(np.array([n - 1]))
    larger = sweep(range(256), queue, False, lambda c: left[c])
    small = sweep(range(255, -1, -1), [[] for _ in range(256)], True, lambda c: larger[c][::-1])
    return np.concatenate([part for c in range(256) for part in (larger[c], small[c][::-1])])


def equal_windows(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows, class starts): ``starts`` sorted so that equal windows of LENGTH bytes stand together."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_array(text)
    order = order[wanted[order]]
    # Each suffix's neighbour, laid out in text order: comparing there reads the text from front to back.
    neighbour = np.full(len(text), -1)
    neighbour[order[1:]] = order[:-1]
    same = np.flatnonzero(neighbour >= 0)
    words = _words(text)
    for skip in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same = same[words[same + skip] == words[neighbour[same] + skip]]
    new = np.ones(len(text), bool)
    new[same] = False
    return order, np.flatnonzero(new[order])


# --- pieces --------------------------------------------------------------

def _hash(words: np.ndarray) -> np.ndarray:
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def _keys(text: np.ndarray, order: int = 0) -> np.ndarray:
    """The least hash among the 8-byte pieces of each window, under one of several orders."""
    least, width, full = _hash(_words(text) ^ np.uint64(order)), 1, LENGTH - 7
    while 2 * width <= full:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(least) - (full - width)], least[full - width:])[:max(0, len(text) - LENGTH + 1)]


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(numbers, prepend=0).astype(np.int64).tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


_PIECES = "shard int, text binary, doc_id binary, start binary, windows binary"


def _runs(texts: list[bytes], frequent: np.ndarray):
    """(all bytes, starts of texts, keys, first window, number of windows) of each run of windows with one key.

    Where a key is frequent, a second one, the least hash under another order,
    divides its run; equal windows still have equal keys.
    """
    data = _END.join(texts) + _END
    text = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(text == 0xFF)
    keys = _keys(text)
    outside = (ends[:, None] - np.arange(LENGTH)).ravel()
    keys[outside[(outside >= 0) & (outside < len(keys))]] = 0
    change = lambda: np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    first = change()
    if len(frequent):
        often = np.repeat(np.isin(keys[first], frequent), np.diff(first, append=len(keys)))
        if often.any():
            keys[often] = _hash(keys[often] ^ _keys(text, _SECOND)[often])
            first = change()
    windows = np.diff(first, append=len(keys))
    inside = keys[first] > 0
    return data, np.append(0, ends[:-1] + 1), keys[first[inside]], first[inside], windows[inside]


def _frequencies(batches):
    """Texts -> (key, n): the number of windows with each key."""
    for batch in batches:
        texts = [t for t in utf8_texts(batch, "text") if len(t or b"") >= LENGTH]
        for lo, hi in slices(texts, SLICE_BYTES):
            _, _, keys, _, windows = _runs(texts[lo:hi], np.empty(0, np.uint64))
            own, at = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(np.bincount(at, windows).astype(np.int64))], ["key", "n"])


def frequent_keys(docs: DataFrame, limit: int) -> np.ndarray:
    """The keys of more than ``limit`` windows, estimated from a sample; they change where windows meet, not the result."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE)) == 0)
    counts = sample.mapInArrow(_frequencies, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.array([r["key"] for r in counts.where(F.col("n") > limit // _SAMPLE).collect()], np.int64).view(np.uint64)


def _cut(texts: list[bytes], ids: np.ndarray, shards: int, frequent: np.ndarray):
    """Rows of _PIECES for some texts with ascending ids.

    A piece that an earlier text of the slice has as well is repeated for
    certain: its place goes on without text.  So a passage in many documents
    is sent once for each slice.
    """
    data, begins, keys, first, windows = _runs(texts, frequent)
    if not len(first):
        return
    pieces = [data[a:b] for a, b in zip(first.tolist(), (first + windows + LENGTH - 1).tolist())]
    doc = np.searchsorted(begins, first, "right") - 1
    repeated = _first_owner(pieces, ids[doc]) < ids[doc]
    start = first - begins[doc]

    def row(shard, text, rows):
        return shard, text, _packed(ids[doc[rows]]), _packed(start[rows]), _packed(windows[rows])

    if repeated.any():
        yield row(int(first[-1]) % shards, None, np.flatnonzero(repeated))
    shard = ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
    rows = np.flatnonzero(~repeated)
    rows = rows[np.argsort(shard[rows], kind="stable")]
    packer = zstandard.ZstdCompressor(level=6)
    for own in np.split(rows, np.flatnonzero(np.diff(shard[rows])) + 1):
        if len(own):
            yield row(int(shard[own[0]]), packer.compress(b"".join([pieces[i] for i in own.tolist()])), own)


def _cut_all(shards: int, frequent: np.ndarray):
    kinds = [pa.int32(), *[pa.binary()] * 4]

    def run(batches):
        for batch in batches:
            texts, ids = utf8_texts(batch, "text"), batch.column("doc_id").to_numpy()
            for lo, hi in slices(texts, SLICE_BYTES):
                order = lo + np.argsort(ids[lo:hi], kind="stable")
                order = [i for i in order.tolist() if len(texts[i] or b"") >= LENGTH]
                rows = list(_cut([texts[i] for i in order], ids[order], shards, frequent)) if order else []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     ["shard", "text", "doc_id", "start", "windows"])
    return run


# --- shards --------------------------------------------------------------

def _in_several(doc: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether some other document has the _HALF bytes from ``at`` on as well; rarely true by chance."""
    if not len(at):
        return np.zeros(0, bool)
    mark = np.zeros(len(at), np.uint64)
    for skip in (0, 8, 16, _HALF - 8):
        mark = (mark ^ text[at + skip]) * np.uint64(0x9E3779B97F4A7C15)
        mark ^= mark >> np.uint64(29)
    order = np.argsort(mark)
    starts = np.append(0, np.flatnonzero(np.diff(mark[order])) + 1)
    own = doc[order]
    shared = np.minimum.reduceat(own, starts) < np.maximum.reduceat(own, starts)
    found = np.empty(len(at), bool)
    found[order] = np.repeat(shared, np.diff(starts, append=len(order)))
    return found


def _shared_pieces(text: np.ndarray, begin: np.ndarray, windows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Pieces that may hold a window of another document.

    A window that holds the eight bytes its key comes from also holds the
    _HALF bytes that end with them or the _HALF bytes that begin with them, so
    a piece matters only if another document has one of the two.  The first
    place of the eight bytes stands for a piece if all its windows hold it;
    otherwise every place where they recur is compared.
    """
    words = _words(text)
    key, at = _hash(words[begin]), np.zeros(len(begin), np.int64)
    for skip in range(1, LENGTH - 7):
        other = _hash(words[begin + skip])
        at[other < key] = skip
        np.minimum(key, other, out=key)
    several = np.flatnonzero(at < windows - 1)
    places = windows[several] + LENGTH - 8
    piece = np.repeat(several, places)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(places) - places, places)
    again = (place > at[piece]) & (_hash(words[begin[piece] + place]) == key[piece])
    piece, at = np.append(np.arange(len(begin)), piece[again]), np.append(at, place[again])
    before = np.flatnonzero(at >= _HALF - 8)
    after = np.flatnonzero(at + _HALF < windows[piece] + LENGTH)
    before = before[_in_several(doc[piece[before]], words, (begin[piece] + at)[before] - (_HALF - 8))]
    after = after[_in_several(doc[piece[after]], words, (begin[piece] + at)[after])]
    return np.unique(piece[np.append(before, after)])


def _first_owner(pieces: list[bytes], doc: np.ndarray) -> np.ndarray:
    """The document of the first piece equal to each piece."""
    seen: dict[bytes, int] = {}
    return doc[np.fromiter(map(seen.setdefault, pieces, range(len(pieces))), np.int64, len(pieces))]


def _repeated(data: bytes, doc: np.ndarray, start: np.ndarray, windows: np.ndarray):
    """(doc, first byte, end) of the spans that an earlier document has too, for the pieces of one shard.

    Copies of a piece enter the suffix array once, under their first document.
    """
    ends = np.cumsum(windows + LENGTH - 1)
    begin = ends - windows - LENGTH + 1
    order = np.argsort(doc, kind="stable")
    doc, start, windows, begin, ends = doc[order], start[order], windows[order], begin[order], ends[order]
    pieces = [data[a:b] for a, b in zip(begin.tolist(), ends.tolist())]
    copy = _first_owner(pieces, doc) < doc
    rows = _shared_pieces(np.frombuffer(data, np.uint8), begin, windows, doc)
    rows = rows[~copy[rows]]
    text = np.frombuffer(b"".join([pieces[i] + _END for i in rows.tolist()]), np.uint8)
    del pieces, data
    whole = doc[copy], start[copy], (start + windows)[copy] + LENGTH - 1
    doc, start, windows = doc[rows], start[rows], windows[rows]
    begin = np.cumsum(windows + LENGTH) - windows - LENGTH
    piece = np.repeat(np.arange(len(rows)), windows)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows) + begin[piece]
    owner = np.zeros(len(text), np.int64)
    owner[at] = doc[piece]
    order, classes = equal_windows(text, at)
    hit = np.zeros(len(text) + 1, np.int8)
    if len(order):
        least = np.repeat(np.minimum.reduceat(owner[order], classes), np.diff(classes, append=len(order)))
        hit[order[least < owner[order]]] = 1
    change = np.diff(hit, prepend=0)
    a, b = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    piece = np.searchsorted(begin, a, "right") - 1
    first = start[piece] + a - begin[piece]
    return tuple(map(np.concatenate, zip(whole, (doc[piece], first, first + b - a + LENGTH - 1))))


def _solve(batches):
    """Rows of _PIECES, sorted by shard -> spans (doc_id, first, last)."""
    def spans(doc, first, last):
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(first), pa.array(last)], ["doc_id", "first", "last"])

    def solved(parts):
        text, *numbers = zip(*parts)
        return spans(*_repeated(b"".join(text), *map(np.concatenate, numbers)))

    shard, parts = None, []
    for batch in batches:
        for row in batch.to_pylist():
            doc, start, windows = (_unpacked(row[c]) for c in ("doc_id", "start", "windows"))
            if row["text"] is None:
                yield spans(doc, start, start + windows + LENGTH - 1)
                continue
            if row["shard"] != shard and parts:
                yield solved(parts)
                parts = []
            shard = row["shard"]
            parts.append((zstandard.decompress(row["text"]), doc, start, windows))
    if parts:
        yield solved(parts)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, first, last): byte spans [first, last) that repeat an earlier document; they may overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    frequent = frequent_keys(docs, SHARD_BYTES // 4) if shards > 1 else np.empty(0, np.uint64)
    return (docs.mapInArrow(_cut_all(shards, frequent), _PIECES).repartition(shards, "shard").sortWithinPartitions("shard")
            .mapInArrow(_solve, "doc_id long, first long, last long"))


# --- documents -----------------------------------------------------------

def kept(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the spans, and the number of separate runs that were cut out."""
    out, end, runs = [], 0, 0
    for span in sorted(spans, key=lambda s: s["first"]):
        if span["first"] > end or not runs:
            out.append(text[end:span["first"]])
            runs += 1
        end = max(end, span["last"])
    return b"".join(out) + text[end:], runs


def _cut_out(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(utf8_texts(batch, "text"), batch.column("spans").to_pylist()):
            text = text or b""
            left, runs = kept(text, spans or [])
            rows.append((len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
        columns = list(zip(*rows)) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) for every row of (doc_id, text).

    ``doc_id`` is a long and decides which document comes first.  Null counts
    as empty; texts under LENGTH bytes stay whole.  Rows that share a
    ``doc_id`` must be copies of each other; they do not cost each other text.
    A cut may fall inside a character: the checksum covers all remaining
    bytes, ``kept_text`` leaves out what is no longer a whole character.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = save_table(repeated_spans(docs), scratch_path(docs.sparkSession, "spans"))
    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.join(per_doc, "doc_id", "left").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut from every document the passages of 50 bytes or more that an earlier one has."""
    return remove_repeated(read_table(spark, tables_dir, "documents")).drop("kept_text")
