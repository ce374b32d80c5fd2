"""Language identification by compression.

A text compresses best when the compressor already knows the language.  For
every language a raw-content zstandard dictionary is put together from a
bounded sample of labelled documents; a text is cut into blocks, each block is
compressed with every dictionary, and the language with the fewest compressed
bytes wins.  Where the runner-up is nearly as good, the answer is rejected.
"""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cograph.llm.texts import is_held_out
from cograph.sources.tables import read_table

UNDETERMINED = "und"
FOUND = "_language"        # the column that with_language adds
SAMPLE_DOCS = 128          # documents a language's dictionary is drawn from, at most
DICTIONARY_BYTES = 32768   # size of a language's dictionary, at most
BLOCK_BYTES = 2048         # long texts are compressed in blocks, so that the dictionary stays in play
MIN_MARGIN = 0.002         # reject when the runner-up needs less than this share of bytes more

# Tables just large enough for dictionary and block, and matches from four bytes on: syllables count.
_PACKING = {"window_log": 17, "hash_log": 13, "chain_log": 14, "search_log": 4, "min_match": 4,
            "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False, "write_dict_id": False}
_NOISE = bytes(b for b in range(128) if not chr(b).isalpha() and b != 32)


def letters_only(text: str) -> bytes:
    """Lower-cased UTF-8 text without ASCII digits, marks and line breaks, which tell no language."""
    return text.lower().replace("\n", " ").encode("utf-8", "replace").translate(None, _NOISE)


def learn_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS,
                       size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per ``lang`` of (doc_id, text, lang); rows with a null in text or lang teach nothing.

    The sample is bounded: hashing spreads a language's documents over
    ``sample_docs`` slots and each slot keeps one, so neither a common language
    nor a hot source meets in one task.  An empty table gives no dictionaries.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    mark = F.xxhash64("doc_id")
    picked = (rows.groupBy("lang", F.pmod(mark, F.lit(sample_docs)).alias("slot"))
              .agg(F.min(F.struct(mark.alias("mark"), F.col("doc_id"))).alias("pick"))
              .select(F.col("pick.doc_id").alias("doc_id")))
    # A stretch from anywhere in the text: what many documents begin with must not fill the dictionary.
    start = F.pmod(mark, F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int") + 1
    share = F.substring(F.col("text"), start, F.lit(size))
    texts = defaultdict(list)
    for lang, text in rows.join(F.broadcast(picked), "doc_id", "left_semi").select("lang", share).toLocalIterator():
        texts[lang].append(letters_only(text))
    return {lang: b" ".join(_stretch(t, size // len(own)) for t in sorted(own)) for lang, own in sorted(texts.items())}


def _stretch(text: bytes, size: int) -> bytes:
    start = crc32(text) % (max(0, len(text) - size) + 1)
    return text[start:start + size]


def _classify(dictionaries: dict[str, bytes]):
    def run(batches):
        langs = sorted(dictionaries)
        packing = zstandard.ZstdCompressionParameters(**_PACKING)
        packers = []
        for lang in langs:
            known = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=packing)
            packers.append(zstandard.ZstdCompressor(dict_data=known, compression_params=packing))
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                if not text or not any(map(str.isalpha, text)) or not langs:
                    out.append((UNDETERMINED, 0.0, True))
                    continue
                clean = letters_only(text)
                blocks = [clean[i:i + BLOCK_BYTES] for i in range(0, len(clean), BLOCK_BYTES)]
                sizes = sorted((sum(len(p.compress(b)) for b in blocks), lang) for lang, p in zip(langs, packers))
                best, second = sizes[0][0], sizes[1][0] if len(sizes) > 1 else 2 * sizes[0][0]
                margin = 1 - best / second
                out.append((sizes[0][1], min(1.0, 0.5 + 5 * margin), margin < MIN_MARGIN))
            lang, score, rejected = zip(*out) if out else ((), (), ())
            found = pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                                               ["lang_pred", "score", "rejected"])
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, FOUND])
    return run


def with_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with FOUND: (lang_pred, score, rejected) of ``text``.

    Every row stays where it is with all its columns, whatever they are called.
    Null, empty and letterless texts, and all texts when nothing was learned,
    are ``und`` with score 0 and rejected.  ``score`` rises from 0.5 with the
    margin over the runner-up.  Equal sizes go to the first language by name.
    Texts of any length are read whole.
    """
    kind = StructType.fromDDL("lang_pred string, score double, rejected boolean")
    return docs.mapInArrow(_classify(dictionaries), StructType([*docs.schema.fields, StructField(FOUND, kind)]))


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of (doc_id, text); see ``with_language``."""
    return with_language(docs.select("doc_id", "text"), dictionaries).select("doc_id", f"{FOUND}.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from dictionaries learned on four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn_dictionaries(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
