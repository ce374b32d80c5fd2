"""Token counts of whole texts without encoding most of them.

A byte-level BPE vocabulary first splits a text into pre-tokens.  Many of them
are whole vocabulary entries, and for nearly all entries it can be proved once,
by encoding the entry alone, that the merges end in that single token.  Such
pre-tokens count as one without a merge; only the others are merged, and the
result is remembered.
"""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cograph.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
REMEMBERED = 1_000_000  # pre-tokens a task keeps the counts of before it starts afresh

# Up to here, and for a few marks beyond, no Unicode version disputes which characters are letters or digits.
# A text with any other character is encoded by the library as a whole.
_SETTLED_END = 0x250
_SETTLED = re.compile(r"[\x00-\u024f\u2010-\u2027\u2030-\u205e\u20ac]*")


def _of_kind(kind: str) -> str:
    """The settled characters of a general category, for use in a character class."""
    return "".join(re.escape(chr(c)) for c in range(_SETTLED_END) if unicodedata.category(chr(c))[0] == kind)


_L, _N, _S = _of_kind("L"), _of_kind("N"), r"\t-\r \x85\xa0"
# The split pattern of byte-level BPE: contractions, letters, digits, marks, white space.
_PRE_TOKEN = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounts(dict):
    """Tokens per pre-token; unknown ones are merged when they are first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.model, self.alphabet = tokenizer.model, _byte_alphabet()
        back = {ord(c): b for b, c in self.alphabet.items()}
        for entry in tokenizer.get_vocab(with_added_tokens=False):
            text = bytes(back.get(ord(c), 0) for c in entry).decode("utf-8", "replace")
            if _SETTLED.fullmatch(text) and _PRE_TOKEN.fullmatch(text) and self[text] != 1:
                del self[text]  # its merges take another way
        self.proved = dict(self)

    def __missing__(self, part: str) -> int:
        spelled = part.encode().decode("latin-1").translate(self.alphabet)
        self[part] = n = len(self.model.tokenize(spelled))
        return n

    def forget(self) -> None:
        """Keep only the vocabulary entries proved to be one token."""
        self.clear()
        self.update(self.proved)


class TokenCounter:
    """Counts the tokens of texts exactly as the library's tokenizer does."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.counts = TokenCounts(self.tokenizer)

    def count(self, text: str) -> int:
        if not _SETTLED.fullmatch(text) or any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if len(self.counts) > REMEMBERED:
            self.counts.forget()
        return sum(map(self.counts.__getitem__, _PRE_TOKEN.findall(text)))


def _count(tokenizer: str, limit: int):
    def run(batches):
        counter = TokenCounter(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of (doc_id, text).

    ``tokenizer_file`` is a byte-level BPE vocabulary of the tokenizers library;
    it is read here and sent along, so executors need no copy.  Special tokens
    written out in a text count as the library counts them; none are added.
    Null and empty texts have no tokens; repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _count(tokenizer, limit), f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count every document's tokens; ``tokenizer_dir`` defaults to the folder TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, VOCABULARY))
