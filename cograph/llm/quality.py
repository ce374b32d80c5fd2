"""Text quality from boosted trees over document statistics.

Statistics of every text are taken in one pass.  Spark trains gradient-boosted
trees on feature histograms of a bounded sample of labelled documents; the
trees are then flattened into arrays, so that a batch of documents walks down
all of them with a few numpy steps per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.texts import is_held_out, utf8_texts
from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

TRAINING_ROWS = 20_000  # labelled documents the trees learn from, at most
TREES, DEPTH, BINS = 20, 4, 32
GOOD = 0.3              # least score that counts as good

STATISTICS = ["log_bytes", "upper", "lower", "digit", "space", "newline", "beyond_ascii", "mark", "full_stop", "symbol",
              "bar", "word_bytes", "distinct_words", "distinct_lines", "top_byte"]


def _classes() -> np.ndarray:
    """Byte classes as a 256 x n table of 0 and 1, in the order of STATISTICS[1:11]."""
    tests = [str.isupper, str.islower, str.isdigit, " \t".__contains__, "\r\n".__contains__, lambda c: ord(c) > 127,
             lambda c: ord(c) < 128 and c.isprintable() and not c.isalnum() and c != " ", ".,".__contains__,
             "!#$%&*+=<>@^_~\\".__contains__, "|".__contains__]
    return np.array([[float(t(chr(b)) and (b < 128 or i == 5)) for i, t in enumerate(tests)] for b in range(256)])


_CLASSES = _classes()


def statistics(text: bytes | None) -> np.ndarray:
    """The statistics of a UTF-8 text; all 0 for an empty one or null."""
    if not text:
        return np.zeros(len(STATISTICS))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return np.concatenate(([np.log(len(text))], shares @ _CLASSES,
                           [len(text) / n, len(set(words)) / n, len(set(lines)) / len(lines), shares.max()]))


def _statistics(batches):
    for batch in batches:
        table = np.array([statistics(t) for t in utf8_texts(batch, "text")]).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, table.T)], ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, one double per name in STATISTICS) for every row of (doc_id, text)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


class Forest(NamedTuple):
    """Trees as arrays with one row per tree and one column per node; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # weighted, so that a row's leaves just add up
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree, at = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), np.int64)
        for _ in range(self.depth):
            goes_left = np.take_along_axis(rows, self.feature[tree, at], axis=1) <= self.threshold[tree, at]
            at = np.where(goes_left, self.left[tree, at], self.right[tree, at])
        return 1 / (1 + np.exp(-2 * self.value[tree, at].sum(axis=1)))


def _flat(trees: list, weights: list[float], depth: int) -> Forest:
    nodes = []
    for tree, weight in zip(trees, weights):
        own, todo = [], [tree._call_java("rootNode")]
        for at, node in enumerate(todo):  # grows while it is read
            if node.getClass().getSimpleName() == "LeafNode":
                own.append((0, 0.0, at, at, weight * node.prediction()))
            else:
                own.append((node.split().featureIndex(), node.split().threshold(), len(todo), len(todo) + 1, 0.0))
                todo += [node.leftChild(), node.rightChild()]
        nodes.append(own)
    most = max(map(len, nodes))
    table = np.array([own + [(0, 0.0, 0, 0, 0.0)] * (most - len(own)) for own in nodes])
    feature, threshold, left, right, value = np.moveaxis(table, 2, 0)
    return Forest(feature.astype(int), threshold, left.astype(int), right.astype(int), value, depth)


def learn(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Forest:
    """Trees for the 0/1 column ``label`` from the statistics beside it; other labels teach nothing.

    At most about ``rows`` rows are used, picked by a hash of ``doc_id``.  With
    one label only, or none, every score is the share of label 1 (0.5 if none).
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    n, good = labelled.agg(F.count("label"), F.sum("label")).first()
    if not n or good in (0, n):
        leaf = np.zeros((1, 1), int)
        return Forest(leaf, leaf, leaf, leaf, np.array([[0.0 if not n else 10.0 if good else -10.0]]), 0)
    scale = 1 << 20
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < int(min(1.0, rows / n) * scale))
    table = save_table(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
                       .select("features", F.col("label").cast("double").alias("label")),
                       scratch_path(labelled.sparkSession, "quality-sample"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.2, seed=1).fit(table)
    return _flat(model.trees, model.treeWeights, DEPTH)


def _score(forest: Forest):
    def run(batches):
        for batch in batches:
            rows = np.column_stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(forest.score(rows))], ["doc_id", "score"])
    return run


def score_quality(rows: DataFrame, forest: Forest) -> DataFrame:
    """(doc_id, score) for every row of ``text_statistics``; null and empty texts are scored like any other."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", *STATISTICS).mapInArrow(_score(forest), f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with trees learned on four fifths of the labelled ones."""
    stats = save_table(text_statistics(read_table(spark, tables_dir, "documents")), scratch_path(spark, "statistics"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    forest = learn(stats.join(labels, "doc_id").where(~is_held_out()))
    return score_quality(stats, forest).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
