"""From raw documents to training shards.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it is
written and read back before the next one starts.  ``run`` applies all stages
to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.llm.decontamination import MATCHED, with_matches
from cograph.llm.language import FOUND, learn_dictionaries, with_language
from cograph.llm.mixing import in_training_order, plan_mix
from cograph.llm.sharding import shard_in_order
from cograph.llm.simhash import near_duplicates
from cograph.session import remove_own_path, save_table, scratch_path
from cograph.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; where no document names its language, all stay."""
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs
    return with_language(docs, dictionaries).where(~F.col(FOUND)["rejected"]).drop(FOUND)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, the one stored first.

    Rows go by where they are stored, so they may share a ``doc_id`` or have none.
    """
    file = F.col("_metadata.file_path")
    files = save_table(docs.select(file.alias("_file")).distinct()  # one row per file
                       .select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_no")),
                       scratch_path(spark, "files"))
    rows = docs.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_index")).join(F.broadcast(files), "_file")
    rows = rows.select(*docs.columns, (F.shiftleft("_no", 40) + F.col("_index")).alias("_row"))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return with_matches(docs, read_table(spark, tables_dir, "benchmark")).where(F.size(MATCHED) == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, and put them in training order."""
    return in_training_order(docs, plan_mix(docs))


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number the shard of every document; shards follow the order in which the documents are stored."""
    return shard_in_order(docs, [F.col("_metadata.file_name"), F.col("_metadata.row_index")])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result has their columns and ``shard``."""
    docs, before = read_table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        written = scratch_path(spark, "corpus")
        docs = save_table(stage(spark, docs, tables_dir), written)
        if before:
            remove_own_path(spark, before)
        before = written
    return docs
