"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_operators import sentence


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    rng = random.Random(3)
    texts = [sentence(rng, 60) for _ in range(5)]
    rows = [(4, texts[0]), (4, texts[0]), (7, texts[1]), (5, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (9, texts[4])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/rows")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/rows"), scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(4, texts[0]), (5, texts[1]), (None, texts[2]), (None, texts[3]), (9, texts[4])], key=str)


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 60), "aa", f"s{i % 2}") for i in range(60)]
    passage = sentence(rng, 15)
    rows += [(100, rows[5][1], "aa", "s0"), (101, f"{rows[6][1]} {passage} {rows[7][1]}", "aa", "s1"), (102, None, None, None), (103, "12 34", "aa", "s0")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "text", "lang", "source", "shard"]
    ids = [r["doc_id"] for r in result.collect()]
    assert set(ids) <= set(range(60)) and max(map(ids.count, ids)) <= 2
    assert len(corpus_pipeline.STAGES) == 5


def stored(spark, folder, rows, kinds):
    spark.createDataFrame(rows, kinds).write.parquet(folder)
    return spark.read.parquet(folder)


def test_filters_go_by_row_not_by_id(spark, scratch):
    rng = random.Random(9)
    passage, clean = sentence(rng, 15), [sentence(rng, 40) for _ in range(4)]
    rows = [(1, clean[0], "aa"), (1, f"{clean[1]} {passage}", "aa"), (None, clean[2], "aa"), (None, passage, "aa"), (None, None, "aa"), (1, "1 2 3", None)]
    docs = stored(spark, f"{scratch}/rows", [(*r, "x", 7) for r in rows],
                  "doc_id long, text string, lang string, matches string, n_words int")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = lambda df: sorted((r["text"] for r in df.collect()), key=str)
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert known.columns == docs.columns and texts(known) == sorted(t for _, t, _ in rows[:4])
    left = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert left.columns == docs.columns and texts(left) == sorted([clean[0], clean[2], None, "1 2 3"], key=str)


def test_corpus_without_languages_stays(spark, scratch):
    docs = stored(spark, f"{scratch}/rows", [(1, "ban kor", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, scratch).count() == 2


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "ban")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
