"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents and, beside it, a
job of ``(spark, tables_dir)`` that applies it with production settings.
``corpus_pipeline`` at the top of the repository chains five of them.
"""
