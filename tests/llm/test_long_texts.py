"""One very long text among short ones, for every operator that reads texts.  The texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from cograph.llm import decontamination, fingerprints, language, minhash, quality, search, simhash, substrings, tokens
from tests.llm.test_operators import by_id, sentence, slow_fingerprint

PASSAGE = "zu " + " ".join(f"zq{i}" for i in range(12))


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Document 1 has about 3 MB, 2 is its copy with a passage at the very end, the others are short."""
    rng = random.Random(21)
    long = sentence(rng, 700_000)
    return {1: long, 2: f"{long} {PASSAGE}", 3: sentence(rng, 40), 4: ""}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")


def test_a_passage_at_the_end_is_found(docs, items, texts):
    got = by_id(decontamination.contamination(decontamination.benchmark_matches(docs, items)), "n_words", "n_hit")
    assert got == {i: (len(t.split()), 13 * (i == 2)) for i, t in texts.items()}
    assert [r["doc_id"] for r in search.search(docs, items).collect()] == [2]


def test_long_copies_are_near_duplicates(docs, texts):
    marks = {i: f"{slow_fingerprint(t):016x}" for i, t in texts.items()}
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == {i: (m, 1 if i == 2 else i) for i, m in marks.items()}
    assert by_id(minhash.similar_documents(docs), "component_id") == {1: (1,), 2: (1,), 3: (3,), 4: (4,)}


def test_a_long_repeat_is_removed_whole(docs, texts):
    size = {i: len(t.encode()) for i, t in texts.items()}
    got = by_id(substrings.remove_repeated(docs), "n_bytes", "n_removed", "n_spans")
    assert got[1] == (size[1], 0, 0) and got[3][1:] == got[4][1:] == (0, 0)
    assert got[2][0] == size[2] and size[1] <= got[2][1] <= size[1] + 1 and got[2][2] == 1


def test_long_texts_are_read_to_the_end(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    library = tokens.Tokenizer.from_file(path)
    assert by_id(tokens.count_tokens(docs, path), "n_tokens") == {i: (len(library.encode(t, add_special_tokens=False)),) for i, t in texts.items()}
    got = by_id(fingerprints.compare_with_successors(docs), "n_chars", "fingerprint", "near_next")
    assert {i: n for i, (n, _, _) in got.items()} == {i: len(t) for i, t in texts.items()}
    assert got[1][2] > 0.8
    assert quality.text_statistics(docs).count() == len(texts)


def test_the_language_of_a_long_text_is_told(spark, docs):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40) if i % 2 else sentence(rng, 40, ["il", "gatto", "della", "sono", "anche"]), "ab"[i % 2]) for i in range(60)]
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert by_id(language.identify_languages(docs, known), "lang_pred") == {1: ("b",), 2: ("b",), 3: ("b",), 4: ("und",)}
