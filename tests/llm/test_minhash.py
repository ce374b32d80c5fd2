"""Near-duplicate groups against comparing all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cograph.llm import minhash
from tests.llm.test_operators import sentence


def shingle_set(text: str | None) -> set[str]:
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple]) -> list[tuple]:
    """The result found by comparing every pair of documents."""
    sets = [shingle_set(t) for _, t in rows]
    root = {i: i for i, _ in rows if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (i, _) in enumerate(rows):
        for b in range(a):
            j, both = rows[b][0], len(sets[a] & sets[b])
            if None not in (i, j) and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    least = {i: None if i is None else find(i) for i, _ in rows}
    return sorted(((i, len(s), least[i], i == least[i]) for (i, _), s in zip(rows, sets)), key=repr)


def edited(rng: random.Random, text: str, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def corpus(seed: int) -> list[tuple]:
    """Copies edited to all degrees around the threshold, and odd texts."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(40)]
    for _ in range(12):
        original = sentence(rng, 300)
        texts += [original] + [edited(rng, original, rng.randint(1, 6)) for _ in range(12)]
    texts += [texts[60], texts[60].upper(), None, None, "", " \t", "one", "ONE", "one two", "é é é é é é", "x " * 50_000, "x " * 49_000]
    rng.shuffle(texts)
    return [(i * 2, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0])]


@pytest.mark.parametrize("limits", [{}, {"CLUSTER_SHINGLES": 1500, "_HUBS": 1}, {"PLACE_ROWS": 64, "_SAMPLE": 1}])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(minhash, name, value)
    rows = corpus(6)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as mark").repartition(4)
    found = minhash.similar_documents(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    want = [(i, n, c, True if i is None else k) for i, n, c, k in expected(rows)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_no_documents(spark):
    assert minhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signature_distance_follows_similarity():
    rng = np.random.default_rng(1)
    bits = []
    for _ in range(60):
        common = rng.integers(0, 2**63, 850, dtype=np.uint64)
        sets = [np.append(common, rng.integers(0, 2**63, 75, dtype=np.uint64)) for _ in range(2)]
        own = minhash.signatures(sets)[1]
        bits.append(np.bitwise_count((own[0] ^ own[1]).view(np.uint64)).sum())
    assert 8 < np.mean(bits) < 11.5 and max(bits) <= minhash.MAX_BITS
