"""Lexical search against scoring every document for every query.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

from cograph.llm import search
from tests.llm.test_operators import sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    words = [(i, terms_of(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    out = []
    for item in sorted({i for i, _ in items}):
        asked = {t for i, text in items if i == item for t in terms_of(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in w for _, w in words) + 1))) for t in asked}
        scored = []
        for doc, own in words:
            m = 50 + 50 * len(own) * n // total if own else 0
            score = sum(weight[t] * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t in asked if t in own)
            if score:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return out


def test_search_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(4)
    docs = [(i, sentence(rng, rng.randint(1, 60)).replace("ba", "Ba, ")) for i in range(60)]
    docs += [(100 + i, docs[i][1]) for i in range(9)] + [(70, None), (71, ""), (72, "-- !"), (None, docs[5][1]), (3, docs[3][1])]
    docs += [(73, "ban 7 " * 30_000)]
    part = sentence(rng, 6)
    items = [(i, f"{part} {sentence(rng, 5)} É7") for i in range(12)] + [(12, None), (13, "..."), (14, "nowhere"), (3, "koN")]
    monkeypatch.setattr(search, "CELLS", 400)
    monkeypatch.setattr(search, "BLOCK_TEXT_BYTES", 300)
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(items, "item_id int, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 7)


def test_empty_tables_find_nothing(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "ban")], "doc_id long, text string")
    ask = lambda df: df.withColumnRenamed("doc_id", "item_id")
    for docs, items in ((none, some), (some, none), (none, none)):
        assert search.search(docs, ask(items)).count() == 0


def test_common_parts_are_added_once():
    rng = random.Random(2)
    common = rng.sample(range(50), 12)
    sets = [sorted({*common, *rng.sample(range(50, 400), 6)}) for _ in range(40)] + [[], [7], [7]]
    sums, roots = search.shared_sums(sets, 400)
    parts = [{n} for n in range(400)]
    for a, b in sums:
        assert parts[a].isdisjoint(parts[b])
        parts.append(parts[a] | parts[b])
    assert [parts[r] if r >= 0 else set() for r in roots] == [set(s) for s in sets]
    assert len(sums) < sum(len(s) - 1 for s in sets if s) / 2
