"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, labels and urls here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cograph.llm import decontamination, fingerprints, language, mixing, quality, sharding, simhash, substrings, tokens, urls
from cograph.llm.texts import slices

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "re", "so", "tä") for b in ("n", "r", "sti", "ve", "x")]


def sentence(rng: random.Random, n: int, words=WORDS) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def odd_texts(seed: int) -> list[str | None]:
    """Texts with copies, near copies, shared passages, and null, empty, blank and very short ones."""
    rng = random.Random(seed)
    shared = sentence(rng, 30)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(25)]
    texts += [f"{sentence(rng, 20)} {shared} {sentence(rng, 20)}" for _ in range(8)]
    texts += [texts[3], texts[3], texts[3] + " end", "ab " * 400, "ab " * 300, "x" * 49, "y" * 120, None, None, "", " \n", "é"]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with extra columns whose names clash with the operators' own."""
    rows = [(i * 3, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(odd_texts(1))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long") \
        .withColumn("shard", F.lit("x")).withColumn("node", F.lit(1)).repartition(3)


def by_id(df, *columns) -> dict:
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(0, 60)).astype(np.uint8)
        data = text.tobytes()
        assert [data[i:] for i in substrings.suffix_array(text)] == sorted(data[i:] for i in range(len(data)))


def without_repeats(texts: dict[int, bytes]) -> dict[int, tuple]:
    """What remove_repeated should return, found by comparing all windows."""
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at:at + 50], i)
    want = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"x" * 50
        left = bytes(b for b, g in zip(text, gone) if not g)
        want[i] = (len(text), sum(map(bool, gone)), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(left).hexdigest())
    return want


def test_repeated_substrings_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 4000)
    want = without_repeats({i: (t or "").encode() for i, (t,) in by_id(docs, "text").items()})
    got = by_id(substrings.remove_repeated(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == want and sum(w[1] for w in want.values()) > 1000


def test_a_very_common_phrase_spreads_over_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 3000)
    monkeypatch.setattr(substrings, "_SAMPLE", 1)
    rng = random.Random(12)
    phrase = "so it is said, "
    texts = [sentence(rng, 3) + "".join(f" {phrase}{sentence(rng, 4)}" for _ in range(8)) for _ in range(60)]
    texts += [t[30:200] for t in texts[:20]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    frequent = substrings.frequent_keys(rows, 750)
    assert len(frequent)
    encoded = [t.encode() for t in texts]
    most = lambda known: max(w for w in np.bincount(np.unique(substrings._runs(encoded, known)[2], return_inverse=True)[1],
                                                    substrings._runs(encoded, known)[4]))
    assert most(frequent) < most(np.empty(0, np.uint64)) / 2
    got = by_id(substrings.remove_repeated(rows), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == without_repeats({i: t.encode() for i, t in enumerate(texts)})


def test_words_that_recur_at_the_edges_of_passages(spark):
    rng = random.Random(6)
    noise = lambda low, high: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz \n", k=rng.randint(low, high)))
    texts = []
    for _ in range(400):
        word, inner, tail = noise(8, 12), noise(5, 35), noise(35, 60)
        pair = [noise(20, 60) + word + inner + word + tail + rng.choice(["", word]) + noise(20, 60),
                noise(60, 90) + inner[-rng.randint(3, 35):] + word + tail + noise(60, 90)]
        texts += rng.sample(pair, 2)
    want = without_repeats({i: t.encode() for i, t in enumerate(texts)})
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert by_id(substrings.remove_repeated(rows), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_benchmark_passages_match_brute_force(spark, docs):
    text = next(t for (t,) in by_id(docs, "text").values() if t and len(set(t.split())) > 30)
    items = [(1, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(text.split()[20:45]))), (1, "ab ab ab"), (22, "baN, koR"), (3, None), (4, "!?"), (5, "é")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, (t,) in by_id(docs, "text").items():
        words, hit, found = split(t), set(), set()
        for item, text in items:
            own = split(text)
            size = min(10, len(own))
            windows = {tuple(own[a:a + size]) for a in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
        want[i] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    got = decontamination.contamination(decontamination.benchmark_matches(docs, benchmark))
    assert by_id(got, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
    assert sum(w[4] for w in want.values()) >= 4


def test_matches_do_not_depend_on_benchmark_blocks(spark, docs, monkeypatch):
    benchmark = docs.where("doc_id < 60").select(F.col("doc_id").alias("item_id"), "text")
    result = lambda: by_id(decontamination.contamination(decontamination.benchmark_matches(docs, benchmark)), "n_hit", "items_sha256")
    whole = result()
    monkeypatch.setattr(decontamination, "BLOCK_TEXT_BYTES", 3000)
    assert result() == whole


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_linked(marks: list[int]) -> list[int]:
    """The first mark that each one reaches over links of 4 or fewer differing bits, by comparing all pairs."""
    root = list(range(len(marks)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(marks):
        for j in range(i):
            if (a ^ marks[j]).bit_count() <= 4:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(marks))]


def test_simhash_groups_match_brute_force(docs):
    marks = {i: slow_fingerprint(t) for i, (t,) in sorted(by_id(docs, "text").items())}
    ids = list(marks)
    want = {i: (f"{marks[i]:016x}", ids[first]) for i, first in zip(ids, least_linked(list(marks.values())))}
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == want


@pytest.mark.parametrize("tile", [2048, 7])
def test_links_join_all_fingerprints_in_reach(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    rng = random.Random(tile)
    marks = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(300):
        marks.append(rng.choice(marks) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    marks = sorted(set(marks))
    rows = spark.createDataFrame([(m - (1 << 64) if m >> 63 else m, i) for i, m in enumerate(marks)], "mark long, node long")
    got = {r["node"]: r["root"] for r in simhash.connected_components(simhash.near_links(rows)).collect()}
    assert [got.get(i, i) for i in range(len(marks))] == least_linked(marks)


def test_languages_are_told_apart_and_gaps_are_undetermined(spark):
    rng = random.Random(5)
    kinds = {"aa": ["the", "of", "and", "shore", "winding", "thought"], "bb": ["il", "gatto", "della", "perché", "sono", "anche"]}
    rows = [(i, sentence(rng, 40, kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 40)]
    known = language.learn_dictionaries(spark.createDataFrame([*rows[:60], (90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(i, t) for i, t, _ in rows[60:]] + [(90, None), (91, ""), (92, "12 !?")], "doc_id long, text string")
    marks = spark.createDataFrame([(1, "½ ² Ⅷ 12"), (2, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify_languages(marks, known).collect()} == {"und"}
    got = by_id(language.identify_languages(tests, known), "lang_pred", "rejected")
    assert [got[i] for i, _, _ in rows[60:]] == [(k, False) for _, _, k in rows[60:]]
    assert [got[i] for i in (90, 91, 92)] == [("und", True)] * 3


def test_mix_meets_targets_with_whole_documents(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.choice([3, 10, 40])), None if i % 7 == 0 else "abcd"[i % 4]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).collect()
    sources = {}
    for row in plan:
        assert row["taken"] in (0, row["size"], 2 * row["size"]) and all(0 <= p <= 1 for p in row["positions"])
        source = sources.setdefault(rows[row["doc_id"]][2], [row["target"], row["source_size"], 0])
        source[2] += row["taken"]
    assert sum(t for t, _, _ in sources.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    assert all(t <= 2 * size and abs(taken - t) <= 5 for t, size, taken in sources.values())
    level = {s: t / w for (s, (t, size, _)), w in zip(sorted(sources.items(), key=lambda x: (x[0] is None, x[0] or "")), [3, 1, 2, 3, 1]) if t < 2 * size}
    assert max(level.values()) == pytest.approx(min(level.values()))
    again = {r["doc_id"]: r for r in mixing.plan_mix(docs.repartition(5)).collect()}
    assert all(again[r["doc_id"]] == r for r in plan)


def test_no_document_fits_the_gap_before_a_target(spark):
    rng = random.Random(4)
    rows = [(i, "x " * rng.choice([rng.randint(1, 40), rng.randint(100, 900)]), f"s{i % 40}") for i in range(800)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    gaps = {}
    for row in plan:
        source = rows[row["doc_id"]][2]
        gaps[source] = gaps.get(source, row["target"]) - row["taken"]
    assert min(gaps.values()) >= 0
    assert not [r for r in plan if len(r["positions"]) < 2 and r["size"] <= gaps[rows[r["doc_id"]][2]]]


def test_all_planned_copies_are_written(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 12), "ab"[i % 2]) for i in range(30)]
    rows += [(None, sentence(rng, 12), "a") for _ in range(20)] + [(40, sentence(rng, 12), "b") for _ in range(20)] + [(41, "ba ko", "a")] * 15
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    plan = mixing.plan_mix(docs).cache()
    written = mixing.in_training_order(docs, plan).groupBy("doc_id").count()
    planned = plan.groupBy("doc_id").agg(F.sum(F.size("positions")).alias("count")).where("count > 0")
    assert by_id(written, "count") == by_id(planned, "count")
    assert {None, 40, 41} <= set(by_id(written, "count"))


def test_due_inverts_the_integrated_schedule(spark):
    rows = [(p / 10, a, b) for p in range(11) for a, b in ((4.0, 2.0), (0.5, 1.5), (0.0, 1.0), (1.0, 1.0))]
    df = spark.createDataFrame(rows, "part double, first double, last double")
    for r in df.withColumn("t", mixing.due(F.col("part"), F.col("first"), F.col("last"))).collect():
        given = (r["first"] * r["t"] + (r["last"] - r["first"]) * r["t"] ** 2 / 2) / ((r["first"] + r["last"]) / 2)
        assert given == pytest.approx(r["part"], abs=1e-6)


def test_shards_are_contiguous_and_near_equal(docs):
    sized = docs.select("doc_id", sharding.stored_size(F.col("text")).alias("size"))
    rows = sorted(sharding.assign_shards(sized, ["doc_id"], 4).collect())
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in rows) / 4) <= max(r["size"] for r in rows)
    placed = by_id(sharding.shard_in_order(docs, [F.col("doc_id")], 4), "shard")
    assert placed == {r["doc_id"]: (r["shard"],) for r in rows}


def test_token_counts_equal_the_library(docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    library = tokens.Tokenizer.from_file(path)
    extra = [(1000, "a<|endoftext|>b"), (1001, "it's  we'll\r\n\r\n x\x85 y\u3000z ½ 3rd"), (1002, "日本語 ẞ\x00\x1c")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = {i: t or "" for i, (t,) in by_id(rows, "text").items()}
    want = {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False))) for i, t in texts.items()}
    assert by_id(tokens.count_tokens(rows, path), "n_bytes", "n_tokens") == want


def test_quality_is_learned_from_statistics(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 60) if i % 3 else sentence(rng, 60).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    stats = quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int")).cache()
    labels = spark.createDataFrame([(i, label) for i, _, label in rows], "doc_id long, label int")
    scores = by_id(quality.score_quality(stats, quality.learn(stats.join(labels, "doc_id").where("doc_id < 200"))), "score")
    assert all((scores[i][0] > 0.5) == bool(label) for i, _, label in rows[200:])
    one = quality.learn(stats.join(labels, "doc_id").where("label = 1"))
    assert min(s for (s,) in by_id(quality.score_quality(stats, one), "score").values()) > 0.9


def slow_phrases(data: bytes) -> list[bytes]:
    """Dictionary phrases byte by byte: each ends where it is new for the first time."""
    phrases, phrase = [], b""
    for byte in data:
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.append(phrase)
            phrase = b""
    return phrases


def test_phrases_and_their_signature_match_a_plain_version(docs):
    for text, in by_id(docs, "text").values():
        phrases = slow_phrases((text or "").encode())
        assert fingerprints.parse((text or "").encode(), set())[0] == phrases
        least = {}
        for h in map(xxhash.xxh64_intdigest, phrases):
            least[h % fingerprints.BINS] = min(h, least.get(h % fingerprints.BINS, h))
        mark = bytes.fromhex(fingerprints.fingerprint(text or ""))
        assert len(mark) == (fingerprints.BINS if phrases else 0)
        assert all(mark[b] == h >> 32 & 255 for b, h in least.items())


def test_fingerprints_of_edited_texts(docs):
    texts = {i: t or "" for i, (t,) in by_id(docs, "text").items()}
    ids = sorted(texts)
    got = by_id(fingerprints.compare_with_successors(docs), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[after][:half]
        own, changed, following = map(fingerprints.fingerprint, (text, edited, texts[after]))
        near = lambda a, b: fingerprints.likeness(bytes.fromhex(a), bytes.fromhex(b))
        assert got[i] == (len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed, near(own, changed), near(own, following))


def test_urls_are_judged_by_longest_rule_then_mined_ones(spark):
    rows = [(1, "http://WWW.Example.com/en/1?x"), (2, "https://a.example.com/en/"), (3, "http://x.com/fr#/en/"), (4, "no url"), (5, None),
            (6, "http://notexample.com/en/1"), (7, "http://a.net/es/1"), (8, "http://b.org/"), (8, "http://b.org/"), (9, "http://x.com"), (10, "s://a.net?q/es/")]
    got = sorted(urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect(), key=lambda r: r["page_id"])
    assert [tuple(r)[1:4] for r in got] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/", "example.com/en/"), ("x.com", "/fr", "com/"),
        ("", "", None), ("", "", None), ("notexample.com", "/en/1", "com/"), ("a.net", "/es/1", "net/es/"), ("b.org", "/", None),
        ("b.org", "/", None), ("x.com", "", None), ("a.net", "", None)]
    assert [r["verdict"] for r in got][:9] == ["allow", "block", "allow", "allow", "allow", "allow", "block", "allow", "allow"]
    mined = spark.createDataFrame([(1, ["host:bad", "path:en"])], "rule_no long, tokens array<string>")
    pages = spark.createDataFrame([(1, "u", ["host:bad", "path:en", "z"]), (2, "v", ["host:bad"])], "page_id long, url string, tokens array<string>")
    assert [tuple(r) for r in urls.matches(pages, ["page_id"], mined).collect()] == [(1, 3, 2)]
    labelled = [(["host:bad", "path:en"], "block")] * 9 + [(["host:good", "path:en"], "allow")] * 9
    rules = urls.mine_rules(spark.createDataFrame(labelled, "tokens array<string>, verdict string"))
    assert [r["tokens"] for r in rules.collect()] == [["host:bad"]]


def judged(spark, host: str, page_id: int | None) -> str:
    """The verdict on another page of a host some of whose pages are blocked."""
    rows = [(i, f"http://{host}/a/x{i}") for i in range(10)] + [(i, f"http://y.com/a/x{i}") for i in range(10, 20)]
    pages = spark.createDataFrame([*rows, (page_id, f"http://{host}/b")], "page_id long, url string")
    found = urls.judge_urls(pages, [urls.Rule("block", host, "/a/"), urls.Rule("allow", "com", "/")])
    return found.where("path = '/b'").first()["verdict"]


def test_mined_rules_can_name_an_address(spark):
    assert judged(spark, "10.1.2.3", 30) == "block"


def test_mined_rules_block_pages_without_an_id(spark):
    assert judged(spark, "bad.org", None) == "block"


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    results = [
        substrings.remove_repeated(none), decontamination.benchmark_matches(none, items), simhash.near_duplicates(none),
        language.identify_languages(none, language.learn_dictionaries(none)), mixing.plan_mix(none),
        mixing.in_training_order(none, mixing.plan_mix(none)), sharding.assign_shards(none, ["doc_id"]),
        sharding.shard_in_order(none, [F.col("doc_id")]), tokens.count_tokens(none, path),
        quality.score_quality(quality.text_statistics(none), quality.learn(quality.text_statistics(none).withColumn("label", F.lit(1)))),
        fingerprints.compare_with_successors(none), urls.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))),
    ]
    assert [df.count() for df in results] == [0] * len(results)
    assert decontamination.benchmark_matches(docs, items).where("size(matches) > 0").count() == 0


def test_slices_cover_all_texts():
    texts = [b"x" * n for n in (5, 0, 50, 1, 1)] + [None]
    assert list(slices(texts, 10)) == [(0, 3), (3, 6)]


def test_a_header_in_all_documents_does_not_hide_their_language(spark):
    rng = random.Random(14)
    own = {"aa": ["gato", "perro", "niño", "calle", "verde", "lluvia"], "bb": ["katze", "hund", "kind", "straße", "grün", "regen"]}
    rows = [(i, "permission is granted free of charge to any person " * 10 + sentence(rng, 200, own[lang]), lang)
            for i, lang in enumerate(["aa", "bb"] * 30)]
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(i, sentence(rng, 12, own[lang])) for i, (_, _, lang) in enumerate(rows)], "doc_id long, text string")
    found = by_id(language.identify_languages(tests, known), "lang_pred")
    assert [found[i][0] for i in range(len(rows))] == [lang for _, _, lang in rows]


def test_mined_url_rules_spare_hosts_without_a_verdict(spark):
    urls_ = [f"http://bad.org/en/{i}" for i in range(40)] + [f"http://site{i}.io/en/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string")
    verdicts = by_id(urls.judge_urls(pages, [urls.Rule("block", "bad.org", "/en/")]).withColumnRenamed("page_id", "doc_id"), "verdict")
    assert [v for (v,) in (verdicts[i] for i in range(240))] == ["block"] * 40 + ["allow"] * 200
