"""Text jobs on small made-up lines: results, text files, their order and the quarantine."""

from __future__ import annotations

import os

import pytest

from cograph import jobs
from cograph.operators import paths
from cograph.operators.sketches import approx_corating_support
from cograph.session import work_root
from cograph.sources.lines import parse_history_lines, parse_state_lines
from cograph.sources.tables import read_table
from cograph.sources.text_files import read_text_lines


def lines_of(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "path string, offset long, line string")


def written(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(f"{folder}/{name}", encoding="utf-8", newline="\n") as file:
                out += file.read().split("\n")[:-1]
    return out


RATINGS = ["u2::m1::4", "u1::m2::5::99", "u1::m1::3", "u1::m3::x", "u2::m2::1\r", "u2::m2::1", "u1::m1::3", "u2::m3::2", "short"]


def test_state_lines_of_any_length_parse(spark):
    adj = ", ".join(f"(N{i},{i})" for i in range(100_000))
    route = "-".join(f"N{i}" for i in range(10_000))
    good, bad = parse_state_lines(lines_of(spark, [f"N1,5.{route}|{adj};", f"N1,5.|{adj}, (N1,x);"])).orderBy("offset").collect()
    assert (len(good["adj"]), len(good["route"]), good["reason"]) == (100_000, 10_000, None)
    assert good["adj"][-1] == ("N99999", 99_999) and bad["reason"] == "malformed_adjacency"


EDGES = ["N0,a,5", "N0,b,1", "b,a,2", "a,c,1", "c,d,1", "x,y,1", "N0,a", "N0,a,5.0"]


def test_a_small_negative_cycle_is_found_early(spark):
    edges = [("N0", "a", 1), ("a", "b", 1), ("b", "a", -2), ("a", "sink", -1_000_000)]
    edges += [(f"v{i}", f"v{i + 1}", 1) for i in range(1000)]
    found = paths.negative_cycle_check(spark.createDataFrame(edges, "src string, dst string, weight int"), "N0")
    assert found.first()["has_negative_cycle"]
    root = work_root(spark).removeprefix("file:")
    newest = max((f for f in os.listdir(root) if f.startswith("cycle-check-")), key=lambda f: os.path.getmtime(f"{root}/{f}"))
    assert max(int(r[1:]) for r in os.listdir(f"{root}/{newest}")) <= 20


def test_a_zero_cycle_is_no_negative_one(spark):
    edges = [(f"N{i}", f"N{i + 1}", 1) for i in range(20)] + [("N20", "N0", -20)]
    df = spark.createDataFrame(edges, "src string, dst string, weight int")
    assert {r["node"]: r["dist"] for r in paths.shortest_distances(df, "N0").collect()} == {f"N{i}": i for i in range(21)}


def test_heaviest_pairs_with_one_repetitive_user(spark):
    rows = [(f"u{u}", m, 3) for u in range(9) for m in ("a", "b")] + [("w", "c", 3)] * 50 + [("w", "d", 3)]
    top = approx_corating_support(spark.createDataFrame(rows, "user_id string, movie_id string, rating int"), k=1, seed_movies=2)
    assert [tuple(r) for r in top.collect()] == [("c", "d", 50.0)]


def test_text_offsets_do_not_depend_on_splits(spark, scratch):
    texts = {"a.txt": "é,1\r\n\n" + "".join(f"line {i}\n" for i in range(300)), "sub dir/b+c.txt": "x\n" * 50}
    want = []
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/t/{name}"), exist_ok=True)
        with open(f"{scratch}/t/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
        at = 0
        for line in text.split("\n")[:-1]:
            want.append((name, at, line))
            at += len(line.encode()) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("100", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert sorted(map(tuple, read_text_lines(spark, f"{scratch}/t").collect())) == sorted(want)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_jobs_read_text_folders_and_take_a_start(spark, scratch):
    os.makedirs(f"{scratch}/edge_lines")
    with open(f"{scratch}/edge_lines/part-0", "w", encoding="utf-8") as file:
        file.write("\n".join(EDGES) + "\n")
    result = jobs.shortest_path_report(spark, scratch, start="b")
    assert {r["node"]: r["dist"] for r in result.collect() if r["dist"] is not None} == {"b": 0, "a": 2, "c": 3, "d": 4}
