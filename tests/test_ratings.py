"""Co-rating operators: hand-traced goldens, pair-count formulas, oracles."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cograph.operators import ratings as R
from cograph.sources.tables import read_table
from tests.conftest import assert_same, bag

RATINGS_SCHEMA = "user_id string, movie_id string, rating int"

# Rows made up for the tests: U1 has enough ratings to show both pairing rules,
# U3 two, U4 one; the rows with nulls must be skipped.
FIXTURE = [
    ("U1", "M1", 2), ("U1", "M2", 3), ("U1", "M3", 1), ("U1", "M4", 4), ("U1", "M5", 5),
    ("U2", "M1", 4), ("U2", "M2", 2), ("U2", "M3", 5),
    ("U3", "M2", 4), ("U3", "M4", 3),
    ("U4", "M5", 1),
    ("U5", None, 3), ("U5", "M1", None),
]


@pytest.fixture()
def fixture_ratings(spark):
    return spark.createDataFrame(FIXTURE, RATINGS_SCHEMA)


def test_histories_golden(fixture_ratings):
    got = {r.user_id: [(e.movie_id, e.rating) for e in r.history] for r in R.user_histories(fixture_ratings).collect()}
    assert got == {
        "U1": [("M1", 2), ("M2", 3), ("M3", 1), ("M4", 4), ("M5", 5)],
        "U2": [("M1", 4), ("M2", 2), ("M3", 5)],
        "U3": [("M2", 4), ("M4", 3)],
        "U4": [("M5", 1)],
    }


def test_all_pairs_golden(fixture_ratings):
    lists = {(r.movie_a, r.movie_b): [tuple(e) for e in r.raters] for r in R.corating_lists(fixture_ratings).collect()}
    assert lists[("M1", "M2")] == [("U1", 2, 3), ("U2", 4, 2)]
    assert lists[("M2", "M4")] == [("U1", 3, 4), ("U3", 4, 3)]
    assert lists[("M4", "M5")] == [("U1", 4, 5)]
    assert len(lists) == 10


def test_positional_pairs_golden(fixture_ratings):
    got = Counter((r.movie_a, r.movie_b, r.user_id, r.rating_a, r.rating_b)
                  for r in R.positional_item_pairs(fixture_ratings).collect())
    assert got == Counter({
        ("M1", "M3", "U1", 2, 1): 1, ("M1", "M3", "U2", 4, 5): 1, ("M1", "M5", "U1", 2, 5): 1,
        ("M3", "M5", "U1", 1, 5): 1, ("M5", "M3", "U1", 5, 1): 1,
    })


def _positional_brute(rows):
    out = Counter()
    by_user = {}
    for u, m, r in rows:
        if m is not None and r is not None:
            by_user.setdefault(u, []).append((m, r))
    for u, items in by_user.items():
        items.sort()
        kept = [(i, x) for i, x in enumerate(items) if i % 2 == 0]
        for i, a in kept:
            for j, b in kept:
                if i != j and j != 0:
                    out[(u, a[0], b[0], a[1], b[1])] += 1
    return out


def test_positional_matches_brute_force_with_repeats(spark):
    # Made-up rows with repeated (movie, rating) keys and equal movies at
    # different positions, the cases the key-count formula must get right.
    rows = [("A", "M1", 3)] * 3 + [("A", "M1", 4), ("A", "M2", 1), ("A", "M2", 1), ("A", "M3", 5)] + \
           [("B", "M9", 2)] * 5 + [("C", "M1", 1)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    got = Counter((r.user_id, r.movie_a, r.movie_b, r.rating_a, r.rating_b)
                  for r in R.positional_item_pairs(df).collect())
    assert got == _positional_brute(rows)


def test_pair_counts_follow_formula(spark, odd):
    ratings = read_table(spark, odd, "ratings")
    counted = [(r.user_id, r.movie_id) for r in ratings.where("movie_id is not null and rating is not null").collect()]
    expected = {}
    per_user = {}
    for u, m in counted:
        per_user.setdefault(u, Counter())[m] += 1
    for u, c in per_user.items():
        n = sum(c.values())
        expected[u] = (n * (n - 1) - sum(v * (v - 1) for v in c.values())) // 2
    got = Counter(r.user_id for r in R.item_pairs(ratings).select("user_id").collect())
    assert {u: got.get(u, 0) for u in expected} == expected
    load = {r.user_id: r.n_pairs for r in R.pair_load_per_user(ratings).collect()}
    assert load == expected


def test_salting_splits_heavy_users_without_changing_result(spark):
    # A made-up heavy user (60 rows) forced over many join slots.
    rows = [("H", f"M{i % 40}", i % 5 + 1) for i in range(60)] + [("L", "M1", 3), ("L", "M2", 4)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    split = R.user_self_pairs(df.select("user_id", "movie_id", "rating"), ["movie_id", "rating"],
                              lambda a, b: a["movie_id"] < b["movie_id"], pairs_per_task=50)
    expected = Counter()
    for x, y in combinations(rows, 2):
        if x[0] == y[0] and x[1] != y[1]:
            lo, hi = sorted([x, y], key=lambda t: t[1])
            expected[(x[0], lo[1], hi[1], lo[2], hi[2])] += 1
    got = Counter((r.user_id, r.a_movie_id, r.b_movie_id, r.a_rating, r.b_rating) for r in split.collect())
    assert got == expected


@pytest.mark.parametrize("name", ["USER_HISTORIES", "RATING_ENTRIES", "ITEM_PAIRS", "POSITIONAL_ITEM_PAIRS",
                                  "CORATING_LISTS", "CORATING_SUPPORT", "PAIR_LOAD_PER_USER", "TOP_CORATING_PAIRS"])
def test_against_oracle(spark, odd, name):
    fn = getattr(R, name.lower())
    assert_same(fn(read_table(spark, odd, "ratings")), getattr(R, f"{name}_SQL"), odd)


def test_top_pairs_rank_unique(spark, small):
    top = R.top_corating_pairs(read_table(spark, small, "ratings"))
    ranks = [r["rank"] for r in top.collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_repartitioned_input_gives_same_result(spark, small):
    ratings = read_table(spark, small, "ratings")
    a = bag(R.corating_support(ratings).collect())
    b = bag(R.corating_support(ratings.repartition(7, F.rand(3))).collect())
    assert a == b


def _all_pairs_brute(rows):
    out = Counter()
    for x, y in combinations([r for r in rows if r[1] is not None and r[2] is not None], 2):
        if x[0] == y[0] and x[1] != y[1]:
            lo, hi = sorted([x, y], key=lambda t: t[1])
            out[(x[0], lo[1], hi[1], lo[2], hi[2])] += 1
    return out


def test_pairing_rules_on_random_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up rows from tiny id pools, so repeats, re-ratings and nulls are common.
    row = st.tuples(st.sampled_from(["U1", "U2", "u1", " U1"]),
                    st.one_of(st.none(), st.sampled_from(["M1", "M2", "M10", "m1"])),
                    st.one_of(st.none(), st.integers(-1, 6)))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=14))
    def check(rows):
        df = spark.createDataFrame(rows, RATINGS_SCHEMA)
        got = Counter((r.user_id, r.movie_a, r.movie_b, r.rating_a, r.rating_b) for r in R.item_pairs(df).collect())
        assert got == _all_pairs_brute(rows)
        pos = Counter((r.user_id, r.movie_a, r.movie_b, r.rating_a, r.rating_b)
                      for r in R.positional_item_pairs(df).collect())
        assert pos == _positional_brute(rows)

    check()
