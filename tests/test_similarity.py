"""Similarity, prediction, sketches, quality checks and the global ordinal."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cograph.functions.order import with_ordinal
from cograph.operators import quality as Q
from cograph.operators import recommend as M
from cograph.operators import sketches as K
from cograph.sources.tables import read_table
from tests.conftest import assert_same


def test_recommendations_match_sql(spark, odd):
    got = M.movie_recommendations(read_table(spark, odd, "ratings"), read_table(spark, odd, "movies"))
    assert_same(got, M.MOVIE_RECOMMENDATIONS_SQL, odd)


def test_recommendations_come_from_shared_likes(spark):
    # Made-up log: three users like A and B, so who likes A gets B, unless they know it.
    likes = [(u, m, 5) for u in "xyz" for m in "AB"] + [("p", "A", 4), ("q", "A", 4), ("q", "B", 1), ("r", "A", 3), ("s", "A", 5), ("s", "B", None)]
    ratings = spark.createDataFrame(likes, "user_id string, movie_id string, rating int")
    movies = spark.createDataFrame([("A", "a"), ("B", None)], "movie_id string, title string")
    assert [tuple(r) for r in M.movie_recommendations(ratings, movies).collect()] == [("p", 1, "B", None, 1)]


def test_approx_movie_raters_within_bounds(spark, odd):
    ratings = read_table(spark, odd, "ratings")
    exact = {r.movie_id: r.n for r in ratings.where("movie_id is not null").groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.movie_id: r.n_users_est for r in K.approx_movie_raters(ratings).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        tol = max(0.05 * n, 2) if n < 100 else 0.25 * n
        assert abs(est[m] - n) <= tol


def test_approx_corating_support_meets_bounds(spark, odd):
    ratings = read_table(spark, odd, "ratings").where("movie_id is not null and rating is not null")
    rows = [(r.user_id, r.movie_id) for r in ratings.select("user_id", "movie_id").collect()]
    per_user = defaultdict(lambda: defaultdict(int))
    for u, m in rows:
        per_user[u][m] += 1
    c = defaultdict(int)
    for counts in per_user.values():
        items = sorted(counts.items())
        for i, (a, ca) in enumerate(items):
            for b, cb in items[i + 1:]:
                c[(a, b)] += ca * cb
    c100 = sorted(c.values(), reverse=True)[min(99, len(c) - 1)]
    got = {(r.movie_a, r.movie_b): r.est_entries for r in K.approx_corating_support(ratings).collect()}
    assert len(got) <= 100
    assert all(p in got for p, v in c.items() if v >= 1.25 * c100)
    assert all(c[p] >= 0.8 * c100 and abs(est - c[p]) <= 0.05 * c[p] for p, est in got.items())


@pytest.mark.parametrize("name", ["RATINGS_VALIDATE", "RATINGS_LATEST", "UNKNOWN_MOVIE_RATINGS"])
def test_quality_against_oracle(spark, odd, name):
    fn = getattr(Q, name.lower())
    ratings = read_table(spark, odd, "ratings")
    df = fn(ratings) if name == "RATINGS_LATEST" else fn(ratings, read_table(spark, odd, "movies"))
    assert_same(df, getattr(Q, f"{name}_SQL"), odd)


def test_global_ordinal(spark):
    df = spark.range(0, 5000).select(F.format_string("K%d", (F.col("id") * 7919) % 5000).alias("k")).repartition(13)
    got = [(r.k, r.ordinal) for r in with_ordinal(df, [F.asc("k")]).collect()]
    expected = {k: i + 1 for i, k in enumerate(sorted((k for k, _ in got), key=lambda s: s.encode()))}
    assert dict(got) == expected
    assert math.isclose(len(got), 5000)
