"""Charts, rules, similar users and communities of movies."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from cograph import jobs
from cograph.operators.charts import GENRE_CHARTS_SQL
from cograph.operators.communities import communities, movie_communities
from cograph.operators.rules import movie_rules
from tests.conftest import assert_same, bag


def test_charts_equal_sql(spark, odd):
    assert_same(jobs.genre_charts(spark, odd), GENRE_CHARTS_SQL, odd)


@pytest.mark.parametrize("percent", [30, 50])
def test_rules_equal_counting_all_sets(spark, percent):
    likes = {u: {m for i, m in enumerate("MaÜbc") if (u * 7 + i * u // 3) % (i + 2) < 2} for u in range(20)}
    rows = [(f"u{u}", m, 4 + u % 2) for u, ms in likes.items() for m in ms] * 2
    rows += [("u1", None, 5), ("x", "a", 3), ("x", "b", None)]
    count = defaultdict(int)
    for own in likes.values():
        for size in range(1, len(own) + 1):
            for group in combinations(sorted(own), size):
                count[group] += 1
    users = sum(map(bool, likes.values()))
    expected = []
    for group, n in count.items():
        if len(group) > 1 and 100 * n >= percent * users:
            for m in group:
                rest = tuple(o for o in group if o != m)
                expected.append((rest, m, n, n / count[rest], n / count[rest] / (count[m,] / users)))
    assert expected
    found = movie_rules(spark.createDataFrame(rows, "user_id string, movie_id string, rating int"), percent)
    assert bag(found.collect()) == bag(expected)


def test_communities_find_linked_groups(spark):
    # Three tight groups of five in a ring, joined by single weak links, and one pair apart.
    tight = [(f"{g}{i}", f"{g}{j}", 9) for g in "abc" for i, j in combinations(range(5), 2)]
    links = spark.createDataFrame([*tight, ("a0", "b1", 2), ("b0", "c1", 2), ("a1", "c0", 2), ("x", "y", 3)], "a string, b string, weight long")
    found = dict(communities(links).collect())
    assert found == {**{f"{g}{i}": f"{g}0" for g in "abc" for i in range(5)}, "x": "x", "y": "x"}


def test_movies_without_links_stand_alone(spark):
    likes = [(u, m, 5) for u in "pqr" for m in "AB"] + [("p", "C", 4), ("p", "D", 2)]
    found = movie_communities(spark.createDataFrame(likes, "user_id string, movie_id string, rating int"))
    assert bag(found.collect()) == [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)]
