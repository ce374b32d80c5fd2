"""Pairs of movies, summed up where their ratings meet."""

from __future__ import annotations

import random

import pytest

from cograph.operators import meetings
from cograph.operators import ratings as R
from tests.conftest import bag


@pytest.fixture()
def rows(spark):
    """Ratings made up at random: repeats, re-ratings, ids whose byte order isn't their number's, values out of range."""
    pick = random.Random(5)
    made = [(f"U{pick.randint(1, 9)}", f"M{min(pick.randint(1, 14), pick.randint(1, 14))}", pick.choice([-7, 1, 2, 3, 2**31 - 1])) for _ in range(300)]
    return made, spark.createDataFrame(made, "user_id string, movie_id string, rating int")


def lists(rows) -> list:
    found = {}
    for user, a, x in rows:
        for other, b, y in rows:
            if user == other and a < b:
                found.setdefault((a, b), []).append((user, x, y))
    named = lambda entries: [dict(zip(("user_id", "rating_a", "rating_b"), e)) for e in sorted(entries)]
    return bag((a, b, named(entries), len(entries)) for (a, b), entries in found.items())


@pytest.mark.parametrize("block", [1, 4, 1024])
def test_lists_are_complete_however_histories_are_cut(rows, monkeypatch, block):
    monkeypatch.setattr(meetings, "BLOCK", block)
    assert bag(R.corating_lists(rows[1]).collect()) == lists(rows[0])


def test_no_ratings_give_no_pairs(spark):
    none = spark.createDataFrame([], "user_id string, movie_id string, rating int")
    assert R.corating_lists(none).collect() == R.corating_support(none).collect() == []
