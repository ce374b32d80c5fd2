"""Landmarks, cheapest networks, vertex ranks and repaired routes against brute-force versions on random graphs."""

from __future__ import annotations

import random

import pytest

from cograph.operators.landmarks import bracket_trips, landmark_distances
from cograph.operators.network import cheapest_links
from cograph.operators.paths import NegativeCycleError
from tests.conftest import bag
from tests.test_paths import brute_paths

EDGES = "src string, dst string, weight int"


def random_edges(seed: int, n: int = 30, m: int = 70) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(f"N{rng.randrange(n)}", f"N{rng.randrange(n)}", rng.randint(0, 20)) for _ in range(m)]
    return rows + rows[:5] + [("N3", None, 1), ("N4", "N5", None), ("n1", "N1", 2), ("N1", "end", -5), ("N2", "end", -5)]


def test_landmarks_bracket_every_trip(spark):
    rows, hubs = random_edges(1), ["N0", "N1", "N2", "absent"]
    names = sorted({v for r in rows for v in r[:2] if v}) + ["absent", "n"]
    trips = [(a, b) for a in names for b in names] + [("N1", "N2")] * 3 + [("N1", None)]
    edges = spark.createDataFrame(rows, EDGES)
    found = bracket_trips(spark.createDataFrame(trips, "start string, target string"), landmark_distances(edges, hubs), hubs)
    exact = {a: {b: d[0] for b, d in brute_paths(rows, [a])[1].items()} for a in names}
    d = lambda a, b: exact[a].get(b)
    want = []
    for a in names:
        for b in names:
            over = [(d(a, h) + d(h, b), h) for h in hubs if d(a, h) is not None and d(h, b) is not None]
            under = [d(a, h) - d(b, h) for h in hubs if d(a, h) is not None and d(b, h) is not None]
            under += [d(h, b) - d(h, a) for h in hubs if d(h, b) is not None and d(h, a) is not None]
            upper, hub = min(over, default=(None, None))
            want.append((a, b, 1 + 3 * ((a, b) == ("N1", "N2")), max(under, default=None), upper, hub))
            if d(a, b) is not None:
                assert (not under or max(under) <= d(a, b)) and (not over or d(a, b) <= upper)
    assert found.columns == ["start", "target", "n_trips", "lower", "upper", "hub"]
    assert bag(found.collect()) == bag(want)


def test_a_negative_cycle_that_leads_to_a_landmark_fails(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", -2), ("a", "N0", 1)], EDGES)
    with pytest.raises(NegativeCycleError):
        landmark_distances(edges, ["N0"])


def kruskal(rows: list[tuple]) -> list[tuple]:
    least = {}
    for s, d, w in rows:
        if d is not None and w is not None and s != d:
            least[min(s, d), max(s, d)] = min(w, least.get((min(s, d), max(s, d)), w))
    root = {v: v for pair in least for v in pair}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    chosen = []
    for (a, b), w in sorted(least.items(), key=lambda link: (link[1], link[0])):
        low, high = sorted((find(a), find(b)))
        if low != high:
            root[high] = low
            chosen.append((a, b, w))
    return [(a, b, w, find(a)) for a, b, w in chosen]


@pytest.mark.parametrize("rows", [random_edges(3, 60, 90), [(f"v{i:02}", f"v{i + 1:02}", i % 3) for i in range(40)], [("a", "a", 1)]])
def test_cheapest_links_equal_adding_link_by_link(spark, rows):
    assert bag(cheapest_links(spark.createDataFrame(rows, EDGES)).collect()) == bag(kruskal(rows))
