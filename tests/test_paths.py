"""Shortest paths and reachability against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cograph.operators import paths as P
from cograph.sources.tables import read_table
from tests.conftest import assert_same
from tests.test_graph import EDGE_SCHEMA


def _graph(rows):
    adj = defaultdict(dict)
    verts = set()
    for s, d, w in rows:
        if d is None or w is None:
            continue
        verts |= {s, d}
        adj[s][d] = min(w, adj[s].get(d, w))
    return verts, adj


def brute_paths(rows, starts):
    """Least (dist, hops, path) per vertex by exhaustive Bellman-Ford rounds.

    Raises ValueError on a reachable negative cycle.
    """
    verts, adj = _graph(rows)
    best = {s: (0, 0, (s,)) for s in starts if s in verts}
    for _ in range(len(verts) + 1):
        changed = False
        for u, (du, hu, pu) in list(best.items()):
            for v, w in adj[u].items():
                cand = (du + w, hu + 1, pu + (v,))
                if v not in best or cand < best[v]:
                    best[v] = cand
                    changed = True
        if not changed:
            return verts, best
    raise ValueError("negative cycle")


def brute_walks(rows, start, k):
    """Least (dist, hops, path) over walks of at most k edges."""
    verts, adj = _graph(rows)
    best = {start: (0, 0, (start,))} if start in verts else {}
    layer = dict(best)
    for _ in range(k):
        nxt = {}
        for u, (du, hu, pu) in layer.items():
            for v, w in adj[u].items():
                c = (du + w, hu + 1, pu + (v,))
                if v not in nxt or c < nxt[v]:
                    nxt[v] = c
        for v, c in nxt.items():
            if v not in best or c < best[v]:
                best[v] = c
        layer = nxt
    return best


def random_graph(seed, n=25, m=70, negative=False):
    rnd = random.Random(seed)
    rows = []
    for _ in range(m):
        s, d = f"N{rnd.randrange(n)}", f"N{rnd.randrange(n)}"
        w = rnd.randint(0, 9)
        rows.append((s, d, w))
    if negative:
        # Negative weights only into vertices without out-edges: no cycle can use them.
        sinks = [f"S{i}" for i in range(5)]
        rows += [(f"N{rnd.randrange(n)}", s, -rnd.randint(1, 20)) for s in sinks]
    return rows


@pytest.mark.parametrize("seed,negative", [(1, False), (2, True), (3, True)])
def test_shortest_paths_match_brute_force(spark, seed, negative):
    rows = random_graph(seed, negative=negative)
    verts, best = brute_paths(rows, ["N0"])
    got = {r.node: (r.dist, r.hops, tuple(r.path))
           for r in P.shortest_paths(spark.createDataFrame(rows, EDGE_SCHEMA), "N0").collect()}
    assert got == {v: best.get(v, (None, None, ())) for v in verts}


def test_distances_tree_and_bands(spark):
    rows = random_graph(4, negative=True)
    verts, best = brute_paths(rows, ["N0"])
    edges = spark.createDataFrame(rows, EDGE_SCHEMA)
    assert {r.node: r.dist for r in P.shortest_distances(edges, "N0").collect()} == \
        {v: best[v][0] if v in best else None for v in verts}
    tree = {r.node: (r.parent, r.dist, r.hops, r.edge_weight) for r in P.shortest_path_tree(edges, "N0").collect()}
    assert tree == {v: (p[-2], d, h, d - best[p[-2]][0]) for v, (d, h, p) in best.items() if h > 0}
    bands = {r.band: r.n_vertices for r in P.distance_histogram(edges, "N0", width=5).collect()}
    expected = defaultdict(int)
    for d, _, _ in best.values():
        expected[(d // 5) * 5] += 1
    assert bands == dict(expected)


def test_hop_limited_matches_walk_enumeration(spark):
    rows = random_graph(5, n=12, m=40, negative=True) + [("N0", "N0", 0), ("N3", "N1", 0), ("N1", "N3", 0)]
    got = {r.node: (r.dist, r.hops, tuple(r.path))
           for r in P.hop_limited_distances(spark.createDataFrame(rows, EDGE_SCHEMA), "N0", k=3).collect()}
    assert got == brute_walks(rows, "N0", 3)


def test_relax_step_is_one_round(spark):
    rows = random_graph(6)
    got = {r.node: (r.dist, r.hops, tuple(r.path))
           for r in P.relax_step(spark.createDataFrame(rows, EDGE_SCHEMA), "N0").collect()}
    assert got == brute_walks(rows, "N0", 1)


def test_multi_source(spark):
    rows = random_graph(7, n=30, m=60)
    sources = ["N0", "N1", "N2"]
    verts, adj = _graph(rows)
    per_source = {s: brute_paths(rows, [s])[1] for s in sources if s in verts}
    expected = {}
    for v in verts:
        cands = sorted((best[v][0], s) for s, best in per_source.items() if v in best)
        expected[v] = cands[0] if cands else (None, None)
    got = {r.node: (r.dist, r.nearest) for r in P.multi_source_distances(spark.createDataFrame(rows, EDGE_SCHEMA), sources).collect()}
    assert got == expected


def test_reachability_and_hops(spark):
    rows = random_graph(8, n=40, m=50)
    verts, best = brute_paths([(s, d, 1) for s, d, _ in rows], ["N0"])
    edges = spark.createDataFrame(rows, EDGE_SCHEMA)
    assert {r.node: r.hops for r in P.hop_distances(edges, "N0").collect()} == {v: b[1] for v, b in best.items()}
    assert {r.node for r in P.unreachable_vertices(edges, "N0").collect()} == verts - set(best)


def test_negative_cycle_fails_and_is_reported(spark):
    rows = [("N0", "N1", 1), ("N1", "N2", -3), ("N2", "N1", 1), ("N5", "N6", 2)]
    edges = spark.createDataFrame(rows, EDGE_SCHEMA)
    with pytest.raises(P.NegativeCycleError):
        P.shortest_distances(edges, "N0").collect()
    with pytest.raises(P.NegativeCycleError):
        P.shortest_paths(edges, "N0").collect()
    assert P.negative_cycle_check(edges, "N0").first().has_negative_cycle is True
    # The same cycle out of reach of the start is no failure.
    assert P.negative_cycle_check(edges, "N5").first().has_negative_cycle is False


def test_negative_self_loop_and_zero_cycle(spark):
    zero = spark.createDataFrame([("N0", "N1", 0), ("N1", "N0", 0), ("N1", "N2", 5)], EDGE_SCHEMA)
    assert {r.node: r.dist for r in P.shortest_distances(zero, "N0").collect()} == {"N0": 0, "N1": 0, "N2": 5}
    loop = spark.createDataFrame([("N0", "N1", 1), ("N1", "N1", -1)], EDGE_SCHEMA)
    assert P.negative_cycle_check(loop, "N0").first().has_negative_cycle is True


def test_absent_start_and_large_sums(spark):
    edges = spark.createDataFrame([("N1", "N2", 2_000_000_000), ("N2", "N3", 2_000_000_000)], EDGE_SCHEMA)
    assert {r.node: r.dist for r in P.shortest_distances(edges, "N0").collect()} == {"N1": None, "N2": None, "N3": None}
    assert {r.node: r.dist for r in P.shortest_distances(edges, "N1").collect()} == \
        {"N1": 0, "N2": 2_000_000_000, "N3": 4_000_000_000}


def test_oracle_reachability(spark, odd):
    edges = read_table(spark, odd, "edges")
    assert_same(P.reachable_vertices(edges, "N0"), P.REACHABLE_VERTICES_SQL, odd)
    assert_same(P.unreachable_vertices(edges, "N0"), P.UNREACHABLE_VERTICES_SQL, odd)


def test_table_paths_match_brute_force(spark, small):
    edges = read_table(spark, small, "edges")
    rows = [(r.src, r.dst, r.weight) for r in edges.collect()]
    verts, best = brute_paths(rows, ["N0"])
    got = {r.node: (r.dist, r.hops, tuple(r.path)) for r in P.shortest_paths(edges, "N0").collect()}
    assert got == {v: best.get(v, (None, None, ())) for v in verts}
    q = {r.q: r.dist for r in P.approx_distance_quantiles(edges, "N0").collect()}
    dists = sorted(b[0] for b in best.values())
    for frac, value in q.items():
        below = sum(d < value for d in dists) / len(dists)
        at_or_below = sum(d <= value for d in dists) / len(dists)
        assert below <= frac + 0.01 and at_or_below >= frac - 0.01


def test_large_frontier_layout_with_hubs(spark, monkeypatch):
    # Force every round onto the partitioned layout and make N0/N1 hubs.
    monkeypatch.setattr(P, "BROADCAST_FRONTIER_BYTES", 0)
    monkeypatch.setattr(P, "HUB_FLOOR", 3)
    rows = random_graph(9, n=20, m=80, negative=True) + [("N1", f"N{i}", i % 4) for i in range(2, 20)]
    verts, best = brute_paths(rows, ["N0"])
    edges = spark.createDataFrame(rows, EDGE_SCHEMA)
    got = {r.node: (r.dist, r.hops, tuple(r.path)) for r in P.shortest_paths(edges, "N0").collect()}
    assert got == {v: best.get(v, (None, None, ())) for v in verts}
    _, hop_best = brute_paths([(s, d, 1) for s, d, _ in rows], ["N0"])
    assert {r.node: r.hops for r in P.hop_distances(edges, "N0").collect()} == {v: b[1] for v, b in hop_best.items()}


def test_routes_are_compared_on_shortest_paths_only(spark, monkeypatch):
    searched = []
    relax = P._relax
    monkeypatch.setattr(P, "_relax", lambda s, wedges, seeds, mode, **kw: searched.append((mode.fields, wedges.count())) or relax(
        s, wedges, seeds, mode, **kw))
    rows = [("N0", "a", 1), ("a", "b", 1), ("b", "c", 1), ("N0", "b", 2), ("N0", "c", 9), ("a", "c", 5)]
    found = P.shortest_paths(spark.createDataFrame(rows, EDGE_SCHEMA)).collect()
    assert {r["node"]: r["path"] for r in found}["c"] == ["N0", "b", "c"]
    assert searched == [(["dist"], 6), (["dist", "hops", "path"], 4)]
