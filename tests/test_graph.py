"""Graph preparation operators: hand-traced goldens and oracles."""

from __future__ import annotations

import random

import pytest

from cograph.operators import graph as G
from cograph.operators.components import strong_components
from cograph.sources.tables import read_table
from tests.conftest import assert_same

EDGE_SCHEMA = "src string, dst string, weight int"

# A small made-up graph: two sinks (N4, N5), parallel edges N3->N4, an
# unreachable vertex (N6), a detour cheaper than the direct edge, and a row
# with a missing weight that must be skipped.
EDGES = [
    ("N0", "N1", 4), ("N0", "N2", 1), ("N2", "N1", 2), ("N1", "N3", 4), ("N1", "N5", 7),
    ("N2", "N3", 6), ("N3", "N4", 4), ("N3", "N4", 7), ("N6", "N0", 1), ("N7", "N8", None),
]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGES, EDGE_SCHEMA)


def test_sort_by_distance_golden(edges):
    got = {r.node: r.ordinal for r in G.sort_by_distance(edges, "N0").collect()}
    assert got == {"N0": 1, "N1": 2, "N2": 3, "N3": 4, "N4": 5, "N5": 6, "N6": 7}


def test_vertex_adjacency_keeps_sinks(edges):
    got = {r.node: r.adj for r in G.vertex_adjacency_join(edges, "N0").collect()}
    assert got["N4"] is None and got["N5"] is None
    assert [tuple(e) for e in got["N3"]] == [("N4", 4), ("N4", 7)]


def test_endpoint_union_keeps_cross_side_duplicates(edges):
    rows = [(r.node, r.dist) for r in G.endpoint_union(edges, "N0").collect()]
    assert rows.count(("N1", None)) == 2  # a source of other edges and a target of N2
    assert ("N1", 0) in rows and ("N0", 0) in rows


@pytest.mark.parametrize("name", ["SEEDED_EDGES", "EDGE_ENDPOINTS", "ENDPOINT_UNION", "INITIAL_DISTANCES",
                                  "ADJACENCY_LISTS", "VERTEX_ADJACENCY_JOIN", "GRAPH_STATE", "SORT_BY_DISTANCE",
                                  "MIN_WEIGHT_EDGES", "VERTEX_DEGREES", "SINK_VERTICES", "EDGES_VALIDATE"])
def test_against_oracle(spark, odd, name):
    fn = getattr(G, name.lower())
    edges = read_table(spark, odd, "edges")
    df = fn(edges, "N0") if "start" in fn.__code__.co_varnames else fn(edges)
    assert_same(df, getattr(G, f"{name}_SQL"), odd)


@pytest.mark.parametrize("name", ["EDGE_TOKENS", "TOKEN_GROUPS", "PREFIXED_VERTICES"])
def test_tokens_against_oracle(spark, odd, name):
    assert_same(getattr(G, name.lower())(read_table(spark, odd, "edge_lines")), getattr(G, f"{name}_SQL"), odd)


def test_java_split_rules(spark):
    # Made-up raw lines: empty, separators only, trailing separators, a
    # carriage return after the last separator.
    lines = spark.createDataFrame([("p", 0, ""), ("p", 1, ",,,"), ("p", 2, "a,b,,"), ("p", 3, "a,b,\r"), ("p", 4, ",a")],
                                  "path string, offset bigint, line string")
    got = {}
    for r in G.edge_tokens(lines).collect():
        got.setdefault(r.offset, []).append((r.position, r.token))
    assert {k: [t for _, t in sorted(v)] for k, v in got.items()} == {
        0: [""], 2: ["a", "b"], 3: ["a", "b", "\r"], 4: ["", "a"]}


def test_strong_components_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}", 1) for _ in range(75)]
    rows += [(f"c{i}", f"c{(i + 1) % 12}", 1) for i in range(12)] + [("c3", "n1", 0), ("own", "own", 2), ("own", None, 2), ("gone", "n1", None)]
    reach = {v: {v} for a, b, w in rows if b and w is not None for v in (a, b)}
    for _ in reach:
        for a, b, w in rows:
            if b and w is not None:
                reach[a] |= reach[b]
    want = {}
    for v in reach:
        own = [w for w in reach[v] if v in reach[w]]
        want[v] = (min(own), len(own))
    edges = spark.createDataFrame(rows, "src string, dst string, weight int")
    assert {r.node: (r.component, r.size) for r in strong_components(edges).collect()} == want
    assert len({c for c, n in want.values() if n > 1}) > 1
    assert strong_components(edges.limit(0)).count() == 0
