"""Line parsers, quarantine reasons and text round trips."""

from __future__ import annotations

import pytest

from cograph.operators.ratings import user_histories
from cograph.sources import lines as L
from cograph.sources.tables import read_table
from cograph.sources.text_files import read_text_lines
from tests.conftest import assert_same

LINES = "path string, offset bigint, line string"


def _lines(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], LINES)


def test_rating_line_rules(spark):
    # Made-up raw lines covering each validity rule.
    texts = ["U1::M1::5", "U1::M1::5::99::x", "U1::M1::5\r", "U1::M1::5::1\r", "U1::::3", "::M2::+4",
             "U1::M1", "", "U1::M1::3.5", "U1::M1:: 4", "U1::M1::four", "U1::M1::2147483648", "UserID::MovieID::Rating",
             " u1::m1::-2147483648", "U1::M1::００５"]
    parsed = {r.offset: (r.user_id, r.movie_id, r.rating, r.reason) for r in L.parse_rating_lines(_lines(spark, texts)).collect()}
    valid = {k: v[:3] for k, v in parsed.items() if v[3] is None}
    assert valid == {0: ("U1", "M1", 5), 1: ("U1", "M1", 5), 3: ("U1", "M1", 5), 4: ("U1", "", 3),
                     5: ("", "M2", 4), 13: (" u1", "m1", -2147483648)}
    assert parsed[6][3] == "too_few_fields" and parsed[7][3] == "too_few_fields"
    assert parsed[11][3] == "rating_beyond_32_bits"
    assert parsed[2][3] == "rating_not_integer"


def test_edge_line_rules(spark):
    # Made-up raw edge lines.
    texts = ["N1,N2,5", "N1,N2,5,extra", "N1,N2,5\r", "src,dst,weight", "N1,N2", "N1,N2, 5", "N1,N2,5.0",
             "N1,N2,", "N1,N2,-7", "Ν1,n2,0", "[N1],N2,4294967296"]
    parsed = {r.offset: (r.src, r.dst, r.weight, r.reason) for r in L.parse_edge_lines(_lines(spark, texts)).collect()}
    valid = {k: v[:3] for k, v in parsed.items() if v[3] is None}
    assert valid == {0: ("N1", "N2", 5), 1: ("N1", "N2", 5), 8: ("N1", "N2", -7), 9: ("Ν1", "n2", 0)}


def test_history_line_rules(spark):
    # Made-up saved history lines: valid, cut off, a fractional rating, empty list.
    texts = ["U1\t[M1,2, M2,3]", "U10\t[M1,2, M1,2]", "U1\t[M1,2, M2", "U2\t[M5,4.5]", "U3\t[]", "7\t[ M1,1]"]
    parsed = {r.offset: (r.user_id, r.history, r.reason) for r in L.parse_history_lines(_lines(spark, texts)).collect()}
    valid = {k: (u, [tuple(e) for e in h]) for k, (u, h, reason) in parsed.items() if reason is None}
    assert valid == {0: ("U1", [("M1", 2), ("M2", 3)]), 1: ("U10", [("M1", 2), ("M1", 2)]),
                     5: ("7", [(" M1", 1)])}


def test_state_line_rules(spark):
    # Made-up saved state lines: start, unreached with empty adjacency, a
    # stored route, a cut-off line.
    texts = ["N0,0.|(N1,4), (N2,1);", "N4,2147483647.|;", "N3,7.N0-N2-N3|(N4,4), (N4,4);", "N5,2147483647.|(N1,2), (N8"]
    rows = {r.offset: r for r in L.parse_state_lines(_lines(spark, texts)).collect()}
    assert rows[0].dist == 0 and [tuple(e) for e in rows[0].adj] == [("N1", 4), ("N2", 1)] and rows[0].route == []
    assert rows[1].dist is None and rows[1].adj == [] and rows[1].reason is None
    assert rows[2].route == ["N0", "N2", "N3"] and len(rows[2].adj) == 2
    assert rows[3].reason == "not_a_state_line"


@pytest.mark.parametrize("table,parser,sql", [
    ("rating_lines", L.parse_rating_lines, L.RATINGS_SCAN_SQL),
    ("edge_lines", L.parse_edge_lines, L.EDGES_SCAN_SQL),
])
def test_scans_against_oracle(spark, odd, table, parser, sql):
    cols = ["path", "offset", "user_id", "movie_id", "rating"] if table == "rating_lines" else \
        ["path", "offset", "src", "dst", "weight"]
    assert_same(L.valid_rows(parser(read_table(spark, odd, table)), cols), sql, odd)


def test_history_scan_against_oracle(spark, odd):
    parsed = L.parse_history_lines(read_table(spark, odd, "history_lines"))
    assert_same(L.valid_rows(parsed, ["path", "offset", "user_id", "history"]), L.HISTORIES_SCAN_SQL, odd)


def test_offsets_count_bytes(spark, scratch):
    path = f"{scratch}/t.txt"
    # Made-up text with a multi-byte character and a carriage return.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("ab\nΝ1,x\r\n\nlast")
    rows = [(r.offset, r.line) for r in read_text_lines(spark, path).orderBy("offset").collect()]
    assert rows == [(0, "ab"), (3, "Ν1,x\r"), (10, ""), (11, "last")]
