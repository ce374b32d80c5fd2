"""Jobs over small typed tables with rows and text lines worked out by hand."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cograph import jobs
from cograph.session import work_root
from tests.conftest import bag
from tests.test_text_jobs import written


def table(folder: str, name: str, **columns) -> None:
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")


def newest(spark, label: str) -> str:
    """The folder that the last job of this kind wrote."""
    return max(glob.glob(f"{work_root(spark).removeprefix('file:')}/{label}-*"), key=os.path.getmtime)


def ratings(folder: str) -> None:
    # Byte order puts U10 before U2 and both before u1; U2 rated M1 twice.
    table(folder, "ratings", user_id=["u1", "U2", "U10", "U2", "U2", "u1", "U10"], movie_id=["M2", "M1", "M1", "M10", "M1", None, "M2"],
          rating=pa.array([5, 3, 1, 4, 3, 2, None], pa.int32()))


def test_histories_in_byte_order_of_users(spark, scratch):
    ratings(scratch)
    found = jobs.sort_by_key(spark, scratch).collect()
    lines = ["U10\t[M1,1]", "U2\t[M1,3, M1,3, M10,4]", "u1\t[M2,5]"]
    assert bag(found) == bag([("U10", 1, lines[0]), ("U2", 2, lines[1]), ("u1", 3, lines[2])])
    assert written(newest(spark, "sort-by-key")) == lines


def test_corating_lines_of_typed_ratings(spark, scratch):
    ratings(scratch)
    line = "(M1,M10)\t[(U2,3,4), (U2,3,4)]"
    assert bag(jobs.coratings_sink(spark, scratch).collect()) == [("M1", "M10", line)]
    assert written(newest(spark, "coratings-sink") + "/text") == [line]


def test_every_vertex_is_labelled_once(spark, scratch):
    # N0 starts and is also a target; N9 only loops; edges without target or weight don't count.
    table(scratch, "edges", src=["N0", "N1", "N1", "N9", "N7", "N8"], dst=["N1", "N0", "N2", "N9", None, "N6"],
          weight=pa.array([1, 2, -3, 0, 4, None], pa.int32()))
    assert bag(jobs.distinct_vertices(spark, scratch).collect()) == bag([("N0", 0), ("N1", None), ("N2", None), ("N9", None)])


def test_edge_lines_as_a_stream(spark, scratch):
    table(scratch, "edge_lines", path=["f"] * 5, offset=[0, 8, 16, 24, 30], line=["N0,N1,7", "N1,N2,-3,x", "N1,N2", "a,b,1.5", "N2,N0,+4"])
    found = bag(jobs.edge_lines_stream_scan(spark, scratch).collect())
    assert found == bag([("f", 0, "N0", "N1", 7), ("f", 8, "N1", "N2", -3), ("f", 30, "N2", "N0", 4)])
