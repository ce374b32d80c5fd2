"""Stream jobs: several batches, a stop and a restart, against batch results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cograph import jobs
from cograph.sources import lines as L
from cograph.streaming import ingest
from cograph.streaming import ratings as SR
from tests.conftest import assert_same


def _land(src: str, landing: str, parts: int, first: int, last: int) -> None:
    """Copy row slices ``first..last`` (of ``parts``) of a table into a landing folder."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), f"{landing}/part-{i:03d}.parquet")


def _run_twice(spark, table_path, scratch, start, parts=4):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    landing = f"{scratch}/landing"
    import os
    os.makedirs(landing)
    schema = spark.read.parquet(table_path).schema
    _land(table_path, landing, parts, 0, parts // 2)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start(stream(), f"{scratch}/out")
    _land(table_path, landing, parts, parts // 2, parts)
    start(stream(), f"{scratch}/out")
    return f"{scratch}/out"


def test_rating_line_ingest_exactly_once(spark, odd, scratch):
    out = _run_twice(spark, f"{odd}/rating_lines.parquet", scratch, ingest.ingest_rating_lines)
    table = ingest.ingested_table(spark, out, ingest.RATING_COLUMNS,
                                  "path string, offset bigint, user_id string, movie_id string, rating int")
    assert_same(table, L.RATINGS_SCAN_SQL, odd)
    bad = ingest.quarantine_table(spark, out)
    assert bad.count() == bad.select("path", "offset").distinct().count() > 0


def test_small_batch_reads_only_its_own_rows(spark, small, scratch):
    """A second batch of one row changes one user, though no earlier input or log can be read any more."""
    import os
    landing, ratings = f"{scratch}/landing", pq.read_table(f"{small}/ratings.parquet").select(["user_id", "movie_id", "rating"]).drop_null()
    os.makedirs(landing)
    pq.write_table(ratings, f"{landing}/a.parquet")
    stream = lambda: spark.readStream.schema("user_id string, movie_id string, rating int").parquet(landing)
    SR.maintain_histories(stream(), f"{scratch}/out")
    before = SR.current_histories(spark, f"{scratch}/out").count()
    os.remove(f"{landing}/a.parquet")
    pq.write_table(ratings.slice(0, 1), f"{landing}/b.parquet")
    SR.maintain_histories(stream(), f"{scratch}/out")
    changed = spark.read.parquet(f"{scratch}/out/changes").where("batch_id = 1").collect()
    user = ratings["user_id"][0].as_py()
    assert [(r.user_id, r.n_ratings) for r in changed] == [(user, ratings["user_id"].to_pylist().count(user) + 1)]
    assert SR.current_histories(spark, f"{scratch}/out").count() == before


def test_stream_daily_counts(spark, odd, scratch):
    out = _run_twice(spark, f"{odd}/ratings.parquet", scratch, SR.maintain_daily_counts)
    assert_same(SR.current_daily_counts(spark, out), SR.DAILY_RATING_COUNTS_SQL, odd)
    late = spark.read.parquet(f"{out}/late")
    assert late.count() == SR.current_daily_counts(spark, out).agg({"n_late": "sum"}).first()[0]


def test_raw_text_files_stream(spark, scratch):
    import os
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Made-up rating files: a header, a carriage-return file, a blank line, a bad rating.
    files = {
        "a.dat": "UserID::MovieID::Rating::Timestamp\nU1::M1::5::100\nU2::M2::3\n\nU3::M3::4.5\n",
        "b.dat": "U4::M4::2::1\r\nU5::M5::1\r\n",
    }

    def land(name):
        with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(files[name])

    def run():
        ingest.ingest_rating_lines(ingest.text_file_stream(spark, landing), f"{scratch}/out", whole_files=True)

    land("a.dat")
    run()
    land("b.dat")
    run()
    table = ingest.ingested_table(spark, f"{scratch}/out", ingest.RATING_COLUMNS,
                                  "path string, offset bigint, user_id string, movie_id string, rating int")
    got = sorted((r.path.rsplit("/", 1)[-1], r.offset, r.user_id, r.movie_id, r.rating) for r in table.collect())
    assert got == [("a.dat", 35, "U1", "M1", 5), ("a.dat", 50, "U2", "M2", 3), ("b.dat", 0, "U4", "M4", 2)]
    reasons = sorted((r.offset, r.reason) for r in ingest.quarantine_table(spark, f"{scratch}/out").collect())
    assert len(reasons) == 4
