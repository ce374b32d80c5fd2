"""The command-line runner."""

from __future__ import annotations

from cograph.__main__ import job_names, main
from cograph.operators import ratings as R
from cograph.sources.tables import read_table
from tests.conftest import bag


def test_lists_every_job():
    names = job_names()
    assert "corating_lists" in names and "shortest_paths" in names and len(names) == 84


def test_runs_a_job_into_parquet(spark, small, scratch):
    assert main(["corating_support", small, f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert bag(written.collect()) == bag(R.corating_support(read_table(spark, small, "ratings")).collect())
