"""Run one named job from the command line and write its result as parquet.

    python -m cograph JOB TABLES_DIR OUT_DIR [--start VERTEX] [--local CORES] [--work-dir DIR]

Under ``spark-submit`` the session comes from the submit settings (set
``spark.checkpoint.dir`` to shared storage there); with ``--local`` a local
session is built.  ``python -m cograph --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cograph import jobs
from cograph.session import local_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cograph", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--start", metavar="VERTEX", help="start vertex of a graph job")
    parser.add_argument("--local", metavar="CORES", help="build a local session with this many cores")
    parser.add_argument("--work-dir", help="shared work folder (spark.checkpoint.dir) for a local session")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.tables_dir or not args.out_dir:
        parser.error(f"give a job ({', '.join(names)}), a tables folder and an output folder")
    job = getattr(jobs, args.job)
    options = {} if args.start is None else {"start": args.start}
    if not set(options) <= set(inspect.signature(job).parameters):
        parser.error(f"{args.job} takes no start vertex")
    if args.local:
        spark = local_session(cores=args.local, work_dir=args.work_dir)
    else:
        spark = SparkSession.builder.appName(f"cograph-{args.job}").getOrCreate()
    job(spark, args.tables_dir, **options).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
