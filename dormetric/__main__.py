"""Run one job from the command line.

    python -m dormetric resident_arrears /data/housing --out /data/reports/arrears
    python -m dormetric billing_cycle /data/housing --store housing
    python -m dormetric --list

The session takes its master and resources from the usual Spark settings
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).

The job reads the raw tables of the given folder; its result is written as
Parquet to ``--out`` or, without it, shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dormetric import jobs
from dormetric.session import STORE_SETTING, recommended_settings


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dormetric", description="Run a dormetric job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--store", help="lasting store that the job reads and writes (a database name)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and a folder")
    builder = SparkSession.builder.appName(f"dormetric-{args.job}")
    for key, value in recommended_settings().items():
        builder = builder.config(key, value)
    if args.store:
        builder = builder.config(STORE_SETTING, args.store)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
