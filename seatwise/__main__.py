"""Command line: run one job on a table folder, or a full audit on a snapshot store.

    python -m seatwise job idle_subscriptions --tables /data/audit --out /reports/idle --as-of 2026-06-30 --days 90
    python -m seatwise audit --store /audit/store --reports /audit/reports --as-of 2026-06-30 --days 60
    python -m seatwise adopt --store /audit/store --tables /data/audit

With spark-submit, pass this file (seatwise/__main__.py) and the same arguments.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def job_options(fn, given: dict) -> dict:
    """The options given on the command line; ValueError names one that the job does not take."""
    options = {name: value for name, value in given.items() if value is not None}
    for name in options:
        if name not in inspect.signature(fn).parameters:
            raise ValueError(f"{fn.__name__} does not take --{name.replace('_', '-')}")
    return options


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="seatwise")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job and write its rows")
    job.add_argument("name")
    job.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    job.add_argument("--out", required=True, help="new folder for the job's rows (Parquet)")
    job.add_argument("--as-of", type=dt.date.fromisoformat, help="audit day")
    job.add_argument("--days", type=int, help="days without use after which a seat is idle")
    job.add_argument("--first", type=dt.date.fromisoformat, help="first day of a period")
    job.add_argument("--last", type=dt.date.fromisoformat, help="last day of a period")
    audit = sub.add_parser("audit", help="run the batch audit on the latest complete snapshot")
    audit.add_argument("--store", required=True)
    audit.add_argument("--reports", required=True)
    audit.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="audit day; today by default")
    audit.add_argument("--days", type=int, default=60)
    adopt = sub.add_parser("adopt", help="publish a table folder as a new snapshot without copying")
    adopt.add_argument("--store", required=True)
    adopt.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    if args.command == "job":
        from seatwise.plans import jobs

        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name!r}")
        try:
            options = job_options(fn, {name: getattr(args, name) for name in ("as_of", "days", "first", "last")})
        except ValueError as error:
            parser.error(str(error))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"seatwise-{args.command}").getOrCreate()
    if args.command == "job":
        fn(spark, args.tables, **options).write.parquet(args.out)
        return 0
    from seatwise.sources.snapshots import SnapshotStore

    store = SnapshotStore(spark, args.store)
    if args.command == "adopt":
        print(store.adopt(args.tables).version)
        return 0
    from seatwise.plans.audit import audit_run

    result = audit_run(store, args.reports, args.as_of, args.days)
    print(f"snapshot {result.snapshot.version}: {result.changed} subscriptions moved to review; reports in {result.run_folder}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
