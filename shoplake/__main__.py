"""Command line: run the nightly build over a landing folder.

    python -m shoplake nightly --landing <folder> --warehouse <folder> [--as-of 'yyyy-MM-dd HH:mm:ss']

Loads both raw tables from every landed file (skipping files with bad values),
stops if a source is past its freshness limit, publishes the staging and mart
tables and views, runs the data tests and prints the three reports.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from shoplake.plans import jobs
from shoplake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="load, gate on freshness, build and test")
    nightly.add_argument("--landing", required=True, help="landing folder holding raw/<table>/<date>/...")
    nightly.add_argument("--warehouse", required=True, help="folder for the published tables")
    nightly.add_argument("--as-of", default=None, help="run time, default now (UTC)")
    nightly.add_argument("--fail-on-tests", action="store_true", help="exit non-zero when a data test fails")
    nightly.add_argument("--master", default=None, help="Spark master, default from the environment")
    args = parser.parse_args(argv)

    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    spark = build_session(args.master)
    try:
        result = jobs.nightly_from_landing(spark, args.landing, args.warehouse, as_of, args.fail_on_tests)
    except (jobs.DataTestFailure, jobs.quality.FreshnessError) as exc:
        print(f"nightly run failed: {exc}", file=sys.stderr)
        return 1
    for name in ("loads", "tests", "published"):
        print(f"== {name}")
        result[name].show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
