"""Command-line runner: ``python -m mandiflow run QUERY --tables DIR --out PATH``.

Under ``spark-submit`` the cluster's session settings apply; the runner only
pins the session time zone to UTC, since all timestamps are naive UTC.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it."""
    from mandiflow.plans.catalog import QUERIES

    parser = argparse.ArgumentParser(prog="mandiflow", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and store its result as Parquet")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"mandiflow-{args.query}").config(
        "spark.sql.session.timeZone", "UTC"
    ).getOrCreate()
    QUERIES[args.query](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
