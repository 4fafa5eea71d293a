"""Command line: build the lake or print one report.

    python -m cinelake build-lake --deliveries DIR --root LAKE_ROOT
    python -m cinelake report NAME --deliveries DIR
    python -m cinelake genre-analysis --root LAKE_ROOT
    python -m cinelake investment-report --root LAKE_ROOT
    python -m cinelake analyze-lake --root LAKE_ROOT
    python -m cinelake refresh-lake --deliveries DIR --root LAKE_ROOT
    python -m cinelake audit-lake --root LAKE_ROOT
    python -m cinelake withdraw-load --root LAKE_ROOT --at "2025-02-01 00:00:00"

``genre-analysis`` and ``investment-report`` read the master table of a built
lake and write their tables into it; ``analyze-lake`` does both from the tables
as stored.  ``refresh-lake`` adds further deliveries to a lake.
``audit-lake`` finds stale tables; ``withdraw-load`` takes the load of one
``ingestion_date`` back out.

``DIR`` holds ``movies_metadata`` and ``credits`` (Parquet folders or files
named ``<table>.parquet``; with ``--csv``, CSV files named ``<table>.csv``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from cinelake.plans import checks, jobs, runs, updates
from cinelake.session import local_session
from cinelake.sources import csv as delivered_csv
from cinelake.sources import lake

#: Jobs on the master table of an existing lake.
LAKE_JOBS = {"genre-analysis": jobs.run_genre_analysis, "investment-report": jobs.investment_report}


def _deliveries(spark, folder: str, as_csv: bool):
    if as_csv:
        return (
            delivered_csv.scan_movies_csv(spark, f"{folder}/movies_metadata.csv"),
            delivered_csv.scan_credits_csv(spark, f"{folder}/credits.csv"),
        )
    return runs.deliveries(spark, folder)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cinelake")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build-lake", help="raw, refined and curated zones in one run")
    build.add_argument("--deliveries", required=True)
    build.add_argument("--root", required=True)
    build.add_argument("--csv", action="store_true")
    refresh = sub.add_parser("refresh-lake", help="add further deliveries to an existing lake")
    refresh.add_argument("--deliveries", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--csv", action="store_true")
    sub.add_parser("analyze-lake", help="genre stage and report on a lake as stored").add_argument("--root", required=True)
    sub.add_parser("audit-lake", help="find tables that no longer follow from their sources").add_argument("--root", required=True)
    withdraw = sub.add_parser("withdraw-load", help="take one load back out of a lake")
    withdraw.add_argument("--root", required=True)
    withdraw.add_argument("--at", required=True, type=dt.datetime.fromisoformat, help="the load's ingestion_date, in the session's time zone")
    report = sub.add_parser("report", help="print one report over Parquet deliveries")
    report.add_argument("name")
    report.add_argument("--deliveries", required=True)
    for name in LAKE_JOBS:
        sub.add_parser(name, help="write this stage's tables into an existing lake").add_argument("--root", required=True)
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)

    spark = local_session(args.cores)
    if args.command in ("build-lake", "refresh-lake"):
        movies, credits = _deliveries(spark, args.deliveries, args.csv)
        load = jobs.build_lake if args.command == "build-lake" else updates.refresh_lake
        load(spark, movies, credits, args.root).show(50, truncate=False)
    elif args.command == "analyze-lake":
        jobs.analyze_lake(spark, args.root).show(50, truncate=False)
    elif args.command == "audit-lake":
        checks.audit_lake(spark, args.root).show(50, truncate=False)
    elif args.command == "withdraw-load":
        updates.withdraw_load(spark, args.root, args.at).show(50, truncate=False)
    elif args.command in LAKE_JOBS:
        master = lake.scan_table(spark, args.root, "refined", "movies_master")
        LAKE_JOBS[args.command](spark, master, args.root).show(50, truncate=False)
    else:
        getattr(runs, args.name)(spark, args.deliveries).show(50, truncate=False)


if __name__ == "__main__":
    main()
