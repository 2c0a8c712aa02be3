"""Command line for the writing jobs, for ``spark-submit``.

    spark-submit tallyline/cli.py lottery-top5 --tables /data/feeds --out /data/out/top5
    spark-submit tallyline/cli.py daily-totals --tables /data/feeds --out /data/out/totals
    spark-submit tallyline/cli.py net-earnings --tables /data/feeds --out /data/out/net --resume
    spark-submit tallyline/cli.py daily-totals --files /landing/trips --out /data/out/totals
    spark-submit tallyline/cli.py net-earnings --files /landing/trips --fuel-files /landing/fuel --out /data/out/net
    spark-submit tallyline/cli.py load-files --feed trips --files /landing/trips --out /data/out/trips
    spark-submit tallyline/cli.py repair-trips --out /data/out/trips

``--tables`` is the folder holding the feed tables as Parquet
(``taxi_trips.parquet``, ``fuel_prices.parquet``, ``lottery_draws.parquet``).
``--files`` names a folder of delivered text files instead; unreadable lines
are then set aside under the output folder.
Each job refuses an output folder that already holds its results, except a
``--resume`` run of the net-earnings job, which reuses completed stages, and
``repair-trips``, which adds set-aside lines to the trips loaded there before.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import jobs
from tallyline.session import build_session
from tallyline.sources.tables import read_table

_TRIP_COLS = ["dropoff_day", "distance", "earnings"]
_FUEL_COLS = ["price_day", "buffalo", "report_id", "reported_at"]


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job named by ``args.job`` and return its result."""
    if args.job == "lottery-top5" and args.files:
        return jobs.draw_files_top_numbers_job(spark, args.files, args.out)
    if args.job == "daily-totals" and args.files:
        return jobs.trip_files_daily_totals_job(spark, args.files, args.out, sort_by_day=args.sorted)
    if args.job == "net-earnings" and args.files:
        return jobs.trip_fuel_files_net_earnings_job(
            spark, args.files, args.fuel_files, args.out, sort_by_day=args.sorted
        )
    if args.job == "lottery-top5":
        return jobs.lottery_top_numbers_job(read_table(spark, args.tables, "lottery_draws", ["numbers"]), args.out)
    if args.job == "token-counts":
        return jobs.token_frequency_job(read_table(spark, args.tables, "lottery_draws", ["numbers"]), args.out)
    if args.job == "daily-totals":
        trips = read_table(spark, args.tables, "taxi_trips", _TRIP_COLS)
        return jobs.taxi_daily_totals_job(trips, args.out, sort_by_day=args.sorted)
    if args.job == "net-earnings":
        trips = read_table(spark, args.tables, "taxi_trips", _TRIP_COLS)
        fuel = read_table(spark, args.tables, "fuel_prices", _FUEL_COLS)
        if args.resume:
            return jobs.resumable_net_earnings_job(trips, fuel, args.out)
        return jobs.taxi_net_earnings_job(trips, fuel, args.out, sort_by_day=args.sorted)
    if args.job == "load-files":
        return jobs.load_feed_files_job(spark, args.files, args.feed, args.out)
    if args.job == "repair-trips":
        return jobs.repair_trip_lines_job(spark, args.out)
    raise ValueError(f"unknown job {args.job!r}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyline", description="Run a tallyline writing job.")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("lottery-top5", "token-counts", "daily-totals", "net-earnings"):
        s = sub.add_parser(name)
        source = s.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder holding the feed tables as Parquet")
        if name != "token-counts":
            source.add_argument("--files", help="folder of delivered draw or trip files")
        s.add_argument("--out", required=True, help="output folder of the job")
        if name == "net-earnings":
            s.add_argument("--resume", action="store_true", help="reuse completed stages after a stop")
            s.add_argument("--fuel-files", help="folder of delivered fuel files, with --files")
        if name in ("daily-totals", "net-earnings"):
            s.add_argument("--sorted", action="store_true", help="write the lines in ascending day order")
    s = sub.add_parser("load-files")
    s.add_argument("--feed", required=True, choices=["trips", "fuel", "draws"])
    s.add_argument("--files", required=True, help="folder of delivered text files")
    s.add_argument("--out", required=True, help="output folder for typed and quarantine tables")
    s = sub.add_parser("repair-trips")
    s.add_argument("--out", required=True, help="output folder of an earlier load-files run on trips")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.job == "net-earnings" and bool(args.files) != bool(args.fuel_files):
        parser().error("--files and --fuel-files go together")
    if args.job == "net-earnings" and args.files and args.resume:
        parser().error("--resume needs --tables")
    spark = SparkSession.getActiveSession() or build_session(app_name=f"tallyline-{args.job}")
    rows = run(spark, args).count()
    print(f"{args.job}: {rows} rows written under {args.out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
