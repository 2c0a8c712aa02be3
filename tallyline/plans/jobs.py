"""Batch jobs that write their results as delimited text.

Each job takes its input DataFrames (or a folder of delivered files) and an
output root, writes its stages and text outputs under that root, and
returns the result as a DataFrame read from what it wrote.

Output layout under the root:

* ``counter/``, ``aggregate/``: stages (Parquet), each a completed attempt
  folder plus a ``_COMMITTED`` marker naming it;
* ``top5/``, ``totals/``, ``join/``: the text outputs, renamed into place
  only when complete; an existing output path makes the job fail;
* ``quarantine/<feed>/``: set-aside lines of delivered files, with reasons;
* ``typed/<feed>/``: typed tables of delivered files.

The resumable net-earnings job reuses completed stages after a stop and
redoes incomplete ones, so a restart ends with the same rows as one
uninterrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.render import join_fields
from tallyline.operators.ranking import top_k, with_position
from tallyline.plans import feeds, lottery, taxi
from tallyline.session import new_run_root
from tallyline.sources.sinks import ensure_stage, path_exists, publish, read_stage, write_lines, write_stage
from tallyline.sources.tables import TRIP_COLUMNS, read_table
from tallyline.sources.text_files import read_text_lines


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output or stage path of the job exists."""
    for p in paths:
        if path_exists(spark, p):
            raise FileExistsError(f"[PATH_ALREADY_EXISTS] output path {p} already exists")


# ------------------------------------------------------------------- lottery


def lottery_top_numbers_job(draws: DataFrame, out_root: str, k: int = lottery.TOP_K) -> DataFrame:
    """Count every token, keep the counts as stage ``counter``, write the top k.

    ``top5/`` holds ``number<TAB>freq`` lines in rank order.  A token that
    is not a 32-bit integer fails the job (under ANSI mode).
    """
    spark = draws.sparkSession
    _refuse_existing(spark, _out(out_root, "top5"), _out(out_root, "counter"))
    write_stage(lottery.token_frequency(draws), out_root, "counter")
    counts = read_stage(spark, out_root, "counter")
    top = top_k(lottery.with_number(counts), lottery.freq_order(), k).select(
        F.col("rank").cast("int"), "number", "freq"
    )
    lines = top.select("rank", join_fields("\t", "number", "freq").alias("line"))
    write_lines(lines, _out(out_root, "top5"), order_by=["rank"])
    return top


def token_frequency_job(draws: DataFrame, out_root: str) -> DataFrame:
    """Write ``token<TAB>freq`` lines of all token counts to ``counts/``."""
    spark = draws.sparkSession
    _refuse_existing(spark, _out(out_root, "counts"), _out(out_root, "counter"))
    write_stage(lottery.token_frequency(draws), out_root, "counter")
    counts = read_stage(spark, out_root, "counter")
    write_lines(counts.select(join_fields("\t", "token", "freq").alias("line")), _out(out_root, "counts"))
    return counts


# ---------------------------------------------------------------------- taxi


def taxi_daily_totals_job(trips: DataFrame, out_root: str, sort_by_day: bool = False) -> DataFrame:
    """Write ``day,distance,earnings`` lines (unrounded totals) to ``totals/``.

    With ``sort_by_day`` the part files, read in name order, hold the days in
    ascending byte order; otherwise the lines are in no particular order.
    """
    spark = trips.sparkSession
    _refuse_existing(spark, _out(out_root, "totals"), _out(out_root, "aggregate"))
    write_stage(taxi.daily_totals(trips), out_root, "aggregate")
    totals = read_stage(spark, out_root, "aggregate")
    lines = totals.select("day", join_fields(",", "day", "distance", "earnings").alias("line"))
    write_lines(lines, _out(out_root, "totals"), order_by=["day"] if sort_by_day else None)
    return totals


def taxi_net_earnings_job(trips: DataFrame, fuel: DataFrame, out_root: str, sort_by_day: bool = False) -> DataFrame:
    """Daily totals as stage ``aggregate``, then ``day,net`` lines in ``join/``."""
    spark = trips.sparkSession
    _refuse_existing(spark, *(_out(out_root, p) for p in ("join", "aggregate", "net")))
    write_stage(taxi.daily_totals(trips), out_root, "aggregate")
    totals = read_stage(spark, out_root, "aggregate")
    net = taxi.net_from_totals(totals, taxi.latest_fuel_price(fuel).select("day", "price"))
    write_stage(net, out_root, "net")
    result = read_stage(spark, out_root, "net")
    lines = result.select("day", join_fields(",", "day", "net").alias("line"))
    write_lines(lines, _out(out_root, "join"), order_by=["day"] if sort_by_day else None)
    return result


def resumable_net_earnings_job(trips: DataFrame, fuel: DataFrame, out_root: str) -> DataFrame:
    """The net-earnings job as restartable stages.

    Stages ``aggregate`` (daily totals) and ``net`` are reused when a
    previous run completed them and redone when it did not; ``join/`` is
    published by an atomic rename once complete and left alone when a
    previous run already published it.  Running again with the same inputs
    and root therefore always ends with the rows of one whole run.
    """
    spark = trips.sparkSession
    totals = ensure_stage(lambda: taxi.daily_totals(trips), out_root, "aggregate", spark)
    prices = taxi.latest_fuel_price(fuel).select("day", "price")
    net = ensure_stage(lambda: taxi.net_from_totals(totals, prices), out_root, "net", spark)
    if not path_exists(spark, _out(out_root, "join")):
        write_lines(net.select(join_fields(",", "day", "net").alias("line")), _out(out_root, "join"))
    return net


# ------------------------------------------------------------ delivered files


def _feed_files(spark: SparkSession, files_path: str) -> DataFrame:
    """Numbered lines of the delivered files of one feed under ``files_path``."""
    return read_text_lines(spark, files_path).select("file_name", "line_no", "line")


def _write_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a table beside ``path`` and rename it into place once complete."""
    scratch = f"{path}.writing-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(scratch, partitionBy=partition_by)
    publish(rows.sparkSession, scratch, path)


def _write_quarantine(judged: DataFrame, out_root: str, feed: str) -> None:
    """Publish the set-aside lines; an existing folder is never replaced."""
    _write_table(feeds.quarantine(judged), _out(out_root, f"quarantine/{feed}"))


def _judged(spark: SparkSession, files_path: str, feed: str) -> DataFrame:
    """Judged lines of one feed's files.

    The text is scanned once; the quarantine and the typed or aggregated
    output both come from the numbered lines on shared storage.
    """
    return feeds.judged_lines(_feed_files(spark, files_path), feed)


def load_feed_files_job(spark: SparkSession, files_path: str, feed: str, out_root: str) -> DataFrame:
    """Parse one feed's delivered files into ``typed/<feed>`` and ``quarantine/<feed>``."""
    _refuse_existing(spark, _out(out_root, f"typed/{feed}"), _out(out_root, f"quarantine/{feed}"))
    return _load_judged(_judged(spark, files_path, feed), feed, out_root)


def _load_judged(judged: DataFrame, feed: str, out_root: str) -> DataFrame:
    _write_quarantine(judged, out_root, feed)
    _write_table(feeds.TYPED[feed](judged), _out(out_root, f"typed/{feed}"))
    return judged.sparkSession.read.parquet(_out(out_root, f"typed/{feed}"))


def quarantined_lines(spark: SparkSession, out_root: str, feed: str) -> DataFrame:
    """(file_name, line_no, line, reason): the lines set aside and not repaired since.

    The quarantine table keeps every line as delivered; a line is repaired
    once the typed table holds it, so no line is ever in both or in neither.
    """
    typed = spark.read.parquet(_out(out_root, f"typed/{feed}")).select("file_name", "line_no")
    return spark.read.parquet(_out(out_root, f"quarantine/{feed}")).join(typed, ["file_name", "line_no"], "left_anti")


def repair_trip_lines_job(spark: SparkSession, out_root: str) -> DataFrame:
    """Add the set-aside trip lines that can be repaired to ``typed/trips``; returns all repaired rows.

    Works on the tables that ``load_feed_files_job`` wrote under ``out_root``.
    Lines that the typed table holds already are left alone, so a second run,
    also after a stop, adds no line twice.
    """
    table = _out(out_root, "typed/trips")
    feeds.repaired_trip_lines(quarantined_lines(spark, out_root, "trips")).write.mode("append").parquet(table)
    set_aside = spark.read.parquet(_out(out_root, "quarantine/trips")).select("file_name", "line_no")
    return spark.read.parquet(table).join(set_aside, ["file_name", "line_no"], "left_semi")


def draw_files_top_numbers_job(spark: SparkSession, files_path: str, out_root: str, k: int = 5) -> DataFrame:
    """Top-k numbers of the good draw lines; bad lines quarantined; ``top5/`` lines."""
    _refuse_existing(spark, *(_out(out_root, p) for p in ("top5", "top", "quarantine/draws")))
    judged = _judged(spark, files_path, "draws")
    _write_quarantine(judged, out_root, "draws")
    write_stage(feeds.top_numbers_of(feeds.typed_draws(judged), k), out_root, "top")
    result = read_stage(spark, out_root, "top")
    write_lines(feeds.top_lines(result), _out(out_root, "top5"), order_by=["rank"])
    return result


def trip_files_daily_totals_job(
    spark: SparkSession, files_path: str, out_root: str, sort_by_day: bool = False
) -> DataFrame:
    """Daily totals of the good trip lines; bad lines quarantined; ``totals/`` lines."""
    _refuse_existing(spark, *(_out(out_root, p) for p in ("totals", "aggregate", "quarantine/trips")))
    judged = _judged(spark, files_path, "trips")
    _write_quarantine(judged, out_root, "trips")
    write_stage(feeds.totals_of(feeds.typed_trips(judged)), out_root, "aggregate")
    totals = read_stage(spark, out_root, "aggregate")
    lines = totals.select("day", join_fields(",", "day", "distance", "earnings").alias("line"))
    write_lines(lines, _out(out_root, "totals"), order_by=["day"] if sort_by_day else None)
    return totals


def trip_fuel_files_net_earnings_job(
    spark: SparkSession, trip_files: str, fuel_files: str, out_root: str, sort_by_day: bool = False
) -> DataFrame:
    """Net earnings per day from trip and fuel files; both feeds quarantined."""
    paths = ("join", "aggregate", "net", "quarantine/trips", "quarantine/fuel")
    _refuse_existing(spark, *(_out(out_root, p) for p in paths))
    trips = _judged(spark, trip_files, "trips")
    fuel = _judged(spark, fuel_files, "fuel")
    _write_quarantine(trips, out_root, "trips")
    _write_quarantine(fuel, out_root, "fuel")
    write_stage(feeds.totals_of(feeds.typed_trips(trips)), out_root, "aggregate")
    totals = read_stage(spark, out_root, "aggregate")
    joined = totals.join(feeds.prices_of(feeds.typed_fuel(fuel)), "day")
    net = joined.select("day", taxi.net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net"))
    write_stage(net, out_root, "net")
    result = read_stage(spark, out_root, "net")
    lines = result.select("day", join_fields(",", "day", "net").alias("line"))
    write_lines(lines, _out(out_root, "join"), order_by=["day"] if sort_by_day else None)
    return result


# ---------------------------------------------------------------- table queries
# Each runs its job over the tables under ``root`` into a fresh folder under
# the session's checkpoint folder and returns the job's result.

_TRIP_COLS = ["dropoff_day", "distance", "earnings"]
_FUEL_COLS = ["price_day", "buffalo", "report_id", "reported_at"]


def query_lottery_top_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the top-five job over the draws under ``root`` into a fresh folder under the checkpoint folder."""
    draws = read_table(spark, root, "lottery_draws", ["numbers"])
    return lottery_top_numbers_job(draws, new_run_root(spark, "lottery-top5"))


def query_token_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the token count job over the draws under ``root`` into a fresh folder under the checkpoint folder."""
    draws = read_table(spark, root, "lottery_draws", ["numbers"])
    return token_frequency_job(draws, new_run_root(spark, "token-frequency"))


def query_taxi_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily totals job over the trips under ``root`` into a fresh folder under the checkpoint folder."""
    trips = read_table(spark, root, "taxi_trips", _TRIP_COLS)
    return taxi_daily_totals_job(trips, new_run_root(spark, "daily-totals"))


def query_taxi_net_earnings_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the net-earnings job over the tables under ``root`` into a fresh folder under the checkpoint folder."""
    trips = read_table(spark, root, "taxi_trips", _TRIP_COLS)
    fuel = read_table(spark, root, "fuel_prices", _FUEL_COLS)
    return taxi_net_earnings_job(trips, fuel, new_run_root(spark, "net-earnings"))


def clean_trip_table_job(trips: DataFrame, out_root: str) -> DataFrame:
    """Write one dated, current row per trip to ``trips/``, stored by ``trip_date``.

    Trips without a usable date go to ``quarantine/undated/`` with the reason:
    ``reset_clock`` if their day is the first of 1970, else ``no_date``.
    """
    spark = trips.sparkSession
    table, undated = _out(out_root, "trips"), _out(out_root, "quarantine/undated")
    _refuse_existing(spark, table, undated, _out(out_root, "current"))
    write_stage(taxi.dated_trips(trips), out_root, "current")
    current = read_stage(spark, out_root, "current")
    is_reset = F.trim("dropoff_day").isin("1970-01-01", "01/01/1970") | F.trim("dropoff_day").startswith("1970-01-01 ")
    reason = F.when(is_reset | (F.year("dropoff_at") == 1970), "reset_clock").otherwise("no_date")
    _write_table(current.where("trip_date IS NULL").drop("trip_date").withColumn("reason", reason), undated)
    columns = ["trip_id", "trip_date", *[c for c in TRIP_COLUMNS if c not in ("trip_id", "dropoff_day")]]
    # Rebalancing keeps a date in few files and still splits a busy one.
    dated = current.where("trip_date IS NOT NULL").select(*columns).hint("rebalance", "trip_date")
    _write_table(dated, table, partition_by="trip_date")
    return spark.read.schema(dated.schema).parquet(table).select(*columns)


def query_clean_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the dated trip table from the trips under ``root`` in a fresh folder and return it."""
    return clean_trip_table_job(read_table(spark, root, "taxi_trips", TRIP_COLUMNS), new_run_root(spark, "clean-trips"))


def sorted_total_lines_job(trips: DataFrame, out_root: str) -> DataFrame:
    """Write the daily totals as lines in day order and return them as read back.

    (position, day, distance, earnings): the lines in order of file name, then
    of their place in the file.  A day may hold commas; the last two fields are
    the measures.
    """
    taxi_daily_totals_job(trips, out_root, sort_by_day=True)
    lines = read_text_lines(trips.sparkSession, _out(out_root, "totals"), relative_to=_out(out_root, "totals"))
    placed = with_position(lines, [F.asc("file_name"), F.asc("line_no")], "position")
    fields = F.split("line", ",", -1)
    return placed.select(
        "position",
        F.array_join(F.slice(fields, 1, F.size(fields) - 2), ",").alias("day"),
        *(F.nullif(F.element_at(fields, i), F.lit("")).cast("double").alias(c) for i, c in ((-2, "distance"), (-1, "earnings"))),
    )


def query_sorted_total_lines(spark: SparkSession, root: str) -> DataFrame:
    """Run the sorted totals job over the trips under ``root`` and return the lines it wrote."""
    return sorted_total_lines_job(read_table(spark, root, "taxi_trips", _TRIP_COLS), new_run_root(spark, "sorted-totals"))


def query_written_total_lines(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily totals job and read its text output back as lines."""
    trips = read_table(spark, root, "taxi_trips", _TRIP_COLS)
    out = new_run_root(spark, "daily-total-lines")
    taxi_daily_totals_job(trips, out)
    return spark.read.text(_out(out, "totals")).select(F.col("value").alias("line"))


def query_resumable_net_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Run the restartable net-earnings job over the tables under ``root`` into a fresh folder."""
    trips = read_table(spark, root, "taxi_trips", _TRIP_COLS)
    fuel = read_table(spark, root, "fuel_prices", _FUEL_COLS)
    return resumable_net_earnings_job(trips, fuel, new_run_root(spark, "net-earnings-resumable"))


def query_repair_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the trip lines under ``root`` into a fresh folder, repair what was set aside and return those rows."""
    out = new_run_root(spark, "repair-trips")
    _load_judged(feeds.judged_lines(feeds.trip_lines(spark, root), "trips"), "trips", out)
    return repair_trip_lines_job(spark, out)
