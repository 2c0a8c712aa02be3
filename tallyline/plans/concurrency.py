"""Trips under way at the same time.

``overlapping_trips`` finds taxis and drivers in two trips at once.  Trips meet
in stretches of time: short trips in stretches of a few hours, longer ones in
stretches as long as they are, so that no trip falls into more than two and a
taxi with a large part of all trips is split between tasks.
``busiest_minute_per_day`` adds up, minute by minute, how many taxis start and
stop being under way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans import taxi
from tallyline.session import new_run_root
from tallyline.sources import write_stage
from tallyline.sources.tables import TRIP_COLUMNS, read_table

# Hours that a stretch lasts, by level; the last one exceeds any pair of timestamps.
STRETCH_HOURS = [4 * 16**level for level in range(7)]
_HOUR = 3_600_000_000


def local_micros(time: Column) -> Column:
    """Microseconds of a local time since 1970, as a clock without time shifts would count them."""
    seconds = F.unix_date(time.cast("date")).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def timed_trips(trips: DataFrame) -> DataFrame:
    """The current dated trips that last some time by a clock that wasn't reset."""
    return taxi.dated_trips(trips).where(
        "trip_date IS NOT NULL AND pickup_at < dropoff_at AND CAST(dropoff_at AS date) <> DATE '1970-01-01'"
    )


def _pairs(trips: DataFrame, key: str) -> DataFrame:
    """(a, b) for every two overlapping ``trips`` with the same ``key``, as structs; each pair once."""
    level = reduce(
        lambda longer, i: F.when(F.col("end") - F.col("start") <= STRETCH_HOURS[i] * _HOUR, i).otherwise(longer),
        reversed(range(len(STRETCH_HOURS) - 1)),
        F.lit(len(STRETCH_HOURS) - 1),
    )
    widths = F.array(*(F.lit(hours * _HOUR) for hours in STRETCH_HOURS))
    rows = trips.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.struct("trip_id", "medallion", "hack_license", "start", "end", level.alias("level")).alias("trip")
    )

    def stretches(df: DataFrame) -> DataFrame:
        width = widths[F.col("level")]
        touched = F.sequence(F.floor(F.col("trip.start") / width), F.floor(F.col("trip.end") / width))
        return df.withColumn("stretch", F.explode(touched))

    # Every trip waits on its own level.  It is also looked up there, and on those higher
    # levels on which the same taxi or driver has a longer trip.
    waiting = rows.withColumn("level", F.col("trip.level"))
    higher = waiting.where("level > 0").select("key", "level").distinct()
    looked_up = waiting.unionByName(rows.join(higher, "key").where("level > trip.level"))
    met = stretches(looked_up).withColumnRenamed("trip", "a").join(
        stretches(waiting).withColumnRenamed("trip", "b"), ["key", "level", "stretch"]
    )
    first_shared = F.floor(F.greatest("a.start", "b.start") / widths[F.col("level")])
    return met.where(
        (F.col("a.start") < F.col("b.end"))
        & (F.col("b.start") < F.col("a.end"))
        & ((F.col("a.level") < F.col("b.level")) | (F.col("a.trip_id") < F.col("b.trip_id")))
        & (F.col("stretch") == first_shared)
    ).select("a", "b")


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """(trip_a, trip_b, same_taxi, same_driver, seconds) for every two trips of a taxi or driver at once.

    ``trips`` has one row per trip.  Trips without a licence can share only a taxi.
    """
    timed = trips.select(
        "trip_id", "medallion", "hack_license", local_micros(F.col("pickup_at")).alias("start"), local_micros(F.col("dropoff_at")).alias("end")
    )
    # Read several times below: stored, so that the trips are prepared once.
    timed = trips.sparkSession.read.parquet(write_stage(timed, new_run_root(trips.sparkSession, "overlaps"), "trips"))
    same_taxi = F.col("a.medallion") == F.col("b.medallion")
    pairs = _pairs(timed, "medallion").unionByName(_pairs(timed, "hack_license").where(~F.coalesce(same_taxi, F.lit(False))))
    both = F.least("a.end", "b.end") - F.greatest("a.start", "b.start")
    return pairs.select(
        F.least("a.trip_id", "b.trip_id").alias("trip_a"),
        F.greatest("a.trip_id", "b.trip_id").alias("trip_b"),
        F.coalesce(same_taxi, F.lit(False)).alias("same_taxi"),
        F.coalesce(F.col("a.hack_license") == F.col("b.hack_license"), F.lit(False)).alias("same_driver"),
        (both / 1_000_000).alias("seconds"),
    )


def busiest_minute_per_day(trips: DataFrame) -> DataFrame:
    """(date, minute, taxis): the first minute of each date with the most taxis under way.

    A taxi is under way in every minute that one of its trips touches, and
    counts once in it.  Trips are cut at midnight, so each date stands by itself.
    """
    start, end = local_micros(F.col("pickup_at")), local_micros(F.col("dropoff_at"))
    minutes = trips.select(
        "medallion", F.floor(start / 60_000_000).alias("first"), F.floor((end - 1) / 60_000_000).alias("last")
    )
    days = F.sequence(F.floor(F.col("first") / 1440), F.floor(F.col("last") / 1440))
    pieces = minutes.withColumn("day", F.explode(days)).select(
        "medallion",
        "day",
        F.greatest(F.col("first") - F.col("day") * 1440, F.lit(0)).alias("first"),
        F.least(F.col("last") - F.col("day") * 1440, F.lit(1439)).alias("last"),
    )
    # At most 1,440 rows are left of a taxi's day, however many trips it has.
    longest = pieces.groupBy("medallion", "day", "first").agg(F.max("last").alias("last"))
    before = Window.partitionBy("medallion", "day").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    fresh = longest.withColumn("first", F.greatest("first", F.coalesce(F.max("last").over(before) + 1, F.lit(0))))
    changes = fresh.where("first <= last").select(
        "day", F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("n")))).alias("c")
    )
    so_far = Window.partitionBy("day").orderBy("at")
    under_way = changes.groupBy("day", "c.at").agg(F.sum("c.n").alias("n")).withColumn("taxis", F.sum("n").over(so_far))
    best = under_way.groupBy("day").agg(F.max(F.struct("taxis", (-F.col("at")).alias("at"))).alias("best"))
    date = F.date_from_unix_date(F.col("day").cast("int"))
    minute = date.cast("timestamp_ntz") + F.make_dt_interval(mins=(-F.col("best.at")).cast("int"))
    return best.select(date.alias("date"), minute.alias("minute"), F.col("best.taxis").alias("taxis"))


def _timed(spark: SparkSession, root: str) -> DataFrame:
    return timed_trips(read_table(spark, root, "taxi_trips", TRIP_COLUMNS))


def query_overlapping_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips of one taxi or driver at the same time, over the current dated trips under ``root``."""
    return overlapping_trips(_timed(spark, root))


def query_busiest_minute_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The busiest minute of each date, over the current dated trips under ``root``."""
    return busiest_minute_per_day(_timed(spark, root))


# The same results from all pairs and from every single minute, in DuckDB's SQL.
_TIMED_SQL = f"""timed AS (SELECT * FROM ({taxi.DATED_TRIPS_SQL})
  WHERE pickup_at < dropoff_at AND dropoff_at::DATE <> DATE '1970-01-01')"""

OVERLAPPING_TRIPS_SQL = f"""WITH {_TIMED_SQL}
SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, coalesce(a.medallion = b.medallion, false) AS same_taxi,
       coalesce(a.hack_license = b.hack_license, false) AS same_driver,
       date_diff('microsecond', greatest(a.pickup_at, b.pickup_at), least(a.dropoff_at, b.dropoff_at)) / 1e6 AS seconds
FROM timed a JOIN timed b ON a.trip_id < b.trip_id AND a.pickup_at < b.dropoff_at AND b.pickup_at < a.dropoff_at
WHERE a.medallion = b.medallion OR a.hack_license = b.hack_license"""

BUSIEST_MINUTE_SQL = f"""WITH {_TIMED_SQL},
under_way AS (
  SELECT DISTINCT medallion, unnest(generate_series(date_trunc('minute', pickup_at),
    date_trunc('minute', dropoff_at - INTERVAL 1 MICROSECOND), INTERVAL 1 MINUTE)) AS minute
  FROM timed),
counted AS (SELECT minute, count(*) AS taxis FROM under_way GROUP BY minute)
SELECT minute::DATE AS date, minute, taxis FROM counted
QUALIFY row_number() OVER (PARTITION BY minute::DATE ORDER BY taxis DESC, minute) = 1"""
