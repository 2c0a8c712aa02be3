"""How the totals of a day changed while late and corrected trips arrived.

On every arrival date each trip has one current row, and that row stays
current until a later arrival replaces it.  So the trips are first added up by
their date and by the two arrival dates between which they were current; how
many such sums there are depends on the calendar, not on the number of trips.
The totals of an arrival date are then added up anew from the sums that were
current on it, as subtracting what was replaced would lose digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import normalized_day
from tallyline.operators.joins import latest_per_key
from tallyline.plans import taxi
from tallyline.sources.tables import TRIP_COLUMNS, read_table


def daily_totals_restatements(trips: DataFrame) -> DataFrame:
    """(date, arrived_on, trips, distance, earnings): the totals of a date after each arrival that touched it.

    An arrival touches the date it names and the date of the row it replaces.
    Arrival dates are in UTC.  Sums skip nulls and are null when nothing is
    left to add; ``trips`` can be zero.
    """
    seconds_a_day = 24 * 60 * 60
    arrived_on = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / seconds_a_day).cast("int"))
    arrived = trips.withColumn("arrived_on", arrived_on)
    current = latest_per_key(
        arrived, ["trip_id", "arrived_on"], ["received_at", *TRIP_COLUMNS[1:]], ["dropoff_day", *taxi.MEASURES]
    )
    replaced_on = F.lead("arrived_on").over(Window.partitionBy("trip_id").orderBy("arrived_on"))
    sums = (
        current.select(
            normalized_day("dropoff_day").alias("date"),
            F.col("arrived_on").alias("since"),
            replaced_on.alias("until"),
            *taxi.MEASURES,
        )
        .where(F.col("date").isNotNull())
        .groupBy("date", "since", "until")
        .agg(F.count(F.lit(1)).alias("trips"), *(F.sum(c).alias(c) for c in taxi.MEASURES))
    )
    named = arrived.select(normalized_day("dropoff_day").alias("date"), "arrived_on").distinct()
    replaced = sums.select("date", F.col("until").alias("arrived_on"))
    touched = named.union(replaced).dropna().distinct()
    is_current = (F.col("since") <= F.col("arrived_on")) & (
        F.col("until").isNull() | (F.col("until") > F.col("arrived_on"))
    )
    return (
        touched.join(sums, "date", "left")
        .groupBy("date", "arrived_on")
        .agg(
            F.coalesce(F.sum(F.when(is_current, F.col("trips"))), F.lit(0)).alias("trips"),
            *(F.sum(F.when(is_current, F.col(c))).alias(c) for c in taxi.MEASURES),
        )
    )


def query_daily_totals_restatements(spark: SparkSession, root: str) -> DataFrame:
    """The restated totals of every drop-off date, over the trips under ``root``."""
    return daily_totals_restatements(read_table(spark, root, "taxi_trips", TRIP_COLUMNS))


# The state of every touched date looked up trip by trip, in DuckDB's SQL.
DAILY_TOTALS_RESTATEMENTS_SQL = f"""WITH arrived AS (
  SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS arrived_on, {taxi.normalized_day_sql("dropoff_day")} AS date,
         row_number() OVER (PARTITION BY trip_id ORDER BY
           received_at, dropoff_day NULLS FIRST, medallion NULLS FIRST, hack_license NULLS FIRST,
           pickup_at NULLS FIRST, dropoff_at NULLS FIRST, distance NULLS FIRST, earnings NULLS FIRST,
           payment_type NULLS FIRST) AS version
  FROM taxi_trips),
replaced AS (
  SELECT a.*, (SELECT min(b.arrived_on) FROM arrived b WHERE b.trip_id = a.trip_id AND b.version > a.version) AS until
  FROM arrived a),
touched AS (
  SELECT date, arrived_on FROM replaced WHERE date IS NOT NULL
  UNION SELECT date, until FROM replaced WHERE date IS NOT NULL AND until IS NOT NULL)
SELECT t.date, t.arrived_on, count(r.trip_id) AS trips, sum(r.distance) AS distance, sum(r.earnings) AS earnings
FROM touched t LEFT JOIN replaced r
  ON r.date = t.date AND r.arrived_on <= t.arrived_on AND (r.until IS NULL OR r.until > t.arrived_on)
GROUP BY t.date, t.arrived_on"""
