"""Trips with their fuel price, while both trip records and fuel reports stream in.

Both kinds of files feed one stream, so their batches have one order.  A trip
is priced when it arrives, if its day has a price.  When a report changes the price of
a day, all trips of that day are priced again, and readers leave out what was
written for the day before.  Trips without a price wait in the table of received
rows, however long it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.plans import taxi
from tallyline.streaming.queries import TRIP_SCHEMA, _run, read_landing
from tallyline.streaming.tables import BATCH_COL, all_rows, write_batch

FUEL_SCHEMA = (
    "price_day string, ny_state double, nyc double, albany double, buffalo double, report_id bigint, reported_at timestamp"
)
_RECEIVED_SCHEMA = (
    "trip_id bigint, day string, distance double, earnings double, price_day string, buffalo double, "
    "report_id bigint, reported_at timestamp"
)
_PRICED_SCHEMA = "trip_id bigint, day string, price double, net double"


def _prices(received: DataFrame) -> DataFrame:
    return taxi.latest_fuel_price(received.where("price_day IS NOT NULL")).select("day", "price")


def start_trips_with_price(
    spark: SparkSession,
    trip_source: str,
    fuel_source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process the trip and fuel files that have landed."""
    received, repriced, priced = (f"{table_root}/{name}" for name in ("received", "repriced", "priced"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, received)
        rows = all_rows(spark, received, _RECEIVED_SCHEMA)
        now, before = rows.where(F.col(BATCH_COL) <= batch_id), rows.where(F.col(BATCH_COL) < batch_id)
        prices = _prices(now)
        old = _prices(before).select("day", F.col("price").alias("old_price"))
        changed = prices.join(old, "day", "left").where(~F.col("price").eqNullSafe(F.col("old_price"))).select("day")
        write_batch(changed, batch_id, repriced)
        trips = rows.where("day IS NOT NULL AND distance IS NOT NULL AND earnings IS NOT NULL")
        due = trips.where(F.col(BATCH_COL) == batch_id).unionByName(
            trips.where(F.col(BATCH_COL) < batch_id).join(changed, "day", "left_semi")
        )
        net = taxi.net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net")
        write_batch(due.join(prices.where("price IS NOT NULL"), "day").select("trip_id", "day", "price", net), batch_id, priced)

    trips = read_landing(spark, trip_source, TRIP_SCHEMA, max_files_per_trigger)
    reports = read_landing(spark, fuel_source, FUEL_SCHEMA, max_files_per_trigger)
    both = trips.select("trip_id", F.col("dropoff_day").alias("day"), "distance", "earnings").unionByName(
        reports.select("price_day", "buffalo", "report_id", "reported_at"), allowMissingColumns=True
    )
    return (
        both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True).start()
    )


def current_trips_with_price(spark: SparkSession, table_root: str) -> DataFrame:
    """(trip_id, day, price, net) of every trip record whose day has a price."""
    since = all_rows(spark, f"{table_root}/repriced", "day string").groupBy("day").agg(F.max(BATCH_COL).alias("since"))
    rows = all_rows(spark, f"{table_root}/priced", _PRICED_SCHEMA).join(since, "day")
    return rows.where(F.col(BATCH_COL) >= F.col("since")).select("trip_id", "day", "price", "net")


def run_trips_with_price(
    spark: SparkSession, trip_source: str, fuel_source: str, table_root: str, checkpoint: str, **kw
) -> DataFrame:
    """Process what has landed, stop, and return the priced trips."""
    _run(start_trips_with_price(spark, trip_source, fuel_source, table_root, checkpoint, **kw))
    return current_trips_with_price(spark, table_root)
