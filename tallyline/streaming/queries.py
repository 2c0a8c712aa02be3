"""Streaming versions of the daily totals, token counts, net earnings,
trip upserts and trip file ingest.

Each ``start_*`` function reads a folder that files land in
(``readStream``), keeps its running state in the streaming state store
under ``checkpoint``, and writes each micro-batch's changes with
``foreachBatch``; a batch that runs again replaces what it wrote before.
``trigger(availableNow=True)`` processes what has landed and stops; the
same call later continues from the saved progress.

The matching ``current_*`` functions read the kept table.  Totals include
every row whatever its arrival order or lateness, except in the
watermarked report, which closes each day after an event-time delay.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.tokens import tokenize
from tallyline.operators.joins import complete
from tallyline.plans import feeds
from tallyline.plans.taxi import latest_fuel_price, net_earnings
from tallyline.sources.tables import TRIP_COLUMNS

# New files that one micro-batch of the file ingest takes at most; more wait for the next.
FILES_PER_BATCH = 1000

TRIP_SCHEMA = (
    "trip_id bigint, dropoff_day string, medallion string, hack_license string, "
    "pickup_at timestamp_ntz, dropoff_at timestamp_ntz, distance double, earnings double, "
    "payment_type string, received_at timestamp"
)
DRAW_SCHEMA = (
    "draw_id bigint, game string, draw_date string, numbers string, bonus string, multiplier string"
)
TOTALS_SCHEMA = "day string, distance double, earnings double"
NET_SCHEMA = "day string, net double"
TOKEN_SCHEMA = "token string, freq bigint"
VERSIONS_SCHEMA = TRIP_SCHEMA + ", versions bigint"
TYPED_TRIP_SCHEMA = (
    "file_name string, line_no bigint, trip_id string, day string, medallion string, "
    "hack_license string, pickup string, dropoff string, distance double, earnings double"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def read_landing(
    spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing anywhere under ``source``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions.

    A stateful query fixes its partition count in its checkpoint when it
    first starts (later starts keep it), so the session setting is changed
    only around ``start()`` and restored afterwards.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start_update(
    agg: DataFrame, checkpoint: str, sink, partitions: int | None = None
) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    with state_partitions(agg.sparkSession, partitions):
        return writer.start()


# ------------------------------------------------------------- daily totals


def streaming_daily_totals(trips: DataFrame) -> DataFrame:
    """Running (day, distance, earnings) over a trip stream."""
    return (
        trips.where(F.col("dropoff_day").isNotNull())
        .groupBy(F.col("dropoff_day").alias("day"))
        .agg(F.sum("distance").alias("distance"), F.sum("earnings").alias("earnings"))
    )


# ---------------------------------------------------------- token frequency


def streaming_token_frequency(draws: DataFrame) -> DataFrame:
    """Running (token, freq) over a draw stream."""
    tokens = draws.select(F.explode(tokenize("numbers")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))


# ------------------------------------------------------------- net earnings


# ------------------------------------------------------------- trip versions


def streaming_trip_versions(trips: DataFrame) -> DataFrame:
    """Running current version and version count per trip_id.

    The state keeps, per trip, the greatest row under (received_at, then
    every column in table order, nulls first), so a version that arrives
    after a later one never replaces it.
    """
    order = F.struct(
        F.col("received_at").alias("_o"), *[F.col(c).alias(c) for c in TRIP_COLUMNS]
    )
    agg = trips.groupBy("trip_id").agg(
        F.max(order).alias("_best"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(*[F.col(f"_best.{c}").alias(c) for c in TRIP_COLUMNS], "versions")


# -------------------------------------------------------- watermarked totals


def watermarked_daily_totals(trips: DataFrame, delay: str = "3 days") -> DataFrame:
    """(day, trips, distance, earnings) per calendar day of ``dropoff_at``.

    A day is closed and emitted once the stream's event time has passed its
    end by ``delay``; records for a closed day are dropped.
    """
    # The local time is read as UTC, so the day is the one the meter showed
    # whatever the session's time zone.
    event = F.to_timestamp(F.concat(F.col("dropoff_at").cast("string"), F.lit("Z")))
    rows = trips.where(F.col("dropoff_at").isNotNull()).withColumn("_event", event)
    agg = (
        rows.withWatermark("_event", delay)
        .groupBy(F.window("_event", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("distance").alias("distance"),
            F.sum("earnings").alias("earnings"),
        )
    )
    return agg.select(F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86_400).cast("int")).alias("day"), "trips", "distance", "earnings")


def start_watermarked_totals(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    delay: str = "3 days",
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append closed days to a Parquet table (Spark's exactly-once file sink)."""
    totals = watermarked_daily_totals(read_landing(spark, source, TRIP_SCHEMA, max_files_per_trigger), delay)
    writer = (
        totals.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_partitions(spark, partitions):
        return writer.start(table_path)


def run_watermarked_totals(spark: SparkSession, source: str, table_path: str, checkpoint: str, **kw) -> DataFrame:
    _run(start_watermarked_totals(spark, source, table_path, checkpoint, **kw))
    return spark.read.schema("day date, trips bigint, distance double, earnings double").parquet(table_path)


# --------------------------------------------------------------- file ingest

TYPED_SCHEMAS = {
    "trips": TYPED_TRIP_SCHEMA,
    "fuel": "file_name string, line_no bigint, day string, state double, city double, albany double, buffalo double",
    "draws": "file_name string, line_no bigint, draw_date string, numbers string, multiplier string, token_count int",
}
