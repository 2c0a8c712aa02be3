"""Upserting resent and corrected trip records into a current-trip table.

The table holds one current row per trip_id plus ``versions``, the number
of records received for it.  The current row is the greatest under
(received_at, then every column in table order, nulls first).

What is stored is a ledger: how often each distinct record came in each run of
each input.  An input is one delivery; a run is one attempt to apply it, in
however many parts.  Parts of a run add up, and of the runs of an input the
fullest counts, so applying an input again, in any order or split, changes
nothing, while a new delivery of equal records does count.

The ledger is a Parquet table partitioned by input and run, and a part is
appended to it as one Spark job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import new_run_root
from tallyline.sources.sinks import path_exists
from tallyline.sources.tables import TRIP_COLUMNS, read_table
from tallyline.streaming.queries import TRIP_SCHEMA, VERSIONS_SCHEMA

LEDGER_SCHEMA = f"{TRIP_SCHEMA}, records bigint, input_id string, run_id string"


def current_trips(spark: SparkSession, ledger: str) -> DataFrame:
    """The current-trip table: one row per trip_id with ``versions``."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    # Dealt by trip once; all groupings then stay where they are.
    parts = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).repartition("trip_id")
    runs = parts.groupBy(*TRIP_COLUMNS, "input_id", "run_id").agg(F.sum("records").alias("records"))
    records = runs.groupBy(*TRIP_COLUMNS, "input_id").agg(F.max("records").alias("records"))
    order = F.struct("received_at", *[c for c in TRIP_COLUMNS if c != "received_at"])
    best = records.groupBy("trip_id").agg(F.max(order).alias("_best"), F.sum("records").alias("versions"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in TRIP_COLUMNS], "versions")


def upsert_trips(updates: DataFrame, ledger: str, input_id: str, run_id: str | None = None) -> DataFrame:
    """Merge trip records into the table whose ledger is at ``ledger``; return the table.

    ``input_id`` names the delivery that the records belong to.  Parts of one
    attempt to apply it share a ``run_id``; without one, the call is a run of
    its own.
    """
    counted = updates.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
    part = counted.withColumns({"input_id": F.lit(input_id), "run_id": F.lit(run_id or uuid.uuid4().hex)})
    part.write.mode("append").partitionBy("input_id", "run_id").parquet(ledger)
    return current_trips(updates.sparkSession, ledger)


def query_upsert_trips(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the whole trip table into a fresh current-trip table."""
    trips = read_table(spark, root, "taxi_trips", TRIP_COLUMNS)
    return upsert_trips(trips, new_run_root(spark, "trip-versions"), input_id="taxi_trips")
