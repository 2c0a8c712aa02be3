"""A copy of the trip table that can be handed out: taxis and drivers have pseudonyms."""

from __future__ import annotations

import hmac
import secrets
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import taxi
from tallyline.session import new_run_root
from tallyline.sources.sinks import path_exists, publish
from tallyline.sources.tables import TRIP_COLUMNS, read_table


def pseudonym(column: str, kind: str, secret: bytes):
    """A keyed hash of ``column``; without the secret, trying every value leads nowhere.

    The secret travels inside the function, so it shows in no plan or event log.
    """

    def hashed(values: pd.Series) -> pd.Series:
        codes, known = pd.factorize(values)
        names = [hmac.digest(secret, f"{kind}:{value}".encode(), "sha256").hex() for value in known]
        return pd.Series([names[code] if code >= 0 else None for code in codes], dtype=object)

    return F.pandas_udf(hashed, "string")(column)


def publish_trip_table_job(trips: DataFrame, secret: str | bytes, out_root: str) -> DataFrame:
    """Write ``published/``, stored by ``trip_date``, and return it.

    ``trips`` has one current row per trip with ``trip_date``.  The copy holds
    ``taxi``, ``driver``, ``trip_date``, ``distance``, ``earnings`` and
    ``payment_type``, no ids and no times.  The same secret gives the same
    pseudonyms in every run.  Fails without a secret, or if the copy exists.
    """
    key = secret.encode() if isinstance(secret, str) else secret
    if not key:
        raise ValueError("a secret is needed to make pseudonyms")
    spark, path = trips.sparkSession, f"{out_root.rstrip('/')}/published"
    if path_exists(spark, path):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] output path {path} already exists")
    columns = ["trip_date", "distance", "earnings", "payment_type"]
    rows = trips.select(
        pseudonym("medallion", "taxi", key).alias("taxi"), pseudonym("hack_license", "driver", key).alias("driver"), *columns
    )
    # Rebalancing keeps a date in few files and still splits a busy one.
    scratch = f"{path}.writing-{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", "trip_date").write.mode("errorifexists").parquet(scratch, partitionBy="trip_date")
    publish(spark, scratch, path)
    return spark.read.schema(rows.schema).parquet(path).select("taxi", "driver", *columns)


def query_published_trips(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current dated trips under ``root`` with a new secret that nobody keeps."""
    trips = taxi.dated_trips(read_table(spark, root, "taxi_trips", TRIP_COLUMNS)).where("trip_date IS NOT NULL")
    return publish_trip_table_job(trips, secrets.token_bytes(32), new_run_root(spark, "published-trips"))
