"""Groups of taxis that are run together, as their regular drivers show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.components import connected_roots
from tallyline.plans import taxi
from tallyline.sources.tables import TRIP_COLUMNS, read_table


def taxis_sharing_drivers(trips: DataFrame) -> DataFrame:
    """(medallion, fleet, taxis): every taxi with its group and the size of the group.

    ``trips`` has one current row per trip.  A driver is regular on a taxi from
    the second date on; taxis that share a regular driver are in one group, also
    through others.  ``fleet`` is the first medallion of the group.  Trips
    without a driver count for nothing.
    """
    # One row per taxi and driver is left before anything is compared.
    driven = (
        trips.where("hack_license IS NOT NULL AND medallion IS NOT NULL")
        .groupBy("medallion", "hack_license")
        .agg((F.min("trip_date") < F.max("trip_date")).alias("regular"))
        .checkpoint()
    )
    regular = driven.where("regular").select("medallion", "hack_license")
    first = regular.groupBy("hack_license").agg(F.min("medallion").alias("first"))
    roots = connected_roots(regular.join(first, "hack_license").select("medallion", "first"))
    taxis = driven.select("medallion").distinct()
    fleets = taxis.join(roots.withColumnRenamed("node", "medallion"), "medallion", "left").select(
        "medallion", F.coalesce("root", "medallion").alias("fleet")
    )
    return fleets.join(fleets.groupBy("fleet").agg(F.count(F.lit(1)).alias("taxis")), "fleet").select(
        "medallion", "fleet", "taxis"
    )


def query_taxis_sharing_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of taxis over the current dated trips under ``root``."""
    trips = taxi.dated_trips(read_table(spark, root, "taxi_trips", TRIP_COLUMNS)).where("trip_date IS NOT NULL")
    return taxis_sharing_drivers(trips)
