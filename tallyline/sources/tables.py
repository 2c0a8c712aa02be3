"""The feed tables as Parquet.

``read_table`` selects only the named columns so the Parquet scan's
``ReadSchema`` holds just what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each feed table, in table order.
TRIP_COLUMNS = [
    "trip_id",
    "dropoff_day",
    "medallion",
    "hack_license",
    "pickup_at",
    "dropoff_at",
    "distance",
    "earnings",
    "payment_type",
    "received_at",
]
FUEL_COLUMNS = ["price_day", "ny_state", "nyc", "albany", "buffalo", "report_id", "reported_at"]
DRAW_COLUMNS = ["draw_id", "game", "draw_date", "numbers", "bonus", "multiplier"]
LINE_COLUMNS = ["file_name", "line_no", "feed", "line"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` under ``root``, projected to ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
