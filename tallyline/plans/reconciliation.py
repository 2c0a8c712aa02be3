"""Where delivered fuel files and the fuel price table disagree, and what it is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import normalized_day
from tallyline.operators.joins import latest_per_key
from tallyline.plans import feeds, taxi
from tallyline.sources.tables import read_table


def fuel_feed_reconciliation(fuel_lines: DataFrame, fuel: DataFrame, trips: DataFrame) -> DataFrame:
    """(date, table_price, file_price, status, net_change) per date with a price in either source.

    The last good line of a date counts, and the latest report.  ``status`` is
    ``equal``, ``different``, ``only_table`` or ``only_file``.  ``net_change`` is
    what the date's net earnings gain if the file's price replaces the table's.
    """
    lines = feeds.load_feed(fuel_lines, "fuel")[0].withColumn("date", normalized_day("day")).where("date IS NOT NULL")
    filed = latest_per_key(lines, "date", ["file_name", "line_no"], ["buffalo"])
    filed = filed.select("date", F.col("buffalo").alias("file_price"))
    table = taxi.latest_fuel_price_by_date(fuel).where("price IS NOT NULL").withColumnRenamed("price", "table_price")
    distances = taxi.daily_totals_normalized_days(trips).select("date", "distance")
    status = (
        F.when(F.col("file_price").isNull(), "only_table")
        .when(F.col("table_price").isNull(), "only_file")
        .when(F.col("table_price") == F.col("file_price"), "equal")
        .otherwise("different")
    )
    change = (F.col("table_price") - F.col("file_price")) * (F.col("distance") / F.lit(taxi.MILES_PER_GALLON))
    return (
        table.join(filed, "date", "full")
        .join(distances, "date", "left")
        .select("date", "table_price", "file_price", status.alias("status"), change.alias("net_change"))
    )


def query_fuel_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare the fuel lines with the fuel price table under ``root``."""
    lines = feeds.feed_lines(read_table(spark, root, "source_lines", ["file_name", "line_no", "feed", "line"]), "fuel")
    fuel = read_table(spark, root, "fuel_prices", ["price_day", "buffalo", "report_id", "reported_at"])
    return fuel_feed_reconciliation(lines, fuel, read_table(spark, root, "taxi_trips", ["dropoff_day", *taxi.MEASURES]))


# The same comparison in DuckDB's SQL.
FUEL_FEED_RECONCILIATION_SQL = f"""WITH filed AS (
  SELECT date, arg_max(buffalo, (file_name, line_no)) AS file_price
  FROM (SELECT *, {taxi.normalized_day_sql("day")} AS date FROM ({feeds.LOAD_FUEL_LINES_SQL}))
  WHERE date IS NOT NULL GROUP BY date),
priced AS (SELECT date, price AS table_price FROM ({taxi.DATE_PRICES_SQL}) WHERE price IS NOT NULL)
SELECT date, table_price, file_price,
       CASE WHEN file_price IS NULL THEN 'only_table' WHEN table_price IS NULL THEN 'only_file'
            WHEN table_price = file_price THEN 'equal' ELSE 'different' END AS status,
       (table_price - file_price) * (distance / CAST(21.3 AS DOUBLE)) AS net_change
FROM priced FULL JOIN filed USING (date)
LEFT JOIN (SELECT date, distance FROM ({taxi.DAILY_TOTALS_NORMALIZED_DAYS_SQL})) USING (date)"""
