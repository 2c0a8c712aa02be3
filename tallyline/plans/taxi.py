"""Taxi trip totals and earnings net of fuel cost.

Days are compared exactly as the meters wrote them (``2016-01-04``,
``01/04/2016`` and ``' 2016-01-04'`` are three days) unless a report says
it normalizes them.  Totals sum every row of a day, repeats included, skip
null measures, and are null when every value is null.

The fuel price of a day is the Buffalo price of the day's latest report
(latest ``reported_at``, ties to the higher ``report_id``), even when that
price is null.  Net earnings are ``earnings - price * (distance / 21.3)``,
21.3 being the miles per gallon the fuel cost assumes.

Every join here is against one row per day.  Trips are always aggregated
before they are joined, except in the per-trip report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import normalized_day
from tallyline.functions.render import join_fields
from tallyline.operators.aggregate import count_by, sum_by
from tallyline.operators.joins import complete, latest_per_key
from tallyline.operators.ranking import top_k, top_k_per_group, with_position
from tallyline.operators.sketches import approx_distinct
from tallyline.operators.union import union_tagged
from tallyline.sources.tables import TRIP_COLUMNS, read_table

# Miles per gallon assumed when charging fuel against earnings.
MILES_PER_GALLON = 21.3
MEASURES = ["distance", "earnings"]


def trip_days(trips: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Trips with a non-null drop-off day, the day renamed ``day``."""
    cols = [F.col("dropoff_day").alias("day")] + list(extra or [])
    return trips.where(F.col("dropoff_day").isNotNull()).select(*cols)


def daily_totals(trips: DataFrame, count_col: str | None = None) -> DataFrame:
    """(day, [count_col], distance, earnings) per exact drop-off day."""
    return sum_by(trip_days(trips, MEASURES), "day", MEASURES, count_col)


def daily_trip_counts_and_totals(trips: DataFrame) -> DataFrame:
    """(day, trips, distance, earnings): totals with the day's row count."""
    return daily_totals(trips, count_col="trips")


def medallion_daily_totals(trips: DataFrame) -> DataFrame:
    """(medallion, day, trips, distance, earnings) per taxi and exact day."""
    rows = trip_days(trips, ["medallion"] + MEASURES)
    return sum_by(rows, ["medallion", "day"], MEASURES, count_col="trips")


def daily_totals_deduplicated(trips: DataFrame) -> DataFrame:
    """(day, trips, distance, earnings) counting each exactly repeated row once.

    ``distinct`` aggregates partially, so a large group of identical copies
    collapses inside each task before the shuffle.
    """
    return daily_totals(trips.distinct(), count_col="trips")


def daily_totals_normalized_days(trips: DataFrame) -> DataFrame:
    """(date, trips, distance, earnings) per calendar date of the drop-off day."""
    rows = trips.select(normalized_day("dropoff_day").alias("date"), *MEASURES)
    return sum_by(rows.where(F.col("date").isNotNull()), "date", MEASURES, count_col="trips")


def latest_fuel_price(fuel: DataFrame) -> DataFrame:
    """(day, price, reports): the Buffalo price of each day's latest report."""
    latest = latest_per_key(
        fuel, "price_day", ["reported_at", "report_id"], ["buffalo"], count_col="reports"
    )
    return latest.select(
        F.col("price_day").alias("day"), F.col("buffalo").alias("price"), "reports"
    )


def latest_fuel_price_by_date(fuel: DataFrame) -> DataFrame:
    """(date, price): the Buffalo price of the latest report per calendar date.

    Business days spelled ``YYYY-MM-DD``, ``MM/DD/YYYY`` or with a trailing
    space read as one date; the latest ``reported_at`` (ties to the higher
    ``report_id``) wins across all spellings, even when its price is null.
    """
    rows = fuel.select(normalized_day("price_day").alias("date"), "reported_at", "report_id", "buffalo")
    latest = latest_per_key(rows.where(F.col("date").isNotNull()), "date", ["reported_at", "report_id"], ["buffalo"])
    return latest.select("date", F.col("buffalo").alias("price"))


def fuel_price_revisions(fuel: DataFrame) -> DataFrame:
    """(day, reports, low, high, latest) for days whose reports disagree."""
    fields = F.struct(
        F.col("reported_at").alias("_o0"), F.col("report_id").alias("_o1"), F.col("buffalo").alias("_v")
    )
    per_day = fuel.groupBy("price_day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("buffalo").alias("low"),
        F.max("buffalo").alias("high"),
        F.max(fields).alias("_best"),
    )
    return per_day.where(F.col("low") < F.col("high")).select(
        F.col("price_day").alias("day"), "reports", "low", "high", F.col("_best._v").alias("latest")
    )


def net_earnings(distance, earnings, price, miles_per_gallon: float = MILES_PER_GALLON):
    """``earnings - price * (distance / miles_per_gallon)`` in that operation order."""
    return earnings - price * (distance / F.lit(miles_per_gallon))


def daily_totals_with_price(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(day, distance, earnings, price) for days with all three present."""
    prices = latest_fuel_price(fuel).select("day", "price")
    joined = daily_totals(trips).join(prices, "day")
    return joined.where(complete("distance", "earnings", "price")).select(
        "day", "distance", "earnings", "price"
    )


def daily_net_earnings(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(day, net) for days with trip totals and a non-null latest price."""
    both = daily_totals_with_price(trips, fuel)
    return both.select("day", net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net"))


def net_from_totals(totals: DataFrame, prices: DataFrame) -> DataFrame:
    """(day, net) from a daily totals table and a (day, price) table."""
    joined = totals.join(prices, "day").where(complete("distance", "earnings", "price"))
    return joined.select("day", net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net"))


def normalized_daily_net_earnings(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(date, net) per calendar date, with trip and fuel day spellings read as dates.

    The exact-text net report drops a day whose trips and prices are spelled
    differently; this one matches them by calendar date instead.
    """
    totals = daily_totals_normalized_days(trips)
    joined = totals.join(latest_fuel_price_by_date(fuel), "date")
    return joined.where(complete("distance", "earnings", "price")).select(
        "date", net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net")
    )


def weekly_net_earnings(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(week_start, days, net) per week from Monday, over the dates that have a net."""
    days = normalized_daily_net_earnings(trips, fuel)
    monday = F.date_sub("date", F.weekday("date"))
    return days.groupBy(monday.alias("week_start")).agg(F.count(F.lit(1)).alias("days"), F.sum("net").alias("net"))


def top_net_earning_days(trips: DataFrame, fuel: DataFrame, k: int = 5) -> DataFrame:
    """(rank, day, net): the ``k`` days with the highest net earnings."""
    ranked = top_k(daily_net_earnings(trips, fuel), [F.desc("net"), F.asc("day")], k)
    return ranked.select(F.col("rank").cast("int"), "day", "net")


def medallion_net_earnings(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(medallion, day, net) per taxi and day with a non-null price."""
    prices = latest_fuel_price(fuel).select("day", "price")
    joined = medallion_daily_totals(trips).join(prices, "day")
    return joined.where(complete("distance", "earnings", "price")).select(
        "medallion", "day", net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net")
    )


def trip_net_earnings(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(trip_id, day, net) for every trip row whose day has a price.

    The trip side is not aggregated, so a busy day holds many rows; the price
    table has one row per day, so Spark broadcasts it or splits the busy day.
    """
    prices = latest_fuel_price(fuel).select("day", "price").where(F.col("price").isNotNull())
    rows = trip_days(trips, ["trip_id"] + MEASURES).where(complete(*MEASURES))
    joined = rows.join(prices, "day")
    return joined.select(
        "trip_id", "day", net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net")
    )


def days_without_fuel_price(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(day, trips, reason): trip days the net report drops, and why."""
    counts = count_by(trip_days(trips), "day", "trips")
    prices = latest_fuel_price(fuel).select("day", "price", F.lit(True).alias("_reported"))
    joined = counts.join(prices, "day", "left")
    reason = F.when(F.col("_reported").isNull(), F.lit("no_report")).when(
        F.col("price").isNull(), F.lit("null_price")
    )
    return joined.select("day", "trips", reason.alias("reason")).where(F.col("reason").isNotNull())


def fuel_days_without_trips(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(day, reports): fuel days whose exact text matches no trip day."""
    reports = count_by(fuel.select(F.col("price_day").alias("day")), "day", "reports")
    # Keeping only trips of a fuel day first leaves at most one row per fuel
    # day and task after the partial distinct.
    matched = trip_days(trips).join(reports.select("day"), "day", "left_semi").distinct()
    return reports.join(matched, "day", "left_anti")


def tagged_day_union(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(day, source, distance, earnings, price): totals and fuel reports stacked."""
    taxi = daily_totals(trips)
    reports = fuel.select(F.col("price_day").alias("day"), F.col("buffalo").alias("price"))
    out = union_tagged([("taxi", taxi), ("fuel", reports)])
    return out.select(
        "day",
        "source",
        F.col("distance").cast("double"),
        F.col("earnings").cast("double"),
        F.col("price").cast("double"),
    )


def tagged_rows(trips: DataFrame, fuel: DataFrame, source: str) -> DataFrame:
    """The rows of ``tagged_day_union`` whose tag is exactly ``source``."""
    return tagged_day_union(trips, fuel).where(F.col("source") == F.lit(source))


def days_by_measures(trips: DataFrame, fuel: DataFrame) -> DataFrame:
    """(day, distance, earnings, price, position) ordered by the measures."""
    rows = daily_totals_with_price(trips, fuel).select(
        "day", F.round("distance", 2).alias("distance"), F.round("earnings", 2).alias("earnings"), "price"
    )
    order = [F.asc("distance"), F.asc("earnings"), F.asc("price"), F.asc("day")]
    return with_position(rows, order, "position")


def daily_total_lines(trips: DataFrame) -> DataFrame:
    """(position, day, line): ``day,distance,earnings`` text in day order.

    Totals are rounded to two places (halves away from zero) and printed
    in the JVM's shortest double form; a null total is an empty field.
    """
    rows = daily_totals(trips).select(
        "day", F.round("distance", 2).alias("distance"), F.round("earnings", 2).alias("earnings")
    )
    lines = rows.select("day", join_fields(",", "day", "distance", "earnings").alias("line"))
    return with_position(lines, [F.asc("day")], "position").select("position", "day", "line")


def medallion_top_days(trips: DataFrame, k: int = 5) -> DataFrame:
    """(medallion, rank, day, earnings): each taxi's ``k`` highest-earning days.

    Days with null earnings are left out; ties go to the earlier day text.
    The per-taxi totals come first, so a busy taxi holds one row per day;
    the per-taxi limit is applied before the shuffle (``WindowGroupLimit``).
    """
    totals = medallion_daily_totals(trips).where(F.col("earnings").isNotNull())
    best = top_k_per_group(totals, ["medallion"], [F.desc("earnings"), F.asc("day")], k)
    return best.select("medallion", F.col("rank").cast("int"), "day", "earnings")


def payment_type_totals(trips: DataFrame) -> DataFrame:
    """(payment_type, trips, distance, earnings) per upper-cased payment code.

    Codes arrive in mixed case (``crd`` and ``CRD``); surrounding spaces are
    removed and the code upper-cased.  Null codes form their own row.
    """
    rows = trips.select(F.upper(F.trim("payment_type")).alias("payment_type"), *MEASURES)
    return sum_by(rows, "payment_type", MEASURES, count_col="trips")


def latest_trip_versions(trips: DataFrame) -> DataFrame:
    """One current row per trip_id with its version count.

    The current row has the latest ``received_at``; ties go to the row that
    is greatest column by column in table order (nulls first).
    """
    order = ["received_at"] + TRIP_COLUMNS
    best = latest_per_key(trips, "trip_id", order, TRIP_COLUMNS[1:], count_col="versions")
    return best.select(*TRIP_COLUMNS, "versions")


def usable_trip_date() -> Column:
    """The date that ``dropoff_day`` names, else that of ``dropoff_at``; null if neither is usable.

    The first day of 1970 comes from meters whose clock was reset and counts as none.
    """
    reset = F.lit("1970-01-01").cast("date")
    return F.coalesce(
        F.nullif(normalized_day("dropoff_day"), reset), F.nullif(F.col("dropoff_at").cast("date"), reset)
    )


def dated_trips(trips: DataFrame) -> DataFrame:
    """The current row of every trip with ``trip_date``, null if it names no usable date.

    Payment codes lose surrounding spaces and are upper-cased.
    """
    return (
        latest_trip_versions(trips)
        .withColumn("trip_date", usable_trip_date())
        .withColumn("payment_type", F.upper(F.trim("payment_type")))
        .drop("versions")
    )


def approx_distinct_medallions_per_day(trips: DataFrame, lg_k: int = 14) -> DataFrame:
    """(day, taxis_est): HyperLogLog estimate of distinct medallions per day."""
    rows = trip_days(trips, ["medallion"])
    return rows.groupBy("day").agg(approx_distinct("medallion", lg_k).alias("taxis_est"))


# ---------------------------------------------------------------- table queries


def _trips(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "taxi_trips", cols)


def _fuel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fuel_prices", ["price_day", "buffalo", "report_id", "reported_at"])


_DAY_MEASURES = ["dropoff_day", "distance", "earnings"]


def query_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """(day, distance, earnings) per exact drop-off day, over the tables under ``root``."""
    return daily_totals(_trips(spark, root, _DAY_MEASURES))


def query_daily_trip_counts_and_totals(spark: SparkSession, root: str) -> DataFrame:
    """(day, trips, distance, earnings): totals with the day's row count, over the tables under ``root``."""
    return daily_trip_counts_and_totals(_trips(spark, root, _DAY_MEASURES))


def query_medallion_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """(medallion, day, trips, distance, earnings) per taxi and exact day, over the tables under ``root``."""
    return medallion_daily_totals(_trips(spark, root, ["medallion"] + _DAY_MEASURES))


def query_daily_totals_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """(day, trips, distance, earnings) counting each exactly repeated row once, over the tables under ``root``."""
    return daily_totals_deduplicated(_trips(spark, root, TRIP_COLUMNS))


def query_daily_totals_normalized_days(spark: SparkSession, root: str) -> DataFrame:
    """(date, trips, distance, earnings) per calendar date of the drop-off day, over the tables under ``root``."""
    return daily_totals_normalized_days(_trips(spark, root, _DAY_MEASURES))


def query_latest_fuel_price(spark: SparkSession, root: str) -> DataFrame:
    """(day, price, reports): the Buffalo price of each day's latest report, over the tables under ``root``."""
    return latest_fuel_price(_fuel(spark, root))


def query_weekly_net_earnings(spark: SparkSession, root: str) -> DataFrame:
    """(week_start, days, net) per calendar week, over the tables under ``root``."""
    return weekly_net_earnings(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root))


def query_fuel_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """(day, reports, low, high, latest) for days whose reports disagree, over the tables under ``root``."""
    return fuel_price_revisions(_fuel(spark, root))


def query_daily_totals_with_price(spark: SparkSession, root: str) -> DataFrame:
    """(day, distance, earnings, price) for days with all three present, over the tables under ``root``."""
    return daily_totals_with_price(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root))


def query_daily_net_earnings(spark: SparkSession, root: str) -> DataFrame:
    """(day, net) for days with trip totals and a non-null latest price, over the tables under ``root``."""
    return daily_net_earnings(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root))


def query_top_net_earning_days(spark: SparkSession, root: str) -> DataFrame:
    """(rank, day, net): the five days with the highest net earnings, over the tables under ``root``."""
    return top_net_earning_days(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root))


def query_medallion_net_earnings(spark: SparkSession, root: str) -> DataFrame:
    """(medallion, day, net) per taxi and day with a non-null price, over the tables under ``root``."""
    return medallion_net_earnings(_trips(spark, root, ["medallion"] + _DAY_MEASURES), _fuel(spark, root))


def query_trip_net_earnings(spark: SparkSession, root: str) -> DataFrame:
    """(trip_id, day, net) for every trip row whose day has a price, over the tables under ``root``."""
    return trip_net_earnings(_trips(spark, root, ["trip_id"] + _DAY_MEASURES), _fuel(spark, root))


def query_days_without_fuel_price(spark: SparkSession, root: str) -> DataFrame:
    """(day, trips, reason): trip days the net report drops, and why, over the tables under ``root``."""
    return days_without_fuel_price(_trips(spark, root, ["dropoff_day"]), _fuel(spark, root))


def query_fuel_days_without_trips(spark: SparkSession, root: str) -> DataFrame:
    """(day, reports): fuel days whose exact text matches no trip day, over the tables under ``root``."""
    return fuel_days_without_trips(_trips(spark, root, ["dropoff_day"]), _fuel(spark, root))


def query_tagged_day_union(spark: SparkSession, root: str) -> DataFrame:
    """(day, source, distance, earnings, price): totals and fuel reports stacked, over the tables under ``root``."""
    return tagged_day_union(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root))


def query_taxi_tagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """The taxi-tagged rows of the tagged day union, over the tables under ``root``."""
    return tagged_rows(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root), "taxi")


def query_days_by_measures(spark: SparkSession, root: str) -> DataFrame:
    """(day, distance, earnings, price, position) ordered by the measures, over the tables under ``root``."""
    return days_by_measures(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root))


def query_daily_total_lines(spark: SparkSession, root: str) -> DataFrame:
    """(position, day, line): ``day,distance,earnings`` text in day order, over the tables under ``root``."""
    return daily_total_lines(_trips(spark, root, _DAY_MEASURES))


def query_normalized_daily_net_earnings(spark: SparkSession, root: str) -> DataFrame:
    """(date, net) per calendar date, with trip and fuel day spellings read as dates, over the tables under ``root``."""
    return normalized_daily_net_earnings(_trips(spark, root, _DAY_MEASURES), _fuel(spark, root))


def query_medallion_top_days(spark: SparkSession, root: str) -> DataFrame:
    """(medallion, rank, day, earnings): each taxi's five highest-earning days, over the tables under ``root``."""
    return medallion_top_days(_trips(spark, root, ["medallion"] + _DAY_MEASURES))


def query_payment_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """(payment_type, trips, distance, earnings) per upper-cased payment code, over the tables under ``root``."""
    return payment_type_totals(_trips(spark, root, ["payment_type", "distance", "earnings"]))


def query_latest_trip_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per trip_id with its version count, over the tables under ``root``."""
    return latest_trip_versions(_trips(spark, root, TRIP_COLUMNS))


def query_approx_distinct_medallions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """(day, taxis_est): HyperLogLog estimate of distinct medallions per day, over the tables under ``root``."""
    return approx_distinct_medallions_per_day(_trips(spark, root, ["dropoff_day", "medallion"]))


# ------------------------------------------------- DuckDB statements of the reports
# Each states a report's result over views named ``taxi_trips`` and
# ``fuel_prices``; the tests run them in DuckDB and compare.

_LATEST_PRICE_SQL = """latest AS (
  SELECT price_day AS day, buffalo AS price, reports FROM (
    SELECT price_day, buffalo,
           count(*) OVER (PARTITION BY price_day) AS reports,
           row_number() OVER (PARTITION BY price_day ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM fuel_prices) WHERE rn = 1)"""

_TOTALS_SQL = """totals AS (
  SELECT dropoff_day AS day, sum(distance) AS distance, sum(earnings) AS earnings
  FROM taxi_trips WHERE dropoff_day IS NOT NULL GROUP BY dropoff_day)"""

DAILY_TOTALS_SQL = f"WITH {_TOTALS_SQL} SELECT day, distance, earnings FROM totals"

DAILY_TRIP_COUNTS_AND_TOTALS_SQL = """SELECT dropoff_day AS day, count(*) AS trips,
       sum(distance) AS distance, sum(earnings) AS earnings
FROM taxi_trips WHERE dropoff_day IS NOT NULL GROUP BY dropoff_day"""

MEDALLION_DAILY_TOTALS_SQL = """SELECT medallion, dropoff_day AS day, count(*) AS trips,
       sum(distance) AS distance, sum(earnings) AS earnings
FROM taxi_trips WHERE dropoff_day IS NOT NULL GROUP BY medallion, dropoff_day"""

DAILY_TOTALS_DEDUPLICATED_SQL = """SELECT dropoff_day AS day, count(*) AS trips,
       sum(distance) AS distance, sum(earnings) AS earnings
FROM (SELECT DISTINCT * FROM taxi_trips) WHERE dropoff_day IS NOT NULL GROUP BY dropoff_day"""

DAILY_TOTALS_NORMALIZED_DAYS_SQL = r"""WITH d AS (
  SELECT trim(dropoff_day, ' ') AS t, distance, earnings FROM taxi_trips),
p AS (
  SELECT CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(t, '%m/%d/%Y')
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d')
  END::DATE AS date, distance, earnings FROM d)
SELECT date, count(*) AS trips, sum(distance) AS distance, sum(earnings) AS earnings
FROM p WHERE date IS NOT NULL GROUP BY date"""

LATEST_FUEL_PRICE_SQL = f"WITH {_LATEST_PRICE_SQL} SELECT day, price, reports FROM latest"

FUEL_PRICE_REVISIONS_SQL = f"""WITH {_LATEST_PRICE_SQL}
SELECT f.day, f.reports, f.low, f.high, l.price AS latest
FROM (SELECT price_day AS day, count(*) AS reports, min(buffalo) AS low, max(buffalo) AS high,
             count(DISTINCT buffalo) AS n
      FROM fuel_prices GROUP BY price_day) f JOIN latest l USING (day)
WHERE f.n >= 2"""

DAILY_TOTALS_WITH_PRICE_SQL = f"""WITH {_TOTALS_SQL}, {_LATEST_PRICE_SQL}
SELECT day, distance, earnings, price FROM totals JOIN latest USING (day)
WHERE distance IS NOT NULL AND earnings IS NOT NULL AND price IS NOT NULL"""

DAILY_NET_EARNINGS_SQL = f"""WITH {_TOTALS_SQL}, {_LATEST_PRICE_SQL}
SELECT day, earnings - price * (distance / CAST(21.3 AS DOUBLE)) AS net
FROM totals JOIN latest USING (day)
WHERE distance IS NOT NULL AND earnings IS NOT NULL AND price IS NOT NULL"""

TOP_NET_EARNING_DAYS_SQL = f"""WITH {_TOTALS_SQL}, {_LATEST_PRICE_SQL},
net AS (SELECT day, earnings - price * (distance / CAST(21.3 AS DOUBLE)) AS net
        FROM totals JOIN latest USING (day)
        WHERE distance IS NOT NULL AND earnings IS NOT NULL AND price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY net DESC, day) AS INTEGER) AS rank, day, net
FROM net ORDER BY net DESC, day LIMIT 5"""

MEDALLION_NET_EARNINGS_SQL = f"""WITH {_LATEST_PRICE_SQL},
totals AS (SELECT medallion, dropoff_day AS day, sum(distance) AS distance, sum(earnings) AS earnings
           FROM taxi_trips WHERE dropoff_day IS NOT NULL GROUP BY medallion, dropoff_day)
SELECT medallion, day, earnings - price * (distance / CAST(21.3 AS DOUBLE)) AS net
FROM totals JOIN latest USING (day)
WHERE distance IS NOT NULL AND earnings IS NOT NULL AND price IS NOT NULL"""

TRIP_NET_EARNINGS_SQL = f"""WITH {_LATEST_PRICE_SQL}
SELECT t.trip_id, t.dropoff_day AS day,
       t.earnings - l.price * (t.distance / CAST(21.3 AS DOUBLE)) AS net
FROM taxi_trips t JOIN latest l ON t.dropoff_day = l.day
WHERE t.distance IS NOT NULL AND t.earnings IS NOT NULL AND l.price IS NOT NULL"""

DAYS_WITHOUT_FUEL_PRICE_SQL = f"""WITH {_LATEST_PRICE_SQL},
counts AS (SELECT dropoff_day AS day, count(*) AS trips FROM taxi_trips
           WHERE dropoff_day IS NOT NULL GROUP BY dropoff_day)
SELECT c.day, c.trips, CASE WHEN l.day IS NULL THEN 'no_report' ELSE 'null_price' END AS reason
FROM counts c LEFT JOIN latest l ON c.day = l.day
WHERE l.day IS NULL OR l.price IS NULL"""

FUEL_DAYS_WITHOUT_TRIPS_SQL = """SELECT price_day AS day, count(*) AS reports FROM fuel_prices
WHERE price_day NOT IN (SELECT dropoff_day FROM taxi_trips WHERE dropoff_day IS NOT NULL)
GROUP BY price_day"""

TAGGED_DAY_UNION_SQL = f"""WITH {_TOTALS_SQL}
SELECT day, 'taxi' AS source, distance, earnings, CAST(NULL AS DOUBLE) AS price FROM totals
UNION ALL
SELECT price_day AS day, 'fuel' AS source, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), buffalo
FROM fuel_prices"""

TAXI_TAGGED_ROWS_SQL = f"""WITH {_TOTALS_SQL}
SELECT day, 'taxi' AS source, distance, earnings, CAST(NULL AS DOUBLE) AS price FROM totals"""

LATEST_TRIP_VERSIONS_SQL = """SELECT trip_id, dropoff_day, medallion, hack_license, pickup_at, dropoff_at,
       distance, earnings, payment_type, received_at, versions
FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS versions,
             row_number() OVER (PARTITION BY trip_id ORDER BY
               received_at DESC, dropoff_day DESC NULLS LAST, medallion DESC NULLS LAST,
               hack_license DESC NULLS LAST, pickup_at DESC NULLS LAST, dropoff_at DESC NULLS LAST,
               distance DESC NULLS LAST, earnings DESC NULLS LAST, payment_type DESC NULLS LAST) AS rn
      FROM taxi_trips) WHERE rn = 1"""

DAYS_BY_MEASURES_SQL = f"""WITH {_TOTALS_SQL}, {_LATEST_PRICE_SQL},
rows AS (SELECT day, round(distance, 2) AS distance, round(earnings, 2) AS earnings, price
         FROM totals JOIN latest USING (day)
         WHERE distance IS NOT NULL AND earnings IS NOT NULL AND price IS NOT NULL)
SELECT day, distance, earnings, price,
       CAST(row_number() OVER (ORDER BY distance, earnings, price, day) AS INTEGER) AS position
FROM rows"""

MEDALLION_TOP_DAYS_SQL = """SELECT medallion, CAST(rank AS INTEGER) AS rank, day, earnings FROM (
  SELECT medallion, day, earnings,
         row_number() OVER (PARTITION BY medallion ORDER BY earnings DESC, day) AS rank
  FROM (SELECT medallion, dropoff_day AS day, sum(earnings) AS earnings FROM taxi_trips
        WHERE dropoff_day IS NOT NULL GROUP BY medallion, dropoff_day)
  WHERE earnings IS NOT NULL) WHERE rank <= 5"""

PAYMENT_TYPE_TOTALS_SQL = """SELECT upper(trim(payment_type, ' ')) AS payment_type, count(*) AS trips,
       sum(distance) AS distance, sum(earnings) AS earnings
FROM taxi_trips GROUP BY upper(trim(payment_type, ' '))"""

_NORMALIZED = r"""CASE
    WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim({c}, ' '), '%Y-%m-%d')
    WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(trim({c}, ' '), '%m/%d/%Y')
    WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime(substr(trim({c}, ' '), 1, 10), '%Y-%m-%d')
  END::DATE"""


def normalized_day_sql(column: str) -> str:
    """The calendar date that a text column names, as a DuckDB expression."""
    return _NORMALIZED.format(c=column)


DATE_PRICES_SQL = f"""SELECT date, price FROM (
    SELECT {normalized_day_sql("price_day")} AS date, buffalo AS price,
           row_number() OVER (PARTITION BY {normalized_day_sql("price_day")}
                              ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM fuel_prices) WHERE rn = 1 AND date IS NOT NULL"""

NORMALIZED_DAILY_NET_EARNINGS_SQL = f"""WITH totals AS (
  SELECT {normalized_day_sql("dropoff_day")} AS date, sum(distance) AS distance, sum(earnings) AS earnings
  FROM taxi_trips GROUP BY 1),
prices AS ({DATE_PRICES_SQL})
SELECT date, earnings - price * (distance / CAST(21.3 AS DOUBLE)) AS net
FROM totals JOIN prices USING (date)
WHERE date IS NOT NULL AND distance IS NOT NULL AND earnings IS NOT NULL AND price IS NOT NULL"""

WEEKLY_NET_EARNINGS_SQL = f"""SELECT date_trunc('week', date)::DATE AS week_start, count(*) AS days, sum(net) AS net
FROM ({NORMALIZED_DAILY_NET_EARNINGS_SQL}) GROUP BY 1"""

DATED_TRIPS_SQL = f"""SELECT trip_id, trip_date, medallion, hack_license, pickup_at, dropoff_at, distance, earnings,
       upper(trim(payment_type, ' ')) AS payment_type, received_at
FROM (SELECT *, coalesce(nullif({normalized_day_sql("dropoff_day")}, DATE '1970-01-01'),
                         nullif(dropoff_at::DATE, DATE '1970-01-01')) AS trip_date
      FROM ({LATEST_TRIP_VERSIONS_SQL}))
WHERE trip_date IS NOT NULL"""
