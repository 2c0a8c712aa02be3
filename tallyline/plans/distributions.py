"""Trip totals at every level, and medians and quantiles of trips per day and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans import taxi
from tallyline.session import new_run_root
from tallyline.sources import read_table, write_stage
from tallyline.sources.tables import TRIP_COLUMNS

LEVELS = {
    "all": [],
    "week": ["week_start"],
    "day": ["trip_date"],
    "payment": ["payment_type"],
    "week_payment": ["week_start", "payment_type"],
    "day_payment": ["trip_date", "payment_type"],
}
# The middle of a day's values lies between these estimates, whose ranks are exact to a thousandth of the distance.
AROUND_MIDDLE = [0.495, 0.505]
ESTIMATE_ACCURACY = 100_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_K = 800  # rank error of about 0.4 % at 99 % confidence
TAXI_SKETCH_LG = 14  # exact up to 16,384 taxis a day, then within 1 % of the taxis of both days


def totals_by_every_level(trips: DataFrame) -> DataFrame:
    """(level, week_start, trip_date, payment_type, trips, distance, earnings) for each group of each level.

    The trips are added up once, by day and payment code; the levels follow from these few rows.
    """
    columns = ["week_start", "trip_date", "payment_type"]
    finest = trips.groupBy("trip_date", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), *(F.sum(c).alias(c) for c in taxi.MEASURES)
    )
    finest = finest.withColumn("week_start", F.date_trunc("week", "trip_date").cast("date"))
    # grouping_id has a bit for each column that a level does not group by, the first column highest.
    ids = {sum(4 >> i for i, c in enumerate(columns) if c not in grouped): level for level, grouped in LEVELS.items()}
    level = F.create_map(*(F.lit(x) for pair in ids.items() for x in pair))[F.grouping_id().cast("int")]
    return (
        finest.groupingSets([[F.col(c) for c in grouped] for grouped in LEVELS.values()], *columns)
        .agg(level.alias("level"), *(F.sum(c).alias(c) for c in ["trips", *taxi.MEASURES]))
        .where("trips > 0")
        .select("level", *columns, "trips", *taxi.MEASURES)
    )


def exact_daily_medians(trips: DataFrame) -> DataFrame:
    """(trip_date, trips, distance, earnings): the exact median of each measure on each date.

    Estimated quantiles narrow a date down to the values next to its middle.
    Only these are put in order, each different value once, so no task gets all
    of a busy date.
    """
    shares = F.array(*map(F.lit, AROUND_MIDDLE))
    days = trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        *(F.struct(F.count(c).alias("n"), F.percentile_approx(c, shares, ESTIMATE_ACCURACY).alias("near")).alias(c) for c in taxi.MEASURES),
    )
    # Read twice below: stored, so that the trips are not summarized again.
    days = trips.sparkSession.read.parquet(write_stage(days, new_run_root(trips.sparkSession, "medians"), "days"))
    measures = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in taxi.MEASURES)))
    values = trips.select("trip_date", measures.alias("m")).select("trip_date", "m.*").where("value IS NOT NULL")
    near = days.select(
        "trip_date", F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("of")) for c in taxi.MEASURES))).alias("d")
    ).select("trip_date", "d.measure", "d.of.n", F.col("d.of.near")[0].alias("low"), F.col("d.of.near")[1].alias("high"))
    counted = (
        values.join(near, ["trip_date", "measure"])
        .where("value <= high")
        .groupBy("trip_date", "measure", "n", F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value"))
        .agg(F.count(F.lit(1)).alias("times"))  # all smaller values together count as null, which sorts first
    )
    reached = F.sum("times").over(Window.partitionBy("trip_date", "measure").orderBy("value"))
    middle = [F.min(F.when(F.col("reached") >= F.floor((F.col("n") + i) / 2), F.col("value"))) for i in (1, 2)]
    medians = counted.withColumn("reached", reached).groupBy("trip_date", "measure").agg(((middle[0] + middle[1]) / 2).alias("median"))
    by_date = medians.groupBy("trip_date").agg(
        *(F.max(F.when(F.col("measure") == c, F.col("median"))).alias(c) for c in taxi.MEASURES)
    )
    return days.select("trip_date", "trips").join(by_date, "trip_date", "left")


def daily_earning_sketches(trips: DataFrame) -> DataFrame:
    """(trip_date, trips, sketch): a summary of each date's earnings, of bounded size."""
    known = trips.where("earnings IS NOT NULL").groupBy("trip_date")
    return known.agg(F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double("earnings", SKETCH_K).alias("sketch"))


def weekly_earning_quantiles(sketches: DataFrame) -> DataFrame:
    """(week_start, trips, p10, p50, p90, p99) per calendar week from Monday, from the summaries of its dates."""
    weeks = sketches.groupBy(F.date_trunc("week", "trip_date").cast("date").alias("week_start")).agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")
    )
    estimates = (F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items())
    return weeks.select("week_start", "trips", *estimates)


def daily_taxi_sketches(trips: DataFrame) -> DataFrame:
    """(trip_date, taxis): a summary of each date's taxis, of bounded size however many trips they make."""
    return trips.groupBy("trip_date").agg(F.theta_sketch_agg("medallion", TAXI_SKETCH_LG).alias("taxis"))


def taxis_active_on_both_days(sketches: DataFrame, days_later: int = 28) -> DataFrame:
    """(date, days_later, taxis_est): taxis active on a date and again up to ``days_later`` days after it."""
    later = sketches.select(F.col("trip_date").alias("later"), F.col("taxis").alias("then"))
    reached = sketches.withColumn("days_later", F.explode(F.sequence(F.lit(1), F.lit(days_later))))
    both = reached.withColumn("later", F.date_add("trip_date", F.col("days_later"))).join(later, "later")
    shared = F.theta_sketch_estimate(F.theta_intersection("taxis", "then"))
    return both.select(F.col("trip_date").alias("date"), "days_later", shared.alias("taxis_est"))


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return taxi.dated_trips(read_table(spark, root, "taxi_trips", TRIP_COLUMNS)).where("trip_date IS NOT NULL")


def query_totals_by_every_level(spark: SparkSession, root: str) -> DataFrame:
    """Totals at every level over the current dated trips under ``root``."""
    return totals_by_every_level(_dated(spark, root))


def query_exact_daily_medians(spark: SparkSession, root: str) -> DataFrame:
    """Medians per date over the current dated trips under ``root``."""
    return exact_daily_medians(_dated(spark, root))


def query_weekly_earning_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles per week, from daily summaries kept as a table of their own."""
    kept = write_stage(daily_earning_sketches(_dated(spark, root)), new_run_root(spark, "earning-sketches"), "days")
    return weekly_earning_quantiles(spark.read.parquet(kept))


def query_taxis_active_on_both_days(spark: SparkSession, root: str) -> DataFrame:
    """Taxis that drove again within four weeks, from daily summaries kept as a table of their own."""
    trips = _dated(spark, root).where("medallion IS NOT NULL")
    kept = write_stage(daily_taxi_sketches(trips), new_run_root(spark, "taxi-sketches"), "days")
    return taxis_active_on_both_days(spark.read.parquet(kept))


TOTALS_BY_EVERY_LEVEL_SQL = "\nUNION ALL ".join(
    f"SELECT '{level}' AS level, "
    + ", ".join(c if c in grouped else f"NULL AS {c}" for c in ("week_start", "trip_date", "payment_type"))
    + ", count(*) AS trips, sum(distance) AS distance, sum(earnings) AS earnings"
    + f" FROM (SELECT *, date_trunc('week', trip_date)::DATE AS week_start FROM ({taxi.DATED_TRIPS_SQL}))"
    + (f" GROUP BY {', '.join(grouped)}" if grouped else " HAVING count(*) > 0")
    for level, grouped in LEVELS.items()
)

EXACT_DAILY_MEDIANS_SQL = f"""SELECT trip_date, count(*) AS trips, median(distance) AS distance, median(earnings) AS earnings
FROM ({taxi.DATED_TRIPS_SQL}) GROUP BY trip_date"""
