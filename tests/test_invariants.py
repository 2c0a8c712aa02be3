"""Invariants that tie the reports together, on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.functions.tokens import tokenize
from tallyline.plans import feeds, lottery, taxi


def test_token_counts_add_up(spark, sf001):
    draws = spark.read.parquet(f"{sf001}/lottery_draws.parquet")
    total = draws.select(F.explode(tokenize("numbers"))).count()
    freq = dict(lottery.query_token_frequency(spark, sf001).collect())
    assert sum(freq.values()) == total
    by_game = lottery.query_number_frequency_by_game(spark, sf001).groupBy("token").agg(F.sum("freq")).collect()
    assert {r[0]: r[1] for r in by_game} == freq


def test_ranked_numbers_start_with_the_top_five(spark, sf001):
    ranked = sorted(lottery.query_ranked_numbers(spark, sf001).collect(), key=lambda r: r.position)
    top = sorted(lottery.query_top_numbers(spark, sf001).collect(), key=lambda r: r.rank)
    assert [(r.number, r.freq) for r in ranked[:5]] == [(r.number, r.freq) for r in top]
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))


def test_trip_counts_cover_every_dated_row(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    counts = taxi.query_daily_trip_counts_and_totals(spark, sf001).agg(F.sum("trips")).first()[0]
    assert counts == trips.where(F.col("dropoff_day").isNotNull()).count()
    per_taxi = taxi.query_medallion_daily_totals(spark, sf001).agg(F.sum("trips")).first()[0]
    assert per_taxi == counts


def test_net_earnings_one_row_per_day(spark, sf001):
    net = taxi.query_daily_net_earnings(spark, sf001)
    assert net.count() == net.select("day").distinct().count()
    missing = taxi.query_days_without_fuel_price(spark, sf001).count()
    with_price = taxi.query_daily_totals_with_price(spark, sf001).count()
    days = taxi.query_daily_totals(spark, sf001).count()
    nulls = taxi.query_daily_totals(spark, sf001).where(F.col("distance").isNull() | F.col("earnings").isNull())
    priced_null_totals = nulls.join(taxi.query_latest_fuel_price(spark, sf001).where("price IS NOT NULL"), "day").count()
    assert missing + with_price + priced_null_totals == days


def test_every_delivered_line_has_one_outcome(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/source_lines.parquet")
    summary = feeds.query_validation_summary(spark, sf001)
    assert summary.agg(F.sum("lines")).first()[0] == lines.count()
    per_file = {r.file_name: r[1] for r in summary.groupBy("file_name").agg(F.sum("lines")).collect()}
    expected = {r.file_name: r[1] for r in lines.groupBy("file_name").count().collect()}
    assert per_file == expected


def test_repartitioning_changes_no_result(spark, sf001):
    draws = spark.read.parquet(f"{sf001}/lottery_draws.parquet")
    a = sorted(lottery.top_numbers(draws).collect())
    b = sorted(lottery.top_numbers(draws.repartition(13)).collect())
    assert a == b
