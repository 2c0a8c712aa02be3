"""Accuracy of the approximate reports on the sf0.01 tables against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.plans import lottery, taxi


def test_distinct_medallions_within_error(spark, sf001):
    est = taxi.query_approx_distinct_medallions_per_day(spark, sf001)
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet").where(F.col("dropoff_day").isNotNull())
    exact = trips.groupBy(F.col("dropoff_day").alias("day")).agg(F.countDistinct("medallion").alias("n"))
    rows = est.join(exact, "day").select((F.abs(F.col("taxis_est") - F.col("n")) / F.col("n")).alias("err"))
    stats = rows.agg(F.max("err").alias("worst"), F.avg("err").alias("mean"), F.count(F.lit(1)).alias("days")).first()
    assert stats.days == exact.count() == est.count()
    assert stats.worst <= 0.05 and stats.mean <= 0.02


def test_approx_top_numbers_within_bounds(spark, sf001):
    got = lottery.query_approx_top_numbers(spark, sf001).collect()
    exact = dict(lottery.query_token_frequency(spark, sf001).collect())
    n = sum(exact.values())
    assert len(got) == min(5, len(exact))
    for r in got:
        assert exact[r.token] - 0.001 * n <= r.freq_est <= exact[r.token]
        assert r.number == int(r.token)
    fifth = sorted(exact.values(), reverse=True)[4]
    must = {t for t, f in exact.items() if f > fifth + 0.002 * n}
    assert must <= {r.token for r in got}
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
