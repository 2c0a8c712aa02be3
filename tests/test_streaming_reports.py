"""Shifts and priced trips kept current by streams equal the batch reports."""

from __future__ import annotations

import datetime
import os
import random

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from tallyline.plans import taxi
from tallyline.streaming import priced_trips

from test_streaming import forget_last_commit, land
from test_taxi import TRIP_SCHEMA

T = datetime.datetime(2016, 1, 4)


def made_up_trips(count=120):
    """Trips of a few drivers, each sent one to three times with other times, drivers and earnings."""
    pick, rows = random.Random(4), []
    for trip in range(count):
        for version in range(pick.choice([1, 1, 2, 3])):
            start = T + datetime.timedelta(hours=pick.randrange(96), minutes=pick.randrange(60))
            end = start + datetime.timedelta(minutes=pick.choice([5, 20, 300]))
            driver = pick.choice(["D1", "D1", "D2", "D3", "D4", None])
            row = (trip, f"{start:%Y-%m-%d}", f"M{trip % 5}", driver, start, end, float(trip % 9), float(pick.randrange(50)), "CRD")
            rows.append((*row, T + datetime.timedelta(days=9, hours=version)))
    pick.shuffle(rows)
    return rows + rows[:7]


def reports():
    """Made-up prices: a revision that arrives first, a price that is withdrawn, a day without one."""
    columns = [("2016-01-04", 2.0, 1, 1), ("2016-01-04", 2.5, 2, 2), ("2016-01-05", 3.0, 3, 1), ("2016-01-05", None, 4, 2), ("2016-01-06", 1.5, 5, 1)]
    return [(day, None, None, None, price, i, T + datetime.timedelta(days=n)) for day, price, i, n in columns]


def test_trips_wait_for_prices_and_follow_their_revisions(spark, scratch):
    trip_files, fuel_files, table, ckpt = (os.path.join(scratch, p) for p in ("trips", "fuel", "table", "ckpt"))
    rows, prices = made_up_trips(60), reports()
    steps = [(rows[:30], prices[1:3]), (rows[30:60], []), ([], [prices[0], prices[3]]), (rows[60:], prices[4:] + prices[4:])]
    for i, (trips, fuel) in enumerate(steps):
        land(spark, trips, os.path.join(trip_files, str(i)))
        spark.createDataFrame(fuel, priced_trips.FUEL_SCHEMA).write.parquet(os.path.join(fuel_files, str(i)))
        got = priced_trips.run_trips_with_price(spark, trip_files, fuel_files, table, ckpt)
        if i == 2:
            forget_last_commit(ckpt)
    whole, fuel = spark.createDataFrame(rows, TRIP_SCHEMA), spark.createDataFrame(prices, priced_trips.FUEL_SCHEMA)
    by_day = taxi.latest_fuel_price(fuel).select("day", "price")
    expected = taxi.trip_net_earnings(whole, fuel).join(by_day, "day").select("trip_id", "day", "price", F.col("net"))
    assert_same_rows(rows_of(got), rows_of(expected))
    assert {r.day for r in got.collect()} == {"2016-01-04", "2016-01-06"}
