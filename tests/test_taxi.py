"""Taxi totals, fuel prices and net earnings on small tables built here."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tallyline.plans import restatements, taxi

TRIP_SCHEMA = (
    "trip_id bigint, dropoff_day string, medallion string, hack_license string, "
    "pickup_at timestamp_ntz, dropoff_at timestamp_ntz, distance double, earnings double, "
    "payment_type string, received_at timestamp"
)
FUEL_SCHEMA = "price_day string, buffalo double, report_id bigint, reported_at timestamp"
T0 = datetime.datetime(2016, 1, 10, 12, 0, 0)


def trips_df(spark, rows):
    full = [
        (i, day, med, "123456", None, None, dist, earn, "CRD", T0 + datetime.timedelta(seconds=i))
        for i, (day, med, dist, earn) in enumerate(rows)
    ]
    return spark.createDataFrame(full, TRIP_SCHEMA)


def fuel_df(spark, rows):
    full = [
        (day, price, rid, T0 + datetime.timedelta(hours=h)) for (day, price, rid, h) in rows
    ]
    return spark.createDataFrame(full, FUEL_SCHEMA)


# Trips and fuel reports made up for the tests.
GOLDEN_TRIPS = [
    ("2016-01-04", "A", 10.65, 30.0),
    ("2016-01-04", "B", 10.65, 20.0),
    ("2016-01-05", "A", 42.6, 100.5),
    ("2016-01-06", "A", 5.0, 12.25),
    ("2016-01-08", "C", 213.0, 10.0),
]
GOLDEN_FUEL = [
    ("2016-01-04", 2.5, 1, 0),
    ("2016-01-05", 2.25, 2, 0),
    ("2016-01-07", 2.75, 3, 0),
    ("2016-01-08", 2.0, 4, 0),
]


def as_dict(df, key="day"):
    return {r[key]: r for r in df.collect()}


def test_daily_totals_golden(spark):
    got = as_dict(taxi.daily_totals(trips_df(spark, GOLDEN_TRIPS)))
    assert math.isclose(got["2016-01-04"].distance, 21.3)
    assert got["2016-01-04"].earnings == 50.0
    assert set(got) == {"2016-01-04", "2016-01-05", "2016-01-06", "2016-01-08"}


def test_net_earnings_golden(spark):
    got = {
        r.day: r.net
        for r in taxi.daily_net_earnings(trips_df(spark, GOLDEN_TRIPS), fuel_df(spark, GOLDEN_FUEL)).collect()
    }
    assert set(got) == {"2016-01-04", "2016-01-05", "2016-01-08"}
    assert math.isclose(got["2016-01-04"], 47.5)
    assert math.isclose(got["2016-01-05"], 96.0)
    assert math.isclose(got["2016-01-08"], -10.0)


def test_revised_report_wins_by_reported_at_then_report_id(spark):
    fuel = fuel_df(
        spark,
        [
            ("2016-01-04", 2.5, 9, 0),
            ("2016-01-04", 3.0, 1, 5),  # later report, lower id: wins
            ("2016-01-05", 2.0, 1, 0),
            ("2016-01-05", 2.2, 7, 0),  # same time, higher id: wins
            ("2016-01-06", 2.0, 1, 0),
            ("2016-01-06", None, 2, 3),  # latest is null: the day has no price
        ],
    )
    got = as_dict(taxi.latest_fuel_price(fuel))
    assert got["2016-01-04"].price == 3.0 and got["2016-01-04"].reports == 2
    assert got["2016-01-05"].price == 2.2
    assert got["2016-01-06"].price is None
    trips = trips_df(spark, [("2016-01-04", "A", 21.3, 50.0), ("2016-01-06", "A", 1.0, 1.0)])
    net = {r.day: r.net for r in taxi.daily_net_earnings(trips, fuel).collect()}
    assert net == {"2016-01-04": pytest.approx(47.0)}


def test_days_compare_as_exact_text(spark):
    trips = trips_df(spark, [("2016-01-04", "A", 1.0, 5.0), ("", "A", 1.0, 5.0), (None, "A", 1.0, 5.0)])
    fuel = fuel_df(spark, [("01/04/2016", 2.0, 1, 0), ("", 2.0, 2, 0)])
    net = {r.day for r in taxi.daily_net_earnings(trips, fuel).collect()}
    assert net == {""}
    missing = {(r.day, r.reason) for r in taxi.days_without_fuel_price(trips, fuel).collect()}
    assert missing == {("2016-01-04", "no_report")}
    unmatched = {r.day for r in taxi.fuel_days_without_trips(trips, fuel).collect()}
    assert unmatched == {"01/04/2016"}


def test_null_measures(spark):
    trips = trips_df(spark, [("d1", "A", None, None), ("d1", "A", None, 2.0), ("d2", "B", 1.0, None)])
    got = as_dict(taxi.daily_trip_counts_and_totals(trips))
    assert (got["d1"].trips, got["d1"].distance, got["d1"].earnings) == (2, None, 2.0)
    fuel = fuel_df(spark, [("d1", 2.0, 1, 0), ("d2", 2.0, 2, 0)])
    assert taxi.daily_net_earnings(trips, fuel).count() == 0
    assert taxi.trip_net_earnings(trips, fuel).count() == 0


def test_latest_trip_versions_tie_rule(spark):
    t = datetime.datetime(2016, 1, 1, 10, 0, 0)
    rows = [
        (1, "d", "M1", None, None, None, 1.0, 10.0, "CRD", t),
        (1, "d", "M1", None, None, None, 1.0, 12.0, "CRD", t),  # same time, greater earnings: wins
        (1, "d", "M1", None, None, None, 1.0, 99.0, "CRD", t - datetime.timedelta(hours=1)),
        (2, None, "M2", "1", None, None, None, None, None, t),
        (2, "x", "M2", "1", None, None, None, None, None, t),  # nulls sort first: "x" wins
        (2, "x", "M2", "1", None, None, None, None, None, t),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {r.trip_id: r for r in taxi.latest_trip_versions(df).collect()}
    assert (got[1].earnings, got[1].versions) == (12.0, 3)
    assert (got[2].dropoff_day, got[2].versions) == ("x", 3)


def test_deduplicated_totals_count_exact_copies_once(spark):
    base = trips_df(spark, [("d", "A", 1.0, 2.0), ("d", "B", 1.0, 2.0)])
    doubled = base.unionByName(base).unionByName(base.limit(1))
    got = as_dict(taxi.daily_totals_deduplicated(doubled))
    assert (got["d"].trips, got["d"].distance) == (2, 2.0)


def test_normalized_days(spark):
    trips = trips_df(
        spark,
        [("2016-01-04", "A", 1.0, 1.0), ("01/04/2016", "A", 1.0, 1.0), (" 2016-01-04 08:00:00", "A", 1.0, 1.0),
         ("2016-02-30", "A", 1.0, 1.0), ("", "A", 1.0, 1.0), (None, "A", 1.0, 1.0)],
    )
    got = taxi.daily_totals_normalized_days(trips).collect()
    assert [(r.date, r.trips) for r in got] == [(datetime.date(2016, 1, 4), 3)]


def test_top_net_earning_days_and_positions(spark):
    rows = [(f"2016-01-{d:02d}", "A", 0.0, float(d % 4)) for d in range(1, 11)]
    fuel = fuel_df(spark, [(f"2016-01-{d:02d}", 1.0, d, 0) for d in range(1, 11)])
    trips = trips_df(spark, rows)
    top = taxi.top_net_earning_days(trips, fuel).orderBy("rank").collect()
    assert [r.day for r in top] == ["2016-01-03", "2016-01-07", "2016-01-02", "2016-01-06", "2016-01-10"]
    pos = taxi.days_by_measures(trips, fuel).orderBy("position").collect()
    assert [r.position for r in pos] == list(range(1, 11))
    keys = [(r.distance, r.earnings, r.price, r.day) for r in pos]
    assert keys == sorted(keys)


def test_daily_total_lines(spark):
    trips = trips_df(spark, [("b", "A", 1e7, 0.125), ("a", "A", None, 2.675), ("c", "A", 21.3, -10.0)])
    got = taxi.daily_total_lines(trips).orderBy("position").collect()
    assert [(r.position, r.line) for r in got] == [(1, "a,,2.68"), (2, "b,1.0E7,0.13"), (3, "c,21.3,-10.0")]


def test_tagged_day_union_keeps_every_row(spark):
    trips = trips_df(spark, GOLDEN_TRIPS)
    fuel = fuel_df(spark, GOLDEN_FUEL + [("2016-01-04", 2.5, 1, 0)])
    out = taxi.tagged_day_union(trips, fuel)
    assert out.count() == 4 + 5
    assert {r.source for r in out.collect()} == {"taxi", "fuel"}


def test_approx_distinct_medallions(spark):
    rows = [("d", f"M{i % 37}", 1.0, 1.0) for i in range(500)] + [("e", "M1", 1.0, 1.0)] * 3
    got = {r.day: r.taxis_est for r in taxi.approx_distinct_medallions_per_day(trips_df(spark, rows)).collect()}
    assert abs(got["d"] - 37) <= 1 and got["e"] == 1


def test_empty_input_gives_empty_results_with_schema(spark):
    trips = spark.createDataFrame([], TRIP_SCHEMA)
    fuel = spark.createDataFrame([], FUEL_SCHEMA)
    for df, cols in [
        (taxi.daily_totals(trips), ["day", "distance", "earnings"]),
        (taxi.daily_net_earnings(trips, fuel), ["day", "net"]),
        (taxi.top_net_earning_days(trips, fuel), ["rank", "day", "net"]),
        (taxi.days_by_measures(trips, fuel), ["day", "distance", "earnings", "price", "position"]),
    ]:
        assert df.columns == cols and df.count() == 0


def test_medallion_top_days_and_payment_codes(spark):
    rows = [(f"2016-01-{d:02d}", "A", 1.0, float(d)) for d in range(1, 9)] + [("2016-01-01", "B", 1.0, None)]
    top = taxi.medallion_top_days(trips_df(spark, rows)).orderBy("medallion", "rank").collect()
    assert [(r.medallion, r.rank, r.day) for r in top] == [("A", i + 1, f"2016-01-{8 - i:02d}") for i in range(5)]
    pay = spark.createDataFrame(
        [(1, "d", "M", None, None, None, 1.0, 1.0, code, T0) for code in ["crd", "CRD", " Csh", None]], TRIP_SCHEMA
    )
    got = {r.payment_type: r.trips for r in taxi.payment_type_totals(pay).collect()}
    assert got == {"CRD": 2, "CSH": 1, None: 1}


def test_normalized_net_earnings_match_across_spellings(spark):
    trips = trips_df(spark, [("2016-01-04", "A", 21.3, 50.0), (" 01/04/2016", "B", 21.3, 50.0), ("2016-01-05", "A", 1.0, 1.0)])
    fuel = fuel_df(spark, [("01/04/2016", 2.0, 1, 0), ("2016-01-04 ", 3.0, 2, 5), ("2016-01-06", 1.0, 3, 0)])
    got = {r.date: r.net for r in taxi.normalized_daily_net_earnings(trips, fuel).collect()}
    assert got == {datetime.date(2016, 1, 4): pytest.approx(100.0 - 3.0 * 2)}
    assert taxi.daily_net_earnings(trips, fuel).count() == 0


def test_weekly_net_earnings_run_on_across_the_year_end(spark):
    trips = trips_df(spark, [("2015-12-31", "A", 21.3, 10.0), ("01/03/2016", "A", 21.3, 20.0), ("2016-01-04", "A", 0.0, 5.0)])
    fuel = fuel_df(spark, [("2015-12-31", 2.0, 1, 0), ("2016-01-03", 3.0, 2, 0), ("01/04/2016", 1.0, 3, 0)])
    got = [tuple(r) for r in taxi.weekly_net_earnings(trips, fuel).orderBy("week_start").collect()]
    assert got == [(datetime.date(2015, 12, 28), 2, pytest.approx(25.0)), (datetime.date(2016, 1, 4), 1, 5.0)]


def test_current_trip_moves_every_column_once(spark):
    plan = taxi.latest_trip_versions(trips_df(spark, [("d", "A", 1.0, 2.0)]))._jdf.queryExecution().optimizedPlan().toString()
    ordered = plan[plan.index("max(struct(") :].split("AS _best")[0]
    assert ordered.count("earnings#") == 1 and ordered.count("received_at#") == 1


def test_restatements_follow_a_trip_that_moves_to_another_date(spark):
    def row(trip, day, earnings, arrived):
        return (trip, day, "m", None, None, None, None, earnings, None, T0 + datetime.timedelta(days=arrived))

    rows = [
        row(1, "2016-01-04", 1e300, 0),
        row(2, "2016-01-04", 3.0, 1),
        row(1, "01/05/2016", 5.0, 2),
        row(2, None, 4.0, 3),
    ]
    trips = spark.createDataFrame(rows + rows, TRIP_SCHEMA)
    got = restatements.daily_totals_restatements(trips).orderBy("date", "arrived_on").collect()
    assert [(r.date.day, r.arrived_on.day, r.trips, r.distance, r.earnings) for r in got] == [
        (4, 10, 1, None, 1e300),
        (4, 11, 2, None, 1e300),
        (4, 12, 1, None, 3.0),
        (4, 13, 0, None, None),
        (5, 12, 1, None, 5.0),
    ]
