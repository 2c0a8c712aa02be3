"""Trips at the same time, and how trips spread, on made-up trips."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from statistics import median

from tallyline.plans import concurrency, distributions

DAY = datetime.datetime(2016, 3, 12, 20)
SCHEMA = "trip_id long, medallion string, hack_license string, pickup_at timestamp_ntz, dropoff_at timestamp_ntz"


def made_up_trips(count=400):
    """Trips from seconds to years long; one taxi drives a third of them."""
    pick, rows = random.Random(8), []
    for i in range(count):
        start = DAY + datetime.timedelta(seconds=pick.randrange(5 * 86_400), microseconds=pick.choice([0, 0, 250_000]))
        length = datetime.timedelta(seconds=pick.choice([1, 60, 600, 600, 3600, 5 * 3600, 80 * 3600, 3_000_000, 60_000_000]))
        taxi = "T0" if pick.random() < 0.3 else f"T{pick.randrange(40)}"
        rows.append((pick.getrandbits(60), taxi, pick.choice([None, f"D{pick.randrange(30)}"]), start, start + length))
    # One trip begins at the moment another ends.
    return rows + [(1, "X", None, DAY, DAY + datetime.timedelta(hours=1)), (2, "X", None, DAY + datetime.timedelta(hours=1), DAY + datetime.timedelta(hours=2))]


def test_overlaps_equal_a_search_of_all_pairs(spark):
    rows = made_up_trips()
    expected = []
    for a in rows:
        for b in rows:
            taxi, driver = a[1] == b[1], a[2] is not None and a[2] == b[2]
            if a[0] < b[0] and (taxi or driver) and a[3] < b[4] and b[3] < a[4]:
                expected.append((a[0], b[0], taxi, driver, (min(a[4], b[4]) - max(a[3], b[3])).total_seconds()))
    got = concurrency.overlapping_trips(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert concurrency.overlapping_trips(spark.createDataFrame([], SCHEMA)).count() == 0


def test_busiest_minute_equals_a_count_of_every_minute(spark):
    rows = [r for r in made_up_trips() if r[4] - r[3] < datetime.timedelta(days=5)]
    under_way = defaultdict(set)
    for _, taxi, _, start, end in rows:
        minute = start.replace(second=0, microsecond=0)
        while minute < end:
            under_way[minute].add(taxi)
            minute += datetime.timedelta(minutes=1)
    expected = {}
    for minute in sorted(under_way):
        best = expected.get(minute.date())
        if not best or len(under_way[minute]) > best[1]:
            expected[minute.date()] = (minute, len(under_way[minute]))
    got = concurrency.busiest_minute_per_day(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.date: (r.minute, r.taxis) for r in got} == expected and len(got) == len(expected)


def spread_trips(spark):
    pick = random.Random(5)
    rows = []
    for i in range(30_000):
        day = datetime.date(2016, 2, 27) + datetime.timedelta(days=0 if pick.random() < 0.5 else pick.randrange(9))
        rows.append((day, f"T{pick.randrange(3000)}", pick.choice([None, 0.0, -5.0, pick.gauss(10, 5), 1e12]), pick.expovariate(0.1)))
    rows += [(datetime.date(2016, 5, 1), "T1", None, None), (datetime.date(2016, 5, 2), "T1", 1.0, None), (datetime.date(2016, 5, 2), "T1", 4.0, 7.0)]
    return rows, spark.createDataFrame(rows, "trip_date date, medallion string, distance double, earnings double").repartition(7)


def test_medians_of_many_different_values_are_exact(spark):
    rows, trips = spread_trips(spark)
    days = defaultdict(lambda: ([], [], []))
    for day, _, *measures in rows:
        days[day][2].append(1)
        for values, x in zip(days[day], measures):
            values.extend([x] * (x is not None))
    expected = {d: (len(n), *(median(v) if v else None for v in (a, b))) for d, (a, b, n) in days.items()}
    assert {r.trip_date: tuple(r)[1:] for r in distributions.exact_daily_medians(trips).collect()} == expected


def test_weekly_quantiles_keep_their_rank_error(spark):
    rows, trips = spread_trips(spark)
    weeks = defaultdict(list)
    for day, *_, earnings in rows:
        if earnings is not None:
            weeks[day - datetime.timedelta(days=day.weekday())].append(earnings)
    got = distributions.weekly_earning_quantiles(distributions.daily_earning_sketches(trips)).collect()
    assert {r.week_start: r.trips for r in got} == {w: len(v) for w, v in weeks.items()}
    for r in got:
        values = weeks[r.week_start]
        assert min(values) <= r.p10 <= r.p50 <= r.p90 <= r.p99 <= max(values)
        for name, q in distributions.QUANTILES.items():
            assert sum(v < r[name] for v in values) <= (q + 0.01) * len(values)
            assert sum(v <= r[name] for v in values) >= (q - 0.01) * len(values)


def test_taxis_of_both_days_are_close_to_exact_sets(spark):
    rows, trips = spread_trips(spark)
    days = defaultdict(set)
    for day, medallion, *_ in rows:
        days[day].add(medallion)
    got = distributions.taxis_active_on_both_days(distributions.daily_taxi_sketches(trips)).collect()
    later = [(d, n) for d in days for n in range(1, 29) if d + datetime.timedelta(days=n) in days]
    assert sorted((r.date, r.days_later) for r in got) == sorted(later)
    for r in got:
        a, b = days[r.date], days[r.date + datetime.timedelta(days=r.days_later)]
        assert abs(r.taxis_est - len(a & b)) <= 0.05 * len(a | b)


def test_levels_of_an_empty_table_have_no_rows(spark):
    empty = spark.createDataFrame([], "trip_date date, payment_type string, distance double, earnings double")
    assert distributions.totals_by_every_level(empty).count() == 0


def test_levels_add_up(spark, odd_dir):
    got = distributions.query_totals_by_every_level(spark, odd_dir).groupBy("level").sum("trips").collect()
    assert len({r[1] for r in got}) == 1 and {r[0] for r in got} == set(distributions.LEVELS)
