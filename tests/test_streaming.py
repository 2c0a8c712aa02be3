"""Streaming tables: landings in several steps, restarts, replays, upserts."""

from __future__ import annotations

import datetime
import os

import pytest

from tallyline.plans import taxi, upserts
from tallyline.streaming import queries as S

from test_taxi import TRIP_SCHEMA


# Trip rows made up for the tests: repeated trip ids, null days and null distances.
def trip_rows(n, start=0):
    t = datetime.datetime(2016, 1, 1)
    return [
        (
            i % 7,
            f"2016-01-{1 + i % 5:02d}" if i % 11 else None,
            f"M{i % 3}",
            None,
            t + datetime.timedelta(hours=i),
            t + datetime.timedelta(hours=i, minutes=10),
            float(i % 4) if i % 13 else None,
            float(i),
            "CRD",
            t + datetime.timedelta(days=i % 9, seconds=i),
        )
        for i in range(start, start + n)
    ]


def land(spark, rows, folder):
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(folder)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_watermarked_totals_drop_records_after_their_day_closed(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    t = datetime.datetime(2016, 1, 1, 12)
    def row(i, when):
        return (i, "x", "M", None, None, when, 1.0, 1.0, "CRD", when)
    land(spark, [row(1, t), row(2, t + datetime.timedelta(days=5))], os.path.join(landing, "a"))
    S.run_watermarked_totals(spark, landing, table, ckpt, delay="1 day")
    land(spark, [row(3, t), row(4, t + datetime.timedelta(days=9))], os.path.join(landing, "b"))
    got = {r.day: r.trips for r in S.run_watermarked_totals(spark, landing, table, ckpt, delay="1 day").collect()}
    assert got[datetime.date(2016, 1, 1)] == 1


def test_upsert_of_an_input_again_in_other_parts_changes_nothing(spark, scratch):
    rows = trip_rows(60) + trip_rows(5)
    whole = spark.createDataFrame(rows, TRIP_SCHEMA)
    expected = sorted_rows(taxi.latest_trip_versions(whole))
    assert sorted_rows(upserts.upsert_trips(whole, scratch, "january")) == expected
    parts = [spark.createDataFrame(part, TRIP_SCHEMA) for part in (rows[40:], rows[:40])]
    for part in parts:
        got = upserts.upsert_trips(part, scratch, "january", run_id="second")
        assert sorted_rows(got) == expected
    again = upserts.upsert_trips(parts[1], scratch, "february")
    assert sorted_rows(again) == sorted_rows(taxi.latest_trip_versions(whole.union(parts[1])))
    assert sorted_rows(upserts.current_trips(spark, scratch)) == sorted_rows(again)


def test_upsert_in_parts_equals_one_run(spark, scratch):
    rows = trip_rows(60)
    for part in (rows[30:], rows[:30]):
        got = upserts.upsert_trips(spark.createDataFrame(part, TRIP_SCHEMA), scratch, "january", run_id="first")
    assert sorted_rows(got) == sorted_rows(taxi.latest_trip_versions(spark.createDataFrame(rows, TRIP_SCHEMA)))


def forget_last_commit(ckpt):
    """What a stop between the table's commit and the stream's leaves behind."""
    commits = sorted((n for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(path := os.path.join(ckpt, "commits", name)):
            os.remove(path)


def test_watermarked_day_is_the_meters_in_any_time_zone(spark, scratch):
    t = datetime.datetime(2016, 1, 5, 12)
    rows = [(i, "x", "M", None, None, t + datetime.timedelta(days=9 * i), 1.0, 1.0, "CRD", t) for i in range(2)]
    land(spark, rows, os.path.join(scratch, "landing"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = os.path.join(scratch, zone.replace("/", "-"))
            got = S.run_watermarked_totals(spark, os.path.join(scratch, "landing"), out, out + "-ckpt", delay="1 day")
            assert [r.day for r in got.collect()] == [datetime.date(2016, 1, 5)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
