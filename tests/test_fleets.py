"""Fleets, the published trip table and the fuel comparison, on small made-up rows."""

from __future__ import annotations

import datetime
import os
import random

import duckdb
import pytest

from tallyline.plans import fleets, publishing, reconciliation

DAY = datetime.date(2016, 3, 12)
SCHEMA = "medallion string, hack_license string, trip_date date, distance double, earnings double, payment_type string"


def made_up_trips():
    """Few regular drivers per taxi, chains between taxis, and one driver of a third of them."""
    pick, rows = random.Random(2), []
    for _ in range(700):
        taxi = pick.randrange(90)
        driver = pick.choice(["D0", None, f"D{taxi // 3}", f"D{pick.randrange(200)}"]) if taxi < 30 else f"D{taxi // 2}"
        rows.append((f"T{taxi}", driver, DAY + datetime.timedelta(pick.randrange(4)), 1.5, 9.0, "CSH"))
    return rows


def test_fleets_equal_merging_taxis_driver_by_driver(spark):
    rows, days = made_up_trips(), {}
    for taxi, driver, day, *_ in rows:
        if driver:
            days.setdefault((taxi, driver), set()).add(day)
    group = {taxi: {taxi} for taxi, _ in days}
    for taxi, driver in days:
        for other, same in days:
            if driver == same and min(len(days[taxi, driver]), len(days[other, same])) > 1 and other not in group[taxi]:
                merged = group[taxi] | group[other]
                group.update(dict.fromkeys(merged, merged))
    got = fleets.taxis_sharing_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((t, min(g), len(g)) for t, g in group.items())
    assert fleets.taxis_sharing_drivers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_published_trips_link_taxis_without_naming_them(spark, tmp_path):
    rows = made_up_trips()
    trips = spark.createDataFrame(rows, SCHEMA)
    first, again, other = (
        publishing.publish_trip_table_job(part, secret, str(tmp_path / name)).collect()
        for part, secret, name in [(trips, "made up", "a"), (trips.where("medallion < 'T4'"), "made up", "b"), (trips, "x", "c")]
    )
    assert len(first) == len(rows) and {r.taxi for r in again} < {r.taxi for r in first}
    assert len({r.taxi for r in first}) == len({r[0] for r in rows})
    assert len({r.driver for r in first}) == len({r[1] for r in rows}) and None in {r.driver for r in first}
    assert not {r.taxi for r in first} & {r.taxi for r in other}
    with pytest.raises(ValueError):
        publishing.publish_trip_table_job(trips, "", str(tmp_path / "d"))
    with pytest.raises(FileExistsError):
        publishing.publish_trip_table_job(trips, "made up", str(tmp_path / "a"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fuel_comparison_equals_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    for table in ("source_lines", "fuel_prices", "taxi_trips"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    expected = con.execute(reconciliation.FUEL_FEED_RECONCILIATION_SQL).fetchall()
    got = {r.date: tuple(r) for r in reconciliation.query_fuel_feed_reconciliation(spark, root).collect()}
    assert len(got) == len(expected) > 0
    for row in expected:
        assert got[row[0]][:4] == row[:4] and got[row[0]][4] == pytest.approx(row[4])
