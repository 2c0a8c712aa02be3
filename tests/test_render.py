"""Rendered text lines against an independent Python rendering of DuckDB totals."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import data_dir
from tallyline.plans import taxi


def jvm_text(x: float | None) -> str:
    """Shortest round-trip digits in the JVM's layout (plain or d.dddE±n)."""
    if x is None:
        return ""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    d = Decimal(repr(x))
    if 1e-3 <= abs(x) < 1e7:
        text = format(d, "f")
        return text if "." in text else text + ".0"
    sign, digits, exp = d.normalize().as_tuple()
    ds = "".join(map(str, digits))
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(len(ds) - 1 + exp)


def half_away(x: float | None) -> float | None:
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_total_lines_match_python_rendering(spark, folder):
    root = os.path.join(data_dir(), folder)
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_trips AS SELECT * FROM read_parquet('{root}/taxi_trips.parquet')")
    totals = con.execute(taxi.DAILY_TOTALS_SQL).fetchall()
    expected = {
        day: f"{day},{jvm_text(half_away(dist))},{jvm_text(half_away(earn))}" for day, dist, earn in totals
    }
    got = taxi.query_daily_total_lines(spark, root).collect()
    assert {r.day: r.line for r in got} == expected
    ordered = sorted(got, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(got) + 1))
    assert [r.day.encode() for r in ordered] == sorted(r.day.encode() for r in got)


def test_written_totals_round_trip(spark, sf001):
    from tallyline.plans import jobs

    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_trips AS SELECT * FROM read_parquet('{sf001}/taxi_trips.parquet')")
    totals = con.execute(taxi.DAILY_TOTALS_SQL).fetchall()
    lines = {r.line for r in jobs.query_written_total_lines(spark, sf001).collect()}
    assert len(lines) == len(totals)
    parsed = {}
    for line in lines:
        day, dist, earn = line.rsplit(",", 2)
        parsed[day] = (float(dist) if dist else None, float(earn) if earn else None)
    for day, dist, earn in totals:
        got = parsed[day]
        for g, e in zip(got, (dist, earn)):
            assert (g is None and e is None) or abs(g - e) <= 1e-9 * max(1.0, abs(e))
