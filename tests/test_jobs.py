"""Jobs that write text, stages and restartable outputs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tallyline.plans import jobs
from tallyline.sources import sinks

from test_lottery import DRAWS, draws_df
from test_taxi import GOLDEN_FUEL, GOLDEN_TRIPS, fuel_df, trips_df


def text_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_lottery_top_numbers_job_writes_stage_and_lines(spark, scratch):
    top = jobs.lottery_top_numbers_job(draws_df(spark, DRAWS), scratch)
    assert [tuple(r) for r in top.orderBy("rank").collect()][0] == (1, 5, 6)
    assert text_lines(os.path.join(scratch, "top5")) == ["5\t6", "9\t5", "45\t4", "12\t3", "33\t2"]
    counter = sinks.read_stage(spark, scratch, "counter")
    assert counter.count() == 15
    with pytest.raises(FileExistsError):
        jobs.lottery_top_numbers_job(draws_df(spark, DRAWS), scratch)


def test_lottery_top_numbers_job_fails_on_non_integer_token(spark, scratch):
    with pytest.raises(Exception):
        jobs.lottery_top_numbers_job(draws_df(spark, ["05 99999999999"]), scratch)
    assert not os.path.exists(os.path.join(scratch, "top5"))


def test_taxi_jobs_write_comma_separated_lines(spark, scratch):
    jobs.taxi_daily_totals_job(trips_df(spark, GOLDEN_TRIPS), scratch)
    lines = sorted(text_lines(os.path.join(scratch, "totals")))
    assert lines[1:] == ["2016-01-05,42.6,100.5", "2016-01-06,5.0,12.25", "2016-01-08,213.0,10.0"]
    net_root = os.path.join(scratch, "net")
    jobs.taxi_net_earnings_job(trips_df(spark, GOLDEN_TRIPS), fuel_df(spark, GOLDEN_FUEL), net_root)
    assert sorted(text_lines(os.path.join(net_root, "join"))) == [
        "2016-01-04,47.5", "2016-01-05,96.0", "2016-01-08,-10.0"
    ]
    assert sinks.stage_complete(spark, net_root, "aggregate") is not None


def test_resume_redoes_partial_stage_and_reuses_complete_one(spark, scratch):
    trips, fuel = trips_df(spark, GOLDEN_TRIPS), fuel_df(spark, GOLDEN_FUEL)
    whole = sorted(tuple(r) for r in jobs.resumable_net_earnings_job(trips, fuel, os.path.join(scratch, "whole")).collect())

    # A stop in the middle of writing the totals stage: files, no marker.
    root = os.path.join(scratch, "stopped")
    partial = os.path.join(root, "aggregate", "attempt-interrupted")
    trips.limit(1).write.parquet(partial)
    assert sinks.stage_complete(spark, root, "aggregate") is None
    first = sorted(tuple(r) for r in jobs.resumable_net_earnings_job(trips, fuel, root).collect())
    assert first == whole
    done = sinks.stage_complete(spark, root, "aggregate")
    assert done is not None and not done.endswith("attempt-interrupted")

    # A stop after the stages but before the output: stages are reused.
    os.rename(os.path.join(root, "join"), os.path.join(scratch, "moved-join"))
    again = sorted(tuple(r) for r in jobs.resumable_net_earnings_job(trips, fuel, root).collect())
    assert again == whole
    assert sinks.stage_complete(spark, root, "aggregate") == done
    assert sorted(text_lines(os.path.join(root, "join"))) == sorted(text_lines(os.path.join(scratch, "moved-join")))


def test_write_lines_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([("a",)], "line string")
    sinks.write_lines(df, os.path.join(scratch, "out"))
    with pytest.raises(FileExistsError):
        sinks.write_lines(df, os.path.join(scratch, "out"))


def test_load_feed_files_job(spark, scratch):
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    with open(os.path.join(land, "a.csv"), "w", newline="") as fh:
        fh.write("\ufeffd1,2016-01-04,m,h,p,q,1.5,2.5\r\nheader,x\r\n")
    typed = jobs.load_feed_files_job(spark, land, "trips", os.path.join(scratch, "out"))
    assert [(r.line_no, r.trip_id, r.distance) for r in typed.collect()] == [(1, "d1", 1.5)]
    bad = spark.read.parquet(os.path.join(scratch, "out", "quarantine", "trips")).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, "short")]


def test_jobs_refuse_a_root_holding_an_earlier_stage(spark, scratch):
    sinks.write_stage(spark.createDataFrame([("05", 1)], "token string, freq bigint"), scratch, "counter")
    with pytest.raises(FileExistsError):
        jobs.lottery_top_numbers_job(draws_df(spark, DRAWS), scratch)
    assert not os.path.exists(os.path.join(scratch, "top5"))


def test_command_line_runs_a_job(spark, scratch, sf0001):
    from tallyline import cli

    out = os.path.join(scratch, "top5")
    assert cli.main(["lottery-top5", "--tables", sf0001, "--out", out]) == 0
    assert len(text_lines(os.path.join(out, "top5"))) == 5
    net = os.path.join(scratch, "net")
    assert cli.main(["net-earnings", "--tables", sf0001, "--out", net, "--resume"]) == 0
    assert cli.main(["net-earnings", "--tables", sf0001, "--out", net, "--resume"]) == 0
    with pytest.raises(FileExistsError):
        cli.main(["net-earnings", "--tables", sf0001, "--out", net])


def test_resume_after_a_stop_while_writing_the_output(spark, scratch):
    trips, fuel = trips_df(spark, GOLDEN_TRIPS), fuel_df(spark, GOLDEN_FUEL)
    root = os.path.join(scratch, "r")
    jobs.resumable_net_earnings_job(trips, fuel, root)
    whole = sorted(text_lines(os.path.join(root, "join")))
    # A stop while the output was written: a half-written scratch folder and no output.
    os.rename(os.path.join(root, "join"), os.path.join(root, "join.writing-stopped"))
    with open(os.path.join(root, "join.writing-stopped", "part-99999.txt"), "w") as fh:
        fh.write("partial\n")
    assert not os.path.exists(os.path.join(root, "join"))
    jobs.resumable_net_earnings_job(trips, fuel, root)
    assert sorted(text_lines(os.path.join(root, "join"))) == whole


def test_daily_totals_job_can_sort_its_lines(spark, scratch):
    trips = trips_df(spark, GOLDEN_TRIPS).repartition(3)
    jobs.taxi_daily_totals_job(trips, scratch, sort_by_day=True)
    lines = text_lines(os.path.join(scratch, "totals"))
    assert [line.split(",")[0] for line in lines] == ["2016-01-04", "2016-01-05", "2016-01-06", "2016-01-08"]


GOLDEN_TRIP_FILE = """t1,2016-01-04,x,x,x,x,10.65,30.0
t2,2016-01-04,x,x,x,x,10.65,20.0
t3,2016-01-05,x,x,x,x,42.6,100.5
t4,2016-01-06,x,x,x,x,5.0,12.25
t5,2016-01-08,x,x,x,x,213.0,10.0
"""
GOLDEN_FUEL_FILE = """2016-01-04,x,x,x,2.5
2016-01-05,x,x,x,2.25
2016-01-07,x,x,x,2.75
2016-01-08,x,x,x,2.0
"""
GOLDEN_DRAW_FILE = "\n".join(
    f"01/{d:02d}/2016,{n},2" for d, n in enumerate(DRAWS, start=2)
) + "\n"


def test_golden_files_end_to_end(spark, scratch):
    # Made-up delivered files in the three layouts.
    for feed, text in (("trips", GOLDEN_TRIP_FILE), ("fuel", GOLDEN_FUEL_FILE), ("draws", GOLDEN_DRAW_FILE)):
        os.makedirs(os.path.join(scratch, "in", feed))
        with open(os.path.join(scratch, "in", feed, "part.csv"), "w", newline="") as fh:
            fh.write(text)
    root = os.path.join(scratch, "out")
    net = jobs.trip_fuel_files_net_earnings_job(
        spark, os.path.join(scratch, "in", "trips"), os.path.join(scratch, "in", "fuel"), root
    )
    got = {r.day: r.net for r in net.collect()}
    assert got == {"2016-01-04": pytest.approx(47.5), "2016-01-05": pytest.approx(96.0), "2016-01-08": pytest.approx(-10.0)}
    assert sorted(text_lines(os.path.join(root, "join"))) == ["2016-01-04,47.5", "2016-01-05,96.0", "2016-01-08,-10.0"]
    top = jobs.draw_files_top_numbers_job(spark, os.path.join(scratch, "in", "draws"), os.path.join(scratch, "top"))
    assert [(r.number, r.freq) for r in top.orderBy("rank").collect()] == [(5, 6), (9, 5), (45, 4), (12, 3), (33, 2)]
    assert text_lines(os.path.join(scratch, "top", "top5")) == ["5\t6", "9\t5", "45\t4", "12\t3", "33\t2"]


def test_sorted_total_lines_are_read_back_in_day_order(spark, scratch):
    # Made-up trips: a day with a comma, an empty day and one without measures.
    trips = spark.createDataFrame(
        [("b", 1.0, 2.0), ("a,c", 1.5, None), ("", 3.0, 4.0), (" b", None, None), (None, 1.0, 1.0), ("b", 1.0, 2.0)],
        "dropoff_day string, distance double, earnings double",
    )
    got = jobs.sorted_total_lines_job(trips, os.path.join(scratch, "out")).orderBy("position").collect()
    assert [tuple(r) for r in got] == [
        (1, "", 3.0, 4.0), (2, " b", None, None), (3, "a,c", 1.5, None), (4, "b", 2.0, 4.0)
    ]


def test_command_line_runs_the_reports_on_text_files(spark, scratch):
    from tallyline import cli

    # Made-up feeds of a few lines.
    feeds = {
        "draws": "01/02/2016,05 09 45,2\n01/03/2016,05 09,2\n",
        "trips": "t,2016-01-04,m,h,p,q,21.3,30.0\nt,2016-01-04,m,h,p,q,0,20.0\n",
        "fuel": "2016-01-04,1,2,3,2.5\n",
    }
    for name, text in feeds.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "a.csv"), "w") as fh:
            fh.write(text)
    trips, out = os.path.join(scratch, "trips"), os.path.join(scratch, "out")
    assert cli.main(["lottery-top5", "--files", os.path.join(scratch, "draws"), "--out", out + "/top"]) == 0
    assert text_lines(out + "/top/top5") == ["5\t2", "9\t2", "45\t1"]
    assert cli.main(["daily-totals", "--files", trips, "--out", out + "/totals", "--sorted"]) == 0
    assert text_lines(out + "/totals/totals") == ["2016-01-04,21.3,50.0"]
    fuel = os.path.join(scratch, "fuel")
    assert cli.main(["net-earnings", "--files", trips, "--fuel-files", fuel, "--out", out + "/net"]) == 0
    assert text_lines(out + "/net/join") == ["2016-01-04,47.5"]


def test_command_line_loads_delivered_files(spark, scratch):
    from tallyline import cli

    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    # Made-up fuel file: a header, a good line and a line without a price.
    with open(os.path.join(land, "2016.csv"), "w", newline="") as fh:
        fh.write("Date,State,City,Albany,Buffalo\n2016-01-04,1,2,3,2.5\n2016-01-05,1,2,3,NA\n")
    out = os.path.join(scratch, "out")
    assert cli.main(["load-files", "--feed", "fuel", "--files", land, "--out", out]) == 0
    typed = spark.read.parquet(os.path.join(out, "typed", "fuel")).collect()
    assert [(r.line_no, r.buffalo) for r in typed] == [(2, 2.5)]
    bad = sorted(r.line_no for r in spark.read.parquet(os.path.join(out, "quarantine", "fuel")).collect())
    assert bad == [1, 3]


def test_clean_trip_table_outputs_or_sets_aside_every_trip(spark, scratch):
    # Made-up trips: a plain day, a day only in dropoff_at, a reset clock and no day at all.
    noon = "2016-01-05 12:00:00"
    days = [("01/04/2016", None), ("1970-01-01", noon), ("1970-01-01", None), ("", None)]
    trips = trips_df(spark, [(day, "A", 1.0, 2.0) for day, _ in days]).withColumn(
        "dropoff_at", F.when(F.col("trip_id") == 1, noon).cast("timestamp_ntz")
    )
    out = os.path.join(scratch, "out")
    got = {r.trip_id: str(r.trip_date) for r in jobs.clean_trip_table_job(trips.union(trips), out).collect()}
    assert got == {0: "2016-01-04", 1: "2016-01-05"}
    aside = spark.read.parquet(os.path.join(out, "quarantine", "undated")).collect()
    assert {r.trip_id: r.reason for r in aside} == {2: "reset_clock", 3: "no_date"}
    assert os.path.isdir(os.path.join(out, "trips", "trip_date=2016-01-04"))


def test_repair_adds_each_line_once_and_leaves_the_rest_set_aside(spark, scratch):
    from tallyline import cli

    # Lines made up for the test.
    lines = [
        "a,2016-01-04,m,h,p,d,1.5,2.5",
        "b\t2016-01-04\tm\th\tp\td\t1.0\t$2.0",
        'c,2016-01-04,"m,x",h,p,d, $3.0 ,4.0',
        'd,2016-01-04,m,h,p,d,"1.0,2.0',
        "e,2016-01-04,m,h,p,d,$$1.0,2.0",
        "f,2016-01-04",
        "",
    ]
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    with open(os.path.join(landing, "trips.csv"), "w") as file:
        file.write("\n".join(lines) + "\n")
    out = os.path.join(scratch, "out")
    jobs.load_feed_files_job(spark, landing, "trips", out)
    for _ in range(2):
        repaired = jobs.repair_trip_lines_job(spark, out).orderBy("line_no").collect()
        assert [(r.line_no, r.trip_id, r.medallion, r.distance, r.earnings) for r in repaired] == [
            (2, "b", "m", 1.0, 2.0),
            (3, "c", "m,x", 3.0, 4.0),
        ]
        assert sorted(r.line_no for r in spark.read.parquet(out + "/typed/trips").collect()) == [1, 2, 3]
        left = {r.line_no: r.reason for r in jobs.quarantined_lines(spark, out, "trips").collect()}
        assert left == {4: "bad_value", 5: "bad_value", 6: "short", 7: "blank"}
    assert cli.main(["repair-trips", "--out", out]) == 0
    assert spark.read.parquet(out + "/typed/trips").count() == 3


def test_command_line_sorts_net_earnings_of_files(spark, scratch):
    from tallyline import cli

    # Made-up trip and fuel files.
    trips, fuel, out = (os.path.join(scratch, p) for p in ("trips", "fuel", "out"))
    os.makedirs(trips)
    os.makedirs(fuel)
    days = [f"2016-01-{d:02d}" for d in range(1, 29)]
    with open(os.path.join(trips, "a.csv"), "w") as fh:
        fh.writelines(f"t,{day},m,h,p,q,21.3,5.0\n" for day in reversed(days))
    with open(os.path.join(fuel, "2016.csv"), "w") as fh:
        fh.writelines(f"{day},1,2,3,2.0\n" for day in days)
    assert cli.main(["net-earnings", "--files", trips, "--fuel-files", fuel, "--out", out, "--sorted"]) == 0
    parts = sorted(n for n in os.listdir(os.path.join(out, "join")) if n.startswith("part-"))
    lines = [line for n in parts for line in open(os.path.join(out, "join", n)).read().split()]
    assert lines == [f"{day},3.0" for day in days]
    with pytest.raises(SystemExit):
        cli.main(["net-earnings", "--files", trips, "--fuel-files", fuel, "--out", out, "--resume"])
