"""Judging delivered lines: outcomes, typed rows and quarantine.

The lines below are made up for the tests, with the dirt the feeds carry:
byte-order marks, CR LF endings, headers, tabs, quoted commas, N/A values.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.plans import feeds

LINES = [
    ("trips/a.csv", 1, "\ufefft1,2016-01-04,m,h,p,d,10.5,30.0\r"),
    ("trips/a.csv", 2, "trip_id,day,medallion,hack,pickup,dropoff,distance,earnings"),
    ("trips/a.csv", 3, ""),
    ("trips/a.csv", 4, "\r"),
    ("trips/a.csv", 5, "t2\t2016-01-04\tm\th\tp\td\t1.0\t2.0"),
    ("trips/a.csv", 6, 't3,2016-01-04,"m,x",h,p,d,1.0,2.0'),
    ("trips/a.csv", 7, "t4,2016-01-04,m,h,p,d, 2.5 ,N/A"),
    ("trips/a.csv", 8, "t5,2016-01-05,m,h,p,d,1e1,-3,free text,more"),
    ("trips/b.csv", 1, "t1,2016-01-04,m,h,p,d,10.5,30.0"),
    ("fuel/2016.csv", 1, "Date,State,City,Albany,Buffalo"),
    ("fuel/2016.csv", 2, "2016-01-04,1,2,3,2.5"),
    ("fuel/2016.csv", 3, "2016-01-05,NA,,3,2.25 "),
    ("fuel/2016.csv", 4, "2016-01-04,1,2,3,3.0"),
    ("fuel/2016.csv", 5, "2016-01-06,1,2,3,NA"),
    ("fuel/2016.csv", 6, "2016-01-07,1,2,3,"),
    ("draws/k.csv", 1, "Draw Date,Winning Numbers,Multiplier"),
    ("draws/k.csv", 2, "01/02/2016, 05 09  45\t,2\r"),
    ("draws/k.csv", 3, "01/03/2016,,"),
    ("draws/k.csv", 4, "01/04/2016,5 05 7"),
    ("draws/k.csv", 5, "01/05/2016,5 1234567890"),
    ("draws/k.csv", 6, "01/06/2016"),
]


def lines_df(spark):
    rows = [(f, n, f.split("/")[0], line) for f, n, line in LINES]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, feed string, line string")


def outcomes(spark, feed):
    judged = feeds.judged_lines(feeds.feed_lines(lines_df(spark), feed), feed)
    return {(r.file_name, r.line_no): r.outcome for r in judged.collect()}


def test_trip_outcomes(spark):
    got = outcomes(spark, "trips")
    assert got[("trips/a.csv", 1)] == "good"
    assert got[("trips/a.csv", 2)] == "bad_value"
    assert got[("trips/a.csv", 3)] == "blank"
    assert got[("trips/a.csv", 4)] == "blank"
    assert got[("trips/a.csv", 5)] == "short"
    assert got[("trips/a.csv", 6)] == "bad_value"
    assert got[("trips/a.csv", 7)] == "bad_value"
    assert got[("trips/a.csv", 8)] == "good"


def test_typed_trips_and_totals(spark):
    typed, bad = feeds.load_feed(feeds.feed_lines(lines_df(spark), "trips"), "trips")
    rows = {(r.file_name, r.line_no): r for r in typed.collect()}
    assert set(rows) == {("trips/a.csv", 1), ("trips/a.csv", 8), ("trips/b.csv", 1)}
    assert rows[("trips/a.csv", 8)].distance == 10.0 and rows[("trips/a.csv", 8)].earnings == -3.0
    assert bad.count() == 6
    totals = {r.day: (r.distance, r.earnings) for r in feeds.trip_file_totals(feeds.feed_lines(lines_df(spark), "trips")).collect()}
    assert totals == {"2016-01-04": (21.0, 60.0), "2016-01-05": (10.0, -3.0)}


def test_fuel_last_good_line_wins_and_bad_prices_are_quarantined(spark):
    fuel_lines = feeds.feed_lines(lines_df(spark), "fuel")
    typed, bad = feeds.load_feed(fuel_lines, "fuel")
    rows = {r.line_no: r for r in typed.collect()}
    assert set(rows) == {2, 3, 4}
    assert (rows[3].state, rows[3].city, rows[3].albany, rows[3].buffalo) == (None, None, 3.0, 2.25)
    assert {r.line_no: r.reason for r in bad.collect()} == {1: "bad_value", 5: "bad_value", 6: "bad_value"}
    prices = dict(feeds.fuel_file_prices(fuel_lines).collect())
    assert prices == {"2016-01-04": 3.0, "2016-01-05": 2.25}


def test_draw_outcomes_and_typed_rows(spark):
    got = outcomes(spark, "draws")
    assert got == {
        ("draws/k.csv", 1): "bad_value",
        ("draws/k.csv", 2): "good",
        ("draws/k.csv", 3): "good",
        ("draws/k.csv", 4): "good",
        ("draws/k.csv", 5): "bad_value",
        ("draws/k.csv", 6): "short",
    }
    typed, _ = feeds.load_feed(feeds.feed_lines(lines_df(spark), "draws"), "draws")
    rows = {r.line_no: r for r in typed.collect()}
    assert (rows[2].numbers, rows[2].multiplier, rows[2].token_count) == (" 05 09  45\t", "2", 3)
    assert (rows[4].multiplier, rows[4].token_count) == (None, 3)
    top = feeds.draw_file_top_numbers(feeds.feed_lines(lines_df(spark), "draws")).orderBy("rank").collect()
    assert [(r.number, r.freq) for r in top] == [(5, 2), (5, 1), (7, 1), (9, 1), (45, 1)]


def test_validation_summary_counts_every_line_once(spark):
    summary = feeds.validation_summary(lines_df(spark))
    per_file = {r[0]: r[1] for r in summary.groupBy("file_name").agg(F.sum("lines")).collect()}
    assert per_file == {"trips/a.csv": 8, "trips/b.csv": 1, "fuel/2016.csv": 6, "draws/k.csv": 6}


def test_net_earnings_from_lines(spark):
    df = lines_df(spark)
    net = dict(feeds.files_net_earnings(feeds.feed_lines(df, "trips"), feeds.feed_lines(df, "fuel")).collect())
    assert set(net) == {"2016-01-04", "2016-01-05"}
    assert abs(net["2016-01-04"] - (60.0 - 3.0 * (21.0 / 21.3))) < 1e-9


def test_draw_token_rule_edge_cases(spark):
    cases = [
        ("d, 1 22 333 ", "good"),
        ("d,123456789", "good"),
        ("d,1234567890", "bad_value"),
        ("d,05\u0085", "bad_value"),
        ("d,05x 06", "bad_value"),
        ("d, \t ", "good"),
        ("d,+5", "bad_value"),
    ]
    rows = [("draws/e.csv", i, "draws", line) for i, (line, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, feed string, line string")
    got = {r.line_no: r.outcome for r in feeds.judged_lines(feeds.feed_lines(df, "draws"), "draws").collect()}
    assert got == {i: outcome for i, (_, outcome) in enumerate(cases)}


def test_empty_inputs_give_empty_results_with_schema(spark):
    from tallyline.plans import lottery

    draws = spark.createDataFrame([], "draw_id bigint, game string, numbers string, bonus string")
    assert lottery.token_frequency(draws).columns == ["token", "freq"]
    assert lottery.top_numbers(draws).count() == 0
    assert lottery.number_pair_frequency(draws).count() == 0
    assert lottery.ranked_numbers(draws).count() == 0
    lines = spark.createDataFrame([], "file_name string, line_no bigint, feed string, line string")
    assert feeds.validation_summary(lines).count() == 0
    typed, bad = feeds.load_feed(feeds.feed_lines(lines, "trips"), "trips")
    assert typed.count() == 0 and bad.count() == 0
    assert feeds.draw_file_top_numbers(feeds.feed_lines(lines, "draws")).columns == ["rank", "number", "freq"]
