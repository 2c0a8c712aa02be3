"""Physical plans: pruned scans, bounded top-k, broadcast lookups, no Python rows."""

from __future__ import annotations

import os

from conftest import data_dir
from tallyline.plans import feeds, lottery, taxi


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root():
    return os.path.join(data_dir(), "sf0.001")


def test_scan_reads_only_needed_columns(spark):
    text = plan(taxi.query_daily_totals(spark, root()))
    assert "ReadSchema: struct<dropoff_day:string,distance:double,earnings:double>" in text
    assert "PushedFilters: [IsNotNull(dropoff_day)]" in text


def test_top_numbers_use_bounded_top_k(spark):
    text = plan(lottery.query_top_numbers(spark, root()))
    assert "TakeOrderedAndProject" in text


def test_top_per_game_limits_groups_before_the_shuffle(spark):
    text = plan(lottery.query_top_numbers_by_game(spark, root()))
    assert "WindowGroupLimit" in text


def test_small_price_table_is_broadcast(spark):
    text = plan(taxi.query_trip_net_earnings(spark, root()))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_no_python_row_evaluation(spark):
    for df in [
        taxi.query_daily_net_earnings(spark, root()),
        taxi.query_latest_trip_versions(spark, root()),
        lottery.query_number_pair_frequency(spark, root()),
        feeds.query_validation_summary(spark, root()),
    ]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "PythonUDF" not in text


def test_partial_aggregation_before_shuffle(spark):
    text = plan(taxi.query_medallion_daily_totals(spark, root()))
    assert "partial_sum" in text and "partial_count" in text
