"""Column functions: tokens, line cleaning, number checks, dates, rendering."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyline.functions import (
    normalized_day,
    token_number,
    tokenize,
)


def test_tokenize_never_gives_empty_tokens(spark):
    df = spark.createDataFrame(
        [("05 09  45\t12 ",), (" \t\n",), ("",), (None,), ("5\r\n05\f7",)], "s string"
    )
    got = [r[0] for r in df.select(tokenize("s")).collect()]
    assert got == [["05", "09", "45", "12"], [], [], None, ["5", "05", "7"]]


def test_token_number_reads_padding_and_fails_on_overflow(spark):
    df = spark.createDataFrame([("05",), ("5",), ("000000007",)], "t string")
    assert [r[0] for r in df.select(token_number("t")).collect()] == [5, 5, 7]
    big = spark.createDataFrame([("12345678901",)], "t string")
    with pytest.raises(Exception):
        big.select(token_number("t")).collect()


def test_normalized_day_accepts_three_spellings_of_real_dates(spark):
    rows = [
        ("2016-01-04",),
        ("01/04/2016",),
        (" 2016-01-04 10:11:12 ",),
        ("2015-02-30",),
        ("2016-1-4",),
        ("1970-01-01",),
        ("",),
        (None,),
        ("2016-01-04T10:11:12",),
        ("2016-01-04\u0085",),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(normalized_day("s")).collect()]
    d = datetime.date(2016, 1, 4)
    assert got == [d, d, d, None, None, datetime.date(1970, 1, 1), None, None, None, None]


def test_token_number_fails_without_ansi_mode_too(spark):
    big = spark.createDataFrame([("12345678901",), ("x",)], "t string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for row in ("12345678901", "x"):
            with pytest.raises(Exception, match="32-bit integer"):
                big.where(F.col("t") == row).select(token_number("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
