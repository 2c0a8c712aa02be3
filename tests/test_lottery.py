"""Lottery reports on small draws built here, including odd rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest

from tallyline.plans import lottery

# Draw results made up for the tests.
DRAWS = [
    "05 09 45 12 33",
    "05 09 45 12 07",
    "05 09 45 21 33",
    "05 09 18 12 40",
    "05 02 45 27 51",
    "05 09 14 36 58",
]
SCHEMA = "draw_id bigint, game string, numbers string, bonus string"


def draws_df(spark, numbers, game="G"):
    rows = [(i, game, n, None) for i, n in enumerate(numbers)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_frequency_golden(spark):
    got = dict(lottery.token_frequency(draws_df(spark, DRAWS)).collect())
    assert got["05"] == 6 and got["09"] == 5 and got["45"] == 4 and got["12"] == 3
    assert len(got) == 15 and sum(got.values()) == 30


def test_top_numbers_golden_order(spark):
    rows = lottery.top_numbers(draws_df(spark, DRAWS)).orderBy("rank").collect()
    assert [(r.rank, r.number, r.freq) for r in rows] == [
        (1, 5, 6), (2, 9, 5), (3, 45, 4), (4, 12, 3), (5, 33, 2)
    ]


def test_top_numbers_unchanged_by_partitioning(spark):
    df = draws_df(spark, DRAWS * 7)
    a = lottery.top_numbers(df).orderBy("rank").collect()
    b = lottery.top_numbers(df.repartition(6)).orderBy("rank").collect()
    assert a == b


def test_tie_at_cut_goes_to_smaller_numbers(spark):
    rows = lottery.top_numbers(draws_df(spark, ["10 09 08 07 06 05"])).orderBy("rank").collect()
    assert [r.number for r in rows] == [5, 6, 7, 8, 9]


def test_zero_padding_counts_apart_and_fewer_than_k(spark):
    rows = lottery.top_numbers(draws_df(spark, ["05 5 05"])).orderBy("rank").collect()
    assert [(r.number, r.freq) for r in rows] == [(5, 2), (5, 1)]


def test_non_numeric_token_counts_but_fails_ranking(spark):
    df = draws_df(spark, ["Winning Numbers 05"])
    assert lottery.token_frequency(df).count() == 3
    with pytest.raises(Exception):
        lottery.top_numbers(df).collect()


def test_odd_rows_give_no_empty_tokens(spark):
    df = draws_df(spark, ["  05\t\t09 ", "", None, "05  5"])
    got = dict(lottery.token_frequency(df).collect())
    assert got == {"05": 2, "09": 1, "5": 1}


def test_ranked_numbers_positions_follow_the_order(spark):
    numbers = DRAWS + ["5 05 7", "33 33"]
    got = lottery.ranked_numbers(draws_df(spark, numbers).repartition(4)).collect()
    counts = Counter(t for n in numbers for t in re.findall(r"[^ \t\n\r\f]+", n))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], int(kv[0]), kv[0]))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, len(expected) + 1))
    assert [(r.token, r.freq) for r in by_pos] == expected


def test_explode_numbers_positions(spark):
    rows = lottery.explode_numbers(draws_df(spark, ["07 5 05", None, ""])).collect()
    assert [(r.draw_id, r.position, r.token, r.number) for r in rows] == [
        (0, 1, "07", 7), (0, 2, "5", 5), (0, 3, "05", 5)
    ]


def brute_pairs(rows):
    out = Counter()
    for game, numbers in rows:
        nums = sorted({int(t) for t in re.findall(r"[^ \t\n\r\f]+", numbers or "")})
        for a, b in itertools.combinations(nums, 2):
            out[(game, a, b)] += 1
    return out


def test_number_pair_frequency_matches_brute_force(spark):
    rows = [("A", "01 02 03"), ("A", "03 02 01"), ("A", "5 05 6"), ("B", "07"), ("B", None), ("B", "07 08 09 10")]
    df = spark.createDataFrame([(i, g, n, None) for i, (g, n) in enumerate(rows)], SCHEMA)
    got = {(r.game, r.low, r.high): r.freq for r in lottery.number_pair_frequency(df).collect()}
    assert got == dict(brute_pairs(rows))


def test_padding_conflicts(spark):
    got = lottery.padding_conflicts(draws_df(spark, ["05 5 07", "005 07", "09"])).collect()
    assert [(r.number, list(r.spellings), r.freq) for r in got] == [(5, ["005", "05", "5"], 3)]


def test_top_numbers_by_game(spark):
    df = draws_df(spark, DRAWS, "A").unionByName(draws_df(spark, ["01 02", "02"], "B"))
    got = lottery.top_numbers_by_game(df).orderBy("game", "rank").collect()
    assert [(r.game, r.rank, r.number, r.freq) for r in got][-2:] == [("B", 1, 2, 2), ("B", 2, 1, 1)]
    assert sum(1 for r in got if r.game == "A") == 5


def test_bonus_frequency_ignores_null_bonus(spark):
    rows = [(1, "M", "01", "07"), (2, "M", "01", "07"), (3, "M", "02", None), (4, "K", "03", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in lottery.bonus_frequency(df).collect()] == [("M", "07", 2)]


def test_approx_top_numbers_error_bound(spark):
    # A skewed made-up token stream: a few heavy tokens and a long tail.
    numbers = []
    for i in range(3000):
        heavy = ["01", "02", "03", "04", "05", "06"][i % 6 : i % 6 + 1] * (1 + i % 3)
        tail = [f"{10 + (i * 7919) % 5000:04d}"]
        numbers.append(" ".join(heavy + tail))
    df = draws_df(spark, numbers).repartition(5)
    exact = dict(lottery.token_frequency(df).collect())
    n = sum(exact.values())
    got = lottery.approx_top_numbers(df, capacity=50).collect()
    for r in got:
        assert exact[r.token] - n / 51 <= r.freq_est <= exact[r.token]
    fifth = sorted(exact.values(), reverse=True)[4]
    must = {t for t, f in exact.items() if f > fifth + 2 * n / 51}
    assert must <= {r.token for r in got}


def test_approx_top_numbers_keeps_five_rows_when_every_token_is_rare(spark):
    # Made-up draws: 600 distinct tokens, each drawn once, more than the counters.
    numbers = [" ".join(f"{100 + 3 * i + j}" for j in range(3)) for i in range(200)]
    df = draws_df(spark, numbers).repartition(2)
    got = lottery.approx_top_numbers(df, capacity=50).collect()
    assert len(got) == 5
    n = 600
    for r in got:
        assert 1 - n / 51 <= r.freq_est <= 1


def test_pairs_fail_on_non_integer_token_without_ansi_mode(spark):
    df = draws_df(spark, ["01 02", "03 x4"])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="32-bit integer"):
            lottery.number_pair_frequency(df).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
