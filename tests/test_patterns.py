"""Frequent number sets and earning levels against searches of everything, on made-up rows."""

from __future__ import annotations

import datetime
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyline.plans import earning_levels, lottery, number_sets


def test_frequent_sets_equal_a_count_of_all_sets(spark):
    pick = random.Random(3)
    usual = [4, 9, 17, 23, 30, 31]
    rows = []
    for i in range(150):
        numbers = {*pick.sample(usual, pick.randrange(7)), *pick.sample(range(1, 40), 3)}
        rows.append((i, pick.choice(["A", "A", "B"]), " ".join(f"{n:0{pick.choice([1, 2])}}" for n in numbers)))
    rows += [(200, "A", None), (201, "C", " "), (202, "D", "1 2 3"), *rows[:20]]
    played, counted = Counter(), Counter()
    for _, game, text in set(rows):
        numbers = sorted({int(t) for t in (text or "").split()})
        played[game] += bool(numbers)
        counted.update((game, s) for size in range(3, len(numbers) + 1) for s in combinations(numbers, size))
    expected = [
        (game, " ".join(map(str, s)), len(s), n, played[game])
        for (game, s), n in counted.items()
        if n >= 5 and 100 * n >= 8 * played[game]
    ]
    got = number_sets.frequent_number_sets(spark.createDataFrame(rows, "draw_id long, game string, numbers string"), least_percent=8)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and max(e[2] for e in expected) > 3
    assert number_sets.frequent_number_sets(spark.createDataFrame([], "draw_id long, game string, numbers string")).count() == 0


def test_sets_are_counted_across_blocks_of_draws(spark):
    pick = random.Random(6)
    draws = [sorted(pick.sample(range(1, 16), 8)) for _ in range(300)]
    rows = [(i, "K", " ".join(map(str, numbers))) for i, numbers in enumerate(draws)]
    counted = Counter(s for numbers in draws for size in range(3, 9) for s in combinations(numbers, size))
    expected = {" ".join(map(str, s)): n for s, n in counted.items() if n >= 15}
    table = spark.createDataFrame(rows, "draw_id long, game string, numbers string")
    got = number_sets.frequent_number_sets(table, least_percent=5, block_draws=70)
    assert {r.numbers: r.freq for r in got.collect()} == expected
    assert got.count() == len(expected)


def cheapest(series):
    """The best of all ways to cut a series, with exact ties by number and place of the cuts."""
    n = len(series)
    price = 3 * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (2 * (n - 1)) * np.log(n)
    ways = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            spread = sum(((part - part.mean()) ** 2).sum() for part in np.split(np.array(series, float), cuts))
            ways.append((round(spread + k * price, 7), k, cuts))
    return list(min(ways)[2])


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_a_search_of_all_cuts(seed):
    pick = random.Random(seed)
    series = [pick.choice([10, 10, 60]) * (1 + i // 4) + pick.randrange(3) for i in range(pick.randrange(2, 12))]
    assert earning_levels.level_cuts(np.array(series, float)) == cheapest(series)


def test_levels_of_taxis(spark):
    day = datetime.date(2016, 1, 1)
    rows = [("T1", day + datetime.timedelta(days=2 * i), (100.0 if i < 20 else 300.0) + i % 3) for i in range(40)]
    rows += [("T1", rows[0][1], None), ("T2", day, 5.0), ("T3", day, None)] + [("T4", day + datetime.timedelta(days=i), 7.0) for i in range(9)]
    got = earning_levels.earning_level_shifts(spark.createDataFrame(rows, "medallion string, trip_date date, earnings double"))
    assert [(r.medallion, r.shift_on) for r in got.collect()] == [("T1", day + datetime.timedelta(days=40))]
    assert got.first().before == pytest.approx(100.95) and got.first().after == pytest.approx(301.0, abs=0.1)


def test_levels_take_no_object_for_each_date():
    days = pa.array([list(range(400))] * 300, pa.list_(pa.date32()))
    earnings = pa.array([[5.0] * 200 + [9.0] * 200] * 300)
    batch = pa.record_batch([pa.array([f"T{i}" for i in range(300)]), days, earnings], ["medallion", "dates", "earnings"])
    tracemalloc.start()
    found = next(earning_levels._shifts(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 300 and found["before"][0].as_py() == 5.0
    assert peak < 1_000_000  # 120,000 dates


def test_overdue_numbers_equal_a_walk_over_all_dates(spark):
    pick = random.Random(5)
    rows = []
    for i in range(60):
        day = datetime.date(2016, 1, 1) + datetime.timedelta(days=pick.randrange(50))
        text = f"{day:%m/%d/%Y}" if i % 3 else f"{day:%Y-%m-%d}"
        rows.append((i, "CASH5", text, " ".join(map(str, pick.sample(range(1, 36), 5)))))
    # No date, too few numbers, a number out of range, a game with only one draw, a copy.
    rows += [(90, "CASH5", "soon", "1 2 3 4 5"), (91, "CASH5", "2016-05-01", "1 2"), (92, "CASH5", "2016-05-02", "1 2 3 4 40")]
    rows += [(93, "PICK6", "2016-05-01", "01 2 3 4 5 6"), rows[0]]
    got = lottery.overdue_numbers(spark.createDataFrame(rows, "draw_id long, game string, draw_date string, numbers string"))
    drawn = {}
    for _, _, text, numbers in rows[:60]:
        day = datetime.datetime.strptime(text, "%m/%d/%Y" if "/" in text else "%Y-%m-%d").date()
        drawn.setdefault(day, set()).update(map(int, numbers.split()))
    expected = []
    for number in range(1, 40):
        run = longest = 0
        last = None
        for day in sorted(drawn):
            run, last = (0, day) if number in drawn[day] else (run + 1, last)
            longest = max(longest, run)
        expected.append(("CASH5", number, last, run, longest))
    expected += [("PICK6", n, datetime.date(2016, 5, 1) if n < 7 else None, int(n > 6), int(n > 6)) for n in range(1, 60)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
