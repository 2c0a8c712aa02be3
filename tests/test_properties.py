"""Property tests against brute-force Python versions on generated rows."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.operators.ranking import with_position
from tallyline.plans import lottery

SEPARATORS = st.sampled_from([" ", "  ", "\t", "\n", "\r", "\f", " \t"])
TOKENS = st.sampled_from(["1", "01", "001", "5", "05", "7", "12", "59", "80", "x"])


@st.composite
def numbers_text(draw):
    toks = draw(st.lists(TOKENS, max_size=8))
    seps = draw(st.lists(SEPARATORS, min_size=len(toks) + 1, max_size=len(toks) + 1))
    out = seps[0]
    for t, s in zip(toks, seps[1:]):
        out += t + s
    return out


SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.one_of(st.none(), numbers_text()), max_size=12))
def test_token_frequency_is_a_python_counter(spark, texts):
    df = spark.createDataFrame([(i, "G", t, None) for i, t in enumerate(texts)], "draw_id bigint, game string, numbers string, bonus string")
    got = dict(lottery.token_frequency(df).collect())
    expected = Counter(tok for t in texts if t for tok in re.findall(r"[^ \t\n\r\f]+", t))
    assert got == dict(expected)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="ab", max_size=3)), max_size=40, unique=True), st.integers(1, 6))
def test_positions_are_a_python_sort(spark, rows, parts):
    df = spark.createDataFrame(rows or [(0, "")], "k int, s string").repartition(parts)
    got = with_position(df, [df.k.desc(), df.s.asc()], "position").collect()
    expected = sorted(rows or [(0, "")], key=lambda r: (-r[0], r[1].encode()))
    assert [(r.k, r.s) for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, len(expected) + 1))


PIECES = st.sampled_from(
    ["", ",", "1", "12.5", " 3 ", "-2", "1e3", "N/A", "$4", "a", '"x', 'y"', "\t", " ", "05 9", "1234567890", "\ufeff", "\r"]
)


def python_outcome(feed, line):
    """The line rules restated in plain Python, for comparison."""
    text = line[1:] if line.startswith("\ufeff") else line
    text = text[:-1] if text.endswith("\r") else text
    fields = text.split(",")
    need = {"trips": 8, "fuel": 5, "draws": 2}[feed]
    decimal = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    if text == "":
        return "blank"
    if len(fields) < need:
        return "short"
    if feed == "trips":
        ok = all(decimal.fullmatch(fields[i].strip(" ")) for i in (6, 7))
    elif feed == "fuel":
        ok = bool(decimal.fullmatch(fields[4].strip(" ")))
    else:
        ok = all(re.fullmatch(r"[0-9]{1,9}", t) for t in re.findall(r"[^ \t\n\r\f]+", fields[1]))
    return "good" if ok else "bad_value"


@SLOW
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=15))
def test_line_outcomes_match_python_rules(spark, lines):
    from tallyline.plans import feeds

    rows = [(f"{feed}/f.csv", i, feed, line) for feed in ("trips", "fuel", "draws") for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, feed string, line string")
    got = {(r.feed, r.line_no): r.outcome for r in feeds.judged_all_feeds(df).collect()}
    expected = {(feed, i): python_outcome(feed, line) for (_, i, feed, line) in rows}
    assert got == expected


def _nulls_first(v):
    return (0, "") if v is None else (1, v)


@SLOW
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.sampled_from(["", "a", "b", "é"]))),
        min_size=1,
        max_size=30,
    )
)
def test_latest_per_key_is_the_greatest_row_nulls_first(spark, rows):
    from tallyline.operators.joins import latest_per_key

    df = spark.createDataFrame(rows, "k int, a int, b string")
    got = {r.k: (r.a, r.b, r.n) for r in latest_per_key(df, "k", ["a", "b"], ["a", "b"], count_col="n").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        best = max(group, key=lambda r: (_nulls_first(r[1]), _nulls_first(r[2].encode() if r[2] is not None else None)))
        expected[k] = (best[1], best[2], len(group))
    assert got == expected
