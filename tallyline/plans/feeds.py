"""Parsing the delivered text files of the three feeds.

Input is a table of numbered lines (file_name, line_no, line), either the
``source_lines`` table or text files read with
``tallyline.sources.read_text_lines``.  Each line loses one leading
byte-order mark and one trailing carriage return and is split at every
comma (quotes are ordinary characters).  Each feed has a good-line rule;
every line gets exactly one outcome, tested in this order:

* ``blank``: nothing left after cleaning;
* ``short``: fewer fields than the layout needs;
* ``bad_value``: a required value fails its check;
* ``good``.

Good lines become typed rows; all others go to a quarantine table with
file_name, line_no, the raw line and the outcome as the reason.  Layouts:

* trips: at least 8 fields; fields 6 and 7 (distance, earnings) are
  decimal numbers once surrounding spaces are removed; field 1 is the day.
* fuel: at least 5 fields; field 4 (Buffalo price) is a decimal number;
  field 0 is the day; fields 1-3 are read when they are numbers.
* draws: at least 2 fields; every token of field 1 is 1 to 9 decimal
  digits (a field without tokens is good); field 0 is the draw date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.render import join_fields
from tallyline.functions.text import clean_line, field, is_decimal, split_fields, trimmed_double
from tallyline.functions.tokens import tokenize
from tallyline.operators.aggregate import count_by, sum_by
from tallyline.operators.joins import latest_per_key
from tallyline.plans.lottery import TOP_K, freq_order, with_number
from tallyline.operators.ranking import top_k
from tallyline.plans.taxi import net_earnings
from tallyline.sources.tables import read_table

MIN_FIELDS = {"trips": 8, "fuel": 5, "draws": 2}
# Field 1 of a draw line whose every token is 1 to 9 decimal digits (or
# that has no token): digit runs separated by white space.  Possessive
# quantifiers keep the match linear on long lines.
DIGIT_TOKENS_ONLY = r"\A[ \t\n\r\f]*+(?:[0-9]{1,9}+(?:[ \t\n\r\f]++|\z))*+\z"

def _split(lines: DataFrame) -> DataFrame:
    cleaned = clean_line("line")
    return lines.select("file_name", "line_no", "line", cleaned.alias("_clean")).withColumn(
        "_f", split_fields("_clean")
    )


def _value_ok(feed: str) -> Column:
    f = F.col("_f")
    if feed == "trips":
        return is_decimal(field(f, 6)) & is_decimal(field(f, 7))
    if feed == "fuel":
        return is_decimal(field(f, 4))
    if feed == "draws":
        return field(f, 1).rlike(DIGIT_TOKENS_ONLY)
    raise ValueError(f"unknown feed {feed!r}")


def _outcome(min_fields: Column, value_ok: Column) -> Column:
    return (
        F.when(F.col("_clean") == "", F.lit("blank"))
        .when(F.size("_f") < min_fields, F.lit("short"))
        .when(~value_ok, F.lit("bad_value"))
        .otherwise(F.lit("good"))
    )


def judged_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed with their split fields (``_f``) and ``outcome``."""
    return _split(lines).withColumn("outcome", _outcome(F.lit(MIN_FIELDS[feed]), _value_ok(feed)))


def judged_all_feeds(lines: DataFrame) -> DataFrame:
    """Lines of every feed judged in one pass by the rule of their ``feed``.

    Lines of an unknown feed are left out.
    """
    feed = F.col("feed")
    split = lines.where(feed.isin(*MIN_FIELDS)).select(
        "file_name", "line_no", "feed", "line", clean_line("line").alias("_clean")
    ).withColumn("_f", split_fields("_clean"))
    min_fields = F.lit(None).cast("int")
    value_ok = F.lit(None).cast("boolean")
    for name, n in MIN_FIELDS.items():
        min_fields = F.when(feed == name, F.lit(n)).otherwise(min_fields)
        value_ok = F.when(feed == name, _value_ok(name)).otherwise(value_ok)
    return split.withColumn("outcome", _outcome(min_fields, value_ok))


def quarantine(judged: DataFrame) -> DataFrame:
    """The lines that are not good, with the outcome as the reason."""
    return judged.where(F.col("outcome") != "good").select(
        "file_name", "line_no", "line", F.col("outcome").alias("reason")
    )


def typed_trips(judged: DataFrame) -> DataFrame:
    """Good trip lines as (file_name, line_no, trip_id, day, ..., distance, earnings)."""
    f = F.col("_f")
    return judged.where(F.col("outcome") == "good").select(
        "file_name",
        "line_no",
        field(f, 0).alias("trip_id"),
        field(f, 1).alias("day"),
        field(f, 2).alias("medallion"),
        field(f, 3).alias("hack_license"),
        field(f, 4).alias("pickup"),
        field(f, 5).alias("dropoff"),
        F.trim(field(f, 6)).cast("double").alias("distance"),
        F.trim(field(f, 7)).cast("double").alias("earnings"),
    )


def typed_fuel(judged: DataFrame) -> DataFrame:
    """Good fuel lines as (file_name, line_no, day, state, city, albany, buffalo)."""
    f = F.col("_f")
    return judged.where(F.col("outcome") == "good").select(
        "file_name",
        "line_no",
        field(f, 0).alias("day"),
        trimmed_double(field(f, 1)).alias("state"),
        trimmed_double(field(f, 2)).alias("city"),
        trimmed_double(field(f, 3)).alias("albany"),
        F.trim(field(f, 4)).cast("double").alias("buffalo"),
    )


def typed_draws(judged: DataFrame) -> DataFrame:
    """Good draw lines as (file_name, line_no, draw_date, numbers, multiplier, token_count)."""
    f = F.col("_f")
    return judged.where(F.col("outcome") == "good").select(
        "file_name",
        "line_no",
        field(f, 0).alias("draw_date"),
        field(f, 1).alias("numbers"),
        field(f, 2).alias("multiplier"),
        F.size(tokenize(field(f, 1))).cast("int").alias("token_count"),
    )


def repaired_trip_lines(quarantined: DataFrame) -> DataFrame:
    """Typed rows of the set-aside trip lines that only their notation spoiled.

    A line without commas is split at tabs, any other at the commas outside
    double quotes; the quotes go, and so does one dollar sign before distance
    and earnings.  Lines that still break the rule for trips give no row.
    """
    clean, cut = F.col("_clean"), "\n"  # a line never holds a line feed
    outside = F.transform(
        F.split(clean, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", cut)).otherwise(part)
    )
    parted = F.when(clean.contains(","), F.array_join(outside, "")).otherwise(
        F.translate(F.translate(clean, "\t", cut), '"', "")
    )
    undollared = F.transform(
        F.split(parted, cut, -1),
        lambda text, i: F.when(i.isin(6, 7), F.regexp_replace(F.trim(text), r"\A\$", "")).otherwise(text),
    )
    split = quarantined.select("file_name", "line_no", clean_line("line").alias("_clean")).withColumn("_f", undollared)
    return typed_trips(split.withColumn("outcome", _outcome(F.lit(MIN_FIELDS["trips"]), _value_ok("trips"))))


TYPED = {"trips": typed_trips, "fuel": typed_fuel, "draws": typed_draws}


def feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """The lines of one feed (the first segment of ``file_name``) from a mixed table."""
    if "feed" in lines.columns:
        return lines.where(F.col("feed") == feed).select("file_name", "line_no", "line")
    first = F.split(F.col("file_name"), "/").getItem(0)
    return lines.where(first == feed).select("file_name", "line_no", "line")


def load_feed(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(typed good lines, quarantined lines) of one feed's lines."""
    judged = judged_lines(lines, feed)
    return TYPED[feed](judged), quarantine(judged)


def totals_of(typed_trips_df: DataFrame) -> DataFrame:
    """(day, distance, earnings) over typed trip lines, repeats included."""
    return sum_by(typed_trips_df, "day", ["distance", "earnings"])


def trip_file_totals(lines: DataFrame) -> DataFrame:
    """(day, distance, earnings) over the good trip lines, repeats included."""
    typed, _ = load_feed(lines, "trips")
    return totals_of(typed)


def fuel_file_prices(lines: DataFrame) -> DataFrame:
    """(day, price): the Buffalo price of each day's last good fuel line.

    Lines are ordered by file_name, then line_no; a revision further down a
    file, or in a later file, replaces an earlier price.
    """
    typed, _ = load_feed(lines, "fuel")
    return prices_of(typed)


def prices_of(typed_fuel_df: DataFrame) -> DataFrame:
    """(day, price): Buffalo price of each day's last typed fuel line (file_name, line_no order)."""
    latest = latest_per_key(typed_fuel_df, "day", ["file_name", "line_no"], ["buffalo"])
    return latest.select("day", F.col("buffalo").alias("price"))


def files_net_earnings(trip_lines: DataFrame, fuel_lines: DataFrame) -> DataFrame:
    """(day, net) from the trip and fuel file lines."""
    totals = trip_file_totals(trip_lines)
    joined = totals.join(fuel_file_prices(fuel_lines), "day")
    return joined.select(
        "day", net_earnings(F.col("distance"), F.col("earnings"), F.col("price")).alias("net")
    )


def draw_file_top_numbers(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, number, freq): the ``k`` most frequent tokens of good draw lines."""
    typed, _ = load_feed(lines, "draws")
    return top_numbers_of(typed, k)


def top_numbers_of(typed_draws_df: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, number, freq): the ``k`` most frequent tokens of typed draw lines."""
    tokens = typed_draws_df.select(F.explode(tokenize("numbers")).alias("token"))
    ranked = top_k(with_number(count_by(tokens, "token")), freq_order(), k)
    return ranked.select(F.col("rank").cast("int"), "number", "freq")


def validation_summary(lines: DataFrame) -> DataFrame:
    """(file_name, feed, outcome, lines): outcome counts per delivered file.

    ``lines`` has a ``feed`` column (or one is taken from the first segment
    of ``file_name``); all feeds are judged in one scan.
    """
    if "feed" not in lines.columns:
        lines = lines.withColumn("feed", F.split(F.col("file_name"), "/").getItem(0))
    judged = judged_all_feeds(lines)
    return count_by(judged.select("file_name", "feed", "outcome"), ["file_name", "feed", "outcome"], "lines")


def top_lines(top: DataFrame) -> DataFrame:
    """(rank, line): ``number<TAB>freq`` lines of a top table."""
    return top.select("rank", join_fields("\t", "number", "freq").alias("line"))


# ---------------------------------------------------------------- table queries


def _lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return feed_lines(read_table(spark, root, "source_lines", ["file_name", "line_no", "feed", "line"]), feed)


def split_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, fields): every cleaned line split at every comma."""
    return _split(lines).select("file_name", "line_no", F.col("_f").alias("fields"))


def query_split_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, line_no, fields): every cleaned line split at every comma, over the tables under ``root``."""
    return split_lines(_lines(spark, root, "trips"))


def query_load_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_feed(_lines(spark, root, "trips"), "trips")[0]


def trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, line_no, line) of the trip lines of ``source_lines`` under ``root``."""
    return _lines(spark, root, "trips")


def query_load_fuel_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_feed(_lines(spark, root, "fuel"), "fuel")[0]


def query_load_draw_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_feed(_lines(spark, root, "draws"), "draws")[0]


def query_trip_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """(day, distance, earnings) over the good lines of the ``source_lines`` trips under ``root``."""
    return trip_file_totals(_lines(spark, root, "trips"))


def query_line_net_earnings(spark: SparkSession, root: str) -> DataFrame:
    """(day, net) from the trip and fuel lines of ``source_lines`` under ``root``."""
    return files_net_earnings(_lines(spark, root, "trips"), _lines(spark, root, "fuel"))


def query_draw_line_top_numbers(spark: SparkSession, root: str) -> DataFrame:
    """(rank, number, freq): the five most frequent tokens of good draw lines, over the tables under ``root``."""
    return draw_file_top_numbers(_lines(spark, root, "draws"))


def query_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, feed, outcome, lines): outcome counts per delivered file, over the tables under ``root``."""
    lines = read_table(spark, root, "source_lines", ["file_name", "line_no", "feed", "line"])
    return validation_summary(lines)


# ------------------------------------------------- DuckDB statements of the reports
# Over a view named ``source_lines``.  The cleaning and the per-feed rules
# are restated in SQL so the tests compare two independent readings.

_JUDGED_SQL = r"""cleaned AS (
  SELECT file_name, line_no, feed, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS c
  FROM source_lines),
split AS (SELECT *, string_split(c, ',') AS f FROM cleaned),
judged AS (
  SELECT *, CASE
    WHEN c = '' THEN 'blank'
    WHEN feed = 'trips' AND len(f) < 8 THEN 'short'
    WHEN feed = 'fuel' AND len(f) < 5 THEN 'short'
    WHEN feed = 'draws' AND len(f) < 2 THEN 'short'
    WHEN feed = 'trips' AND NOT (
         regexp_full_match(trim(f[7], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
     AND regexp_full_match(trim(f[8], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'bad_value'
    WHEN feed = 'fuel' AND NOT
         regexp_full_match(trim(f[5], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_value'
    WHEN feed = 'draws' AND NOT list_bool_and(list_transform(
         regexp_extract_all(f[2], '[^ \t\n\r\f]+'), lambda t: regexp_full_match(t, '[0-9]{1,9}')))
         THEN 'bad_value'
    ELSE 'good' END AS outcome
  FROM split)"""

SPLIT_TRIP_LINES_SQL = f"""WITH {_JUDGED_SQL}
SELECT file_name, line_no, f AS fields FROM judged WHERE feed = 'trips'"""

VALIDATION_SUMMARY_SQL = f"""WITH {_JUDGED_SQL}
SELECT file_name, feed, outcome, count(*) AS lines FROM judged GROUP BY file_name, feed, outcome"""

LOAD_TRIP_LINES_SQL = f"""WITH {_JUDGED_SQL}
SELECT file_name, line_no, f[1] AS trip_id, f[2] AS day, f[3] AS medallion, f[4] AS hack_license,
       f[5] AS pickup, f[6] AS dropoff, CAST(trim(f[7], ' ') AS DOUBLE) AS distance,
       CAST(trim(f[8], ' ') AS DOUBLE) AS earnings
FROM judged WHERE feed = 'trips' AND outcome = 'good'"""

LOAD_FUEL_LINES_SQL = f"""WITH {_JUDGED_SQL}
SELECT file_name, line_no, f[1] AS day,
       CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(f[2], ' ') AS DOUBLE) END AS state,
       CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(f[3], ' ') AS DOUBLE) END AS city,
       CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(f[4], ' ') AS DOUBLE) END AS albany,
       CAST(trim(f[5], ' ') AS DOUBLE) AS buffalo
FROM judged WHERE feed = 'fuel' AND outcome = 'good'"""

LOAD_DRAW_LINES_SQL = f"""WITH {_JUDGED_SQL}
SELECT file_name, line_no, f[1] AS draw_date, f[2] AS numbers, f[3] AS multiplier,
       CAST(len(regexp_extract_all(f[2], '[^ \\t\\n\\r\\f]+')) AS INTEGER) AS token_count
FROM judged WHERE feed = 'draws' AND outcome = 'good'"""

TRIP_LINE_TOTALS_SQL = f"""WITH {_JUDGED_SQL}
SELECT f[2] AS day, sum(CAST(trim(f[7], ' ') AS DOUBLE)) AS distance,
       sum(CAST(trim(f[8], ' ') AS DOUBLE)) AS earnings
FROM judged WHERE feed = 'trips' AND outcome = 'good' GROUP BY f[2]"""

LINE_NET_EARNINGS_SQL = f"""WITH {_JUDGED_SQL},
totals AS (SELECT f[2] AS day, sum(CAST(trim(f[7], ' ') AS DOUBLE)) AS distance,
                  sum(CAST(trim(f[8], ' ') AS DOUBLE)) AS earnings
           FROM judged WHERE feed = 'trips' AND outcome = 'good' GROUP BY f[2]),
prices AS (SELECT day, price FROM (
             SELECT f[1] AS day, CAST(trim(f[5], ' ') AS DOUBLE) AS price,
                    row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS rn
             FROM judged WHERE feed = 'fuel' AND outcome = 'good') WHERE rn = 1)
SELECT day, earnings - price * (distance / CAST(21.3 AS DOUBLE)) AS net FROM totals JOIN prices USING (day)"""

DRAW_LINE_TOP_NUMBERS_SQL = f"""WITH {_JUDGED_SQL},
tokens AS (SELECT unnest(regexp_extract_all(f[2], '[^ \\t\\n\\r\\f]+')) AS token
           FROM judged WHERE feed = 'draws' AND outcome = 'good'),
counts AS (SELECT token, CAST(token AS INTEGER) AS number, count(*) AS freq FROM tokens GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, number, token) AS INTEGER) AS rank, number, freq
FROM counts ORDER BY freq DESC, number, token LIMIT 5"""

REPAIRED_TRIP_LINES_SQL = f"""WITH {_JUDGED_SQL},
parted AS (
  SELECT file_name, line_no, CASE WHEN contains(c, ',')
    THEN array_to_string(list_transform(string_split(c, '"'),
           lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, ',', chr(10)) ELSE part END), '')
    ELSE replace(replace(c, chr(9), chr(10)), '"', '') END AS c
  FROM judged WHERE feed = 'trips' AND outcome <> 'good'),
fields AS (
  SELECT file_name, line_no, f, regexp_replace(trim(f[7], ' '), '^\\$', '') AS distance,
         regexp_replace(trim(f[8], ' '), '^\\$', '') AS earnings
  FROM (SELECT *, string_split(c, chr(10)) AS f FROM parted))
SELECT file_name, line_no, f[1] AS trip_id, f[2] AS day, f[3] AS medallion, f[4] AS hack_license,
       f[5] AS pickup, f[6] AS dropoff, CAST(trim(distance, ' ') AS DOUBLE) AS distance,
       CAST(trim(earnings, ' ') AS DOUBLE) AS earnings
FROM fields WHERE len(f) >= 8
  AND regexp_full_match(trim(distance, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND regexp_full_match(trim(earnings, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"""
