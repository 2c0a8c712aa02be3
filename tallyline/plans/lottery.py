"""Lottery number reports over the ``lottery_draws`` table.

Tokens are the whitespace-separated runs of ``numbers``; they are counted
as exact strings (``05`` and ``5`` are different tokens) and read as
integers only to order or pair them.  Every row counts, repeated draws
included.

Each report is a DataFrame function of the draws; the ``query_*``
functions read the table under a root folder and run the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import normalized_day
from tallyline.functions.render import join_fields
from tallyline.functions.tokens import token_number, tokenize
from tallyline.operators.aggregate import count_by
from tallyline.operators.pairs import explode_pairs
from tallyline.operators.ranking import top_k, top_k_per_group, with_position
from tallyline.operators.sketches import frequent_items
from tallyline.sources.tables import read_table

TOP_K = 5

# Each game draws so many different numbers, from 1 to the second figure.
GAME_RULES = {"KENO20": (20, 80), "PICK6": (6, 59), "MEGA5": (5, 75), "POWER5": (5, 69), "CASH5": (5, 39)}


def freq_order() -> list[Column]:
    """Order of the frequency reports: most frequent first, then the smaller
    number, then the token text (bytewise), which makes the order total."""
    return [F.desc("freq"), F.asc("number"), F.asc("token")]


def draw_tokens(draws: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token of each draw, with the ``keep`` columns."""
    keep = keep or []
    return draws.select(*keep, F.explode(tokenize("numbers")).alias("token"))


def token_frequency(draws: DataFrame) -> DataFrame:
    """(token, freq): occurrences of every distinct token over all draws."""
    return count_by(draw_tokens(draws), "token")


def with_number(counts: DataFrame) -> DataFrame:
    """Add ``number``, the token read as a 32-bit integer (fails otherwise)."""
    return counts.withColumn("number", token_number("token"))


def top_numbers(draws: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, number, freq): the ``k`` most frequent tokens as numbers."""
    ranked = top_k(with_number(token_frequency(draws)), freq_order(), k)
    return ranked.select(F.col("rank").cast("int"), "number", "freq")


def top_number_lines(top: DataFrame) -> DataFrame:
    """(rank, line): each top row as ``number<TAB>freq`` text."""
    return top.select(F.col("rank").cast("int"), join_fields("\t", "number", "freq").alias("line"))


def ranked_numbers(draws: DataFrame) -> DataFrame:
    """(token, number, freq, position): every token under the frequency order."""
    counted = with_number(token_frequency(draws)).select("token", "number", "freq")
    return with_position(counted, freq_order(), "position")


def number_frequency_by_game(draws: DataFrame) -> DataFrame:
    """(game, token, freq): token occurrences within each game."""
    return count_by(draw_tokens(draws, ["game"]), ["game", "token"])


def _rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(g, k, m) for g, (k, m) in GAME_RULES.items()], "game string, k int, m int")


def valid_draws(draws: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(draw_id, game, ``keep`` columns, drawn): one row per draw that follows its game's rules."""
    numbers = F.array_distinct(F.transform(tokenize("numbers"), lambda t: t.try_cast("int")))
    return (
        draws.join(F.broadcast(_rules(draws.sparkSession)), "game")  # one row per game
        .withColumn("tokens", F.size(tokenize("numbers")))
        .withColumn("drawn", numbers)
        .where((F.col("tokens") == F.col("k")) & (F.size("drawn") == F.col("k")))
        .where(F.forall("drawn", lambda n: n.isNotNull() & n.between(1, F.col("m"))))
        .groupBy("draw_id", "game", *(keep or []))
        .agg(F.min("drawn").alias("drawn"))
    )


def draw_fairness(draws: DataFrame) -> DataFrame:
    """(game, number, draws, hits, expected, z): how far each number is from its fair share.

    Copies of a draw count once, and draws that break their game's rules not
    at all.  ``z`` is the deviation in standard errors; every number that a
    game can draw has a row, also if it never came.
    """
    rules, valid = _rules(draws.sparkSession), valid_draws(draws)
    played = valid.groupBy("game").agg(F.count(F.lit(1)).alias("draws"))
    hits = valid.select("game", F.explode("drawn").alias("number")).groupBy("game", "number").agg(
        F.count(F.lit(1)).alias("hits")
    )
    rows = rules.join(played, "game").withColumn("number", F.explode(F.sequence(F.lit(1), F.col("m"))))
    expected = F.col("draws") * F.col("k") / F.col("m")
    spread = F.sqrt(F.col("expected") * (1 - F.col("k") / F.col("m")))
    return (
        rows.join(hits, ["game", "number"], "left")
        .withColumn("hits", F.coalesce("hits", F.lit(0)))
        .withColumn("expected", expected)
        .select("game", "number", "draws", "hits", "expected", ((F.col("hits") - F.col("expected")) / spread).alias("z"))
    )


def overdue_numbers(draws: DataFrame) -> DataFrame:
    """(game, number, last_drawn, missed, longest_missed): for how many draw dates a number has stayed away.

    ``missed`` counts the game's draw dates since the number last came, and
    ``longest_missed`` the most dates in a row without it so far.  Draws without
    a date or against their game's rules don't count.
    """
    dated = draws.withColumn("date", normalized_day("draw_date")).where("date IS NOT NULL")
    valid = valid_draws(dated, ["date"])
    # A game has at most one row per calendar date here, so one task can number them.
    dates = valid.select("game", "date").distinct().withColumn("at", F.row_number().over(Window.partitionBy("game").orderBy("date")))
    hits = valid.select("game", "date", F.explode("drawn").alias("number")).distinct().join(dates, ["game", "date"])
    before = F.lag("at", 1, 0).over(Window.partitionBy("game", "number").orderBy("at"))
    drawn = hits.withColumn("away", F.col("at") - before - 1).groupBy("game", "number").agg(
        F.max("date").alias("last_drawn"), F.max("at").alias("last"), F.max("away").alias("away")
    )
    totals = dates.groupBy("game").agg(F.count(F.lit(1)).alias("dates"))
    rows = _rules(draws.sparkSession).join(totals, "game").withColumn("number", F.explode(F.sequence(F.lit(1), F.col("m"))))
    missed = F.col("dates") - F.coalesce("last", F.lit(0))
    longest = F.greatest(missed, F.coalesce("away", F.lit(0)))
    return rows.join(drawn, ["game", "number"], "left").select(
        "game", "number", "last_drawn", missed.alias("missed"), longest.cast("long").alias("longest_missed")
    )


def top_numbers_by_game(draws: DataFrame, k: int = TOP_K) -> DataFrame:
    """(game, rank, number, freq): the ``k`` most frequent numbers of each game."""
    counted = with_number(number_frequency_by_game(draws))
    best = top_k_per_group(counted, ["game"], freq_order(), k)
    return best.select("game", F.col("rank").cast("int"), "number", "freq")


def bonus_frequency(draws: DataFrame) -> DataFrame:
    """(game, bonus, freq): how often each bonus ball was drawn, per game."""
    return count_by(draws.where(F.col("bonus").isNotNull()), ["game", "bonus"])


def explode_numbers(draws: DataFrame) -> DataFrame:
    """(draw_id, game, position, token, number): each token of each draw."""
    exploded = draws.select(
        "draw_id", "game", F.posexplode(tokenize("numbers")).alias("_pos", "token")
    )
    return exploded.select(
        "draw_id",
        "game",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "token",
        token_number("token").alias("number"),
    )


def number_pair_frequency(draws: DataFrame) -> DataFrame:
    """(game, low, high, freq): draws of each game holding both numbers.

    Each draw contributes each pair of its distinct numbers once.
    """
    tokens = tokenize("numbers")
    cast = tokens.cast("array<int>")
    # A token that is not a 32-bit integer fails the report (as in ranking),
    # whatever the session's ANSI setting: the cast would leave a null.
    bad = F.raise_error(F.lit("a draw token is not a 32-bit integer"))
    numbers = F.when(F.size(F.array_compact(cast)) != F.size(tokens), bad.cast("array<int>")).otherwise(cast)
    return count_by(explode_pairs(draws, numbers, ["game"]), ["game", "low", "high"])


def padding_conflicts(draws: DataFrame) -> DataFrame:
    """(number, spellings, freq): numbers written in more than one way.

    Distinct tokens are grouped by their number; the per-number group holds
    only distinct spellings, not occurrences.
    """
    counted = with_number(token_frequency(draws))
    grouped = counted.groupBy("number").agg(
        F.sort_array(F.collect_list("token")).alias("spellings"),
        F.sum("freq").alias("freq"),
        F.count(F.lit(1)).alias("_n"),
    )
    return grouped.where(F.col("_n") >= 2).select("number", "spellings", "freq")


def approx_top_numbers(draws: DataFrame, k: int = TOP_K, capacity: int = 2000) -> DataFrame:
    """(rank, token, number, freq_est): likely top tokens from a bounded summary.

    Each freq_est is at most the true count and at least the true count
    minus N/(capacity+1), N being the number of tokens.
    """
    est = frequent_items(draw_tokens(draws), "token", capacity).withColumnRenamed(
        "count_est", "freq"
    )
    ranked = top_k(with_number(est), freq_order(), k)
    return ranked.select(
        F.col("rank").cast("int"), "token", "number", F.col("freq").alias("freq_est")
    )


# ---------------------------------------------------------------- table queries


def _draws(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "lottery_draws", cols)


def query_token_frequency(spark: SparkSession, root: str) -> DataFrame:
    """(token, freq): occurrences of every distinct token over all draws, over the tables under ``root``."""
    return token_frequency(_draws(spark, root, ["numbers"]))


def query_top_numbers(spark: SparkSession, root: str) -> DataFrame:
    """(rank, number, freq): the five most frequent tokens as numbers, over the tables under ``root``."""
    return top_numbers(_draws(spark, root, ["numbers"]))


def query_top_number_lines(spark: SparkSession, root: str) -> DataFrame:
    """(rank, line): each top row as ``number<TAB>freq`` text, over the tables under ``root``."""
    return top_number_lines(top_numbers(_draws(spark, root, ["numbers"])))


def query_ranked_numbers(spark: SparkSession, root: str) -> DataFrame:
    """(token, number, freq, position): every token under the frequency order, over the tables under ``root``."""
    return ranked_numbers(_draws(spark, root, ["numbers"]))


def query_number_frequency_by_game(spark: SparkSession, root: str) -> DataFrame:
    """(game, token, freq): token occurrences within each game, over the tables under ``root``."""
    return number_frequency_by_game(_draws(spark, root, ["game", "numbers"]))


def query_draw_fairness(spark: SparkSession, root: str) -> DataFrame:
    """Hits of every number of each game against its fair share, over the draws under ``root``."""
    return draw_fairness(read_table(spark, root, "lottery_draws", ["draw_id", "game", "numbers"]))


def query_overdue_numbers(spark: SparkSession, root: str) -> DataFrame:
    """How long each number of each game has gone undrawn, over the draws under ``root``."""
    return overdue_numbers(_draws(spark, root, ["draw_id", "game", "draw_date", "numbers"]))


def query_top_numbers_by_game(spark: SparkSession, root: str) -> DataFrame:
    """(game, rank, number, freq): the five most frequent numbers of each game, over the tables under ``root``."""
    return top_numbers_by_game(_draws(spark, root, ["game", "numbers"]))


def query_bonus_frequency(spark: SparkSession, root: str) -> DataFrame:
    """(game, bonus, freq): how often each bonus ball was drawn, per game, over the tables under ``root``."""
    return bonus_frequency(_draws(spark, root, ["game", "bonus"]))


def query_explode_numbers(spark: SparkSession, root: str) -> DataFrame:
    """(draw_id, game, position, token, number): each token of each draw, over the tables under ``root``."""
    return explode_numbers(_draws(spark, root, ["draw_id", "game", "numbers"]))


def query_number_pair_frequency(spark: SparkSession, root: str) -> DataFrame:
    """(game, low, high, freq): draws of each game holding both numbers, over the tables under ``root``."""
    return number_pair_frequency(_draws(spark, root, ["game", "numbers"]))


def query_padding_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(number, spellings, freq): numbers written in more than one way, over the tables under ``root``."""
    return padding_conflicts(_draws(spark, root, ["numbers"]))


def query_approx_top_numbers(spark: SparkSession, root: str) -> DataFrame:
    """(rank, token, number, freq_est): likely top tokens from a bounded summary, over the tables under ``root``."""
    return approx_top_numbers(_draws(spark, root, ["numbers"]))


# ------------------------------------------------- DuckDB statements of the reports
# Each states a report's result over a view named ``lottery_draws``; the
# tests run them in DuckDB and compare with the Spark result.

_TOKENS_SQL = r"""tokens AS (
  SELECT game, unnest(regexp_extract_all(numbers, '[^ \t\n\r\f]+')) AS token
  FROM lottery_draws)"""

TOKEN_FREQUENCY_SQL = f"""WITH {_TOKENS_SQL}
SELECT token, count(*) AS freq FROM tokens GROUP BY token"""

TOP_NUMBERS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT token, CAST(token AS INTEGER) AS number, count(*) AS freq FROM tokens GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, number, token) AS INTEGER) AS rank, number, freq
FROM counts ORDER BY freq DESC, number, token LIMIT 5"""

TOP_NUMBER_LINES_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT token, CAST(token AS INTEGER) AS number, count(*) AS freq FROM tokens GROUP BY token),
top AS (SELECT row_number() OVER (ORDER BY freq DESC, number, token) AS rank, number, freq
        FROM counts ORDER BY freq DESC, number, token LIMIT 5)
SELECT CAST(rank AS INTEGER) AS rank, CAST(number AS VARCHAR) || chr(9) || CAST(freq AS VARCHAR) AS line
FROM top"""

RANKED_NUMBERS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT token, CAST(token AS INTEGER) AS number, count(*) AS freq FROM tokens GROUP BY token)
SELECT token, number, freq,
       CAST(row_number() OVER (ORDER BY freq DESC, number, token) AS INTEGER) AS position
FROM counts"""

NUMBER_FREQUENCY_BY_GAME_SQL = f"""WITH {_TOKENS_SQL}
SELECT game, token, count(*) AS freq FROM tokens GROUP BY game, token"""

TOP_NUMBERS_BY_GAME_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT game, token, CAST(token AS INTEGER) AS number, count(*) AS freq
           FROM tokens GROUP BY game, token),
ranked AS (SELECT game, number, freq,
           row_number() OVER (PARTITION BY game ORDER BY freq DESC, number, token) AS rank
           FROM counts)
SELECT game, CAST(rank AS INTEGER) AS rank, number, freq FROM ranked WHERE rank <= 5"""

BONUS_FREQUENCY_SQL = """SELECT game, bonus, count(*) AS freq
FROM lottery_draws WHERE bonus IS NOT NULL GROUP BY game, bonus"""

EXPLODE_NUMBERS_SQL = r"""SELECT draw_id, game, CAST(pos AS INTEGER) AS position, token,
       CAST(token AS INTEGER) AS number
FROM (SELECT draw_id, game,
             unnest(regexp_extract_all(numbers, '[^ \t\n\r\f]+')) AS token,
             unnest(generate_series(1, len(regexp_extract_all(numbers, '[^ \t\n\r\f]+')))) AS pos
      FROM lottery_draws)"""

NUMBER_PAIR_FREQUENCY_SQL = r"""WITH sets AS (
  SELECT row_number() OVER () AS rid, game,
         list_distinct(list_transform(regexp_extract_all(numbers, '[^ \t\n\r\f]+'),
                                      lambda t: CAST(t AS INTEGER))) AS nums
  FROM lottery_draws),
singles AS (SELECT rid, game, unnest(nums) AS n FROM sets)
SELECT a.game, a.n AS low, b.n AS high, count(*) AS freq
FROM singles a JOIN singles b ON a.rid = b.rid AND a.n < b.n
GROUP BY a.game, a.n, b.n"""

PADDING_CONFLICTS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT token, CAST(token AS INTEGER) AS number, count(*) AS freq FROM tokens GROUP BY token)
SELECT number, list_sort(list(token)) AS spellings, sum(freq)::BIGINT AS freq
FROM counts GROUP BY number HAVING count(*) >= 2"""

_GAME_RULES_SQL = ", ".join(f"('{game}', {k}, {m})" for game, (k, m) in GAME_RULES.items())

DRAW_FAIRNESS_SQL = f"""WITH rules(game, k, m) AS (VALUES {_GAME_RULES_SQL}),
drawn AS (SELECT DISTINCT draw_id, game, k, m,
                 list_sort(list_transform(regexp_extract_all(numbers, '[^ \\t\\n\\r\\f]+'), lambda t: CAST(t AS INT))) AS n
          FROM lottery_draws JOIN rules USING (game)),
valid AS (SELECT * FROM drawn
          WHERE len(n) = k AND len(list_distinct(n)) = k AND n[1] >= 1 AND n[-1] <= m),
played AS (SELECT game, any_value(k) AS k, any_value(m) AS m, count(*) AS draws FROM valid GROUP BY game),
hits AS (SELECT game, number, count(*) AS hits FROM (SELECT game, unnest(n) AS number FROM valid) GROUP BY ALL),
rows AS (SELECT game, CAST(unnest(range(1, m + 1)) AS INT) AS number, draws, k, m FROM played)
SELECT game, number, draws, coalesce(hits, 0) AS hits, draws * k / m AS expected,
       (coalesce(hits, 0) - draws * k / m) / sqrt(draws * k / m * (1 - k / m)) AS z
FROM rows LEFT JOIN hits USING (game, number)"""
