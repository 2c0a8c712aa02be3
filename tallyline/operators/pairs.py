"""Unordered pairs of the distinct values within one row.

The pairs are built inside each row: the row's distinct values are sorted,
each value is exploded with its position, and then paired with the slice
of larger values after it.  The work is per row and bounded by that row's
own values (a 20-number draw gives 190 pairs); no row is ever paired with
another row and no group is expanded.  Generators, ``slice`` and the array
functions all run in generated code (no lambda functions), and counting
the pairs afterwards aggregates partially per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_pairs(df: DataFrame, values: Column, keep: list[str]) -> DataFrame:
    """One row (``keep`` columns, low, high) per pair of distinct values of a row."""
    distinct = df.select(*keep, F.sort_array(F.array_distinct(values)).alias("_s"))
    firsts = distinct.select(*keep, "_s", F.posexplode("_s").alias("_i", "low"))
    rest = F.slice(F.col("_s"), F.col("_i") + 2, F.size("_s"))
    return firsts.select(*keep, "low", F.explode(rest).alias("high"))
