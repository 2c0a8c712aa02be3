"""Bag union of differently shaped tables, each tagged with its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(parts: list[tuple[str, DataFrame]], tag_col: str = "source") -> DataFrame:
    """Stack ``(tag, frame)`` pairs by column name; missing columns are null.

    Nothing is merged or deduplicated, so the row count is the sum of the
    parts' counts.  The union is a narrow operation: no shuffle.
    """
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
