"""Keyed aggregates.

Both are plain ``groupBy().agg()`` calls, which Spark plans as a partial
aggregate before the shuffle and a final one after it.  The partial step
collapses a hot key (a busy day, a busy taxi) inside each map task, so a
key holding a third of the rows sends one row per task, not its rows,
across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: str | list[str], name: str = "freq") -> DataFrame:
    """Rows per distinct key, as a ``bigint`` column ``name``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(
    df: DataFrame,
    keys: str | list[str],
    measures: list[str],
    count_col: str | None = None,
) -> DataFrame:
    """Sums of ``measures`` per key, with an optional row count first.

    Sums skip nulls and are null when every value of the key is null.
    Totals are left unrounded; double addition order may change the last
    bits between runs.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    aggs += [F.sum(m).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs)
