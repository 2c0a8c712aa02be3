"""One row per key, and completeness of rows.

``latest_per_key`` reduces a table with repeated keys (revised fuel
reports, resent trips) to one row per key, chosen by a total order, before
any join, so that the join never fans out.  It is a ``max`` over a struct
whose first fields are the order columns, so the choice is deterministic and
aggregates partially.  The joins themselves are plain: Spark broadcasts a
side by its size in bytes and splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    values: list[str],
    count_col: str | None = None,
) -> DataFrame:
    """For each key, ``values`` of the row that is greatest under ``order``.

    ``order`` columns compare left to right with nulls first, so the
    greatest row has the latest first column, then ties go to the next.
    ``count_col`` adds the key's row count, repeats included.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # Every column moves once: a value that also orders comes from the order.
    fields = list(dict.fromkeys([*order, *values]))
    place = {c: f"_{i}" for i, c in enumerate(fields)}
    aggs = [F.max(F.struct(*[F.col(c).alias(place[c]) for c in fields])).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = keys + [F.col(f"_best.{place[c]}").alias(c) for c in values]
    if count_col:
        cols.append(count_col)
    return out.select(*cols)


def complete(*cols: str) -> Column:
    """True when every named column is non-null (NaN counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
