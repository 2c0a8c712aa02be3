"""Ordering, top-k and positions.

* ``top_k`` is ``orderBy().limit(k)``, planned as ``TakeOrderedAndProject``:
  each task keeps its own best k rows and only those k x tasks rows meet in
  one place, so the final merge is bounded by k, not by the data.
* ``top_k_per_group`` filters ``row_number() <= k`` over a window; Spark
  inserts a ``WindowGroupLimit`` before the shuffle, so a hot group is cut
  to k rows per task before it moves.
* ``with_position`` numbers every row of a global order without pulling
  the rows into one partition: rows are range-partitioned and sorted, each
  row's index within its partition is taken, and a small per-partition
  count table turns those indexes into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based ``rank``.

    ``order`` must be a total order (end with a unique column) so that ties
    are broken the same way on every run.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """All rows of ``df`` with their 1-based place under ``order`` as ``name``.

    ``order`` must be a total order; positions are 32-bit.  The sorted rows are checkpointed to the
    shared checkpoint folder so that the partition counts and the rows they
    number come from the same materialized sort (a re-run sort could place
    partition boundaries differently), and so a lost executor does not force
    the sort to be redone.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _PART_BITS)
    counts = tagged.select(part.alias("_part")).groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the table is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_offset"
        ),
    ).fillna(0, subset=["_offset"])
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PART_BITS)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_row_id", "_part", "_offset")
    )
