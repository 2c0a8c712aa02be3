"""Approximate aggregates with bounded memory.

``frequent_items`` is a Misra-Gries summary: every task keeps a fixed
number of counters however much data it reads, so memory does not grow
with the data.  Each task folds Arrow batches into its summary with
vectorised pandas counts; whenever the summary exceeds its counters, the
next-largest count is subtracted from all counters and the non-positive
ones are dropped.  Summaries are mergeable: the task summaries, shuffled by
value, are folded again the same way, and every estimate stays a lower
bound within N / (capacity + 1) of the true count, N being the number of
items read.

``approx_distinct`` is a HyperLogLog sketch (Apache DataSketches, built into
Spark as ``hll_sketch_agg``) with 2^lg_k registers: at most 2^lg_k bytes per
group however many rows it reads, merged partially per task.  Small groups
stay in the sketch's coupon-list mode (hash coupons, near exact), so a day with a dozen taxis is
counted without the register collisions a dense-only sketch has; at
lg_k = 14 the relative standard error of large counts is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(col: str, capacity: int, spare: int, weighted: bool):
    def summarize(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        dropped: list = []
        for pdf in batches:
            if weighted:
                counts = pdf.groupby(col, sort=False)["count_est"].sum()
            else:
                counts = pdf[col].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                gone = summary.index[summary <= cut]
                dropped = (dropped + list(gone[:spare]))[-spare:]
                summary = summary[summary > cut] - cut
        spares = [v for v in dict.fromkeys(dropped) if v not in summary.index]
        items = list(summary.index) + spares
        estimates = list(summary.to_numpy(dtype="int64")) + [0] * len(spares)
        yield pd.DataFrame({col: pd.Series(items, dtype=object), "count_est": pd.Series(estimates, dtype="int64")})

    return summarize


def frequent_items(
    df: DataFrame, col: str, capacity: int = 2000, spare: int = 16
) -> DataFrame:
    """Lower-bound count estimates (``col``, ``count_est``) of frequent values.

    For every value, true - N/(capacity+1) <= count_est <= true; values not
    listed have true count <= N/(capacity+1).  Nulls are not counted.

    Two Misra-Gries passes, each with 2 * capacity + 1 counters so that their
    errors add up to at most N/(capacity+1): every task summarizes its rows;
    the task summaries are shuffled by value among the tasks of a shuffle,
    which fold them again (weights summed, then pruned).  Each value lands in
    one merge task, so the merged summaries are disjoint and need no further
    aggregation; memory is bounded by the counters plus one Arrow batch at
    every step.  Each pass also keeps up to ``spare`` dropped values with
    estimate 0 (a valid lower bound), so a top-k over the result has k
    candidates even when every counter was pruned (many values, all rare).
    """
    inner = 2 * capacity + 1
    schema = T.StructType(
        [T.StructField(col, df.schema[col].dataType), T.StructField("count_est", T.LongType())]
    )
    partial = df.select(col).where(F.col(col).isNotNull()).mapInPandas(
        _misra_gries(col, inner, spare, weighted=False), schema
    )
    return partial.repartition(col).mapInPandas(
        _misra_gries(col, inner, spare, weighted=True), schema
    )


def approx_distinct(col: str | Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values of ``col`` (a ``bigint``)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
