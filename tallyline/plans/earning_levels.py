"""Dates on which a taxi's daily earnings moved to a new level.

Spark adds up each taxi's earnings by date; the few values a taxi then has, one per
date, are cut into stretches by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import taxi
from tallyline.sources.tables import TRIP_COLUMNS, read_table

PENALTY = 3.0
SHIFTS = pa.schema(
    [("medallion", pa.string()), ("shift_on", pa.date32()), ("before", pa.float64()), ("after", pa.float64())]
)


def level_cuts(series: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where to cut ``series`` so that squared distances from the stretches' means, plus a price per cut, are least.

    The price is ``penalty`` times the variance between neighbours, times log(n).
    Ties go to fewer cuts, then to the earlier first differing cut.
    """
    n = len(series)
    if n < 2:
        return []
    price = penalty * np.square(np.diff(series)).sum() / (2 * (n - 1)) * np.log(n)
    centred = series - series.mean()
    sums, squares = (np.concatenate([[0.0], x.cumsum()]) for x in (centred, centred**2))
    slack = 1e-12 * max(squares[-1], price)
    # For the rest of the series from each place on: its least cost, its cuts, and the next cut.
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    cuts[n] = -1
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + cost[ends] + price * (ends < n)
        least = np.flatnonzero(total <= total.min() + slack)
        best = least[cuts[ends[least]].argmin()]
        cost[i], cuts[i], following[i] = total[best], cuts[ends[best]] + 1, ends[best]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # The lists stay packed; a Python object for each date would take twenty times the memory.
        dates, earnings = batch["dates"], batch["earnings"]
        found = []
        for i, medallion in enumerate(batch["medallion"]):
            series = earnings[i].values.to_numpy(zero_copy_only=False)
            cuts = level_cuts(series)
            means = [float(part.mean()) for part in np.split(series, cuts)]
            found += [(medallion.as_py(), dates[i].values[at].as_py(), *means[n : n + 2]) for n, at in enumerate(cuts)]
        yield pa.RecordBatch.from_pylist([dict(zip(SHIFTS.names, row)) for row in found], schema=SHIFTS)


def earning_level_shifts(trips: DataFrame) -> DataFrame:
    """(medallion, shift_on, before, after): each new level of a taxi's daily earnings, with the means around it."""
    known = trips.where("medallion IS NOT NULL AND earnings IS NOT NULL")
    daily = known.groupBy("medallion", "trip_date").agg(F.sum("earnings").alias("earnings"))
    # One value per date is left, so a busy taxi's list is as short as any other's.
    taxis = (
        daily.groupBy("medallion")
        .agg(F.sort_array(F.collect_list(F.struct("trip_date", "earnings"))).alias("days"))
        .select("medallion", F.col("days.trip_date").alias("dates"), F.col("days.earnings").alias("earnings"))
    )
    return taxis.repartition(trips.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        _shifts, "medallion string, shift_on date, before double, after double"
    )


def query_earning_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """New earning levels of every taxi, over the current dated trips under ``root``."""
    trips = taxi.dated_trips(read_table(spark, root, "taxi_trips", TRIP_COLUMNS)).where("trip_date IS NOT NULL")
    return earning_level_shifts(trips)
