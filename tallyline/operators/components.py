"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import checkpoint_root


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _state(links: DataFrame) -> tuple:
    # Any order of the rows gives the same figures.
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.bit_xor(F.xxhash64("u", "v")),
            F.bit_xor(F.xxhash64("v", "u")),
        ).first()
    )


def connected_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every linked node that is not itself a root.

    ``edges`` has two columns of one type, the ends of each link, in any
    order and with repeats; links with a null end or from a node to itself
    count for nothing.  ``root`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest it knows, then its smaller ones.  The number
    of links never grows and the rounds grow with the logarithm of the node
    count, so long chains and hubs both settle fast.  Each round is kept in
    the shared checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    before = _state(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        lowest = _lowest(both).select("u", F.least("u", "m").alias("m"))
        larger = (
            both.where(F.col("v") > F.col("u"))
            .join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct()
            .checkpoint()
        )
        lowest = _lowest(larger)
        links = (
            larger.join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v"))
            .union(lowest)
            .distinct()
            .checkpoint()
        )
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
