"""Deal documents to shards of equal size on a consistent-hash ring.

Every shard owns many points of a ring, and a document belongs to the next
point clockwise from the hash of its text, so equal texts share a shard.  A
shard takes no more than its bound; what overflows goes on clockwise to the
next shard with room.  One more shard therefore moves little besides what the
new shard takes.

The documents are sorted once around the ring.  All that the driver handles
is one sum per point and the stretches of the ring that each shard gets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.session import checkpoint_root
from tallyline.sources import read_table

SHARDS = 40
POINTS_PER_SHARD = 128
ROW_BYTES = 16
_PART_BITS = 33  # monotonically_increasing_id keeps the partition above them


def ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted places of all points and the shard of each."""
    found = sorted(
        (int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest(), "big", signed=True), s)
        for s in range(shards)
        for p in range(points)
    )
    return np.array([x for x, _ in found], np.int64), np.array([s for _, s in found], np.int64)


def point_of(places: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The first point at or after each place; ``len(points)`` past the last, which is the first again."""
    return np.searchsorted(points, places)


def bounded_stretches(load: list[int], owner: np.ndarray, shards: int, bound: int) -> tuple[list[int], list[int]]:
    """Where each stretch of the ring begins, in bytes from its start, and its shard.

    ``load`` has the bytes before each point.  A shard first keeps what is its
    own; then the overflow of each point looks clockwise for room.
    """
    room = [bound] * shards
    kept = []
    for size, shard in zip(load, owner):
        kept.append(min(size, room[shard]))
        room[shard] -= kept[-1]
    starts, to, at = [], [], 0
    for i, size in enumerate(load):
        left, step, take = size, i, kept[i]
        while left:
            if take:
                starts.append(at)
                to.append(int(owner[step % len(owner)]))
                at += take
                left -= take
            if left:
                step += 1
                shard = owner[step % len(owner)]
                take = min(left, room[shard])
                room[shard] -= take
    return starts, to


def shard_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = SHARDS,
    points_per_shard: int = POINTS_PER_SHARD,
    load_factor: float = 1.0,
) -> DataFrame:
    """Give every row a shard and a place in it.

    One row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    16), ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps in each
    shard).  No shard holds more than ``load_factor`` times the mean size, but
    for half of a document that crosses a bound.  Equal texts stay together unless
    a bound falls among them; then the rest goes to the next shard with room.

    A null text counts as empty.  Repeated rows each get their slot.  Other
    columns are ignored; an empty table gives an empty result.
    """
    if load_factor < 1:
        raise ValueError("the shards must have room for all documents")
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("place"),
        F.xxhash64(id_col).alias("tie"),
    )
    placed = (
        rows.repartitionByRange("place", "tie")  # the id splits a text that many rows share
        .sortWithinPartitions("place", "tie")
        .withColumn("part", F.shiftright(F.monotonically_increasing_id(), _PART_BITS))
        .checkpoint()
    )
    places, owner = ring(shards, points_per_shard)

    def sums(batches):
        for batch in batches:
            point = point_of(batch.column("place").to_numpy(), places)
            found, at = np.unique(point, return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, at, batch.column("size").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total)], names=["point", "size"])

    load = [0] * (len(places) + 1)  # one sum per point
    by_point = placed.select("place", "size").mapInArrow(sums, "point long, size long")
    for point, size in by_point.groupBy("point").agg(F.sum("size")).collect():
        load[point] = size
    bound = int(np.ceil(sum(load) * load_factor / shards))
    starts, to = bounded_stretches(load, np.append(owner, owner[0]), shards, bound)
    starts, to = np.array(starts, np.int64), np.array(to, np.int32)
    begins, before = {}, 0  # one number per partition
    for part, size in placed.groupBy("part").agg(F.sum("size")).orderBy("part").collect():
        begins[part] = before
        before += size

    def deal(batches):
        at, seen = None, np.zeros(shards, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            size = batch.column("size").to_numpy()
            at = begins[batch.column("part")[0].as_py()] if at is None else at
            ends = at + np.cumsum(size)
            # A document that crosses a bound goes where its middle byte falls.
            shard = to[np.searchsorted(starts, ends - (size + 1) // 2, side="right") - 1]
            at = int(ends[-1])
            slot = np.empty(len(shard), np.int64)
            for s in np.unique(shard):
                own = shard == s
                slot[own] = seen[s] + np.arange(own.sum())
                seen[s] += own.sum()
            columns = [batch.column(c) for c in ("doc_id", "size", "text_crc32", "part")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(shard), pa.array(slot)],
                names=["doc_id", "size", "text_crc32", "part", "shard", "slot"],
            )

    id_type = placed.schema["doc_id"].dataType.simpleString()
    dealt = placed.select("doc_id", "size", "text_crc32", "part").mapInArrow(
        deal, f"doc_id {id_type}, size long, text_crc32 long, part long, shard int, slot long"
    )
    counts = dealt.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return dealt.join(counts, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).alias("slot")
    )


def query_shards(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` in 40 shards of nearly equal bytes."""
    dealt = shard_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
    return dealt.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
