"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the XXH64 hashes of its word shingles.  Documents whose fingerprints
differ in few bits are near copies.

To find them without comparing all pairs, fingerprints are looked up in
``2 ** (radius + 1) - 1`` tables.  Every bit position carries a non-zero code
of ``radius + 1`` bits, and table ``t`` looks only at the positions whose code
has an odd overlap with ``t``.  ``radius`` differing positions span at most
``radius`` dimensions of the codes, so some table ignores all of them: every
pair within the radius meets in at least one table, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.components import connected_roots
from tallyline.session import checkpoint_root
from tallyline.sources import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Buckets of up to this many fingerprints are compared in one piece; of larger
# ones only what the closest links leave apart (see _links_of_crowded).
DIRECT_LIMIT = 4096


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the memory of very long texts
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, row_key, fp)`` per row; ``row_key`` hashes the id with the text."""
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(id_col, text_col).alias("row_key"),
        F.col(text_col).cast("string").alias("text"),
    )

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            fps = np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(fps)],
                names=["doc_id", "row_key", "fp"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, row_key long, fp long")


def table_masks(radius: int) -> list[int]:
    """The positions each table looks at, as signed 64-bit masks."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    masks = []
    for table in range(1, 2 ** (radius + 1)):
        mask = sum(1 << i for i, code in enumerate(codes) if (code & table).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect all members that any such links connect."""
    left, links = members.view(np.uint64), []  # bits of a negative number would be miscounted
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                found = left[near]
                links += [(int(at.view(np.int64)), int(x)) for x in found.view(np.int64)]
                reached += list(found)
                left = left[~near]
    return links


def _links_of_small(buckets: DataFrame, radius: int) -> DataFrame:
    groups = buckets.groupBy("t", "key").agg(F.collect_list("fp").alias("fps")).select("fps")

    def run(batches):
        for batch in batches:
            found = set()
            for fps in batch.column("fps"):
                found.update(spanning_links(fps.values.to_numpy(), radius))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def _closest_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within two bits of each other.

    Two such fingerprints have a value between them, at most one bit from each.
    Every fingerprint is dealt to the 65 values that near it, and those that
    share a value are linked to the smallest.
    """
    flips = F.explode(F.array(F.lit(0), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64))))
    points = prints.select("fp", flips.alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
    return (
        points.withColumn("b", F.min("fp").over(Window.partitionBy("point")))
        .where(F.col("fp") != F.col("b"))
        .select(F.col("fp").alias("a"), "b")
    )


def _links_between_groups(members: DataFrame, radius: int, block: int) -> DataFrame:
    """Links within ``radius`` bits between the groups of each bucket, from ``(t, key, n, fp, root)``.

    Whatever isn't in a bucket's largest group is compared with the whole
    bucket, block by block, and the pairs of blocks are dealt to all tasks.
    """
    sizes = members.groupBy("t", "key", "root").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("t", "key").agg(
        F.max(F.struct("size", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("groups")
    )
    parts = F.ceil(F.col("n") / block).cast("int")
    open_ = (
        members.join(largest.where("groups > 1"), ["t", "key"])
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
        .checkpoint()
    )

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("t", "key", "parts", "part").agg(F.collect_list(F.struct("fp", "root")).alias(name))

    asked = blocks(open_, "asked").drop("parts")
    asking = blocks(open_.where(F.col("root") != F.col("largest")), "asking").select(
        "t", "key", "asking", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )

    def run(batches):
        for batch in batches:
            found = set()
            for left, right in zip(batch.column("asking"), batch.column("asked")):
                fps, roots = (right.values.field(c).to_numpy() for c in ("fp", "root"))
                for fp, root in zip(*(left.values.field(c).to_numpy() for c in ("fp", "root"))):
                    near = np.bitwise_count((fps ^ fp).view(np.uint64)) <= radius
                    found.update((int(root), int(other)) for other in np.unique(roots[near]) if other != root)
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    met = asking.join(asked, ["t", "key", "part"]).select("asking", "asked")
    return met.mapInArrow(run, "a long, b long")


def _links_of_crowded(buckets: DataFrame, radius: int, block: int) -> DataFrame:
    """Links within large buckets ``(t, key, fp, n)``.

    Large buckets come from clouds of near copies.  Their closest links join
    most of a cloud into one group, and a bucket of one group is finished.
    """
    closest = _closest_links(buckets.select("fp").distinct()).checkpoint()
    groups = connected_roots(closest).withColumnRenamed("node", "fp")
    members = buckets.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    return closest.union(_links_between_groups(members, radius, block))


def near_links(
    prints: DataFrame, radius: int = MAX_DISTANCE, direct_limit: int = DIRECT_LIMIT
) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``prints`` has one column ``fp`` of distinct values.  Enough links come
    out to connect whatever the full set of pairs would; not all pairs do.
    """
    if radius % 2 or not 0 < radius <= 8:
        raise ValueError("the distance must be 2, 4, 6 or 8 bits")
    masks = table_masks(radius)
    looked_up = prints.select(
        "fp",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("t", "key"),
    )
    # Counted before they meet, so a bucket of any size is split between tasks.
    sizes = looked_up.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    buckets = looked_up.join(sizes, ["t", "key"]).checkpoint()
    links = _links_of_small(buckets.where(F.col("n") <= direct_limit), radius)
    crowded = buckets.where(F.col("n") > direct_limit)
    return links if crowded.isEmpty() else links.union(_links_of_crowded(crowded, radius, direct_limit))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked by few differing bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id of the group), ``row_key`` (a hash of
    id and text) and ``first`` (true on the row that stands for the group).

    Null, empty and blank texts have fingerprint zero and form a group like
    any other.  Repeated rows stay, in one group; if all are the group's first
    row, ``first`` is true on each.  Rows without an id take part, and
    ``component_id`` is null only where no row of the group has one.  Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    # Nulls sort before values, so a row without an id stands only for its like.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    distinct = prints.groupBy("fp").agg(first.alias("first")).checkpoint()
    roots = connected_roots(near_links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("first")).checkpoint()
    by_print = rooted.select("fp", "root").join(groups, "root").select("fp", "first")
    return prints.join(by_print, "fp").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "row_key",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))).alias(
            "first"
        ),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group."""
    kept = near_duplicates(docs, id_col, text_col).where("first").select("row_key")
    whole = F.struct("*").alias("whole")  # so that no column can clash with the key
    return (
        docs.select(whole, F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"))
        .join(kept, "row_key", "left_semi")
        .dropDuplicates(["row_key", "id"])  # the join has dealt the rows by hash already
        .select("whole.*")
    )


def query_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
