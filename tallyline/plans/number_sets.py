"""Sets of three or more numbers that were often drawn together.

The search goes level by level: a set can only be frequent if all its parts are.  So
sets of k + 1 numbers are built only from two frequent sets of k that differ in
their last number.

A draw of twenty numbers holds thousands of sets, so draws are not unfolded into
sets.  Each number has a bit per draw instead, and a set is counted by joining the
bits of its numbers, 64 draws at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.tokens import tokenize
from tallyline.session import new_run_root
from tallyline.sources import read_table, write_stage

LEAST_DRAWS = 5
LEAST_PERCENT = 1
BLOCK_DRAWS = 500_000
SLICE_WORDS = 2_048

_BITS = pa.schema([("game", pa.string()), ("block", pa.int32()), ("number", pa.int32()), ("bits", pa.binary())])
_COUNTS = pa.schema(
    [("game", pa.string()), ("numbers", pa.list_(pa.int32())), ("lasts", pa.list_(pa.int32())), ("freqs", pa.list_(pa.int64()))]
)


def _draw_bits(key: tuple, draws: pa.Table) -> pa.Table:
    """Per number of a block of draws, one bit per draw that tells if it was drawn."""
    drawn = draws["drawn"].combine_chunks()
    numbers, draw = drawn.flatten().to_numpy(), np.repeat(np.arange(len(drawn)), drawn.value_lengths().to_numpy())
    order = np.argsort(numbers, kind="stable")
    numbers, starts = np.unique(numbers[order], return_index=True)
    bits = []
    for held in np.split(draw[order], starts[1:]):
        flags = np.zeros(-(-len(drawn) // 64) * 64, bool)
        flags[held] = True
        bits.append(np.packbits(flags).tobytes())
    game, block = (value.as_py() for value in key)
    return pa.table([[game] * len(bits), [block] * len(bits), numbers, bits], schema=_BITS)


def _count_sets(bits: pa.Table, sets: pa.Table) -> pa.Table:
    """In how many draws of a block each set was drawn together with each of its possible last numbers."""
    if not len(bits) or not len(sets):
        return _COUNTS.empty_table()
    known = bits["number"].to_numpy()
    order = np.argsort(known)
    known = known[order]
    # The last row, without a draw, stands for numbers that this block lacks.
    held = np.stack([np.frombuffer(b.as_py(), np.uint64) for b in bits["bits"]])[order]
    held = np.concatenate([held, np.zeros_like(held[:1])])

    def places(column: str) -> list[np.ndarray]:
        lists = sets[column].combine_chunks()
        numbers = lists.flatten().to_numpy()
        at = np.searchsorted(known, numbers)
        at[known[np.minimum(at, len(known) - 1)] != numbers] = len(known)
        return np.split(at, np.cumsum(lists.value_lengths().to_numpy())[:-1])

    firsts, lasts = places("numbers"), places("lasts")
    freqs = [np.zeros(len(last), np.int64) for last in lasts]
    for start in range(0, held.shape[1], SLICE_WORDS):  # a slice of all numbers fits into the processor's cache
        part = np.ascontiguousarray(held[:, start : start + SLICE_WORDS])
        for first, last, freq in zip(firsts, lasts, freqs):
            both = part[last]
            both &= np.bitwise_and.reduce(part[first], axis=0)
            freq += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    return pa.table([sets["game"], sets["numbers"], sets["lasts"], pa.array(freqs, _COUNTS.types[3])], schema=_COUNTS)


def frequent_number_sets(
    draws: DataFrame, least_draws: int = LEAST_DRAWS, least_percent: float = LEAST_PERCENT, block_draws: int = BLOCK_DRAWS
) -> DataFrame:
    """(game, numbers, size, freq, draws) for every frequent set of at least three numbers.

    A set is frequent if at least ``least_draws`` draws of the game, and
    ``least_percent`` of them, hold all its numbers.  Copies of a draw count once.
    """
    spark = draws.sparkSession
    root = new_run_root(spark, "number-sets")
    numbers = F.array_sort(F.array_distinct(tokenize("numbers").cast("array<int>")))
    drawn = draws.select("draw_id", "game", numbers.alias("drawn")).where(F.size("drawn") > 0)
    drawn = drawn.groupBy("draw_id", "game").agg(F.min("drawn").alias("drawn"))
    drawn = spark.read.parquet(write_stage(drawn, root, "draws"))
    played = drawn.groupBy("game").agg(F.count(F.lit(1)).alias("draws"))
    often = (F.col("freq") >= least_draws) & (100 * F.col("freq") >= least_percent * F.col("draws"))

    def level(counted: DataFrame, size: int) -> DataFrame:
        found = counted.join(played, "game").where(often).withColumn("size", F.lit(size))
        return spark.read.parquet(write_stage(found, root, f"sets-of-{size}"))

    single = drawn.select("game", F.explode("drawn").alias("number")).groupBy("game", F.array("number").alias("numbers"))
    frequent = level(single.agg(F.count(F.lit(1)).alias("freq")), 1)

    # Only frequent numbers need bits.
    usual = frequent.groupBy("game").agg(F.flatten(F.collect_list("numbers")).alias("usual"), F.first("draws").alias("draws"))
    block = F.pmod(F.xxhash64("draw_id"), F.ceil(F.col("draws") / block_draws)).cast("int")
    blocks = (
        drawn.join(usual, "game")
        .select("game", block.alias("block"), F.array_intersect("drawn", "usual").alias("drawn"))
        .groupBy("game", "block")
        .applyInArrow(_draw_bits, "game string, block int, number int, bits binary")
    )
    blocks = spark.read.parquet(write_stage(blocks, root, "bits"))
    of_game = blocks.select("game", F.col("block").alias("block")).distinct()
    # With few blocks the sets are dealt to several tasks per block, to use all cores.
    parts = max(1, -(-4 * spark.sparkContext.defaultParallelism // max(1, of_game.count())))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")

    levels = []
    while not frequent.isEmpty():
        levels.append(frequent)
        size = len(levels)
        alike = frequent.groupBy("game", F.slice("numbers", 1, size - 1).alias("first")).agg(
            F.sort_array(F.collect_list(F.element_at("numbers", -1))).alias("all")
        )
        sets = (
            alike.select("game", "first", "all", F.explode("all").alias("next"))
            .select("game", F.concat("first", F.array("next")).alias("numbers"), F.filter("all", lambda n: n > F.col("next")).alias("lasts"))
            .where(F.size("lasts") > 0)
            .withColumn("part", F.pmod(F.xxhash64("numbers"), F.lit(parts)).cast("int"))
            .join(of_game, "game")
        )
        counted = (
            blocks.select("*", every_part)
            .groupBy("game", "block", "part")
            .cogroup(sets.groupBy("game", "block", "part"))
            .applyInArrow(_count_sets, "game string, numbers array<int>, lasts array<int>, freqs array<bigint>")
            .select("game", "numbers", F.explode(F.arrays_zip("lasts", "freqs")).alias("found"))
            .where("found.freqs > 0")
            .groupBy("game", F.concat("numbers", F.array("found.lasts")).alias("numbers"))
            .agg(F.sum("found.freqs").alias("freq"))
        )
        frequent = level(counted, size + 1)
    found = frequent
    for more in levels[2:]:
        found = found.unionByName(more)
    return found.where("size >= 3").select("game", F.array_join("numbers", " ").alias("numbers"), "size", "freq", "draws")


def query_frequent_number_sets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent sets over the whole draw table under ``root``."""
    return frequent_number_sets(read_table(spark, root, "lottery_draws", ["draw_id", "game", "numbers"]))
