"""How far the word use of each source is from that of other sources of its language.

Terms are counted batch by batch in numpy.  Those of up to 8 bytes fit one
64-bit word each and those of up to 16 bytes two, so they are radix-sorted as
numbers, 16 bits at a time, and runs of equal ones are counted.  Longer terms go to
buckets by length and are sorted as bytes.  Spark then adds up the counts of
all batches by language, source and term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.session import new_run_root
from tallyline.sources import read_table, write_stage

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Shares are whole numbers of billionths, with so many occurrences added to each term.
BILLION = 1_000_000_000
ADDED = 5
BLOCK_CELLS = 4_000_000  # terms x sources compared at a time
SLICE_BYTES = 8_000_000  # text counted at a time

# ASCII letters in lower case and all bytes beyond ASCII make up terms; 0 separates them.
_TERM_BYTES = np.array(
    [b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8
)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by unsigned ``keys``, the last one first; equal rows keep theirs."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> np.array(shift, key.dtype)).astype(np.uint16)[order]
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit, kind="stable")]  # a radix sort for 16 bits
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal rows: where it begins, its length and how many documents it spans."""
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([key[order[1:]] != key[order[:-1]] for key in keys])
    starts = np.flatnonzero(new)
    doc = docs[order]
    new[1:] |= doc[1:] != doc[:-1]
    return order[starts], np.diff(np.append(starts, len(order))), np.add.reduceat(new.astype(np.int64), starts)


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays ``(group, first, second, rest, count, documents)`` for the terms of UTF-8 texts with a group each.

    ``first`` and ``second`` are the first 16 bytes of a term as numbers, ``rest`` is what follows.
    """
    joined = np.frombuffer(b"\0".join(texts), np.uint8)
    data = np.zeros(len(joined) + 18, np.uint8)
    data[1 : len(joined) + 1] = _TERM_BYTES[joined]
    edges = np.flatnonzero((data[1:] != 0) != (data[:-1] != 0)) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    docs = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts - 1, side="right").astype(np.int32)
    group = groups[docs].astype(np.uint32)
    words = np.ndarray(len(data) - 7, ">u8", buffer=data, strides=(1,))  # the 8 bytes from each place on

    def packed(at: np.ndarray, length: np.ndarray) -> np.ndarray:
        spare = 8 * (8 - np.minimum(length, 8)).astype(np.uint64)
        return words[at].astype(np.uint64) >> spare << spare

    for low, high in ((0, 8), (8, 16)):
        here = np.flatnonzero((lengths > low) & (lengths <= high))
        if len(here):
            keys = [packed(starts[here] + k, lengths[here] - k) for k in range(low, -1, -8)] + [group[here]]
            first, counts, spans = _runs(radix_order(keys), keys, docs[here])
            second = keys[0][first] if low else np.zeros(len(first), np.uint64)
            yield keys[-1][first], keys[-2][first], second, np.full(len(first), b""), counts, spans
    width = 32
    while (lengths > width // 2).any():
        here = np.flatnonzero((lengths > width // 2) & (lengths <= width))
        if len(here):
            terms = np.array([data[a : a + n].tobytes() for a, n in zip(starts[here], lengths[here])], f"S{width}")
            order = np.argsort(terms, kind="stable")
            order = order[np.argsort(group[here][order], kind="stable")]
            first, counts, spans = _runs(order, [group[here], terms], docs[here])
            at = starts[here][first]
            rest = np.array([term[16:] for term in terms[first].tolist()], object)
            yield group[here][first], packed(at, np.array(8)), packed(at + 8, np.array(8)), rest, counts, spans
        width *= 2


def _slices(texts: list[bytes]) -> Iterator[slice]:
    """Neighbouring texts of about ``SLICE_BYTES`` together, so that memory is bounded by that and the longest text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield slice(start, len(texts))


_KEY = ["lang", "first", "second", "rest"]


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` and ``docs`` by ``source`` and ``_KEY`` of documents with ``lang``, ``source`` and ``text``, none of them null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            number = {pair: i for i, pair in enumerate(dict.fromkeys(pairs))}
            groups = np.array([number[pair] for pair in pairs])
            langs, sources = (pa.array([pair[i] for pair in number], pa.string()) for i in (0, 1))
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for part in _slices(texts):
                for group, first, second, rest, counts, spans in count_terms(texts[part], groups[part]):
                    group = pa.array(group)
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(group), sources.take(group), pa.array(first.view(np.int64)), pa.array(second.view(np.int64))]
                        + [pa.array(rest, pa.binary()), pa.array(counts.astype(np.int64)), pa.array(spans)],
                        names=["lang", "source", "first", "second", "rest", "n", "docs"],
                    )

    schema = "lang string, source string, first long, second long, rest binary, n long, docs long"
    counted = docs.select("lang", "source", "text").mapInArrow(run, schema)
    return counted.groupBy("source", *_KEY).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _spelled() -> Column:
    """The term that ``first``, ``second`` and ``rest`` stand for."""
    start = F.unhex(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("first", "second"))))
    return F.rtrim(F.decode(F.concat(start, "rest"), "UTF-8"), F.lit("\0"))


def _share(count: str, total: str) -> Column:
    """``count`` as billionths of ``total``, at least 1, with ``ADDED`` occurrences of each of ``terms`` terms."""
    whole = f"greatest({total} + {ADDED} * terms, 1)"
    # Decimals are exact for any count but slow, so they serve only those whose product exceeds a long.
    return F.expr(
        f"1 + CASE WHEN {count} < {2**62 // BILLION} THEN (({count} + {ADDED}) * {BILLION}L) div {whole} "
        f"ELSE (cast({count} + {ADDED} AS decimal(20, 0)) * cast({BILLION} AS decimal(10, 0))) "
        f"div cast({whole} AS decimal(20, 0)) END"
    )


def _block_differences(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of a language, added up over some of its terms."""
    names = pd.Index(sources["source"])
    term, terms = pd.factorize(cells["term"])
    shares = np.tile(sources["least"].to_numpy(np.int64), (len(terms), 1))
    shares[term, names.get_indexer(cells["source"])] = cells["share"]
    sums = np.array([np.abs(shares - shares[:, i : i + 1]).sum(axis=0) for i in range(len(names))])
    size = len(names) if len(terms) else 0
    return pd.DataFrame(
        {
            "lang": sources["lang"].iloc[0] if len(sources) else "",
            "source": np.repeat(names[:size], size),
            "item": np.tile(names[:size], size),
            "value": sums[:size].ravel(),
        }
    )


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """What sets the sources of each language apart, in billionths of their words.

    Rows ``(lang, source, part, item, value, rank)``.  Part ``pair`` compares a
    source with each other one (``item``) of its language: their differences in the
    share of every term, added up.  Part ``term`` holds the ``top_terms`` terms
    (``item``) that the source uses more than its language does, with the difference.
    Ranks fall with the value, then follow the item's bytes.

    Terms are runs of letters, counted in lower case, that at least
    ``min_documents`` documents of the language have.  A null text, language or
    source counts as an empty one.  A source without any term takes part like one
    that uses all of them equally.  Repeated rows count each time; other columns
    are ignored.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "divergence")
    columns = {text_col: "text", lang_col: "lang", source_col: "source"}
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in columns.items()))
    counts = spark.read.parquet(write_stage(term_counts(rows), root, "counts"))
    common = (
        counts.groupBy(*_KEY)
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n"))
        .where(F.col("docs") >= min_documents)
        .drop("docs")
    )
    common = spark.read.parquet(write_stage(common, root, "common-terms"))
    used = counts.join(common, _KEY).select("lang", "source", _spelled().alias("term"), "n", "all_n")
    used = spark.read.parquet(write_stage(used, root, "used-terms"))

    languages = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all_n").alias("all_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        rows.select("lang", "source")
        .distinct()
        .join(languages, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "all_total", "total"])
        .withColumn("least", _share("0", "total"))
    )
    groups = spark.read.parquet(write_stage(groups, root, "sources"))
    blocks = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms") / BLOCK_CELLS).cast("long").alias("blocks"))
    groups = groups.join(blocks, "lang")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share("n", "total").alias("share"),
        _share("all_n", "all_total").alias("usual"),
        F.pmod(F.xxhash64("term"), F.col("blocks") + 1).alias("block"),
    )
    each_block = groups.select("lang", "source", "least", F.explode(F.sequence(F.lit(0), F.col("blocks"))).alias("block"))
    differences = (
        shares.groupBy("lang", "block")
        .cogroup(each_block.groupBy("lang", "block"))
        .applyInPandas(_block_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    pairs = (
        groups.select("lang", "source")
        .join(groups.select("lang", F.col("source").alias("item")), "lang")
        .where("source <> item")
        .join(differences, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    terms = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def query_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Word use of the sources in the whole ``documents`` table."""
    return source_divergence(read_table(spark, root, "documents", ["text", "lang", "source"]))
