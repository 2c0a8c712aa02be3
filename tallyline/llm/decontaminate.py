"""Find benchmark passages in training documents by winnowing.

Every run of ``window`` consecutive words that a document shares with a
benchmark item is found.  Both texts are hashed in ``gram`` word pieces, and
of the pieces that fit in one window the one with the smallest hash is kept.
Equal windows keep the same piece, so the kept pieces alone are enough to
meet on.  Each meeting is then extended to both sides, word by word.

Document pieces that no benchmark item has are dropped before they move,
by a bitmap whose size is fixed whatever the number of items.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import plain_words
from tallyline.session import checkpoint_root
from tallyline.sources import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
_SLOT_BITS = 24  # the bitmap takes 2 MB
_BITMAP_BYTES = 4096  # of one row of bitmap_construct_agg

_PIECES = "array<struct<span: int, hash: long, at: int, words: array<string>>>"
_PIECES_TYPE = pa.list_(
    pa.struct(
        [("span", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()), ("words", pa.list_(pa.string()))]
    )
)


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` word codes."""
    n = max(0, len(codes) - length + 1)
    h = np.full(n, length, np.uint64)
    for i in range(length):
        h = (h ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash (the first, if tied) of every ``window`` in a row."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    places = views.argmin(axis=1) + np.arange(len(views))
    return places[np.diff(places, prepend=-1) > 0]


def _pieces(words: list[bytes], window: int, gram: int, short: list[int], bitmap: np.ndarray | None, pad: str):
    """The pieces of one text to meet on, with the words around each.

    ``short`` lists the lengths below ``window`` for which every run counts.
    ``pad`` stands for words beyond the ends and must differ between sides.
    """
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    found = []
    for span in [window, *short]:
        hashes = gram_hashes(codes, gram if span == window else span)
        places = winnow(hashes, window - gram + 1) if span == window else np.arange(len(hashes))
        if bitmap is not None and len(places):
            slots = (hashes[places] >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            places = places[bitmap[slots >> 3] >> (slots & 7) & 1 == 1]
        before, length = (window - gram, 2 * window - gram) if span == window else (0, span)
        for p in places.tolist():
            at = p - before
            around = [words[i].decode() if 0 <= i < len(words) else pad for i in range(at, at + length)]
            found.append({"span": span, "hash": int(hashes[p].view(np.int64)), "at": at, "words": around})
    return found


def _with_pieces(rows: DataFrame, window: int, gram: int, short: list[int] | None, bitmap, pad: str) -> DataFrame:
    """``rows`` of (id, text) as (id, n_words, pieces); ``short`` None: whole short texts."""

    def run(batches):
        for batch in batches:
            counts, pieces = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = plain_words(text)
                counts.append(len(words))
                lengths = short if short is not None else [len(words)] if 0 < len(words) < window else []
                pieces.append(_pieces(words, window, gram, lengths, bitmap, pad))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(pieces, _PIECES_TYPE)],
                names=["id", "n_words", "pieces"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_words long, pieces {_PIECES}")


def _bitmap(pieces: DataFrame) -> np.ndarray:
    slot = F.shiftrightunsigned("hash", 64 - _SLOT_BITS) + 1
    rows = (
        pieces.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()  # at most 512 rows of 4 KB
    )
    bitmap = np.zeros(2**_SLOT_BITS // 8, np.uint8)
    for part, bits in rows:
        bitmap[(part - 1) * _BITMAP_BYTES : part * _BITMAP_BYTES] = np.frombuffer(bits, np.uint8)
    return bitmap


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """The benchmark passages in every document.

    One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any run of ``window`` words that an item has too; an item of fewer words
    counts as one run), ``n_items`` (items with such a run), ``items_sha256``
    (of their ids as sorted strings, joined by commas), ``contaminated`` and
    ``spans`` (the shared runs as ``start``, ``end`` in words).

    Null, empty and wordless texts have no words and share nothing; so do such
    items.  Repeated documents each get their row; repeated items count once.
    An item without an id contaminates but is not counted in ``n_items``.
    Other columns are ignored; an empty benchmark leaves every document clean.
    """
    if not 0 < gram <= window:
        raise ValueError("a piece must have at least one word and fit in the window")
    checkpoint_root(docs.sparkSession)
    known = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    known = (
        _with_pieces(known, window, gram, None, None, ">")
        .select(F.col("id").alias("item_id"), F.explode("pieces").alias("piece"))
        .select("item_id", "piece.span", "piece.hash", F.col("piece.words").alias("item_words"))
        .distinct()
        .checkpoint()
    )
    short = sorted(r.span for r in known.select("span").distinct().collect() if r.span < window)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scanned = (
        _with_pieces(texts, window, gram, short, _bitmap(known), "<")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Of the runs that hold the shared piece, those with equal words lie side by side.
    same = F.filter(
        F.sequence(F.lit(0), F.size("words") - F.col("span")),
        lambda o: F.slice("words", o + 1, F.col("span")) == F.slice("item_words", o + 1, F.col("span")),
    )
    hits = (
        scanned.select("row", F.explode("pieces").alias("piece"))
        .select("row", "piece.*")
        .join(known, ["span", "hash"])
        .withColumn("same", same)
        .where(F.size("same") > 0)
        .select(
            "row",
            "item_id",
            F.struct(
                (F.col("at") + F.element_at("same", 1)).alias("start"),
                (F.col("at") + F.element_at("same", -1) + F.col("span")).alias("end"),
            ).alias("span"),
        )
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set("span")).alias("spans"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["to"], x["end"]).alias("to"),
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["to"], x["start"]))).alias("n"),
        ),
        lambda s: s["n"],
    )
    n_hit = F.coalesce(covered, F.lit(0).cast("long"))
    return (
        scanned.select("row", F.col("id").alias("doc_id"), "n_words")
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            "spans",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the documents that share a passage with an item."""
    whole = F.struct("*").alias("whole")  # so that no column can clash with the key
    keyed = docs.select(whole, F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    found = contamination(keyed, items, "row_key", "text").where("contaminated")
    return keyed.join(found.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("whole.*")


def query_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return contamination(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
