"""Pack tokenized documents into training sequences of one length.

Only the number of documents of each length matters for a packing, and that
histogram has no more entries than a sequence has tokens.  Patterns of two or
three lengths that fill a sequence exactly are enumerated, and non-negative
least squares finds how often to repeat each so that together they use up the
histogram.  The counts are rounded down to what is there; the few documents
left are packed best fit, longest first, again by length.

Spark tokenizes the documents, counts them and numbers those of each length;
every number then falls into the stretch of a pattern.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.session import checkpoint_root
from tallyline.sources import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers split text into words before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster library fails on a run of a million white-space characters; from here on it isn't used.
LONG_SPACE = 100_000
_SPACE = re.compile(r"\s+")


def _ranks(config: dict) -> dict[bytes, int] | None:
    """Byte strings by id, if the file is a plain byte-level BPE whose ids follow its merges."""
    model, before = config["model"], config.get("pre_tokenizer") or {}
    options = [model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix")]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
    if model["type"] != "BPE" or not plain or config.get("normalizer") or any(options):
        return None
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in pairs]
    if ids != sorted(ids):
        return None
    # Printable bytes stand for themselves, the others for the code points from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["id"] for t in config.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i not in special}


@cache
def load_encoder(content: str):
    """A function from text to token ids, for the content of a tokenizer file.

    The ids are those of the tokenizers library in its default setting: an
    added token spelled out in a text has its own id.  Byte-level BPE runs in a
    faster library that gives the same ids, except for texts with an added
    token or a very long run of white space.
    """
    config, tokenizer = json.loads(content), Tokenizer.from_str(content)
    added = [t["content"] for t in config.get("added_tokens", [])]

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    ranks = _ranks(config)
    if not ranks:
        return encode
    fast = tiktoken.Encoding("from-file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_fast(text: str) -> list[int]:
        long_space = len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in _SPACE.finditer(text))
        return encode(text) if long_space or any(t in text for t in added) else fast.encode_ordinary(text)

    return encode_fast


def fill_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All pairs and triples of ``lengths`` that add up to ``capacity``; pairs have a zero first."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    a = np.concatenate([[0], lengths])[:, None]
    b = lengths[None, :]
    c = capacity - a - b
    fits = (a <= b) & (b <= c) & there[np.clip(c, 0, capacity)]
    i, j = np.nonzero(fits)
    return np.stack([a[i, 0], b[0, j], c[i, j]], axis=1)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats of each pattern that use up ``histogram`` in the least-squares sense."""
    goal = histogram.astype(float)
    goal[0] = 0
    pull = goal[patterns].sum(axis=1)
    repeats = np.full(len(patterns), goal.sum() / (3 * max(1, len(patterns))))
    for _ in range(rounds):  # multiplicative steps never leave the non-negative range
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(goal))
        used[0] = 0
        repeats *= pull / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return repeats


def best_fit(left: np.ndarray, space: int) -> list[int]:
    """Lengths among ``left`` (how many there are of each) that leave the least of ``space`` empty."""
    sums, whole, steps = 1, (1 << (space + 1)) - 1, []  # bit s is set if some lengths add up to s
    for length in np.nonzero(left[: space + 1])[0][::-1].tolist():
        for _ in range(min(int(left[length]), space // length)):
            wider = sums | (sums << length & whole)
            if wider == sums or sums >> space:
                break
            steps.append((length, sums))
            sums = wider
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths with their repeats; together they use each length as often as it occurs."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    packed = []
    patterns = fill_patterns(np.nonzero(left)[0], capacity)
    if len(patterns):
        repeats = repeat_counts(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 0.5:
                break
            pattern = [int(x) for x in patterns[i] if x]
            times = min(round(repeats[i]), *(int(left[x]) // k for x, k in Counter(pattern).items()))
            if times:
                packed.append((pattern, times))
                np.subtract.at(left, pattern, times)
    while (rest := np.nonzero(left)[0]).size:
        longest = int(rest[-1])
        left[longest] -= 1
        pattern = [longest, *best_fit(left, capacity - longest)]
        left[longest] += 1
        times = min(int(left[x]) // k for x, k in Counter(pattern).items())
        packed.append((pattern, times))
        np.subtract.at(left, pattern, times)
    return packed


def _tokenized(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, capacity: int, end: int) -> DataFrame:
    """Per row: its pieces' checksums, the first piece's length and its number among those of the same task."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        encode, seen, whole = load_encoder(content.value), Counter(), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            out = {"first": [], "crcs": [], "number": [], "whole": []}
            for text in batch.column("text").to_pylist():
                ids = array("I", encode(text or ""))
                ids.append(end)
                data = memoryview(np.frombuffer(ids, np.uint32).astype("<u4", copy=False)).cast("B")
                first = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                out["crcs"].append([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:])])
                out["first"].append(first)
                out["number"].append(seen[first])
                out["whole"].append(whole)
                seen[first] += 1
                whole += len(cuts) - 2
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([part] * batch.num_rows, pa.int64()),
                    pa.array(out["first"], pa.int64()),
                    pa.array(out["crcs"], pa.list_(pa.int64())),
                    pa.array(out["number"], pa.int64()),
                    pa.array(out["whole"], pa.int64()),
                ],
                names=["doc_id", "part", "first", "crcs", "number", "whole"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {id_type}, part long, first long, crcs array<long>, number long, whole long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there).  Each document
    ends with ``end_token``.  Documents of up to ``capacity`` tokens stay
    whole; of longer ones all pieces but the first have ``capacity`` tokens.

    Null and empty texts have only the end token.  Repeated rows are packed
    each.  Other columns are ignored; an empty table gives no sequences.
    """
    checkpoint_root(docs.sparkSession)
    rows = _tokenized(docs, id_col, text_col, tokenizer_path, capacity, end_token).checkpoint()
    counts = rows.groupBy("part", "first").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["first"]: r["n"] for r in counts.groupBy("first").agg(F.sum("n").alias("n")).collect()}

    # Each place in a pattern takes a stretch of the numbers of its length.
    taken, stretches, sequences = Counter(), [], 0
    for pattern, times in pack_lengths(histogram, capacity):
        offset = 0
        for length in pattern:
            stretches.append((length, taken[length], sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    stretches.sort()
    length_of, from_number, sequence, offset = np.array(stretches, np.int64).reshape(-1, 4).T
    shift = 1 << 50
    keys = length_of * shift + from_number

    def place(batches):
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, batch.column("first").to_numpy() * shift + number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "part", "first", "crcs", "whole")),
                    pa.array(sequence[at] + number - from_number[at]),
                    pa.array(offset[at]),
                ],
                names=["doc_id", "part", "first", "crcs", "whole", "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("first").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.join(before, ["part", "first"]).withColumn("number", F.col("number") + F.col("before"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    placed = numbered.select("doc_id", "part", "first", "crcs", "whole", "number").mapInArrow(
        place,
        f"doc_id {id_type}, part long, first long, crcs array<long>, whole long, sequence_id long, offset long",
    )
    head = F.col("piece") == 0
    # Full pieces have a sequence each, numbered after the patterns' by task.
    full = F.lit(sequences) + F.shiftleft("part", 40) + F.col("whole") + F.col("piece") - 1
    return placed.select("*", F.posexplode("crcs").alias("piece", "ids_crc32")).select(
        "doc_id",
        "piece",
        F.when(head, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity).cast("long").alias("start"),
        F.when(head, F.col("first")).otherwise(capacity).cast("long").alias("length"),
        "ids_crc32",
        F.when(head, F.col("sequence_id")).otherwise(full).alias("sequence_id"),
        F.when(head, F.col("offset")).otherwise(0).alias("offset"),
    )


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The path of a tokenizer file in ``folder`` or, by default, in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def query_packing(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_file())
