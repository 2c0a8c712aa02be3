"""Document quality by gradient-boosted trees over text statistics.

The trees are grown on histograms: each statistic is cut into at most
``BINS`` ranges, and splits are chosen from sums per range.  All trees have
the same depth, so they are stored as plain arrays in heap order, and a batch
of documents goes down all trees at once with numpy indexing.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.language import in_fold
from tallyline.sources import read_table

SAMPLE_ROWS = 20_000
TREES = 60
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
THRESHOLD = 0.3

_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "space": b" \t\r\n\x0b\x0c",
    "stops": b".,;:?'\"()-",
    "cries": b"!",
    "bars": b"|",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "beyond": bytes(range(0x80, 0x100)),
}
_IN_CLASS = np.array([[b in chars for b in range(256)] for chars in _CLASSES.values()], np.float64)


def statistics(text: str | None) -> list[float]:
    """Figures of a whole text; all zero if it is null or empty."""
    data = (text or "").encode("utf-8", "replace")
    shares = _IN_CLASS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    words = data.split()
    n = max(1, len(words))
    kinds = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    return [
        *shares.tolist(),
        float(np.log1p(len(words))),
        len(data) / n,
        len(kinds) / n,
        max(kinds.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
        sum(line.rstrip()[-1:] in (b".", b"?", b"!") for line in lines) / max(1, len(lines)),
    ]


@dataclass
class Trees:
    """Trees of one depth: splits in heap order, values at the leaves."""

    base: float
    feature: np.ndarray  # (trees, 2**depth - 1)
    threshold: np.ndarray
    value: np.ndarray  # (trees, 2**depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of ``x``."""
        tree = np.arange(len(self.feature))
        at = np.zeros((len(x), len(tree)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range((self.feature.shape[1] + 1).bit_length() - 1):
            at = 2 * at + 1 + (x[rows, self.feature[tree, at]] > self.threshold[tree, at])
        raw = self.base + self.value[tree, at - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def grow_trees(
    x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS, rate: float = LEARNING_RATE
) -> Trees:
    """Fit trees to labels 0 and 1 under logistic loss."""
    rows, features = x.shape
    share = (y.sum() + 1) / (rows + 2)
    inner = 2**depth - 1
    model = Trees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, inner), np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, inner + 1)),
    )
    if not rows:
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f]) for f in range(features)], axis=1)
    raw = np.full(rows, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(rows, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = ((at - first)[:, None] * features + np.arange(features)) * bins + binned
            size = nodes * features * bins
            g, h = (
                np.bincount(cell.ravel(), np.repeat(w, features), size).reshape(nodes, features, bins).cumsum(axis=2)
                for w in (slope, bend)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for node in range(nodes):
                f, b = divmod(int(best[node]), bins)
                if gain[node, f, b] > 1e-6:
                    model.feature[t, first + node], model.threshold[t, first + node] = f, cuts[f][b]
            at = 2 * at + 1 + (x[np.arange(rows), model.feature[t, at]] > model.threshold[t, at])
        leaf = at - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        model.value[t] = rate * g / (h + 1)
        raw += model.value[t, leaf]
    return model


def _statistics_column(text: Column) -> Column:
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(statistics, na_action=None)

    return F.pandas_udf(run, T.ArrayType(T.DoubleType()))(text)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> Trees:
    """Trees fitted to at most ``sample_rows`` labelled documents.

    The documents are chosen by a hash of their id.  Labels that are null, or
    whose document is missing, teach nothing; a repeated id keeps its lowest
    label.  Without any labels every text scores one half.
    """
    known = labels.groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("double").alias("_label")).dropna()
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
        .join(F.broadcast(chosen), "_id")  # at most sample_rows small rows
        .select(_statistics_column(F.col("_text")).alias("x"), "_label", F.xxhash64("_id").alias("order"))
        .orderBy("order", "x")
        .limit(sample_rows)
        .collect()
    )
    width = len(statistics(None))
    return grow_trees(np.array([r.x for r in rows]).reshape(-1, width), np.array([r["_label"] for r in rows]))


def quality_score(trees: Trees, text: Column) -> Column:
    """The probability that a text is good, 0 to 1; null texts score as empty ones."""

    def run(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(trees.score(np.array([statistics(t) for t in texts])))

    return F.pandas_udf(run, T.DoubleType())(text.cast("string"))


def drop_low_quality(
    docs: DataFrame, trees: Trees, text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``."""
    return docs.where(quality_score(trees, F.col(text_col)) >= threshold)


def query_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "quality"])
    trees = learn_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    scored = docs.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), quality_score(trees, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
