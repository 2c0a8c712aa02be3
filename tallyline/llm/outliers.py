"""Drop documents whose statistics are far from those of their language and source.

Two fixed rules reject very short and very repetitive texts.  For the others,
figures of a text (length, word length, symbols, repeats, kinds of words) are
transformed to roughly normal ones.  Each language and source gets its own centre
and covariance of these, estimated by the minimum covariance determinant: of all
halves of the documents, the one with the smallest determinant counts, so junk
can't shift the estimate.  Each step measures every document's distance, keeps the
nearer half of each group and estimates again, which never raises the determinant.
Documents at a Mahalanobis distance that hardly any normal one reaches are dropped.

Every step adds up all documents where they lie.  Only counts and sums per group
are shuffled, so a source with a third of all documents costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.session import new_run_root
from tallyline.sources import read_table, write_stage

MIN_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5

STEPS = 6
# The part of a group that sets its norm, and the square of the distance within which that part
# of normal documents lies (chi-square of six figures).
NEARER = 0.75
NEARER_SQUARE = 7.84
# One normal document in 200,000 is as far away as this.
CUTOFF_SQUARE = 35.0

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Per figure: differences that don't matter in any group, and the usual spread in prose,
# which counts like that of 20 further documents, so that small groups aren't judged harshly.
FIGURES = {
    "length": (0.3, 1.0),
    "word_length": (0.1, 0.1),
    "symbols": (0.05, 0.05),
    "equal_lines": (0.2, 0.2),
    "repeats": (0.15, 0.15),
    "kinds": (0.1, 1.0),
}
USUAL_DOCUMENTS = 20
_SLACK, _USUAL = (np.diag(np.square(spread)) for spread in zip(*FIGURES.values()))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a run of ``window`` words that occurs more than once."""
    n = len(words)
    if n <= window:
        return 0
    first: dict[bytes, int] = {}
    word = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    run = word
    for width in range(1, window):  # number the runs of one more word
        _, run = np.unique(run[: n - width] * n + word[width:], return_inverse=True)
    again = np.flatnonzero(np.bincount(run)[run] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((edges.cumsum() > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` of a text, and its ``FIGURES``; a null text is empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, chars = len(words), len(text) - len(data) + len(data.translate(None, _SPACE))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    equal, repeats = len(lines) - len(set(lines)), repeated_words(words)
    figures = [
        np.log(n + 1),
        np.log((chars + 250) / (n + 50)),  # 50 words of usual length steady that of short texts
        (symbols / max(1, chars)) ** 0.5,
        (equal / max(1, len(lines))) ** 0.5,
        (repeats / max(1, n)) ** 0.5,
        np.log(len(set(words)) + 1),
    ]
    return [n, chars, symbols, equal, repeats], [round(float(x), 6) for x in figures]


def _measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` with the counts and ``x``, the figures of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([c[i] for c, _ in found], pa.int64()) for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *columns]
                + [pa.array([x for _, x in found], pa.list_(pa.float64()))],
                names=["doc_id", "lang", "source", *COUNTS, "x"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.mapInArrow(run, f"doc_id {id_type}, lang string, source string, {counts}, x array<double>")


def _square_distance() -> Column:
    """The squared distance of ``x`` from ``centre``, where ``scale`` turns differences into standard ones."""
    k = len(FIGURES)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(k)]
    rows = (sum((F.col("scale")[i * k + j] * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(k))
    return sum((row * row for row in rows), F.lit(0.0))


def _norm(n: float, centre: np.ndarray, spread: np.ndarray) -> dict:
    """Centre, scale and size of the ellipsoid for ``n`` documents with this covariance."""
    spread = _SLACK + (n * spread + USUAL_DOCUMENTS * _USUAL) / (n + USUAL_DOCUMENTS)
    scale = np.linalg.inv(np.linalg.cholesky(spread))
    return {"centre": centre.tolist(), "scale": scale.ravel().tolist(), "size": -np.log(np.diag(scale)).sum()}


_NORM_SCHEMA = "lang string, source string, start int, centre array<double>, scale array<double>, size double, reach double"


def _first_norms(points: DataFrame) -> DataFrame:
    """Three starts for each group: around its quartiles, as wide as their distance."""
    k = len(FIGURES)
    # The exact percentiles need one counter per rounded value, however many documents there are.
    shares = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quartiles = [F.percentile(F.round(F.col("x")[i], 2), shares).alias(f"q{i}") for i in range(k)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, source, n, *q in batch.itertuples(index=False):
                q = np.array([list(x) for x in q])
                spread = np.diag(((q[:, 2] - q[:, 0]) / 1.35) ** 2)
                rows += [
                    {"lang": lang, "source": source, "start": i, **_norm(n, q[:, i], spread), "reach": 0.0} for i in range(3)
                ]
            yield pd.DataFrame(rows, columns=["lang", "source", "start", "centre", "scale", "size", "reach"])

    counted = points.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *quartiles)
    return counted.mapInPandas(run, _NORM_SCHEMA)


def _nearer_norms(points: DataFrame, norms: DataFrame) -> DataFrame:
    """The norms of the documents nearest to each of ``norms``."""
    k = len(FIGURES)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    sums = {f"s{i}": off[i] for i in range(k)} | {f"p{i}{j}": off[i] * off[j] for i, j in pairs}
    ring = F.floor(F.log(_square_distance() + 0.01) * 20).cast("int").alias("ring")
    group = ["lang", "source", "start"]
    rings = (
        points.join(norms, ["lang", "source"])
        .groupBy(*group, "centre", ring)
        .agg(F.count(F.lit(1)).alias("n"), *(F.sum(x).alias(name) for name, x in sums.items()))
    )
    # From the innermost ring outwards, until the nearer part of the group is inside.
    inner = Window.partitionBy(*group).orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n").over(inner), F.lit(0)) < NEARER * F.sum("n").over(Window.partitionBy(*group))
    near = (
        rings.withColumn("inside", inside)
        .where("inside")
        .groupBy(*group, "centre")
        .agg(F.max("ring").alias("ring"), F.sum("n").alias("n"), *(F.sum(name).alias(name) for name in sums))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            norms = []
            for row in batch.to_dict("records"):
                shift = np.array([row[f"s{i}"] for i in range(k)]) / row["n"]
                spread = np.array([[row[f"p{max(i, j)}{min(i, j)}"] for i in range(k)] for j in range(k)]) / row["n"]
                norm = _norm(row["n"], row["centre"] + shift, spread - np.outer(shift, shift))
                norms.append({c: row[c] for c in group} | norm | {"reach": np.exp((row["ring"] + 1) / 20)})
            yield pd.DataFrame(norms, columns=[*group, "centre", "scale", "size", "reach"])

    return near.mapInPandas(run, _NORM_SCHEMA)


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    steps: int = STEPS,
    cutoff: float = CUTOFF_SQUARE,
) -> DataFrame:
    """Statistics of every document, and whether it is to be kept.

    One row per input row: ``doc_id``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in five-word runs that occur again), ``base_failed``
    (fewer than 10 words, or over 20 % of them in such runs), ``distance`` (the
    squared Mahalanobis distance from the norm of the language and source; null if
    ``base_failed``) and ``kept``.

    A null text counts as empty and fails.  A null language or source counts as
    an empty one.  Copies get the same verdict, and texts with equal statistics
    count once for the norm of their group, so that many copies don't set it.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "outliers")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # Read back as a table, whose size tells Spark whether it can be broadcast.
        return spark.read.parquet(write_stage(df, root, name))

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    measured = stored(_measured(rows).withColumn("base_failed", failed), "statistics")
    points = stored(measured.where(~F.col("base_failed")).select("lang", "source", "x").distinct(), "points")
    norms = stored(_first_norms(points), "norms-0")
    for step in range(1, steps + 1):
        norms = stored(_nearer_norms(points, norms), f"norms-{step}")
    # Of the starts, the one that ends with the smallest determinant.
    best = norms.groupBy("lang", "source").agg(F.min_by(F.struct("centre", "scale", "reach"), F.struct("size", "start")).alias("b"))
    best = stored(best.select("lang", "source", "b.*"), "norms")
    distance = _square_distance() / F.greatest(F.col("reach") / NEARER_SQUARE, F.lit(1.0))
    return (
        measured.join(best, ["lang", "source"], "left")
        .withColumn("distance", F.when(~F.col("base_failed"), distance))
        .select("doc_id", *COUNTS, "base_failed", "distance", F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept"))
    )


def query_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document of the whole ``documents`` table."""
    return judge_documents(read_table(spark, root, "documents", ["doc_id", "text", "lang", "source"]))
