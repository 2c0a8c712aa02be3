"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: each letter's vector is rotated by its place, and the
three are multiplied.  A text's vector is the sum (bundle) of its letter
triples, a language's prototype the sum over sample texts, and a text has the
language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources import read_table

DIMENSIONS = 1024
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
_MOST_TRIPLES = 1 << 15  # kept in memory by one task


@cache
def _letters() -> np.ndarray:
    """By code point: itself for a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.int64)


@cache
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, dimensions, np.int8) * 2 - 1


class Encoder:
    """Turns texts into vectors; remembers the vectors of letter triples."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self._start()

    def _start(self) -> None:
        self.place: dict[int, int] = {}
        self.vectors = np.empty((1024, self.dimensions), np.float32)

    def _places(self, triples: list[int]) -> list[int]:
        if len(self.place) > _MOST_TRIPLES:
            self._start()
        for t in triples:
            if t not in self.place:
                at = self.place[t] = len(self.place)
                if at == len(self.vectors):
                    self.vectors = np.concatenate([self.vectors, np.empty_like(self.vectors)])
                a, b, c = (_letter_vector(t >> s & 0x1FFFFF, self.dimensions) for s in (42, 21, 0))
                self.vectors[at] = np.roll(a, 2) * np.roll(b, 1) * c
        return [self.place[t] for t in triples]

    def encode(self, text: str | None) -> np.ndarray | None:
        """The text's vector, scaled to length one; None if it has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate([[32], _letters()[codes], [32]])
        codes = codes[1:][(codes[1:] != 32) | (codes[:-1] != 32)]
        if not len(codes) or not (codes != 32).any():
            return None
        codes = np.concatenate([[32], codes])
        whole = codes[1:-1] != 32  # a triple may begin or end beside a word, not span two
        triples, counts = np.unique((codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[whole], return_counts=True)
        total = np.zeros(self.dimensions, np.float32)
        for at in range(0, len(triples), 4096):
            part = self._places(triples[at : at + 4096].tolist())
            total += counts[at : at + 4096].astype(np.float32) @ self.vectors[part]
        return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_profiles(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    dimensions: int = DIMENSIONS,
) -> dict[str, np.ndarray]:
    """One prototype per language from about ``per_language`` texts of each.

    Texts are chosen by a hash of their id and content, so the sample is the
    same on every run.  Rows without a language or text teach nothing.
    """
    rows = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("string").alias("text"),
        F.xxhash64(id_col, text_col).alias("draw"),
    ).dropna()
    # One row per language, each with its share of texts to take.
    counts = {r.lang: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    shares = docs.sparkSession.createDataFrame(
        [(k, int(min(1.0, per_language / n) * (1 << 30))) for k, n in counts.items()], "lang string, share long"
    )
    sample = rows.join(F.broadcast(shares), "lang").where(
        F.pmod("draw", F.lit(1 << 30)) < F.col("share")
    )

    def run(batches):
        encoder, sums = Encoder(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if (vector := encoder.encode(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "sums"],
        )

    profiles: dict[str, np.ndarray] = {}
    parts = sample.select("lang", "text").mapInArrow(run, "lang string, sums array<double>")
    merged = parts.select("lang", F.posexplode("sums").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    for lang, values in merged.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x")))["x"]).collect():
        vector = np.array(values)
        profiles[lang] = (vector / max(float(np.linalg.norm(vector)), 1e-9)).astype(np.float32)
    return dict(sorted(profiles.items()))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` of the whole text.

    ``score`` is the cosine with the nearest prototype, at least 0; the first
    language by name wins a tie.  A text that is null or has no letters gets
    ``und`` and 0, as does every text if there are no profiles.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32)
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))

    def run(batches):
        encoder = Encoder(matrix.shape[1]) if names else None
        for batch in batches:
            found, scores = [], []
            for text in batch.column("_text").to_pylist():
                vector = encoder.encode(text) if encoder else None
                if vector is None:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    near = matrix @ vector
                    found.append(names[best := int(near.argmax())])
                    scores.append(min(1.0, max(0.0, float(near[best]))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*keep, "lang_pred", "score"],
            )

    schema = rows.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id as text falls in ``fold`` of ``folds``; a null id is in fold 0."""
    code = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(F.pmod(code, F.lit(folds)), F.lit(0)) == fold


def query_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"]).withColumn(
        "held_out", in_fold("doc_id", 3, 1)
    )
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs, profiles, ["doc_id", "held_out"])
