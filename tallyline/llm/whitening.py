"""Whiten embeddings: leading principal components scaled to unit variance.

Entries are put on an integer grid first, so that sums, and with them the
components, don't depend on how Spark divides the rows.  Tasks add up small
matrices; the driver gets one of dimension x dimension and finds its leading
eigenvalues by slicing the spectrum: the signs of the pivots of LDL' say how many
eigenvalues lie above a shift, so halving intervals isolates each of them.
Rayleigh quotient iteration then converges in a few steps, and two more counts
prove that the value found has the number asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources import read_table

COMPONENTS = 8
GRID = 1024
OFFSET = 100_000
LARGEST_ENTRY = 2.0**30  # beyond it, whole numbers on the grid would not be exact

_PIVOT = (1 + 17**0.5) / 8  # how large a diagonal entry must be, beside others, to be eliminated by itself


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL'."""
    a = matrix - shift * np.eye(len(matrix))

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    above = k = 0
    while k < len(a):
        column = np.abs(a[k:, k])
        own, column[0] = column[0], 0
        r = k + int(column.argmax())
        largest, width = column[r - k], 1
        if own < _PIVOT * largest:
            other = np.abs(a[k:, r])
            opposite, other[r - k] = other[r - k], 0
            if own * other.max() < _PIVOT * largest**2:
                if opposite >= _PIVOT * other.max():
                    swap(k, r)
                else:
                    swap(k + 1, r)
                    width = 2  # a block with a negative determinant: one eigenvalue on each side
        above += int(width == 2 or a[k, k] > 0)
        side, rest = a[k + width :, k : k + width], a[k + width :, k + width :]
        if side.any():
            scaled = np.linalg.solve(a[k : k + width, k : k + width], side.T)
            for i in range(width):
                rest -= np.multiply.outer(side[:, i], scaled[i])
        k += width
    return above


def _rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray, steps: int = 30) -> tuple[float, np.ndarray]:
    """An eigenvalue close to ``shift`` and its vector, at right angles to the ``known`` ones."""
    size = len(matrix)
    x = np.random.default_rng(size).normal(size=size)
    best = (np.inf, shift, x)
    for step in range(steps):
        for _ in range(2):
            x = x - known.T @ (known @ x)
            x = x / np.linalg.norm(x)
        value = float(x @ matrix @ x)
        off = float(np.linalg.norm(matrix @ x - value * x))
        if step > 3 and off >= best[0]:
            break
        best = min(best, (off, value, x), key=lambda b: b[0])
        if step > 1:  # the first steps settle on the eigenvalue next to the given shift
            shift = value
        try:
            x = np.linalg.solve(matrix - shift * np.eye(size), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (shift + 1e-14 * matrix.trace()) * np.eye(size), x)
    return best[1], best[2]


def leading_components(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows.

    Fewer than ``components`` if the others are zero, as with fewer rows than
    dimensions.  Equal eigenvalues get vectors at right angles.  The largest
    entry of a vector is positive.
    """
    size = len(covariance)
    total = float(covariance.trace()) if size else 0.0
    if total <= 0:
        return np.zeros(0), np.zeros((0, size))
    slack = 1e-13 * size * total
    counts = {-slack: size, total + slack: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(covariance, shift)
        return counts[shift]

    values: list[float] = []
    vectors = np.zeros((0, size))
    for k in range(1, min(components, size) + 1):
        low = max(s for s, n in counts.items() if n >= k)
        high = min(s for s, n in counts.items() if n < k)
        while True:
            if above(low) - above(high) == 1 or high - low <= slack:
                value, vector = _rayleigh(covariance, (low + high) / 2, vectors)
                if above(value + slack) < k <= above(value - slack):
                    break
                if high - low <= slack / 4:
                    raise ArithmeticError(f"component {k} can't be told apart")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= k else (low, middle)
        if value <= slack:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers that fit the grid."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False)))


def _on_grid(column: pa.ListArray) -> np.ndarray:
    """The entries of equally long vectors as whole numbers, one row each, without the offset."""
    return np.floor(GRID * column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def _added(vectors: DataFrame, part: Callable[[pa.ListArray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Rows ``(key, sums)``: the arrays that ``part`` makes of each batch, added up by key.

    A task holds one array per key, however many rows it reads.
    """

    def total(pieces: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for key, values in pieces:
            sums[key] = sums[key] + values if key in sums else values
        for key, values in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int32()), pa.array([values], pa.list_(pa.float64()))], names=["key", "sums"]
            )

    def within(batches):
        return total(x for batch in batches if batch.num_rows for x in part(batch.column("vector")))

    def between(batches):
        return total(
            (key, np.array(values))
            for batch in batches
            for key, values in zip(batch.column("key").to_pylist(), batch.column("sums").to_pylist())
        )

    schema = "key int, sums array<double>"
    return vectors.select("vector").mapInArrow(within, schema).repartition("key").mapInArrow(between, schema)


def _matrix(rows: DataFrame) -> np.ndarray:
    return np.array([r["sums"] for r in sorted(rows.collect(), key=lambda r: r["key"])])


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Every vector's place along the leading components, in standard deviations.

    One row per usable row of ``vectors`` and component: the id, ``component``
    (from 1, by falling variance), ``n`` (usable rows), ``deviation`` (``n``
    squared times the squared distance from the mean on the grid, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the results is from the
    identity, the same on every row).

    Vectors that are null or empty, that hold a null, a non-finite entry or one
    beyond 2**30, or whose length isn't the most common one (of equally common
    ones, the greatest) have no result and don't count.  Repeated rows count each
    time.  Components without variance are left out, so equal vectors give no
    rows.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(_usable(F.col("vector")))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    )

    def totals(column: pa.ListArray):
        lengths = column.value_lengths().to_numpy()
        for length in np.unique(lengths):
            x = _on_grid(column.filter(pa.array(lengths == length)))
            yield int(length), np.array([len(x), *x.sum(axis=0)])

    most = _added(rows, totals).orderBy(F.col("sums")[0].desc(), F.col("key").desc()).first()
    if most is None:
        empty = rows.sparkSession.createDataFrame([], schema)
        return empty.withColumnRenamed("id", id_col).withColumn("identity_error", F.lit(0.0))
    rows = rows.where(F.size("vector") == most["key"])
    n, sums = int(most["sums"][0]), np.array(most["sums"][1:]).astype(np.int64)
    near = np.rint(sums / n)  # the mean, rounded so that products stay whole
    off = sums / n - near

    def products(column: pa.ListArray):
        x = _on_grid(column) - near
        yield from enumerate(x.T @ x)

    covariance = _matrix(_added(rows, products)) / n - np.outer(off, off)
    values, directions = leading_components(covariance, components)
    explained = values / covariance.trace() if len(values) else values
    scaled = (directions / np.sqrt(values)[:, None]).T

    def centred(column: pa.ListArray) -> np.ndarray:
        return n * _on_grid(column).astype(np.int64) - sums

    def whitened_products(column: pa.ListArray):
        w = centred(column) / n @ scaled
        yield from enumerate(np.column_stack([w.T @ w, w.sum(axis=0)]))

    error = 0.0
    if len(values):
        found = _matrix(_added(rows, whitened_products)) / n
        error = float(np.abs(found[:, :-1] - np.outer(found[:, -1], found[:, -1]) - np.eye(len(values))).max())

    def run(batches):
        count = len(values)
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            far = centred(batch.column("vector"))
            if (far.astype(float) ** 2).sum(axis=1).max() < 2.0**62:
                squares = pa.array((far**2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                squares = pa.array([Decimal(sum(int(v) ** 2 for v in x)) for x in far], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(far)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(far))),
                    pa.array(np.full(len(each), n, np.int64)),
                    squares.take(each),
                    pa.array((far / n @ scaled).ravel()),
                    pa.array(np.tile(explained, len(far))),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained"],
            )

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col).withColumn("identity_error", F.lit(error))


def query_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``embeddings`` table along its eight leading components.

    ``deviation`` is null where it doesn't fit a long (from millions of vectors on).
    """
    whitened = whiten(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
