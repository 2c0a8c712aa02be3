"""Nearest neighbours of many vectors with vantage-point trees.

The vectors are dealt to shards of bounded size, and each shard has a tree:
a node splits its vectors by their distance to one of them, the vantage
point, into a near and a far half.  By the triangle inequality a half whose
distances are too different from the query's holds nothing nearer than what is
found already.  ``relax`` multiplies that difference: one keeps the search
exact, more prunes earlier and may miss neighbours.

Queries go in blocks to every shard, and the best of all shards are merged.
A shard has at least as many vectors as a block has queries, so both are copied
about equally often.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sources import read_table

SHARD_ROWS = 10_000
QUERY_BLOCK = 100_000
LEAF_ROWS = 256
SEARCH_ROWS = 1_000  # queries that go down a tree together
PAIRS = 10_000
NEIGHBOURS = 10
RELAX = 1.0
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances, computed from the differences in double precision."""
    out = np.empty((len(queries), len(points)))
    for i, query in enumerate(queries):
        gap = points - query
        out[i] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def close_pairs(queries: np.ndarray, points: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of queries and points that may be within ``bound`` and among the query's ``k`` nearest points.

    One matrix product estimates all distances; the margin covers its rounding.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        own, theirs = (np.einsum("ij,ij->i", x, x) for x in (queries, points))
        squares = own[:, None] + theirs - 2 * (queries @ points.T)
        margin = 1e-15 * (queries.shape[1] + 8) * (own + theirs.max())
        most = np.square(bound) * (1 + 1e-9)
        loose = np.flatnonzero(np.isinf(bound))
        if len(loose) and k < len(points):
            most[loose] = np.partition(squares[loose], k - 1, axis=1)[:, k - 1] + margin[loose]
        # What overflowed is not a number, and is left to the exact distance.
        return np.nonzero(~(squares > (most + margin)[:, None]))


def pair_distances(queries: np.ndarray, points: np.ndarray, row: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The exact distance of each pair, a slice of the pairs at a time."""
    out = np.empty(len(row))
    for at in range(0, len(row), PAIRS):
        gap = points[near[at : at + PAIRS]] - queries[row[at : at + PAIRS]]
        out[at : at + PAIRS] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def keep_nearest(best: np.ndarray, best_ids: np.ndarray, row: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
    """Merge new pairs into the nearest of their rows; ties go to the smaller id."""
    k, rows = best.shape[1], np.unique(row)
    all_rows = np.concatenate([np.repeat(rows, k), row])
    all_d, all_i = np.concatenate([best[rows].ravel(), near]), np.concatenate([best_ids[rows].ravel(), ids])
    order = np.lexsort((all_i, all_d, all_rows))
    all_rows = all_rows[order]
    order = order[np.arange(len(order)) - np.searchsorted(all_rows, all_rows) < k]
    best[rows], best_ids[rows] = all_d[order].reshape(-1, k), all_i[order].reshape(-1, k)


@dataclass
class VantageTree:
    """Vectors in the order of the leaves; ``nodes`` tell how they were split."""

    ids: np.ndarray
    points: np.ndarray
    leaf_rows: int = LEAF_ROWS
    nodes: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        order = np.lexsort((self.ids,))
        self.ids, self.points = self.ids[order], self.points[order]
        spans = [(0, len(self.ids))]
        while spans:
            start, end = spans.pop()
            if end - start <= self.leaf_rows:
                continue
            vantage = self.points[(start + end) // 2].copy()
            far = distances(vantage[None], self.points[start:end])[0]
            order = np.argsort(far, kind="stable")  # equal distances still split in half
            self.ids[start:end], self.points[start:end] = self.ids[start:end][order], self.points[start:end][order]
            far, half = far[order], (end - start) // 2
            self.nodes[start, end] = vantage, half, (far[0], far[half - 1]), (far[half], far[-1])
            spans += [(start, start + half), (start + half, end)]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of each query's ``k`` nearest, without itself; -1 and infinity if there are fewer."""
        best_ids = np.full((len(ids), k), -1, np.int64)
        best = np.full((len(ids), k), np.inf)
        home = np.full(len(ids), -1)  # where the leaf starts that a query falls into

        def compare(start: int, end: int, rows: np.ndarray) -> None:
            if not len(rows):
                return
            row, near = close_pairs(queries[rows], self.points[start:end], best[rows, -1], k + 1)
            row, near = rows[row], near + start
            other = self.ids[near] != ids[row]
            row, near = row[other], near[other]
            if len(row):
                keep_nearest(best, best_ids, row, self.ids[near], pair_distances(queries, self.points, row, near))

        def visit(start: int, end: int, rows: np.ndarray, first: bool) -> None:
            if not len(rows):
                return
            if (start, end) not in self.nodes:
                rows = rows[home[rows] != start]
                if first:
                    home[rows] = start
                compare(start, end, rows)
                return
            vantage, half, inner, outer = self.nodes[start, end]
            far = distances(vantage[None], queries[rows])[0]
            least = [np.maximum(np.maximum(lo - far, far - hi), 0) for lo, hi in (inner, outer)]
            inside = least[0] <= least[1]
            for own, gap, span in zip((inside, ~inside), least, ((start, start + half), (start + half, end))):
                # The margin keeps rounding from hiding a tie.
                open_ = own if first else gap * relax <= best[rows, -1] * (1 + 1e-9) + 1e-12
                visit(*span, rows[open_], first)

        for at in range(0, len(ids), SEARCH_ROWS):
            rows = np.arange(at, min(at + SEARCH_ROWS, len(ids)))
            visit(0, len(self.ids), rows, True)  # the nearest leaf alone gives a first bound
            visit(0, len(self.ids), rows, False)
        return best_ids, best


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` in double precision, once per id, without null, zero or non-finite vectors."""
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & fine.eqNullSafe(True) & F.exists(vector, lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), vectors.reshape(len(rows), -1)


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    relax: float = RELAX,
    shard_rows: int = SHARD_ROWS,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``is_query`` (a function of the id) is true.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance; ties go to the smaller id.  A query is not its own
    neighbour.  Fewer rows come back if there are fewer vectors.

    Vectors that are null, all zero or hold null or non-finite numbers take no
    part, and only vectors of equal length are compared.  A repeated id counts
    once, with its smallest vector.  Other columns are ignored.
    """
    usable = usable_vectors(vectors, id_col, vector_col).withColumn("size", F.size("vector"))
    asked = is_query(F.col(id_col).cast("long"))
    total, queries = vectors.agg(F.count(F.lit(1)), F.count_if(asked)).first()
    shards = max(1, -(-total // max(shard_rows, min(queries, query_block))))
    blocks = max(1, -(-queries // query_block))

    def dealt(rows: DataFrame, own: str, parts: int, others: str, copies: int) -> DataFrame:
        """Every row in one of ``parts``, copied for each of the other side's parts."""
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.select("size", part.alias(own), copy.alias(others), "id", "vector").groupBy("size", "shard", "block")

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        found = [], [], []
        if len(points) and len(asked):
            ids, queries = _arrays(asked)
            others, near = VantageTree(*_arrays(points)).search(ids, queries, k, relax)
            there = np.isfinite(near)
            found = np.repeat(ids, there.sum(axis=1)), others[there], near[there]
        return pa.table([pa.array(x, t) for x, t in zip(found, FOUND.types)], schema=FOUND)

    # Grouped on both sides, so that no side is ever sent whole to all machines.
    found = dealt(usable, "shard", shards, "block", blocks).cogroup(
        dealt(usable.where(is_query(F.col("id"))), "block", blocks, "shard", shards)
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.applyInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def query_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to every hundredth."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, lambda vec_id: vec_id % 100 == 0)
