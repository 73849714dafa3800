"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are dealt at random into shards of bounded size. In a shard, each of TABLES tables
hashes a vector by HASHES random projections, each cut into cells of equal width. A query
first visits the buckets closest to it until they hold FIRST_ROWS times k rows. The k-th best
of these bounds how far its neighbours can lie. Then it visits further buckets in order of the
estimated chance that they hold a row at that distance, until these chances add up to `success`.
The candidates of all tables and shards are merged and ranked by their exact inner product.

Inner products become distances by one more coordinate, which gives all vectors the length
of the longest. Where no vectors are close to each other, most buckets have to be visited.
Vectors that are null, zero, or hold null or non-finite components take no part; all others
must have the same length. Rows repeated exactly count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 2
HASHES = 6
CELL = 2.0
SHARD_ROWS = 20_000
BLOCK_ROWS = 5_000
FIRST_ROWS = 10


def _projections(width: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.normal(size=(TABLES, width + 1, HASHES)) / CELL, rng.random((TABLES, HASHES))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten(), dtype=np.float64).reshape(len(values), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled by the longest one's length, and the coordinate that makes them unit."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack([scaled, rest])


def _below(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, near enough to order buckets by."""
    return 1 / (1 + np.exp(-1.702 * np.clip(x, -40, 40)))


def _chances(buckets: np.ndarray, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """For each query and bucket, the chance that a row at the query's `distance` lies in it."""
    chance = np.ones((len(at), len(buckets)))
    width = CELL / distance[:, None]
    for h in range(HASHES):
        gap = buckets[:, h] - at[:, [h]]
        chance *= _below((gap + 1) * width) - _below(gap * width)
    return chance


class _Best:
    """The k best rows found so far for each query."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def compare(self, askers: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let some queries meet some rows that they have not met before."""
        scores = self.queries[askers] @ vectors.T
        scores[self.query_ids[askers, None] == ids] = -np.inf
        scores = np.concatenate([self.scores[askers], scores], axis=1)
        names = np.concatenate([self.ids[askers], np.broadcast_to(ids, (len(askers), len(ids)))], axis=1)
        # Equal vectors may differ in the last bits of a matrix product: round, then take smaller ids.
        top = np.lexsort((names, -np.round(scores, 12)), axis=1)[:, : self.k]
        self.scores[askers] = np.take_along_axis(scores, top, axis=1)
        self.ids[askers] = np.take_along_axis(names, top, axis=1)


def search_shard(ids, vectors, query_ids, queries, k, longest, success) -> list[np.ndarray]:
    """For each table, rows of (query, vector, score): the k best candidates of each query."""
    projections, offsets = _projections(vectors.shape[1])
    lifted = _lifted(vectors, longest)
    lengths = np.linalg.norm(queries, axis=1)
    units = _lifted(queries / lengths[:, None], 1.0)
    order = np.argsort(ids)
    ids, vectors, lifted = ids[order], vectors[order], lifted[order]
    found = []
    for projection, offset in zip(projections, offsets):
        cells = np.floor(lifted @ projection + offset)
        buckets, member, sizes = np.unique(cells, axis=0, return_inverse=True, return_counts=True)
        rows = np.argsort(member.ravel(), kind="stable")
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        at = units @ projection + offset
        best = _Best(query_ids, queries, k)

        def visit(visited: np.ndarray) -> None:
            for bucket in np.flatnonzero(visited.any(axis=0)):
                own = rows[cuts[bucket] : cuts[bucket + 1]]
                best.compare(np.flatnonzero(visited[:, bucket]), ids[own], vectors[own])

        def leading(ranked: np.ndarray, gains: np.ndarray, needed) -> np.ndarray:
            """The first buckets of each query whose gains add up to what it needs."""
            gains = np.take_along_axis(gains, ranked, axis=1)
            taken = np.zeros(ranked.shape, dtype=bool)
            np.put_along_axis(taken, ranked, np.cumsum(gains, axis=1) - gains < needed, axis=1)
            return taken

        apart = sum(np.maximum(0, np.abs(buckets[:, h] + 0.5 - at[:, [h]]) - 0.5) ** 2 for h in range(HASHES))
        first = leading(np.argsort(apart, axis=1), np.broadcast_to(sizes, apart.shape), FIRST_ROWS * k)
        visit(first)
        closeness = np.clip(best.scores[:, -1] / lengths / longest, -1, 1)
        chance = _chances(buckets, at, np.sqrt(np.maximum(1e-6, 2 - 2 * closeness)))
        likely = leading(np.argsort(-chance, axis=1), chance, success * chance.sum(axis=1, keepdims=True))
        visit(likely & ~first)

        asked = np.repeat(np.arange(len(queries)), k)[np.isfinite(best.scores).ravel()]
        names = best.ids[np.isfinite(best.scores)]
        exact = np.einsum("ij,ij->i", queries[asked], vectors[np.searchsorted(ids, names)])
        found.append((query_ids[asked], names, exact))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, success: float = 0.95) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best rows found.

    Both inputs have vec_id and embedding; a query never finds its own vec_id. Equal scores
    rank by vec_id. `success` is the chance aimed at in each table.
    """
    fine = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where(f"vec_id is not null and {fine}").select(
            "vec_id", F.col("embedding").cast("array<double>").alias("vector")
        )
        return rows.withColumn("length", length).where("length > 0").dropDuplicates()

    rows, asked = usable(vectors), usable(queries)
    count, longest = rows.agg(F.count("*"), F.max("length")).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], empty)
    shards = -(-count // SHARD_ROWS)
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("vec_id", "vector", deal(shards).alias("shard"), every(blocks).alias("block"))
    right = asked.select("vec_id", "vector", deal(blocks).alias("block"), every(shards).alias("shard"))

    def searched(index: pa.Table, asking: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not index.num_rows or not asking.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        found = search_shard(
            index["vec_id"].to_numpy(), _matrix(index["vector"]),
            asking["vec_id"].to_numpy(), _matrix(asking["vector"]),
            k, longest, success,
        )
        return pa.table([np.concatenate(c) for c in zip(*found)], names)

    keys = ("shard", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        searched, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
