"""Nearest vectors by multi-index hashing.

Vectors are turned by a learned rotation so that their signs make good binary
codes.  A code is split into parts, each with an index of its own.  Two codes
that differ in few bits agree nearly in one part at least, so looking up all
values near each part of a query's code finds every code within a radius.  The
vectors behind those codes are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
SLICE_ROWS = 8192
PART_BITS = 13
TURNS = 30
# The radius holds this share of the true neighbours of some sampled vectors.
RECALL = 0.99
TRIALS = 200


@dataclass(frozen=True)
class Codes:
    """The learned rotation (centre, and one direction for every bit) and the radius to search."""

    centre: np.ndarray
    directions: np.ndarray
    radius: int = 0

    def parts(self) -> list[tuple[int, int]]:
        """First and last bit (exclusive) of every part."""
        bits = self.directions.shape[1]
        n = max(1, round(bits / PART_BITS))
        return [(bits * i // n, bits * (i + 1) // n) for i in range(n)]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """The value of each part of the code, a column for each part."""
        signs = (vectors - self.centre) @ self.directions > 0
        return np.column_stack([signs[:, a:b] @ (1 << np.arange(b - a)) for a, b in self.parts()])


def differing_bits(values: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values ^ code).sum(axis=1)


def learn_codes(sample: np.ndarray, k: int, turns: int = TURNS) -> Codes:
    """Turn the principal axes until the signs lose as little as possible (iterative quantization).

    The radius is the one within which sampled vectors find their true k
    nearest.  In a larger table the nearest are nearer, so it holds there too.
    """
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(sample - centre, rowvar=False, bias=True).reshape(sample.shape[1], -1))
    projected = (sample - centre) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    codes = Codes(centre, axes @ turn)
    values, apart = codes(sample), []
    for vector, code in zip(sample[:TRIALS], values):
        nearest = np.argsort(((sample - vector) ** 2).sum(axis=1), kind="stable")[1:k + 1]
        apart += differing_bits(values[nearest], code).tolist()
    return replace(codes, radius=int(np.quantile(apart, RECALL)) if apart else 0)


@lru_cache
def flips(bits: int, most: int) -> np.ndarray:
    """All values of so many bits with at most ``most`` ones."""
    values = np.arange(1 << bits)
    return values[np.bitwise_count(values) <= most]


class Slice:
    """Some vectors with an index for each part of their codes."""

    def __init__(self, codes: Codes, ids: np.ndarray, vectors: np.ndarray):
        self.codes, self.ids, self.vectors = codes, ids, vectors
        self.values = codes(vectors)
        self.widths = [b - a for a, b in codes.parts()]
        self.orders = [np.argsort(column, kind="stable") for column in self.values.T]
        self.starts = [np.searchsorted(column[order], np.arange((1 << width) + 1))
                       for column, order, width in zip(self.values.T, self.orders, self.widths)]

    def near(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ in at most ``radius`` bits.

        The bits spread over the parts, so some part differs in at most its
        equal share of them.
        """
        seen = np.zeros(len(self.ids), bool)
        for value, order, starts, width in zip(code, self.orders, self.starts, self.widths):
            values = flips(width, radius // len(self.widths)) ^ value
            first, size = starts[values], starts[values + 1] - starts[values]
            seen[order[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
        rows = np.flatnonzero(seen)
        return rows[differing_bits(self.values[rows], code) <= radius]

    def nearest(self, query: int, vector: np.ndarray, code: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The k nearest rows other than the query among those with a code near its own.

        The radius grows until it holds k rows or all there are.
        """
        radius, bits = self.codes.radius, sum(self.widths)
        while True:
            rows = self.near(code, radius)
            rows = rows[self.ids[rows] != query]
            if len(rows) >= k or radius >= bits:
                break
            radius = min(bits, radius + len(self.widths))
        exact = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[rows], exact))[:k]
        return list(zip(self.ids[rows][best].tolist(), exact[best].tolist()))


def usable(vector: Column) -> Column:
    """Whether a vector is finite throughout and not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The k nearest vectors to every query, by Euclidean distance, other than the query itself.

    ``is_query`` chooses the queries among the rows.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller id.  All candidates are returned if there
    are fewer than k.  Missing, zero or non-finite vectors take no part, nor do
    those of another length than the sample's most common one.  Of rows with
    one id, the smallest vector counts.

    The rotation is learned from at most ``SAMPLE_ROWS`` vectors; every vector
    is indexed, in slices of about ``slice_rows``.  The queries stream past each
    slice, so a task holds one slice, however many queries there are.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asked"))
            .where(F.col("id").isNotNull() & usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))
    sample = [row.vector for row in rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").collect()]
    result = "query_id long, vec_id long, score double"
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    sizes = sorted(map(len, sample))
    size = max(sizes, key=sizes.count) if len(set(sizes)) > 1 else sizes[0] if sizes else 0
    if not size:
        return vectors.sparkSession.createDataFrame([], result).select(
            "query_id", F.lit(0).alias("rank"), "vec_id", "score")
    codes = learn_codes(np.array([vector for vector in sample if len(vector) == size]), k)
    rows = rows.where(F.size("vector") == size)
    queries = rows.where("asked")
    # Of equal vectors only those with the smallest ids can be among the nearest k; one may be the query.
    equal = Window.partitionBy("vector").orderBy("id")
    indexed = rows.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1).drop("n")
    slices = max(1, -(-vectors.count() // slice_rows))
    both = (indexed.select(F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"), F.lit(False).alias("asks"), "id", "vector")
            .unionByName(queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
                                        F.lit(True).alias("asks"), "id", "vector")))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each slice's vectors come first, then the queries."""
        held, index, at = [], None, None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                part, number = batch.slice(a, b - a), int(keys[0, a])
                if number != at:
                    held, index, at = [], None, number
                ids, points = part.column(2).to_numpy(), matrix(part.column(3), size)
                if not keys[1, a]:
                    held.append((ids, points))
                elif held:
                    index = index or Slice(codes, *map(np.concatenate, zip(*held)))
                    found = [(query, *hit) for query, point, code in zip(ids.tolist(), points, codes(points))
                             for hit in index.nearest(query, point, code, k)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind.type) for column, kind in zip(zip(*found), schema)]
                        or [pa.array([], kind.type) for kind in schema], schema=schema)

    found = (both.repartition(slices, "slice").sortWithinPartitions("slice", "asks").mapInArrow(search, result)
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))
    return found.select("query_id", "rank", "vec_id", "score")
