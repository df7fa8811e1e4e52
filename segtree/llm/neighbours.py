"""Nearest neighbours by inner product with a hash-prefix forest.

The vectors are dealt into blocks. In a block every tree is a sorted array of
long bit strings, one for each vector, made by its own random hyperplanes. A
query descends in all trees to its longest matching prefixes, then shortens the
prefix in all of them together until it has met enough vectors. These are
compared exactly, and the best of all blocks remain.

Hashes see directions only. Vectors that were not met are compared as well if they
are so long that they would be among the nearest at an angle as good as those found.
Equal vectors are hashed and counted once.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 8192
TREES = 32
BITS = 32
VISITS = 0.8  # entries that a query meets over all trees, as a share of the block's distinct vectors
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    def __init__(self, vectors: np.ndarray, seed: int = 5):
        distinct, copy_of = np.unique(vectors, axis=0, return_inverse=True)
        self.size, self.copy_of = len(distinct), copy_of.ravel()
        self.planes = np.random.default_rng(seed).normal(size=(TREES, vectors.shape[1], BITS))
        codes = [self.codes(distinct, t) for t in range(TREES)]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.order)]

    def codes(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return (vectors @ self.planes[tree] > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, least: float):
        """For each query the vectors under its longest prefixes that lead to `least` distinct entries in all trees together."""
        codes = [self.codes(queries, t) for t in range(TREES)]
        low, high = np.zeros((TREES, len(queries)), np.int64), np.zeros((TREES, len(queries)), np.int64)
        open_ = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            rest = BITS - length
            for t in range(TREES):
                prefix = codes[t][open_] >> rest << rest
                low[t, open_] = np.searchsorted(self.sorted[t], prefix)
                high[t, open_] = np.searchsorted(self.sorted[t], prefix + (1 << rest))
            open_ = open_[(high - low)[:, open_].sum(axis=0) < least]
            if not len(open_):
                break
        for q in range(len(queries)):
            met = np.zeros(self.size, bool)
            for t in range(TREES):
                met[self.order[t][low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(met[self.copy_of])


def with_longer(near: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """The vectors `near` a query, and all whose length makes up for a wider angle."""
    if len(near) < k:
        return near
    score = vectors[near] @ query
    least, slope = (np.partition(x, -k)[-k] for x in (score, score / lengths[near]))
    # Vectors scaled to one length still differ a little by rounding.
    return np.union1d(near, np.flatnonzero(lengths * slope > least + 1e-4 * abs(least)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k found vectors with the largest inner product for every query.

    Scores are inner products in double precision; equal ones go by the smaller
    vec_id. A query is not compared with rows of its own id, and only with
    vectors of its own length. Vectors that are null, zero or not finite, and
    rows without an id, take no part. Queries with fewer than k such partners
    get all of them. Repeated query rows count once; a repeated vector row may
    be found for each of its copies.
    """

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if points.num_rows and asked.num_rows:
            (ids, x), (query_ids, q) = _matrix(points), _matrix(asked)
            forest, lengths = Forest(x), np.linalg.norm(x, axis=1)
            for query_id, query, near in zip(query_ids, q, forest.candidates(q, max(VISITS * forest.size, (k + 1) * TREES))):
                near = with_longer(near[ids[near] != query_id], x, lengths, query, k)
                near = near[ids[near] != query_id]
                score = x[near] @ query
                if len(near) > k:  # products of equal vectors may differ in the last bits until summed alike
                    near = near[score >= np.partition(score, -k)[-k] - 1e-9 * np.abs(score).max()]
                score = (x[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found += zip([int(query_id)] * len(best), ids[near][best].tolist(), score[best].tolist())
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    def prepared(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return kept.where("vec_id is not null").where(usable(F.col("vector"))).withColumn("dims", F.size("vector"))

    points, asked = prepared(vectors), prepared(queries).dropDuplicates(["vec_id"])
    point_blocks, query_blocks = (max(1, ceil(rows.count() / BLOCK_ROWS)) for rows in (points, asked))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = points.withColumn("a", block(point_blocks)).withColumn("b", every(query_blocks))
    asked = asked.withColumn("b", block(query_blocks)).withColumn("a", every(point_blocks))
    found = points.groupBy("dims", "a", "b").cogroup(asked.groupBy("dims", "a", "b")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
