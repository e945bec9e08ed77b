"""Approximate nearest neighbours with a forest of hash prefixes.

Each vector has one 63-bit hash per tree: on which side of 63 random planes it
lies. A tree is the sorted array of these hashes, so the vectors that share a
prefix with a query stand together and two binary searches find them. A search
starts at the longest prefix any vector shares with the query and goes up all
trees at the same time, one bit shorter per step, until enough vectors have
been met; those are then compared exactly.

The vectors are dealt out in blocks of bounded size. Every block holds its own
forest and answers every query, in blocks too, so no task grows with the data
and the share of true neighbours found does not fall as the table grows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialise

BITS = 63


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN component,
    and at least one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """The sorted hash arrays of one block of vectors (one per row)."""

    def __init__(self, unit: np.ndarray, trees: int, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((unit.shape[1], trees * BITS))
        codes = self.codes(unit)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=0)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """One hash per row and tree."""
        sides = (unit @ self.planes > 0).reshape(len(unit), -1, BITS)
        return sides @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, unit: np.ndarray, enough: float) -> list[np.ndarray]:
        """Per query, the rows that share its prefix in any tree, at the
        longest length at which all trees together name `enough` rows."""
        codes, trees = self.codes(unit), range(self.sorted.shape[1])
        low = np.zeros((BITS + 1, *codes.shape), np.int64)
        high = np.zeros_like(low)
        for tree in trees:
            for length in range(BITS + 1):
                rest = np.int64((1 << (BITS - length)) - 1)
                low[length, :, tree] = np.searchsorted(self.sorted[:, tree], codes[:, tree] & ~rest)
                high[length, :, tree] = np.searchsorted(self.sorted[:, tree], codes[:, tree] | rest, side="right")
        met = (high - low).sum(2) >= min(enough, len(self.sorted) * len(trees))
        length = BITS - np.argmax(met[::-1], axis=0)
        return [
            np.unique(np.concatenate([self.order[low[n, q, t] : high[n, q, t], t] for t in trees]))
            for q, n in enumerate(length)
        ]


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, share: float, seed: int) -> pd.DataFrame:
    """The `k` nearest ids in one block for one block of queries."""
    a, b = (np.stack(x["vector"].to_list()).astype(np.float64) for x in (rows, queries))
    # Scaled by the largest component first, so that no square overflows.
    unit = lambda x: (y := x / np.abs(x).max(1, keepdims=True)) / np.sqrt((y * y).sum(1, keepdims=True))
    a, b = unit(a), unit(b)
    ids, out = rows["ids"].to_list(), []
    for q, (of, near) in enumerate(zip(queries["digest"], Forest(a, trees, seed).candidates(b, share * len(a)))):
        score = np.clip(np.einsum("ij,j->i", a[near], b[q]), -1, 1)
        last = np.partition(score, -k)[-k] if len(score) > k else -2
        found = [(-s, i) for s, row in zip(score, near) if s >= last for i in ids[row]]
        out += [(of, i, -s) for s, i in sorted(found)[:k]]
    return pd.DataFrame(out, columns=["digest", "vec_id", "score"])


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    trees: int = 16,
    share: float = 1.5,
    block_rows: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `vectors` (vec_id,
    embedding) that `is_query` marks, the `k` nearest other rows found, by
    cosine and then by smaller vec_id.

    A search ends when its trees have named `share` times as many rows as the
    block has; 1.5 finds over 95 % of the true neighbours even where vectors point
    in all directions alike, and clustered vectors need far less. Vectors
    without a direction take no part, and only vectors of equal length are
    compared. Copies of a vector are searched once. Rows that repeat a vec_id
    count as one if their vectors are equal. Other columns are ignored.
    """
    given = vectors.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    given = given.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn(
        "digest", F.sha2(F.array_join(F.col("vector").cast("array<string>"), " ").cast("binary"), 256)
    )
    # One row per distinct vector. Its k + 1 smallest ids are all that can be
    # in a result, one of them being the query's own; the rank limit is
    # applied before the shuffle too.
    by_id = Window.partitionBy("digest").orderBy("vec_id")
    few = given.select("digest", "vec_id").withColumn("n", F.dense_rank().over(by_id)).where(F.col("n") <= k + 1)
    ids = few.groupBy("digest").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    one = given.groupBy("digest").agg(F.first("vector").alias("vector"), F.max("asked").alias("asked"))
    distinct = materialise(one.join(ids, "digest").withColumn("size", F.size("vector")), "vectors")
    rows, asked = distinct.agg(F.count(F.lit(1)), F.count(F.when(F.col("asked"), 1))).first()
    blocks, turns = (max(1, math.ceil(n / block_rows)) for n in (rows, asked))
    deal = lambda n: F.pmod(F.xxhash64("digest"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    here = distinct.select("size", "vector", "ids", deal(blocks).alias("block"), every(turns).alias("turn"))
    there = distinct.where("asked").select("size", "vector", "digest", deal(turns).alias("turn"), every(blocks).alias("block"))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in (("digest", "object"), ("vec_id", "object"), ("score", "float64"))})
        return _search(rows, queries, k + 1, trees, share, seed)

    key = ["size", "block", "turn"]
    id_type = given.schema["vec_id"].dataType.simpleString()
    found = here.groupBy(*key).cogroup(there.groupBy(*key)).applyInPandas(search, f"digest string, vec_id {id_type}, score double")
    hit = F.struct((-F.col("score")).alias("far"), "vec_id")
    by_score = Window.partitionBy("digest").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("n", F.row_number().over(by_score))
    best = best.where(F.col("n") <= k + 1).groupBy("digest").agg(F.array_sort(F.collect_list(hit)).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    asked_ids = given.where("asked").select(F.col("vec_id").alias("query_id"), "digest").distinct()
    return asked_ids.join(best, "digest").select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score")
    )
