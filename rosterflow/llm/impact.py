"""Exact largest inner products of whole-number vectors, through an impact-ordered index.

Every dimension is a term. Its postings, the vectors, are ordered by their
value there, the impact; postings of equal impact are a segment. A query works
through the segments of all dimensions by how much they add to a score, largest
first. What is still to come bounds every score, so a vector whose bound stays
under the scores already proven cannot be among the best. Once few vectors are
left, their scores are worked out exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.neighbours import matrix, one_cell
from rosterflow.sources.scratch import ensure_checkpoints

#: Once all gains above these shares of the largest are added, it is proven who can still be among the best.
PAUSES = (1 / 4, 1 / 8, 1 / 16, 0, -1 / 8, -np.inf)
FEW = 1 / 8  # of a shard's vectors; so many are sooner scored than ruled out
SHARDS = 8
SHARD_BYTES = 64 << 20
QUERIES_PER_TASK = 2_000


class ImpactIndex:
    """For each dimension, the vectors in order of their value there."""

    def __init__(self, vectors: np.ndarray, postings: np.ndarray | None = None) -> None:
        self.vectors = vectors
        self.postings = np.argsort(vectors.T, axis=1, kind="stable") if postings is None else postings.reshape(vectors.T.shape)
        self.impacts = np.take_along_axis(vectors.T, self.postings, axis=1).astype(np.float64)

    def search(self, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """All vectors whose score is among the ``count`` highest, ties included, and their scores."""
        size = len(self.vectors)
        left, sums, proven = np.arange(size), np.zeros(size), -np.inf
        dims = np.flatnonzero(query).tolist()
        weights = query.astype(np.float64)
        largest = np.abs(weights[:, None] * self.impacts[:, [0, -1]]).max(axis=1)
        # Sums and large impacts are rounded, so a bound may be too low by this much.
        slack = largest.sum() * 2.0 ** -40
        done = np.zeros(len(query), np.int64)
        for share in PAUSES if dims else ():
            if len(left) <= max(count, FEW * size):
                break
            least, some, gains, to_come = share * max(1.0, largest.max()), [], [], 0.0
            for d in dims:
                weight, impacts, postings = weights[d], self.impacts[d], self.postings[d]
                if weight > 0:  # the largest values add most
                    stop = max(done[d], size - int(np.searchsorted(impacts, least / weight, side="left")))
                    here, following = slice(size - stop, size - done[d]), size - 1 - stop
                else:
                    stop = max(done[d], int(np.searchsorted(impacts, least / weight, side="right")))
                    here, following = slice(done[d], stop), stop
                some.append(postings[here])
                gains.append(weight * impacts[here])
                done[d] = stop
                if stop < size:
                    to_come += max(0.0, weight * impacts[following])
            sums += np.bincount(np.concatenate(some), np.concatenate(gains), size)
            leading = left[np.argpartition(sums[left], len(left) - count)[-count:]]
            proven = max(proven, int((self.vectors[leading] @ query).min()))
            left = left[sums[left] + to_come + slack >= proven]
        scores = self.vectors[left] @ query
        if len(left) > count:
            best = scores >= np.partition(scores, len(left) - count)[len(left) - count]
            left, scores = left[best], scores[best]
        return left, scores


INDEX = "shard int, vectors array<array<bigint>>, ids array<array<bigint>>, postings array<int>"


def top_products(
    vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", count: int = 5
) -> DataFrame:
    """For each query row, the ``count`` vectors with the largest inner product; none is missed.

    Returns ``query_id``, ``rank`` (from 1), the vector's id and ``score``, a
    whole number; ties go to the smaller id. A row is no result of its own.
    Vectors hold whole numbers, and their products must fit into 64 bits.

    Vectors are searched in shards, whose best are merged. Equal vectors are
    searched as one, which knows as many of their smallest ids as can be asked
    for. Missing last numbers count as zero. Null ids and vectors that are null
    or hold a null take no part; an empty table gives no rows.
    """
    ensure_checkpoints(vectors.sparkSession)

    def rows_of(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<bigint>").alias("v")).where(
            "id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)").distinct()

    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = rows_of(vectors).withColumn("n", first).where(F.col("n") <= count + 1).groupBy("v").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    total, width = points.agg(F.count("*"), F.max(F.size("v"))).first()
    shards = max(SHARDS, -(-total * 8 * (width or 1) // SHARD_BYTES))

    def build(shard: pa.Table) -> pa.Table:
        index = ImpactIndex(matrix(shard.column("v").combine_chunks(), np.int64))
        return pa.table({
            "shard": pa.array([shard.column("shard")[0].as_py()], pa.int32()),
            "vectors": one_cell(shard.column("v"), pa.int64()), "ids": one_cell(shard.column("ids"), pa.int64()),
            "postings": pa.array([index.postings.astype(np.int32).ravel()], pa.list_(pa.int32()))})

    index = points.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
        build, INDEX).checkpoint()
    asked = rows_of(queries)
    different = asked.groupBy("v").agg(F.min("id").alias("key")).checkpoint()
    blocks = max(1, -(-different.count() // QUERIES_PER_TASK))

    def search(some: pa.Table, shard: pa.Table) -> pa.Table:
        keys, ids, scores = [], [], []
        if len(some) and len(shard):
            own, wanted = matrix(shard.column("vectors")[0].values, np.int64), matrix(some.column("v").combine_chunks(), np.int64)
            index = ImpactIndex(own, shard.column("postings")[0].values.to_numpy().astype(np.int64))
            names = shard.column("ids")[0].values
            size = min(own.shape[1], wanted.shape[1])
            for key, query in zip(some.column("key").to_pylist(), wanted):
                weights = np.zeros(own.shape[1], np.int64)
                weights[:size] = query[:size]
                found, score = index.search(weights, count + 1)
                best = sorted((-s, i) for s, f in zip(score.tolist(), found.tolist()) for i in names[f].as_py())[:count + 1]
                keys += [key] * len(best)
                ids += [i for _, i in best]
                scores += [s for s, _ in best]
        return pa.table({"key": pa.array(keys, pa.int64()), "id": pa.array(ids, pa.int64()), "minus_score": pa.array(scores, pa.int64())})

    everywhere = different.select("key", "v", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"),
                                  F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    for_blocks = index.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = everywhere.groupBy("shard", "block").cogroup(for_blocks.groupBy("shard", "block")).applyInArrow(
        search, "key long, id long, minus_score long")
    merged = found.groupBy("key").agg(F.slice(F.sort_array(F.collect_list(F.struct("minus_score", "id"))), 1, count + 1).alias("best"))
    others = F.slice(F.filter("best", lambda n: n["id"] != F.col("query_id")), 1, count)
    return asked.join(different, "v").select(F.col("id").alias("query_id"), "key").join(merged, "key").select(
        "query_id", F.posexplode(others).alias("place", "n")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias(id_column), (-F.col("n.minus_score")).alias("score"))
