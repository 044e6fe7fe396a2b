"""A uniform shuffle into shards of exact size.

How many rows of each partition go to each shard is drawn first, from the
distribution a perfect shuffle of all rows would give (multivariate
hypergeometric). Rows are then permuted inside their partition, dealt out by
those counts, and permuted again inside their shard. No row needs to know more
than its own partition and shard, yet every arrangement is equally likely.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 1000
#: Bounds the matrix that the driver draws; beyond it, partitions grow instead.
MOST_PARTITIONS = 16384


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement, are good; exact for any population.

    Inverts the distribution over all values within 40 standard deviations of
    the mode; what lies outside has no chance that a double could hold.
    """
    total = good + bad
    if not good or not drawn:
        return 0
    spread = math.sqrt(drawn * (good / total) * (bad / total) * max(0, total - drawn) / max(1, total - 1))
    mode = (drawn + 1) * (good + 1) // (total + 2)
    low = max(0, drawn - bad, mode - int(40 * spread) - 40)
    high = min(good, drawn, mode + int(40 * spread) + 40)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    reached = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(reached, rng.random() * reached[-1], side="right"))


def communication_matrix(partition_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows each partition sends to each shard; shard sizes differ by one at most."""
    rng, rows = np.random.default_rng(seed), sum(partition_sizes)
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    matrix = np.zeros((len(partition_sizes), shards), dtype=np.int64)
    for p, left in enumerate(partition_sizes):
        others = sum(room)
        for s in range(shards):
            others -= room[s]
            matrix[p, s] = sent = draw_hypergeometric(rng, room[s], others, left)
            room[s] -= sent
            left -= sent
    return matrix


def shuffle_into_shards(
    rows: DataFrame, id_column: str = "doc_id", shards: int = 8, seed: int = 1, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Deal all rows into ``shards`` shards of equal size (one row more or less), in random order.

    Returns the id, the columns named in ``keep``, ``shard`` (from 0) and
    ``slot``, the row's place in the shard, gapless from 0. The arrangement
    depends on the seed and the ids only, so a task that runs again deals its
    rows out as before.

    Ids should be distinct, as repeated and null ids share a partition; they
    are still dealt out whole. Null values are kept as they are, columns not
    named are dropped, and an empty table gives no rows.
    """
    spark, total = rows.sparkSession, rows.select(id_column).count()
    partitions = max(1, min(MOST_PARTITIONS, -(-total // ROWS_PER_PARTITION)))

    def draw(step: int) -> Column:
        return F.xxhash64(F.lit(seed * 16 + step), F.col("id"))

    def small_table(values: list, schema: str) -> DataFrame:
        return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(values)), f"array<struct<{schema}>>"))))

    dealt = rows.select(F.col(id_column).alias("id"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]).withColumn(
        "part", F.pmod(draw(0), F.lit(partitions)).cast("int"))
    sizes = {r["part"]: r["count"] for r in dealt.groupBy("part").count().collect()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(partitions)], shards, seed)
    ends = small_table([{"part": p, "ends": e} for p, e in enumerate(np.cumsum(matrix, axis=1).tolist())],
                       "part:int,ends:array<bigint>")

    local = F.row_number().over(Window.partitionBy("part").orderBy(draw(1), *[f"kept_{i}" for i in range(len(keep))]))
    sent = dealt.withColumn("place", local).join(ends, "part").withColumn(
        "shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))

    # A shard is permuted in blocks, so that none has to be sorted in one task.
    blocks = -(-partitions // shards)
    sent = sent.withColumn("block", F.pmod(draw(2), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sent.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(draw(3), "part", "place"))
    return sent.withColumn("within", within).join(F.broadcast(before), ["shard", "block"]).select(
        F.col("id").alias(id_column), *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "shard",
        (F.col("before") + F.col("within") - 1).alias("slot"))
