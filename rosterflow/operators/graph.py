"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.sources.scratch import ensure_checkpoints


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (columns ``a``, ``b``) can reach, as ``node`` and ``root``.

    Alternates large and small stars: every node's neighbours are hung on the
    smallest of them until nothing moves. Minima per node are formed before the
    shuffle, so a node with very many neighbours is no burden.
    """
    def star(pairs: DataFrame, large: bool) -> DataFrame:
        both = pairs.select("a", "b").union(pairs.select(F.col("b"), F.col("a"))) if large else pairs
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = both.join(lowest, "a")
        hung = moved.where("b > a" if large else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = hung if large else hung.union(lowest.select("a", F.col("low").alias("b")))
        return own.where("a <> b").distinct()

    ensure_checkpoints(links.sparkSession)
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before, after = None, now.select(state).first()[0]
    while after != before:
        now = star(star(now, True), False).checkpoint()
        before, after = after, now.select(state).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
