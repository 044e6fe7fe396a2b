"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints are split again and again by their Hamming distance from a
vantage point. By the triangle inequality, a close pair can be parted only if
both lie near the border, so those just inside are also sent across it. The
upper levels of the tree deal the fingerprints out to shards, the lower ones
search each shard; every close pair meets in some leaf.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.operators.graph import connected
from rosterflow.sources.scratch import ensure_checkpoints

SHINGLES_PER_BLOCK = 50_000
LEAF = 512  # fingerprints compared with one another directly
PER_SHARD = 50_000
SAMPLE = 16_384  # fingerprints from which the upper levels choose borders
SIGN = 1 << 63


def fingerprint(text: str | None, length: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles, each as often as it occurs; 0 for a text without words.

    A-Z count as a-z, and words are runs of characters other than ASCII white
    space. A text shorter than one shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - length + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, SHINGLES_PER_BLOCK):
        stop = min(shingles, start + SHINGLES_PER_BLOCK)
        some = [words[start + k:stop + k] for k in range(length)] if len(words) >= length else [[b" ".join(words)]]
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*some))], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def fingerprints(text: Column, length: int = 3, seed: int = 42) -> Column:
    """The fingerprint of each whole text, as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = (fingerprint(value.as_py(), length, seed) for value in batch)
            yield pa.array([v - 2 * SIGN if v >= SIGN else v for v in values], pa.int64())

    return F.arrow_udf(hashed, "long")(text)


def distances(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits; counted unsigned, as the sign is a bit like any other."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def parted(points: np.ndarray, vantage: np.int64, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The points within ``radius`` of the vantage point, and those beyond or near enough to the border."""
    distance = distances(points, vantage)
    return points[distance <= radius], points[distance > radius - bits]


def split(points: np.ndarray, bits: int, tries: int = 8) -> tuple[np.int64, int] | None:
    """The vantage point and radius that leave the smallest parts; None if none of those tried parts the points."""
    best, least = None, 0.95 * len(points)
    for vantage in points[np.linspace(0, len(points) - 1, tries).astype(int)]:
        distance = distances(points[:: max(1, len(points) // 4096)], vantage)
        radius = int(np.median(distance)) - bits // 2
        larger = max(map(len, parted(points, vantage, radius, bits)))
        if larger < least:
            best, least = (vantage, radius), larger
    return best


def components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` joined by links a-b, the smallest node each can reach."""
    label = np.arange(size)
    while True:
        lower = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(lower, label[a], low)
        np.minimum.at(lower, label[b], low)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def close_links(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly those distinct points that chains of close pairs join."""
    points, links = np.sort(points), []
    todo = [points]
    while todo:
        some = todo.pop()
        cut = split(some, bits) if len(some) > LEAF else None
        if cut:
            todo += parted(some, *cut, bits)
            continue
        pairs = []
        for start in range(0, len(some), LEAF):
            a, b = np.nonzero(distances(some[start:start + LEAF, None], some[None, start:]) <= bits)
            pairs.append(np.stack([a + start, b + start])[:, a < b])
        a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
        if len(a):
            root = components(len(some), a, b)
            moved = np.flatnonzero(root != np.arange(len(some)))
            links.append(np.stack([some[moved], some[root[moved]]]))
    if not links:
        return points[:0], points[:0]
    a, b = np.searchsorted(points, np.concatenate(links, axis=1))
    root = components(len(points), a, b)
    moved = np.flatnonzero(root != np.arange(len(points)))
    return points[moved], points[root[moved]]


def upper_tree(sample: np.ndarray, shards: float, bits: int) -> list | None:
    """Nested borders that part the sample into about as many shards; None is a shard."""
    cut = split(sample, bits) if shards > 1 and len(sample) > 64 else None
    if not cut:
        return None
    parts = parted(sample, *cut, bits)
    return [*cut, *(upper_tree(p, shards * len(p) / len(sample), bits) for p in parts)]


def deal_out(points: np.ndarray, tree: list | None, bits: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The points of every shard of the tree; shards are numbered by their path from the root."""
    if tree is None or not len(points):
        yield shard, points
    else:
        vantage, radius, *below = tree
        for side, (part, subtree) in enumerate(zip(parted(points, vantage, radius, bits), below)):
            yield from deal_out(part, subtree, bits, 2 * shard + side)


def sampled(points: DataFrame, share: Column) -> DataFrame:
    """A share of the points, always the same ones."""
    return points.where(F.pmod(F.xxhash64("point"), F.lit(1 << 40)) < share * (1 << 40))


def dealt(points: DataFrame, bits: int) -> DataFrame:
    """Distinct fingerprints (column ``point``) in shards where all close pairs meet, of about ``PER_SHARD`` each.

    A sample of fixed size gives the first borders. Shards that are still too
    large get borders from samples of their own, and are dealt out again in
    parts, so that neither the driver nor a task ever holds more than a sample.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, some in deal_out(batch.column(0).to_numpy(), first, bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), shard)), pa.array(some)], ["shard", "point"])

    def borders(sample: pa.Table) -> pa.Table:
        tree = upper_tree(np.sort(sample.column("point").to_numpy()), sample.column("size")[0].as_py() / PER_SHARD, bits)
        return pa.table({"shard": sample.column("shard")[:1], "tree": [pickle.dumps(tree)]})

    def deal_again(part: pa.Table, tree: pa.Table) -> pa.Table:
        root = pickle.loads(tree.column("tree")[0].as_py()) if len(tree) else None
        shard = part.column("shard")[0].as_py() if len(part) else 0
        shards, some = zip(*deal_out(part.column("point").to_numpy(), root, bits, shard))
        return pa.table({"shard": np.repeat(np.array(shards, np.int64), [len(s) for s in some]), "point": np.concatenate(some)})

    total = points.count()
    sample = sampled(points.select("point"), F.lit(min(1.0, SAMPLE / max(1, total)))).limit(2 * SAMPLE)
    first = upper_tree(np.sort(sample.toArrow().column(0).to_numpy()), total / PER_SHARD, bits)
    now, done, tried = points.select("point").mapInArrow(deal, "shard long, point long").checkpoint(), [], None
    while True:
        sizes = now.groupBy("shard").agg(F.count("*").alias("size")).where(F.col("size") > 2 * PER_SHARD)
        # A shard that keeps its number was not parted, and no other sample would part it.
        sizes = (sizes if tried is None else sizes.join(tried, "shard", "left_anti")).checkpoint()
        if sizes.isEmpty():
            return reduce(DataFrame.union, done, now)
        done.append(now.join(sizes, "shard", "left_anti"))
        large = now.join(sizes, "shard").withColumn("part", F.pmod(F.xxhash64("point"), F.ceil(F.col("size") / PER_SHARD)))
        trees = sampled(large, SAMPLE / F.col("size")).select("shard", "point", "size").groupBy("shard").applyInArrow(
            borders, "shard long, tree binary").join(sizes, "shard").select(
            "shard", "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / PER_SHARD) - 1)).alias("part"))
        now = large.select("shard", "part", "point").groupBy("shard", "part").cogroup(trees.groupBy("shard", "part")).applyInArrow(
            deal_again, "shard long, point long").checkpoint()
        tried = sizes.select("shard")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 3, bits: int = 2, seed: int = 42
) -> DataFrame:
    """Group documents that links of ``bits`` or fewer differing fingerprint bits join.

    Returns each document's id, ``fingerprint`` (a signed 64-bit number) and
    ``component_id``, the smallest id of its group, its own included. Documents
    of one fingerprint are searched as one, so copies cost nothing more.

    Null and empty texts have fingerprint 0 and are grouped like any other.
    Rows that share an id keep a row each; a group of null ids alone has a null
    component. Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoints(spark)
    hashed = docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), length, seed).alias("point")).checkpoint()
    points = hashed.groupBy("point").agg(F.min("id").alias("id")).checkpoint()

    def search(shard: pa.Table) -> pa.Table:
        a, b = close_links(shard.column("point").to_numpy(), bits)
        return pa.table({"a": a, "b": b})

    links = dealt(points, bits).groupBy("shard").applyInArrow(search, "a long, b long")
    roots = connected(links)
    rooted = points.join(roots, F.col("point") == F.col("node"), "left").select(
        "point", "id", F.coalesce("root", "point").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("point", "component_id")
    return hashed.join(groups, "point").select(F.col("id").alias(id_column), F.col("point").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """The documents, with one left of each group of near duplicates: the one with the smallest id.

    All columns stay. Every row counts by itself: of rows that share an id one
    is left, unless their texts differ, and rows without an id are left only
    where none of their group has one. Takes the options of ``near_duplicates``.
    """
    ensure_checkpoints(docs.sparkSession)
    # Rows equal in all columns share a key; any of them will do.
    values = [F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name) for f in docs.schema.fields]
    key = F.struct(F.xxhash64(*values), F.xxhash64(F.lit(0), *values))
    rows = docs.select(F.struct(F.col(id_column).isNull(), F.col(id_column), key.alias("key")).alias("row"), F.col(text_column).alias("text"))
    found = near_duplicates(rows, "row", "text", **options).groupBy(F.col("row.key").alias("_key")).agg(
        F.count("*").alias("n"), F.bool_or(F.col("row") == F.col("component_id")).alias("kept")).checkpoint()
    once = docs.join(found.where("NOT kept OR n > 1").select("_key"), key == F.col("_key"), "left_anti")
    repeated = docs.join(found.where("kept AND n > 1").select("_key"), key == F.col("_key")).dropDuplicates(["_key"])
    return once.union(repeated.select(docs.columns))
