"""Nearest vectors by inner product, through navigable small-world graphs.

Vectors are dealt out to shards by a hash. Each shard builds a hierarchy of
graphs, kept as flat arrays of neighbours: the sparse upper ones lead a search
to the right region, the lowest one holds every vector. Above them is a sample
that is compared whole, so that a search starts in the right group of vectors
even where no link leads from one group to another. Each query searches all
shards, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.sources.scratch import ensure_checkpoints


NEIGHBOURS = 24
LEVEL_SHARE = 16  # one vector in so many reaches the next level
TOP = 64  # vectors compared whole at most
BATCH = 512  # vectors added to a graph at once
SHARDS = 8  # at least, unless they would hold fewer than LEAST
LEAST = 250
SHARD_BYTES = 64 << 20  # of a shard's vectors, as eight bytes a number
QUERIES_PER_TASK = 20_000
SEEN_CELLS = 1 << 26  # bounds the memory of one search
PRODUCTS = 1 << 22  # formed at once when the top is compared


def search_graph(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search for all queries at once; returns their ``width`` nearest found and their products.

    The last row of ``points`` is no point: its number fills up short lists.
    """
    none = len(points) - 1
    best, near = np.full((len(queries), width), none), np.full((len(queries), width), -np.inf, np.float32)
    waiting = np.zeros((len(queries), width), bool)
    seen = np.zeros((len(queries), none + 1), bool)
    active, new = np.arange(len(queries)), entries
    while len(active):
        products = np.matmul(points[new], queries[active, :, None])[..., 0]
        products[seen[active[:, None], new] | (new == none)] = -np.inf
        seen[active[:, None], new] = True
        ids, all_near = np.concatenate([best[active], new], axis=1), np.concatenate([near[active], products], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        near[active] = np.take_along_axis(all_near, order, axis=1)
        best[active] = np.where(np.isfinite(near[active]), np.take_along_axis(ids, order, axis=1), none)
        unread = np.take_along_axis(np.concatenate([waiting[active], np.isfinite(products)], axis=1), order, axis=1)
        following = unread.argmax(axis=1)
        going = unread[np.arange(len(active)), following]
        unread[np.arange(len(active)), following] = False
        waiting[active] = unread
        active, following = active[going], following[going]
        new = links[np.minimum(best[active, following], len(links) - 1)]
    return best, near


def choose(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """Each node's neighbours: first those nearer to it than to any chosen before them, then the nearest others."""
    none = len(points) - 1
    candidates = np.sort(candidates, axis=1)  # repeated ones stand side by side; equal products would part them
    products = np.matmul(points[candidates], points[nodes][..., None])[..., 0]
    products[(candidates == none) | (candidates == nodes[:, None])] = -np.inf
    products[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -np.inf
    order = np.argsort(-products, axis=1, kind="stable")
    candidates, products = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(products, order, axis=1)
    among = np.matmul(points[candidates], points[candidates].transpose(0, 2, 1))
    chosen = np.zeros(candidates.shape, bool)
    covered = np.full(candidates.shape, -np.inf, np.float32)
    for c in range(candidates.shape[1]):
        chosen[:, c] = np.isfinite(products[:, c]) & (products[:, c] > covered[:, c])
        covered = np.where(chosen[:, c, None], np.maximum(covered, among[:, c]), covered)
    rank = np.where(chosen, 0, np.where(np.isfinite(products), 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :count]
    kept = np.where(np.take_along_axis(rank, order, axis=1) < 2, np.take_along_axis(candidates, order, axis=1), none)
    return np.pad(kept, ((0, 0), (0, count - kept.shape[1])), constant_values=none)


class Graph:
    """Layers of flat neighbour arrays over vectors ordered so that those of upper layers come first.

    The first ``top`` vectors have no links of their own, as they are compared whole.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, most: int = TOP) -> None:
        # One more coordinate makes all lengths equal, so that the largest
        # product is also the smallest distance and graphs can be navigated.
        lengths = (vectors.astype(np.float64) ** 2).sum(axis=1)
        rest = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0)).astype(np.float32)
        self.points = np.concatenate([np.column_stack([vectors, rest]), np.zeros((1, vectors.shape[1] + 1))]).astype(np.float32)
        self.layers: list[np.ndarray] = [] if layers is None else layers
        sizes = [len(vectors)]
        while sizes[-1] > most:
            sizes.append(max(most // 4, sizes[-1] // LEVEL_SHARE))
        self.top = sizes.pop()
        if layers is None:
            for size in reversed(sizes):
                self.layers.append(self._layer(size))

    def _layer(self, size: int) -> np.ndarray:
        points, none = self.points, len(self.points) - 1
        links = np.full((size, NEIGHBOURS), none)
        for start in range(0, size, BATCH):
            nodes = np.arange(start, min(size, start + BATCH))
            products = points[nodes] @ points[nodes].T
            np.fill_diagonal(products, -np.inf)
            candidates = nodes[np.argsort(-products, axis=1)[:, :NEIGHBOURS]]
            entries = self.descend(points[nodes], self.layers, 2 * NEIGHBOURS)
            found, _ = search_graph(points, links, points[nodes], entries, 2 * NEIGHBOURS)
            candidates = np.concatenate([found, candidates], axis=1)
            links[nodes] = choose(points, nodes, candidates)
            # The chosen neighbours weigh up the new points against their own.
            source, target = np.repeat(nodes, NEIGHBOURS), links[nodes].ravel()
            source, target = source[target != none], target[target != none]
            order = np.lexsort((-(points[source] * points[target]).sum(axis=1), target))
            source, target = source[order], target[order]
            changed, first = np.unique(target, return_index=True)
            nth = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            incoming = np.full((len(changed), NEIGHBOURS), none)
            some = nth < NEIGHBOURS
            incoming[np.searchsorted(changed, target[some]), nth[some]] = source[some]
            for k in range(0, len(changed), BATCH):
                part = changed[k:k + BATCH]
                links[part] = choose(points, part, np.concatenate([links[part], incoming[k:k + BATCH]], axis=1))
        return links

    def descend(self, queries: np.ndarray, layers: list[np.ndarray], width: int) -> np.ndarray:
        """The ``width`` points nearest to each query among the top, then followed through the layers."""
        width_there, step, found = min(width, self.top), max(1, PRODUCTS // max(1, self.top)), []
        for start in range(0, len(queries), step):
            products = queries[start:start + step] @ self.points[:self.top].T
            found.append(np.argpartition(products, self.top - width_there, axis=1)[:, self.top - width_there:])
        entries = np.concatenate(found)
        for links in layers:
            entries, _ = search_graph(self.points, links, queries, entries, width)
        return entries

    def nearest(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` points found nearest to each query, the number of points where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        if not self.layers:
            return self.descend(queries, [], width)
        step, found = max(1, SEEN_CELLS // len(self.points)), []
        for start in range(0, len(queries), step):
            some = queries[start:start + step]
            entries = self.descend(some, self.layers[:-1], 2 * NEIGHBOURS)
            found.append(search_graph(self.points, self.layers[-1], some, entries, width)[0])
        return np.concatenate(found)


def matrix(rows: pa.ListArray, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), int(lengths.max(initial=0))), kind)
    out[np.arange(out.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def one_cell(column: pa.ChunkedArray, kind: pa.DataType) -> pa.ListArray:
    """A whole column of lists as one list of them."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column.combine_chunks())
    return whole.cast(pa.list_(pa.list_(kind)))


def shard_count(vectors: int, numbers: int) -> int:
    """Shards for so many vectors with so many numbers in all; none holds more than ``SHARD_BYTES`` of them, give or take."""
    return max(1, min(SHARDS, vectors // LEAST), -(-8 * numbers // SHARD_BYTES))


INDEX = "shard int, vectors array<array<double>>, ids array<array<bigint>>, layers array<array<int>>"


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", count: int = 20, width: int = 160
) -> DataFrame:
    """For each query row, the ``count`` vectors with the largest inner product that the graphs find.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the product in double precision; ties go to the smaller id. A row is not
    its own neighbour. ``width`` is how many points a search keeps in view:
    more find more of the true neighbours and take longer.

    Equal vectors are one point of a graph that knows the smallest of their
    ids, as many as can be asked for; so copies neither crowd a graph nor get
    lost. Null ids and vectors that are null, zero or hold null or non-finite
    numbers take no part. An empty table gives no rows.
    """
    ensure_checkpoints(vectors.sparkSession)
    usable = """id IS NOT NULL AND exists(v, x -> x <> 0) AND NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"""

    def rows_of(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where(usable)

    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = rows_of(vectors).distinct().withColumn("n", first).where(F.col("n") <= count + 1).groupBy("v").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    total, numbers = points.agg(F.count("*"), F.sum(F.size("v"))).first()
    shards = shard_count(total, numbers or 0)

    def build(shard: pa.Table) -> pa.Table:
        # Hash order is random, so the first points are a fair sample for the upper layers.
        shard = shard.sort_by("place")
        graph = Graph(matrix(shard.column("v").combine_chunks()))
        return pa.table({
            "shard": pa.array([shard.column("shard")[0].as_py()], pa.int32()),
            "vectors": one_cell(shard.column("v"), pa.float64()), "ids": one_cell(shard.column("ids"), pa.int64()),
            "layers": pa.array([[links.ravel().astype(np.int32) for links in graph.layers]], pa.list_(pa.list_(pa.int32())))})

    index = points.withColumn("place", F.xxhash64("v")).withColumn("shard", F.pmod("place", F.lit(shards)).cast("int")).groupBy(
        "shard").applyInArrow(build, INDEX).checkpoint()

    asked = rows_of(queries).distinct()
    different = asked.groupBy("v").agg(F.min("id").alias("key")).checkpoint()
    blocks = max(1, -(-different.count() // QUERIES_PER_TASK))

    def search(some: pa.Table, shard: pa.Table) -> pa.Table:
        out = {"key": [], "id": [], "minus_score": []}
        if len(some) and len(shard):
            own = matrix(shard.column("vectors")[0].values)
            wanted = matrix(some.column("v").combine_chunks())
            size = max(own.shape[1], wanted.shape[1])
            own, wanted = (np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in (own, wanted))
            ids = shard.column("ids")[0].as_py()
            layers = [links.values.to_numpy().astype(np.int64).reshape(-1, NEIGHBOURS) for links in shard.column("layers")[0]]
            near = Graph(own, layers).nearest(wanted, max(width, count + 1))
            for key, query, found in zip(some.column("key").to_pylist(), wanted, near):
                found = found[found < len(own)]
                scored = sorted((-s, i) for s, f in zip((own[found] @ query).tolist(), found.tolist()) for i in ids[f])[:count + 1]
                out["key"] += [key] * len(scored)
                out["minus_score"] += [s for s, _ in scored]
                out["id"] += [i for _, i in scored]
        return pa.table({"key": pa.array(out["key"], pa.int64()), "id": pa.array(out["id"], pa.int64()),
                         "minus_score": pa.array(out["minus_score"], pa.float64())})

    everywhere = different.select("key", "v", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"),
                                  F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    for_blocks = index.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = everywhere.groupBy("shard", "block").cogroup(for_blocks.groupBy("shard", "block")).applyInArrow(
        search, "key long, id long, minus_score double")
    merged = found.groupBy("key").agg(F.slice(F.sort_array(F.collect_list(F.struct("minus_score", "id"))), 1, count + 1).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, count)
    return asked.join(different, "v").select(F.col("id").alias("query_id"), "key").join(merged, "key").select(
        "query_id", F.posexplode(others).alias("place", "n")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias(id_column), (-F.col("n.minus_score")).alias("score"))
