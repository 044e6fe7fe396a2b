"""The prefixes that conversations share, as one tree of turns.

Neighbouring conversations form a shard. There, every (position, turn) has a
bitset of the conversations that hold that turn at that position. From the root
down, a node's bitset is intersected with the postings of the next position;
what is left is a child, and its bits are counted. The shards' nodes are then
merged by their prefix. Sums over subtrees need each node once, so only the
first shard that has it adds it up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.order import total_before
from rosterflow.sources.scratch import ensure_checkpoints

SHARD_SIZE = 20_000  # turns and conversations; a longer conversation fills a shard of its own
ROOT = bytes(16)
NODES = ("shard long, node long, parent long, last long, depth long, prefix binary, conv_id long, n_convs long, bytes long, "
         "childless boolean, ends string")
SUMS = ("prefix binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long")


def numbers(bits: int) -> list[int]:
    """The places of all bits that are set."""
    data = np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


def shard_nodes(shard: int, conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> dict[str, list]:
    """All nodes of a shard's tree, parents before children and siblings' subtrees one after another.

    Takes each conversation's id with its turns' digests and lengths.
    """
    # The longest come first, so that bitsets of late positions stay short.
    conversations = sorted(conversations, key=lambda c: -len(c[1]))
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for number, (_, turns) in enumerate(conversations):
        ended[len(turns)] = ended.get(len(turns), 0) | 1 << number
        for at in enumerate(turn for turn, _ in turns):
            postings[at] = postings.get(at, 0) | 1 << number
    out: dict[str, list] = {name.split()[0]: [] for name in NODES.split(", ")}
    todo = [((1 << len(conversations)) - 1, 0, -1, ROOT, 0)]
    while todo:
        members, depth, parent, prefix, size = todo.pop()
        node = len(out["node"])
        ending = members & ended.get(depth, 0)
        ids = sorted(conversations[i][0] for i in numbers(ending)) if ending else []
        rest = members ^ ending
        for column, value in zip(out.values(), (
                shard, node, parent, node, depth, prefix, ids[0] if ids else None, members.bit_count(), size, not rest,
                ",".join(map(str, ids)) if ids else None)):
            column.append(value)
        while rest:
            turn, length = conversations[rest.bit_length() - 1][1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            todo.append((child, depth + 1, node, hashlib.blake2b(prefix + turn, digest_size=16).digest(), length))
    for node in range(len(out["node"]) - 1, 0, -1):
        parent = out["parent"][node]
        out["last"][parent] = max(out["last"][parent], out["last"][node])
        out["conv_id"][parent] = min(c for c in (out["conv_id"][parent], out["conv_id"][node]) if c is not None)
    return out


def arrow_schema(fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def build_shard(rows: pa.Table) -> pa.Table:
    """The nodes of one shard from its turns; a conversation without turns has one row without a digest."""
    rows = rows.sort_by([(c, "ascending") for c in ("id", "numbered", "turn", "digest")])
    found: list[tuple[int, list[tuple[bytes, int]]]] = []
    for key, turn, size in zip(*(rows.column(c).to_pylist() for c in ("id", "digest", "bytes"))):
        if not found or found[-1][0] != key:
            found.append((key, []))
        if turn is not None:
            found[-1][1].append((turn, size))
    return pa.table(shard_nodes(rows.column("shard")[0].as_py(), found), arrow_schema(NODES))


def add_up(nodes: pa.Table) -> pa.Table:
    """Each node's sums over its subtree in one shard, which counts only nodes that no earlier shard has."""
    nodes = nodes.sort_by("node")
    parent, last, n_convs, size, conv_id = (nodes.column(c).to_numpy() for c in ("parent", "last", "n_convs", "bytes", "conv_id"))
    own = nodes.column("first_shard").to_numpy() == nodes.column("shard").to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[last + 1] - sums[:-1]

    children = np.bincount(parent[own & (parent >= 0)], minlength=len(parent))
    return pa.table({
        "prefix": nodes.column("prefix"), "conv_id": conv_id, "depth": nodes.column("depth"),
        "parent_conv_id": pa.array(conv_id[parent], mask=parent < 0), "n_convs": n_convs, "n_children": children,
        "n_leaves": below(own & nodes.column("childless").to_numpy(zero_copy_only=False)),
        "saved_tokens": below(np.where(own, (n_convs - 1) * size, 0))}, arrow_schema(SUMS))


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists joined by commas, from rows sorted by node and shard."""
    now, digest, done = None, None, []
    for batch in batches:
        for prefix, _, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if prefix == now:
                digest.update(b",")
            else:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = prefix, hashlib.sha256()
            digest.update(ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["prefix", "ends_sha256"])
            done = []
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["prefix", "ends_sha256"])


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for every different sequence of first turns, the empty one included.

    Returns ``conv_id``, the smallest of the node's conversations; ``depth``,
    its turns; ``parent_conv_id``; ``n_convs``, the conversations that begin so;
    ``n_children``; ``n_leaves``, the childless nodes below it, itself included;
    ``saved_tokens``, the bytes of text that sharing saves below it: for every
    node its last text, once for each conversation but one; and
    ``ends_sha256``, the SHA-256 of the conversations that end there, as numbers
    in order with commas between.

    Conversations have whole numbers as ids; ``conversations`` may name some
    that have no turns. Turns are taken in turn order, null first, and ties in
    an order that depends on their role and text only; a null role or text is empty. Rows without an id belong
    to no conversation. Other columns are ignored, and an empty table gives no
    rows. Texts are replaced by their digests before anything is moved.
    """
    ensure_checkpoints(turns.sparkSession)
    role_text, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role_text).cast("string"), F.lit(":"), role_text, said), 256)), 1, 16)
    spoken = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("id"), F.col(turn).alias("turn"), digest.alias("digest"),
        F.octet_length(said).cast("long").alias("bytes"))
    named = spoken.select("id", F.lit(1).alias("size"))
    for others in [] if conversations is None else [conversations.select(F.col(conversation).cast("long").alias("id"))]:
        named = named.union(others.where("id IS NOT NULL").select("id", F.lit(0)))
    sizes = named.groupBy("id").agg((F.sum("size") + 1).alias("size")).withColumn("all", F.lit(0))
    shards = total_before(sizes, "all", ["id"], "size").select("id", F.expr(f"before div {SHARD_SIZE}").alias("shard"))

    rows = shards.join(spoken, "id", "left").withColumn("numbered", F.col("turn").isNotNull())
    nodes = rows.groupBy("shard").applyInArrow(build_shard, NODES).checkpoint()
    merged = nodes.groupBy("prefix").agg(
        F.min("shard").alias("first_shard"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.bool_and("childless").alias("childless"))
    sums = nodes.select("shard", "node", "parent", "last", "depth", "prefix", "bytes").join(merged, "prefix").groupBy(
        "shard").applyInArrow(add_up, SUMS)
    totals = sums.groupBy("prefix").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    # A node's lists are in order when its shards are, and are hashed as they stream by.
    ends = nodes.where("ends IS NOT NULL").select("prefix", "shard", "ends").repartition("prefix").sortWithinPartitions(
        "prefix", "shard").mapInArrow(hash_lists, "prefix binary, ends_sha256 string")
    return totals.join(ends, "prefix", "left").select(
        *[c for c in totals.columns if c != "prefix"], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
