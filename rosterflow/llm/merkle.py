"""A Merkle manifest of a dataset: one digest for the whole, and a short proof for every row.

The rows of a group are hashed in order, and every three neighbouring digests
become the digest of them together, until one is left. Aligned blocks of rows
keep each level of their tree as one string of hexadecimal digests: parents
hash its substrings of three digests' width, and what stands to the left and
right of a digest inside such a substring are its siblings. The blocks' roots
are the rows of the next, much smaller round, and the groups' roots those of
the last tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.order import total_before
from rosterflow.sources.scratch import ensure_checkpoints, staged

RUN = 3  # digests hashed together
WIDTH = 64  # characters of a digest
LEVELS = 6  # of a block's tree
BLOCK = RUN ** LEVELS
POWERS = f"array({', '.join(str(RUN ** k) for k in range(LEVELS))})"
#: The level above ``x``. Levels are kept as bytes, so that a cut does not walk over the characters before it.
PARENTS = (f"CAST(array_join(transform(sequence(0, CAST((length(x) - 1) div {RUN * WIDTH} AS INT)), "
           f"i -> sha2(substring(x, {RUN * WIDTH} * i + 1, {RUN * WIDTH}), 256)), '') AS BINARY)")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no other row gives the same text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path; a true row leads to the manifest's root."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one string, from the row up to the root, each level from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The trees of all groups, from the lowest blocks to those that hold a group's root.

    Takes ``group``, ``before`` (a node's place in it), ``whole`` (its nodes),
    ``digest`` and ``item``, which is kept with the node.
    """
    tables = []
    while True:
        members = nodes.groupBy("group", F.expr(f"before div {BLOCK}").alias("block")).agg(
            F.max("whole").alias("whole"), F.sort_array(F.collect_list(F.struct("before", "digest", "item"))).alias("members"))
        depth = f"size(filter({POWERS}, p -> p < whole))"
        blocks = members.selectExpr(
            "group", "block", "whole", "members.item AS items", "CAST(array_join(members.digest, '') AS BINARY) AS lowest").selectExpr(
            "group", "block", "whole", "items",
            f"aggregate(slice(sequence(1, {LEVELS}), 1, {depth}), array(lowest), "
            f"(levels, _) -> concat(levels, transform(slice(levels, -1, 1), x -> {PARENTS}))) AS levels").checkpoint()
        tables.append(blocks)
        if (blocks.agg(F.max("whole")).first()[0] or 0) <= BLOCK:
            return tables
        nodes = blocks.selectExpr("group", "block AS before", f"CAST(ceil(whole / {BLOCK}) AS BIGINT) AS whole",
                                  "CAST(element_at(levels, -1) AS STRING) AS digest", "0 AS item")


def descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes' items, each with its path to the root; ``above`` has the way on from each group's root."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    kept = [c for c in above.columns if c not in ("group", "block", "path")]
    for blocks in reversed(tables):
        cut = f"CAST(at div (p * {RUN}) * {RUN * WIDTH} AS INT)", f"CAST(at div p % {RUN} * {WIDTH} AS INT)"
        steps = (f"transform(slice(levels, 1, size(levels) - 1), (x, k) -> transform(slice({POWERS}, k + 1, 1), p -> named_struct("
                 f"'left', CAST(substring(x, {cut[0]} + 1, {cut[1]}) AS STRING), 'right', CAST(substring("
                 f"x, {cut[0]} + {cut[1]} + {WIDTH + 1}, {(RUN - 1) * WIDTH} - {cut[1]}) AS STRING)))[0])")
        above = blocks.join(above, ["group", "block"]).selectExpr(
            "group", "block", "levels", "path", *kept, "posexplode(items) AS (at, item)").selectExpr(
            "group", f"block * {BLOCK} + at AS block", "item", f"concat({steps}, path) AS path", *kept)
        lowest, above = above, above.drop("item")
    return lowest


def merkle_manifest(rows: DataFrame, id_column: str, group_column: str, digest_column: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hash the digests of all rows up to one root, in trees by group.

    Returns the id, the digest, the columns named in ``keep``, ``subroot`` (of
    the row's group), ``root`` and ``path``: for every level, what stands to
    the ``left`` and ``right`` of the row's branch. ``fold`` leads a digest
    along it.

    A group's rows are ordered by id, the groups by name; nulls come first in
    both. Rows that share an id are ordered by their digest, and repeated rows
    count as often as they occur. An empty table gives no rows.
    """
    ensure_checkpoints(rows.sparkSession)
    # A sign before each name keeps the order and leaves room for null.
    named = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-"))
    leaves = rows.select(
        named.alias("group"), F.col(id_column).alias("id"), F.col(digest_column).alias("digest"),
        F.struct(F.col(id_column).alias("id"), F.col(digest_column).alias("digest"),
                 *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]).alias("item"),
        F.monotonically_increasing_id().alias("row"), F.lit(1).alias("one"))
    with staged(leaves, "leaves") as written:
        groups = grow(total_before(written, "group", ["id", "digest", "row"], "one"))
    subroots = groups[-1].selectExpr("'' AS group", "group AS item", "CAST(element_at(levels, -1) AS STRING) AS digest", "1 AS one")
    top = grow(total_before(subroots, "group", ["item"], "one"))
    root = top[-1].selectExpr("group", "CAST(element_at(levels, -1) AS STRING) AS root",
                              "CAST(array() AS array<struct<left:string,right:string>>) AS path")
    ways = descend(top, root).selectExpr("item AS group", "path", "root").join(
        groups[-1].selectExpr("group", "CAST(element_at(levels, -1) AS STRING) AS subroot"), "group")
    return descend(groups, ways).select(
        F.col("item.id").alias(id_column), F.col("item.digest").alias(digest_column),
        *[F.col(f"item.kept_{i}").alias(c) for i, c in enumerate(keep)], "subroot", "root", "path")
