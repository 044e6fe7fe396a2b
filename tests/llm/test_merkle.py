"""Merkle manifests, compared with trees built node by node. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and every node's siblings from the lowest level up."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(under):
            run = nodes[i - i % 3:i - i % 3 + 3]
            for m in members:
                proofs[m] += "".join(run[:i % 3] + run[i % 3 + 1:])
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        under = [sum(under[i:i + 3], []) for i in range(0, len(under), 3)]
    return nodes[0], proofs


def test_row_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("", "a"), ("é", "1:a")], "x string, y string")
    found = [r[0] for r in rows.select(merkle.row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [sha("1:a-"), sha("-1:a"), sha("0:1:a"), sha("2:é3:1:a")]


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_against_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)  # small blocks, so that their roots recurse
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "POWERS", f"array({', '.join(str(3 ** k) for k in range(levels))})")
    sizes = {None: 1, "": 2, "a": 30, "b": 3, "z": 10, "é": 4}
    rows = [(i * 7 % 101, group, f"{i}") for group, size in sizes.items() for i in range(size)]
    rows += [(5, "z", "same"), (5, "z", "same"), (None, "b", "no id")]
    table = spark.createDataFrame(rows, "id int, source string, text string").withColumn("digest", F.sha2("text", 256))
    manifest = merkle.merkle_manifest(table.withColumn("group", F.lit("other")), "id", "source", "digest", ("text",))
    assert manifest.columns == ["id", "digest", "text", "subroot", "root", "path"]

    groups = {g: sorted(((i is not None, i or 0), sha(t), i) for i, source, t in rows if source == g) for g in sizes}
    trees = {g: tree([d for _, d, _ in members]) for g, members in groups.items()}
    root, above = tree([trees[g][0] for g in sizes])
    expected = [(i, d, trees[g][0], root, proof + rest) for g, rest in zip(sizes, above)
                for (_, d, i), proof in zip(groups[g], trees[g][1])]
    found = manifest.select("id", "digest", "subroot", "root", merkle.siblings(F.col("path")),
                            merkle.fold(F.col("digest"), F.col("path")), merkle.fold(F.sha2(F.lit("x"), 256), F.col("path"))).collect()
    assert sorted((tuple(r[:5]) for r in found), key=repr) == sorted(expected, key=repr)
    assert all(r[5] == root and r[6] != root for r in found)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    rows = spark.createDataFrame([(1, "a", "d")], "id int, source string, digest string")
    assert [tuple(r) for r in merkle.merkle_manifest(rows, "id", "source", "digest").collect()] == [(1, "d", "d", "d", [])]
    assert merkle.merkle_manifest(rows.limit(0), "id", "source", "digest").count() == 0
