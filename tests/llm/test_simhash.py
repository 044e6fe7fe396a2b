"""Near duplicates against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from rosterflow.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(points: list[int], bits: int) -> list[int]:
    """For each point, the first one it can reach by close pairs."""
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if (a ^ points[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints():
    for text in (None, "", " \n", "One", "Éa B", "a b c", "the Cat sat\x0bon THE mat the cat sat", "x\xa0y z " * 40):
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    long = " ".join(map(str, range(120_000)))
    assert simhash.fingerprint(long) == plain_fingerprint(long)


def test_close_links_join_what_all_pairs_join():
    rng = np.random.default_rng(8)
    centres = rng.integers(-2**63, 2**63, 900)
    flips = np.int64(1) << rng.integers(0, 63, (3, 900))
    points = np.unique(np.concatenate([centres, centres ^ flips[0], centres ^ flips[0] ^ flips[1] ^ flips[2], [0, 1, 3, 7, 15]]))
    a, b = simhash.close_links(points, 2)
    root = simhash.components(len(points), np.searchsorted(points, a), np.searchsorted(points, b))
    i, j = np.nonzero(np.bitwise_count((points[:, None] ^ points[None, :]).view(np.uint64)) <= 2)
    assert (root == simhash.components(len(points), i, j)).all()
    assert len(points) > 3 * simhash.LEAF


def test_shards_of_the_upper_tree_keep_every_close_pair():
    rng = np.random.default_rng(9)
    points = np.unique(rng.integers(-2**63, 2**63, 4000))
    points = np.unique(np.concatenate([points, points ^ np.int64(5)]))
    tree = simhash.upper_tree(points[::4], 16, 2)
    shards = [set(some.tolist()) for _, some in simhash.deal_out(points, tree, 2)]
    assert len(shards) > 8 and set().union(*shards) == set(points.tolist())
    assert all(any(p in s and p ^ 5 in s for s in shards) for p in points.tolist())


def test_near_duplicates(spark):
    rng = random.Random(6)
    base = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=400)) for _ in range(25)]
    texts = [None, "", " ", "one two", "ONE  two", *base, *(t.upper() for t in base[:9]), *(t + " iota" for t in base[5:20]),
             *(t + " iota kappa" for t in base[12:])]
    rows = [(100 - i, t, -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long").repartition(5)
    points = [plain_fingerprint(t) for _, t, _ in rows]
    group = groups_of(points, 2)
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {r[0]: (p, smallest[g]) for r, p, g in zip(rows, points, group)}
    assert len(set(group)) < len(set(points)) < len(texts)


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1002), (1002, 1001), (5, 5)], "a long, b long")
    assert {tuple(r) for r in simhash.connected(links).collect()} == {(i, 0) for i in range(1, 301)} | {(1001, 1000), (1002, 1000)}


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "e f g"), (2, "A b C d")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows if r["doc_id"]) == [(1, 1), (1, 1), (2, 1)] and len(rows) == 4
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_one_row_is_left_of_each_group_whatever_its_ids(spark):
    # Made-up rows: sent twice, sharing an id with another text, and without an id.
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "A b C d", "x"), (2, "quite another text", "y"), (None, "a b c d", "x"),
            (None, "only here", "z"), (None, "only here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(3)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "a b c d", "x"), (2, "quite another text", "y"), (None, "only here", "z")]


def test_shards_stay_small_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SAMPLE", 1000)  # too few for all borders at once
    monkeypatch.setattr(simhash, "PER_SHARD", 200)
    points = spark.range(20_000).selectExpr("xxhash64(id) as point")
    points = points.union(points.selectExpr("point ^ 5"))
    shards: dict[int, set[int]] = {}
    for shard, point in simhash.dealt(points, 2).collect():
        shards.setdefault(shard, set()).add(point)
    assert max(map(len, shards.values())) <= 2 * simhash.PER_SHARD
    holders: dict[int, set[int]] = {}
    for shard, some in shards.items():
        for point in some:
            holders.setdefault(point, set()).add(shard)
    assert all(holders[r["point"]] & holders[r["point"] ^ 5] for r in points.collect())
