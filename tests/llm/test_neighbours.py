"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rosterflow.llm.neighbours import Graph, nearest_vectors, shard_count


def test_recall_and_order(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres[rng.integers(0, 30, 1500)] + 0.1 * rng.normal(size=(1500, 16)), rng.normal(size=(1500, 16)) * 2])
    vectors[40:400] = vectors[40]  # more copies than neighbours are asked for
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    bad = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] * 16, 0), (5060, [None] * 16, 0),
           (5080, [float("inf")] + [1.0] * 15, 0), (None, [1.0] * 16, 0), rows[0]]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, rank int").repartition(6)
    found: dict[int, list] = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(float), 0
    for query, near in found.items():
        near.sort()
        assert [n[0] for n in near] == list(range(1, 21))
        scores = exact @ exact[query]
        assert np.allclose([s for _, _, s in near], scores[[i for _, i, _ in near]], rtol=1e-12)
        assert [(-s, i) for _, i, s in near] == sorted((-s, i) for _, i, s in near)
        best = sorted((i for i in range(3000) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len({i for _, i, _ in near} & set(best))
        if 40 <= query < 400 and scores[query] >= scores.max():
            assert [i for _, i, _ in near] == best
    assert hits >= 0.95 * 20 * len(found)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (3, [1.0]), (4, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, nearest_vectors(df, df.where("vec_id % 20 = 0")).collect()))
    assert got == [(0, 1, 4, 5.0), (0, 2, 3, 1.0)]
    assert nearest_vectors(df.where("false"), df.where("false")).count() == 0


@pytest.mark.parametrize(("size", "groups"), [(500, 2), (2000, 3)])
def test_groups_far_apart_are_all_searched(spark, size, groups):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(groups, 16))[np.arange(size) % groups] * 5 + 0.05 * rng.normal(size=(size, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(df, df.where("vec_id % 7 = 0")).collect()}
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    true = {(q, int(i)) for q in range(0, size, 7) for i in np.argsort(-products[q])[:20]}
    assert len(found) == len(true) and len(found & true) >= 0.98 * len(true)


def test_shards_are_sized_by_bytes():
    assert [shard_count(n, 64 * n) for n in (0, 3, 500, 10_000)] == [1, 1, 2, 8]
    assert shard_count(10 ** 7, 1024 * 10 ** 7) == 1221 and shard_count(10 ** 7, 64 * 10 ** 7) == 77


def test_links_lead_to_groups_that_upper_layers_lack():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = centres[rng.integers(0, 60, 6000)] + 0.02 * rng.normal(size=(6000, 16))
    vectors[3000::100] = rng.normal(size=16) + 0.02 * rng.normal(size=(30, 16))  # none of them among the first 375
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph = Graph(vectors, most=400)
    assert graph.top == 375 and len(graph.layers) == 1
    assert len(Graph(vectors[:250]).layers) == 1 and len(Graph(vectors).layers) == 2
    asked = np.concatenate([np.arange(0, 6000, 50), np.arange(3000, 6000, 100)])
    near = graph.nearest(vectors[asked], 160)
    true = np.argsort(-(vectors[asked] @ vectors.T), axis=1)[:, :20]
    assert np.mean([len({*a} & {*b}) / 20 for a, b in zip(near.tolist(), true.tolist())]) >= 0.97
