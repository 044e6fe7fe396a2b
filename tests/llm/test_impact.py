"""Exact top products, compared with all products. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from rosterflow.llm import impact


@pytest.mark.parametrize("size, width, kind", [(1, 3, "even"), (3, 2, "even"), (700, 1, "even"), (900, 24, "even"), (900, 24, "groups"),
                                               (900, 24, "sparse"), (900, 24, "large")])
def test_index_misses_no_vector(size, width, kind):
    rng = np.random.default_rng(size + width)
    vectors = np.floor(rng.normal(size=(size, width)) * 40).astype(np.int64)
    if kind == "groups":
        vectors += 100 * vectors[rng.integers(0, 5, size)]
    if kind == "sparse":
        vectors[rng.random(vectors.shape) < 0.9] = 0
    if kind == "large":  # sums pass what a double holds exactly
        vectors *= 2 ** 22 + 1
    index = impact.ImpactIndex(vectors)
    for query in [*vectors[:20], -vectors[0], np.zeros(width, np.int64)]:
        found, scores = index.search(query, 6)
        products = vectors @ query
        assert sorted(found) == np.flatnonzero(products >= np.sort(products)[::-1][min(6, size) - 1]).tolist()
        assert (scores == products[found]).all()


def test_table_against_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-50, 50, 8).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [(5, rows[5][1]), (400, [7, 1]), (401, []), (402, [0] * 8)]
    odd = [(None, [1] * 8), (501, None), (502, [None, *[1] * 7])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<long>, score string")
    known = {i: np.pad(v, (0, 8 - len(v))).astype(int) for i, v in rows}
    expected = []
    for i in (k for k in known if k % 20 == 0 or k > 300):
        best = sorted((-int(known[i] @ v), k) for k, v in known.items() if k != i)[:5]
        expected += [(i, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    found = impact.top_products(table, table.where("vec_id % 20 = 0 OR vec_id > 300"))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert impact.top_products(table.limit(0), table).count() == 0 == impact.top_products(table, table.limit(0)).count()
