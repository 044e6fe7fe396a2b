"""Exact shuffle: shard sizes, gapless slots, and the distribution of the drawn counts."""

from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest

from rosterflow.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def test_every_row_gets_one_slot_in_shards_of_equal_size(spark):
    df = spark.createDataFrame([(i if i % 50 else None, i, "x") for i in range(5003)], "doc_id long, shard int, part string")
    rows = shuffle_into_shards(df, keep=("part",)).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i if i % 50 else None for i in range(5003))
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
    assert {len(v) for v in slots.values()} == {625, 626}
    assert all(v == list(range(len(v))) for v in slots.values())
    again = shuffle_into_shards(df.repartition(7), keep=("part",)).where("doc_id is not null")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows if r["doc_id"] is not None}


@pytest.mark.parametrize("n", [0, 1, 7])
def test_small_tables(spark, n):
    out = shuffle_into_shards(spark.range(n).withColumnRenamed("id", "doc_id")).collect()
    assert sorted(r["doc_id"] for r in out) == list(range(n)) and {r["slot"] for r in out} <= {0}


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(5)
    drawn = Counter(draw_hypergeometric(rng, 6, 9, 5) for _ in range(20000))
    for k in range(6):
        assert abs(drawn[k] / 20000 - comb(6, k) * comb(9, 5 - k) / comb(15, 5)) < 0.015
    big = [draw_hypergeometric(rng, 10**11, 10**11, 10**6) for _ in range(200)]
    assert abs(np.mean(big) - 5 * 10**5) < 200 and 350 < np.std(big) < 650


def test_matrix_keeps_both_margins():
    matrix = communication_matrix([5, 0, 900, 12], 8, 3)
    assert matrix.sum(axis=1).tolist() == [5, 0, 900, 12] and set(matrix.sum(axis=0)) == {114, 115}
