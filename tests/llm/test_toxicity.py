"""Toxicity tagger: exact marginals, and held-out accuracy on texts made up here."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from rosterflow.llm.toxicity import chains, forward_backward, train_tagger


def test_marginals_match_an_enumeration_of_all_taggings():
    rng = np.random.default_rng(1)
    odds, moves = rng.uniform(0.1, 5, 7), rng.uniform(0.2, 3, (2, 2))
    weight = np.zeros(7)
    total, turns = 0.0, np.zeros((2, 2))
    for tags in itertools.product((0, 1), repeat=7):
        w = np.prod([odds[i] if t else 1 for i, t in enumerate(tags)]) * np.prod([moves[a, b] for a, b in itertools.pairwise(tags)])
        total += w
        weight += w * np.array(tags)
        for a, b in itertools.pairwise(tags):
            turns[a, b] += w
    chance, expected = forward_backward(np.tile(odds, 2), *chains(np.array([7, 0, 7])), moves)
    assert np.allclose(chance, np.tile(weight / total, 2)) and np.allclose(expected, 2 * turns / total)


def made_up(rng: random.Random, toxic: bool) -> str:
    # Invented words; "zorg..." and "blarf" stand for insults.
    words = ["".join(rng.choices(["ka", "mi", "ton", "re", "su"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
    for _ in range(max(2, len(words) // 30) if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(["blarf", "Blarf!", "zorg" + rng.choice(["ka", "mi", "ton", "resu"])])
    return " ".join(words)


def test_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.0), (-1, "", 0.0), (-2, " \n", 0.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:600]] + [(3, None), (None, 1), (0, 0)], "doc_id long, toxic int")
    tagger = train_tagger(docs, labels)
    out = {r["doc_id"]: r["found"] for r in docs.select("doc_id", tagger.score(F.col("text")).alias("found")).collect()}
    assert len(out) == 903 and all(0 <= r["score"] <= 1 for r in out.values())
    assert sum((out[i]["score"] >= 0.5) == bool(y) for i, _, y in rows[600:]) >= 294
    assert out[None]["spans"] == out[-1]["spans"] == out[-2]["spans"] == [] and out[-1]["score"] < 0.5
    for i, text, y in rows[600:]:
        if y:
            tagged = " ".join(text[s["start"]:s["end"]] for s in out[i]["spans"]).lower()
            assert tagged.count("blarf") + tagged.count("zorg") == text.lower().count("blarf") + text.lower().count("zorg")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tagger = train_tagger(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(tagger.score(F.col("text"))["score"]).first()[0] < 0.5
    assert docs.where("false").select(tagger.score(F.col("text"))).count() == 0


def test_toxic_passages_late_in_long_documents_teach(spark):
    rng = random.Random(9)

    def text(toxic: bool) -> str:
        # Made up: "blarf" stands for an insult, and comes after 24,000 clean characters.
        words = ["".join(rng.choices(["ka", "mi", "ton", "re", "su"], k=3)) for _ in range(3500)]
        return " ".join([*words, *["blarf"] * (40 if toxic else 0)])

    docs = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, toxic int")
    scores = docs.select("doc_id", train_tagger(docs, labels).score(F.col("text"))["score"].alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scores)
