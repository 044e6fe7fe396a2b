"""Language models: code lengths against a plain recursion, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rosterflow.llm.language import BYTES_PER_BLOCK, LanguageModel, train_languages

SAMPLES = {"aa": ["banana bandana", "anna", "ban ana"], "bb": ["kiwi wiki", "kiki é"], "cc": []}


def plain_bits(samples: list[str], text: str) -> float:
    """One language's code length, byte by byte from counts of contexts."""
    follows: dict[bytes, Counter] = {}
    for sample in samples:
        data = b"\n" * 4 + sample.encode()
        for i in range(4, len(data)):
            for k in range(5):
                follows.setdefault(data[i - k:i], Counter())[data[i]] += 1
    data, bits = b"\n" * 4 + text.encode(), 0.0
    for i in range(4, len(data)):
        for k in range(4, -1, -1):
            counts = follows.get(data[i - k:i])
            if not counts:
                continue
            total = counts.total() + len(counts)
            if data[i] in counts:
                bits -= math.log2(counts[data[i]] / total)
                break
            bits -= math.log2(len(counts) / total)
            if k == 0:
                bits += math.log2(256 - len(counts))
    return bits


def test_code_lengths_match_a_plain_recursion():
    model = LanguageModel({k: v for k, v in SAMPLES.items() if v})
    texts = ["banana", "kiwi ana", "xyz", "é ü\n\n", "", "b", "bandana kiwi wiki bandana"]
    got = model.code_lengths([t.encode() for t in texts])
    for text, row in zip(texts, got):
        assert np.allclose(row, [plain_bits(SAMPLES["aa"], text), plain_bits(SAMPLES["bb"], text)], atol=1e-3), text


def test_long_texts_are_coded_whole():
    model = LanguageModel({"aa": SAMPLES["aa"]})
    once, many = (model.code_lengths([b"banana " * n])[0, 0] for n in (1000, 400_000))
    assert 7 * 400_000 > BYTES_PER_BLOCK and abs(many / once - 400) < 1


def test_held_out_documents(spark):
    rng = random.Random(7)
    syllables = {"x": ["the", "ing", "on", "er"], "y": ["ung", "sch", "ei", "ö"], "z": ["que", "ción", "os", "ra"]}
    rows = [(i, " ".join("".join(rng.choices(syllables["xyz"[i % 3]], k=3)) for _ in range(rng.randint(1, 40))), "xyz"[i % 3])
            for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None, "x"), (-1, "", None), (-2, "12 !? 3", "y"), (0, rows[0][1], "x")],
                                 "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id < 300 or doc_id is null"))
    out = docs.select("doc_id", "lang", model.identify(F.col("text")).alias("found")).collect()
    assert len(out) == 604
    assert sum(r["found"]["lang"] == r["lang"] for r in out if (r["doc_id"] or 0) >= 300) >= 297
    assert all(tuple(r["found"])[:2] == ("und", 0.0) for r in out if r["doc_id"] is None or r["doc_id"] < 0)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert docs.select(train_languages(docs).identify(F.col("text"))["lang"]).first()[0] == "und"


def test_every_language_is_learned(spark):
    # Made-up languages: each writes its own pair of letters.
    pairs = [chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(230)]
    docs = spark.createDataFrame([(i, pairs[i % 230] * (5 + i // 230), f"l{i % 230:03}") for i in range(690)],
                                 "doc_id long, text string, lang string")
    model = train_languages(docs)
    assert len(model.languages) == 230 and len(model.models) > 1
    found = docs.select("lang", model.identify(F.col("text")).alias("found")).collect()
    assert len(found) == 690 and all(r["found"]["lang"] == r["lang"] and r["found"]["score"] > 0.5 for r in found)


def test_texts_in_scripts_that_were_not_learned_are_marked(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "แมวนั่งบนเสื่อ", None), (3, "a – b", None), (4, "½ 12 ² ①", None)],
                                 "doc_id long, text string, lang string")
    found = docs.select("doc_id", train_languages(docs).identify(F.col("text")).alias("found")).select("doc_id", "found.foreign", "found.lang")
    assert {tuple(r) for r in found.collect()} == {(1, False, "en"), (2, True, "en"), (3, False, "en"), (4, False, "und")}


def test_later_text_of_long_documents_teaches(spark):
    opening = "licence " * 1000
    docs = spark.createDataFrame([(1, opening + "banana bandana " * 50, "aa"), (2, opening + "kiwi wiki kiki " * 50, "bb")],
                                 "doc_id long, text string, lang string")
    asked = spark.createDataFrame([("bandana banana", "aa"), ("wiki kiwi", "bb")], "text string, lang string")
    found = asked.select("lang", train_languages(docs).identify(F.col("text")).alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] and r["found"]["score"] > 0.9 for r in found)
