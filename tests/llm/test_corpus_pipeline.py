"""The pipeline from documents to packed sequences, on a small folder made up here."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from rosterflow.sources.scratch import shared_root


def test_stages_take_effect_and_keep_clean_documents(spark, workdir):
    rng = random.Random(5)

    def text(*more: str) -> str:
        # "blarf" stands for an insult.
        words = ["".join(rng.choices(["ka", "mi", "ton", "re", "su", "lo"], k=3)) for _ in range(60)]
        return " ".join([*words, *more])

    rows = [(i, text(*["blarf"] * 4) if i % 4 == 0 else text(), "en", "made", None) for i in range(200)]
    rows += [(900, rows[1][1], "en", "made", None), (901, "12 34", None, None, 5), (902, None, None, None, None),
             (903, text("password=abc123xyz"), "en", "made", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(
        f"{workdir}/labels.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, workdir)
        assert kept.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    left = {r["doc_id"]: r for r in docs.collect()}
    assert set(left) == {i for i in range(200) if i % 4} | {903}
    assert left[903]["text"].endswith("[redacted]") and left[903]["n_chars"] == len(left[903]["text"])
    folder = shared_root(spark).removeprefix("file:") + "/rosterflow"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    packed = corpus_pipeline.run(spark, workdir)
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["packed"]
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(left)


def test_documents_with_letters_stay_where_no_language_can_judge_them(spark, workdir):
    rows = [(1, "a plain text", None), (2, "ข้อความธรรมดา", None), (3, "12 34", None), (4, None, None)]
    for lang in (None, "und", "en"):
        docs = spark.createDataFrame([*rows, (5, "one more plain text", lang)], "doc_id long, text string, lang string")
        kept = corpus_pipeline.drop_unknown_languages(spark, docs, workdir)
        assert {r["doc_id"] for r in kept.collect()} == {1, 2, 5}, lang
