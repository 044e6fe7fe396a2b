"""Best segmentations against an enumeration of all, and exact round trips."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm.segmentation import SPACE, Pieces, decoded, segment_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "the cat", "  two  spaces ", "naïve\n\nçødé\t", "日本語 𓀀 text", "x" * 200, "Hello, world!",
         "the " * 5000, "w" * 60 + " end"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


def all_ways(pieces: Pieces, text: str) -> list[tuple[float, tuple[str, ...]]]:
    if not text:
        return [(0.0, ())]
    out = []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces.pieces:
            score = pieces.pieces[text[:end]][1]
        elif end == 1:
            score = pieces.missing
        else:
            continue
        out += [(score + s, (text[:end], *rest)) for s, rest in all_ways(pieces, text[end:])]
    return out


def test_search_finds_the_best_of_all_ways(pieces):
    rng = random.Random(1)
    for _ in range(60):
        word = SPACE + "".join(rng.choices("theinsr𓀀", k=rng.randint(1, 8)))
        best = sorted((s for s, _ in all_ways(pieces, word)), reverse=True)
        assert [s for s, _ in pieces.search(word, 5)] == best[:5]
        pieces.learn([word])
        assert pieces.best[word][1:] == (best[0], best[0] - best[1] if len(best) > 1 else np.inf)


def test_long_words_with_many_equal_ways(pieces):
    for word in ("a" * 20_001, "=&" * 5000, "abcab" * 2000):
        found = pieces.search(word, 3)
        assert len({ids for _, ids in found}) == 3
        assert all(pieces.model.decode(np.frombuffer(ids, np.int32).tolist()) == word for _, ids in found)
        pieces.learn([word[:40]])
        assert pieces.best[word[:40]][1] == pieces.search(word[:40], 1)[0][0]


def test_best_of_whole_texts(pieces):
    words = [SPACE + w for w in ("in", "ten", "in", "st")]
    pieces.learn(words)
    got = pieces.segment(words, 4)
    assert [s for s, _ in got] == sorted((s for s, _ in all_ways(pieces, "".join(words))), reverse=True)[:4]
    assert len({ids for _, ids in got}) == 4


def test_tied_words_give_different_segmentations(pieces):
    tied = [SPACE + "iemente.&&&", SPACE + "&&&"]
    for words in ([tied[0]], tied, [tied[1]] * 2, [SPACE + "in", *tied[1:], SPACE + "ten", tied[1]]):
        pieces.learn(words)
        got = pieces.segment(words, 5)
        assert len({ids for _, ids in got}) == len(got) == 5
        each = [sorted((s for s, _ in all_ways(pieces, w)), reverse=True)[:5] for w in words]
        best = sorted(map(sum, itertools.product(*each)), reverse=True)[:5]
        assert np.allclose([s for s, _ in got], best)


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS + TEXTS[3:5])], "doc_id long, text string, rank int")
    out = segment_documents(docs, MODEL).withColumn("back", decoded(F.col("ids"), MODEL)).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r["rank"], -r["score"], tuple(r["ids"]), r["back"]) for r in out if r["doc_id"] == i)
        assert own and all(back == (text or "") for *_, back in own), text
        assert [r for r, *_ in own] == list(range(1, len(own) + 1)) and len({ids for _, _, ids, _ in own}) == len(own)
        assert [s for _, s, *_ in own] == sorted(s for _, s, *_ in own)
    assert segment_documents(docs.where("false"), MODEL).count() == 0
