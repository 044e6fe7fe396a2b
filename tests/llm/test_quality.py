"""Quality ledger against a plain computation on texts built here."""

from __future__ import annotations

import random
import re

from rosterflow.llm import quality


def plain(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}


def texts() -> list:
    rng = random.Random(2)
    made = [None, "", " \n\t", "one", "  x　y", "a " * 8, "a " * 9, "a\r\na\r\na", " lead # *\x0b\x0c<b>|&%$ end "]
    for _ in range(60):
        line = " ".join(rng.choices(["ä", "bb", "c#", "dd,"], k=rng.randrange(14)))
        made.append("\n".join(rng.choices([line, "other words here", "", " "], k=rng.randrange(9))))
    return made + [made[-1], "long text with many words " + " ".join(map(str, range(50_000)))]


def test_measurements(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(made)], "doc_id long, text string, n_words int, words string")
    rows = quality.quality_ledger(docs).collect()
    assert len(rows) == len(made)
    for r in rows:
        text = made[r["doc_id"]]
        if text is None or len(text) < 10_000:
            assert {k: r[k] for k in plain(text)} == plain(text), repr(text)
        else:
            assert r["n_words"] == 50_005 and r["n_repeat_words"] == 0


def test_policies_and_ablations_agree_with_the_bits(spark):
    few, repeats, symbols = (quality.rule_mask(n) for n in ("few_words", "repeated_windows", "symbols"))
    ledger = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (repeats,), (few,)], "failed_rules long")
    assert [r["kept"] for r in quality.apply_policy(ledger, 1).collect()] == [True, False, False, True, False, False]
    got = {r["rule"]: (r["removed"], r["removed_alone"]) for r in quality.ablations(ledger, 2).collect()}
    assert got["few_words"] == (3, 2) and got["symbols"] == (2, 1) and got["repeated_windows"] == (1, 1)
    assert got["word_length"] == (0, 0)


def test_empty_table(spark):
    assert quality.quality_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
