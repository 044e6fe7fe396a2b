"""Document quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger holds what was measured
and one bit per failed rule; policies are masks over those bits, so a new
policy, or the question what one rule alone removes, needs no text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules by bit, each a condition under which a document fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

#: Which rules each version of the policy applies.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "repeated_lines", "word_length"),
}
WINDOW = 8


def rule_mask(*names: str) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in names)


def failed(mask: int, bits: str = "failed_rules") -> Column:
    """Whether a document fails any rule of the mask."""
    return F.col(bits).bitwiseAND(F.lit(mask)) != 0


def quality_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text and record which rules it fails.

    Returns the id, ``n_words`` (runs of characters other than ASCII white
    space), ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of these, equal to an earlier one), ``n_repeat_words``
    (words inside a window of eight words that occurs more than once in the
    text) and ``failed_rules``, the failure bits in the order of ``RULES``.

    A null or empty text has no words and is measured as zero throughout.
    Repeated rows and null ids are measured like any other, other columns are
    ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(
        F.col(id_column).alias("id"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    hashed = words.select(
        "id", "n_symbols", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    # The last seven windows would run past the end and are left out.
    windows = hashed.withColumn("windows", F.expr(f"""
        transform(slice(hashes, 1, greatest(n_words - {WINDOW - 1}, 0)),
                  (h, i) -> xxhash64(h, {", ".join(f"get(hashes, i + {k})" for k in range(1, WINDOW))}))"""))
    # Equal windows stand together once sorted; most texts have none.
    ordered = windows.withColumn("ordered", F.expr("""
        CASE WHEN size(array_distinct(windows)) < size(windows)
             THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END"""))
    starts = ordered.withColumn("starts", F.expr("""
        sort_array(transform(filter(ordered, (w, k) -> w.h <=> get(ordered, k - 1).h OR w.h <=> get(ordered, k + 1).h),
                             w -> w.i))"""))
    measured = starts.withColumn("n_repeat_words", F.expr(f"""
        coalesce(aggregate(starts, struct(0 AS words, 0 AS end),
                           (a, s) -> struct(a.words + s + {WINDOW} - greatest(s, a.end) AS words, s + {WINDOW} AS end),
                           a -> a.words), 0)"""))
    bits = " + ".join(f"CASE WHEN {rule} THEN {1 << bit} ELSE 0 END" for bit, rule in enumerate(RULES.values()))
    longs = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    return measured.select(
        F.col("id").alias(id_column), *[F.col(c).cast("long") for c in longs], F.expr(bits).cast("long").alias("failed_rules"))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """The ledger with ``kept``: whether a document passes every rule of one policy."""
    return ledger.withColumn("kept", ~failed(rule_mask(*POLICIES[version])))


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy removes, and removes alone.

    Returns one row per rule: ``rule``, ``removed`` (documents that fail it)
    and ``removed_alone`` (those that the policy would keep without it). The
    documents are first counted by their failure bits, so at most one row per
    combination of rules is compared.
    """
    mask = rule_mask(*POLICIES[version])
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask(name)).alias("bit")) for name in POLICIES[version]])
    return counts.select("bits", "count", F.inline(rules)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("removed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("removed_alone"))
