"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes, with the counts
of what followed them in its sample. A text's code length in a language is
what an arithmetic coder with these frozen counts would need: a byte is coded
in the longest context known there, or escapes to the next shorter one. The
language with the shortest code is the text's.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.sources.scratch import ensure_checkpoints


ORDER = 4  # bytes of the longest context
START = b"\n" * ORDER  # stands before every text
UNKNOWN = "und"
BYTES_PER_BLOCK = 1 << 20
BYTES_PER_LOAD = 1 << 26  # of text, gathered before the models of all groups are read in turn
BLOCK = 128  # neighbouring characters that count as one script
GROUP = 8  # languages of one model; its tables have a column for each
RESULT = "struct<lang:string,score:double,bits_per_byte:double,foreign:boolean>"


def suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """For every position, the ``length`` bytes that end there, packed into one number."""
    packed = data.astype(np.uint64)
    for back in range(1, length):
        packed[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    return packed


class ByteTable:
    """Rows of numbers by packed bytes: a hash table in flat arrays, looked up for many keys at once."""

    EMPTY = np.uint64(2**64 - 1)

    def __init__(self, keys: np.ndarray, rows: np.ndarray) -> None:
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, self.EMPTY)
        self.rows = np.zeros((1 << self.bits, rows.shape[1]), np.float32)
        left, slots = np.arange(len(keys)), self.slots(keys)
        while len(left):
            free = self.keys[slots] == self.EMPTY
            self.keys[slots[free]] = keys[left[free]]
            placed = self.keys[slots] == keys[left]
            self.rows[slots[placed]] = rows[left[placed]]
            left, slots = left[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        slots = self.slots(keys)
        there = self.keys[slots]
        found = np.where(there == keys, slots, -1)
        left = np.flatnonzero((there != keys) & (there != self.EMPTY))
        while len(left):
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[left]]
            hit = there == keys[left]
            found[left[hit]] = slots[left[hit]]
            left = left[~hit & (there != self.EMPTY)]
        return found


class LanguageModel:
    """Code lengths of bytes after contexts, for some languages side by side."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        self.languages = sorted(samples)
        self.known: list[tuple[ByteTable, ByteTable]] = []  # by length: code lengths, and costs of an escape
        if not samples:
            return
        data = [np.frombuffer(b"".join(START + text.encode() for text in samples[l]), np.uint8) for l in self.languages]
        real = [np.concatenate([np.arange(ORDER, ORDER + len(text.encode())) + before for text, before in zip(
            samples[l], np.cumsum([0, *(len(text.encode()) + ORDER for text in samples[l])]))] or [np.array([], int)])
            for l in self.languages]
        # With no context, every byte has a code: unseen ones share an escape.
        self.single = np.zeros((256, len(data)), np.float32)
        for l, (bytes_, at) in enumerate(zip(data, real)):
            n = np.bincount(bytes_[at], minlength=256)
            seen, total = (n > 0).sum(), n.sum() + (n > 0).sum()
            self.single[:, l] = -np.log2(np.where(n > 0, n, max(seen, 1) / max(1, 256 - seen)) / max(total, 1))
        for length in range(2, ORDER + 2):
            counted = [np.unique(suffixes(bytes_, length)[at], return_counts=True) for bytes_, at in zip(data, real)]
            self.known.append(self._level(length, counted))

    def _level(self, length: int, counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[ByteTable, ByteTable]:
        keys = np.unique(np.concatenate([k for k, _ in counted]))
        contexts = np.unique(keys >> np.uint64(8))
        # Cutting the first byte leaves what the next shorter context has to code.
        codes = self._codes(keys & np.uint64((1 << 8 * (length - 1)) - 1), length - 1)
        escapes = np.zeros((len(contexts), len(counted)), np.float32)
        for l, (own, n) in enumerate(counted):
            if not len(own):
                continue
            context, first = np.unique(own >> np.uint64(8), return_index=True)
            distinct = np.diff(np.append(first, len(own)))
            total = np.add.reduceat(n, first) + distinct
            escapes[np.searchsorted(contexts, context), l] = -np.log2(distinct / total)
            codes[:, l] += escapes[np.searchsorted(contexts, keys >> np.uint64(8)), l]
            codes[np.searchsorted(keys, own), l] = -np.log2(n / np.repeat(total, distinct))
        return ByteTable(keys, codes), ByteTable(contexts, escapes)

    def _codes(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Code length of each key's last byte after the bytes before it, per language."""
        if length == 1:
            return self.single[keys.astype(np.int64)]
        codes, escapes = self.known[length - 2]
        found = codes.find(keys)
        out = codes.rows[found]
        missed = np.flatnonzero(found < 0)
        if len(missed):
            rest = keys[missed]
            shorter = self._codes(rest & np.uint64((1 << 8 * (length - 1)) - 1), length - 1)
            context = escapes.find(rest >> np.uint64(8))
            out[missed] = shorter + np.where(context[:, None] >= 0, escapes.rows[context], 0)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        block, owners, size = [], [], 0

        def add_up() -> None:
            data = np.frombuffer(b"".join(block), np.uint8)
            ends = np.cumsum([len(b) for b in block])
            codes = np.concatenate([np.zeros((1, total.shape[1])), np.cumsum(
                self._codes(suffixes(data, ORDER + 1), ORDER + 1), axis=0, dtype=np.float64)])
            begins = ends - [len(b) - ORDER for b in block]
            np.add.at(total, owners, codes[ends] - codes[begins])

        for owner, text in enumerate(texts):
            padded = START + text
            for start in range(0, len(text), BYTES_PER_BLOCK):
                block.append(padded[start:start + BYTES_PER_BLOCK + ORDER])
                owners.append(owner)
                size += len(block[-1])
                if size >= BYTES_PER_BLOCK:
                    add_up()
                    block, owners, size = [], [], 0
        if block:
            add_up()
        return total


def letter_blocks(texts: list[str]) -> set[int]:
    """The blocks of characters that the texts' letters come from, without those of a stray quotation."""
    blocks = Counter()
    for c, n in Counter(chain.from_iterable(texts)).items():
        if c.isalpha():
            blocks[ord(c) // BLOCK] += n
    return {block for block, n in blocks.items() if 1000 * n >= blocks.total()}


class LanguageIdentifier:
    """Models of all languages, in groups of which a worker holds one at a time."""

    def __init__(self, languages: list[str], models: list[Broadcast[LanguageModel]], blocks: set[int]) -> None:
        self.languages, self.models, self.blocks = languages, models, blocks

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language of all groups."""
        bits = []
        for model in self.models:
            bits.append(model.value.code_lengths(texts))
            if len(self.models) > 1 and getattr(model, "_path", None):
                del model._value  # read again from its file for the next texts
        return np.concatenate(bits, axis=1)

    def foreign(self, text: str) -> bool:
        """Whether more than a twentieth of the letters are of scripts that no learned language uses."""
        if {ord(c) // BLOCK for c in {*text}} <= self.blocks:
            return False
        letters = {c: n for c, n in Counter(text).items() if c.isalpha()}
        return 20 * sum(n for c, n in letters.items() if ord(c) // BLOCK not in self.blocks) > sum(letters.values())

    def identify(self, text: Column) -> Column:
        """Language, score and bits per byte of every whole text, as a struct.

        The score is the language's share when all languages are weighted by
        the chance they give the text. Texts that are null or have no letter
        are ``und`` with score 0, and so is any text if no language was learned.
        ``foreign`` marks texts with letters of scripts that no learned language
        uses: their code lengths say nothing about them.
        """
        def gathered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            waiting = []
            for batch in batches:
                waiting.append(batch)
                if len(self.models) < 2 or sum(b.nbytes for b in waiting) >= BYTES_PER_LOAD:
                    yield pa.concat_arrays(waiting)
                    waiting = []
            if waiting:
                yield pa.concat_arrays(waiting)

        def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in gathered(batches):
                texts = [value or "" for value in batch.to_pylist()]
                letters = [any(map(str.isalpha, text)) for text in texts]
                foreign = [some and self.foreign(text) for text, some in zip(texts, letters)]
                usable = np.array(letters, bool) & bool(self.languages)
                raw = [text.encode() if use else b"" for text, use in zip(texts, usable)]
                del texts
                bits = self.code_lengths(raw) if self.languages else np.zeros((len(raw), 1))
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(raw)), best]
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                names = np.array([*self.languages, UNKNOWN], object)[np.where(usable, best, -1)]
                yield pa.StructArray.from_arrays(
                    [pa.array(names, pa.string()), pa.array(np.where(usable, score, 0.0)),
                     pa.array(least / np.maximum(1, [len(r) for r in raw])), pa.array(foreign, pa.bool_())],
                    ["lang", "score", "bits_per_byte", "foreign"])

        return F.arrow_udf(identified, RESULT)(text)


def train_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    per_language: int = 600, sample_bytes: int = 2_400_000,
) -> LanguageIdentifier:
    """Learn every language from whole documents of it, drawn by a hash.

    A language's sample has about ``per_language`` documents, or fewer where
    they are long, so that it stays within ``sample_bytes``; it has one at least.
    Rows without a text or language, or whose language is ``und``, teach nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        (F.col("lang") != UNKNOWN) & (F.col("text") != "")).withColumn("size", F.octet_length("text").cast("long"))
    rows = rows.withColumn("place", F.pmod(F.xxhash64("id", "text", F.lit("language")), F.lit(1 << 40)))
    sizes = rows.groupBy("lang").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.min(F.struct("size", "place")).alias("shortest")).collect()
    if not sizes:
        return LanguageIdentifier([], [], set())
    shares = spark.createDataFrame(
        [(r["lang"], min(per_language / r["n"], sample_bytes / r["total"]), r["shortest"]["place"]) for r in sizes],
        "lang string, share double, shortest long")
    drawn = (F.col("place") / (1 << 40) < F.col("share")) & (F.col("size") <= sample_bytes)
    some = rows.join(F.broadcast(shares), "lang").where(drawn | (F.col("place") == F.col("shortest"))).select(
        "lang", "place", "size", "text").distinct()
    languages = sorted(r["lang"] for r in sizes)
    if len(languages) > GROUP:
        ensure_checkpoints(spark)
        some = some.checkpoint()
    models, blocks = [], set()
    for start in range(0, len(languages), GROUP):
        group = languages[start:start + GROUP]
        samples: dict[str, list[str]] = {language: [] for language in group}
        filled = dict.fromkeys(group, 0)
        for row in sorted(some.where(F.col("lang").isin(group)).collect()):
            if not filled[row["lang"]] or filled[row["lang"]] + row["size"] <= sample_bytes:
                samples[row["lang"]].append(row["text"])
                filled[row["lang"]] += row["size"]
        blocks |= set().union(*map(letter_blocks, samples.values()))
        models.append(spark.sparkContext.broadcast(LanguageModel(samples)))
    return LanguageIdentifier(languages, models, blocks)
