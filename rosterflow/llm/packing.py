"""Packing tokenized documents into training sequences of balanced attention cost.

A sequence's cost is the sum over its pieces of a linear part (projections and
feed-forward layers) and a quadratic part (attention, which stays inside a
piece). Pieces go, longest first, to the cheapest sequence that still has
room, so that sequences of one batch take about the same time to train on.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space too long for the pattern's look-ahead. Each is one word
#: of it, but for the last character, which goes with what follows.
MANY = 100_000
LONG_BLANK = re.compile(rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{MANY},}}(?=[^\S\x1c-\x1f]|\Z|{re.escape(END_OF_TEXT)}))")

#: Documents whose tails are packed together; bounds a task's memory.
TAILS_PER_GROUP = 4096
ROWS_PER_BATCH = 2048


@lru_cache(maxsize=4)
def byte_pair_encoding(ranks_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks; its one special token has the next id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(ranks_file: str, text: str | None) -> list[int]:
    """Token ids of a whole text; the special token's name in a text is that token."""
    words = byte_pair_encoding(ranks_file)
    if not text or len(text) < MANY:
        return words.encode(text or "", allowed_special="all")
    encodings = words, byte_pair_encoding(ranks_file, r"\s+")
    return [token for i, part in enumerate(LONG_BLANK.split(text)) for token in encodings[i % 2].encode(part, allowed_special="all")]


def balance(lengths: np.ndarray, capacity: int, cost: Callable) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of 1 to ``capacity`` tokens into as few sequences as their sum allows.

    Returns (piece, start in it, length, sequence, offset there). Each piece,
    longest first, goes whole to the cheapest sequence with room for it. Where
    none has, it is cut: the emptiest sequence is filled and the rest placed on.
    """
    sequences = -(-int(lengths.sum()) // capacity)
    room, spent, placed = np.full(sequences, capacity), np.zeros(sequences), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            into = int(np.where(fits, spent, np.inf).argmin()) if fits.any() else int(room.argmax())
            taken = min(left, int(room[into]))
            placed.append((piece, start, taken, into, capacity - int(room[into])))
            room[into] -= taken
            spent[into] += cost(taken)
            start, left = start + taken, left - taken
    return placed


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    linear_cost: float = 1.0,
    quadratic_cost: float = 1 / 1024,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``cost``,
    the piece's share of its sequence's cost. Every token lies in one piece.

    Each task packs the documents it reads, so no text is shuffled; a run over
    the same input splits gives the same sequences. Whole multiples of
    ``capacity`` are sequences of their own; the tails are balanced in groups,
    each leaving less than one sequence of padding.

    A null or empty text is a document of the end token alone. Repeated ids
    and texts are packed as separate documents, null ids are kept, other
    columns are ignored, and an empty table gives no rows.
    """
    id_type = docs.schema[id_column].dataType

    def cost(tokens: int) -> float:
        return linear_cost * tokens + quadratic_cost * tokens * tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 32
        tails, rows = [], []

        def pack_tails() -> int:
            lengths = np.array([len(ids) for _, _, ids, _ in tails])
            last = next_sequence
            for piece, start, length, sequence, offset in balance(lengths, capacity, cost):
                doc, before, ids, total = tails[piece]
                last = max(last, next_sequence + sequence)
                rows.append((doc, before + start, length, ids[start:start + length].tobytes(), total,
                             next_sequence + sequence, offset, cost(length)))
            tails.clear()
            return last + 1

        def full_batches(least: int) -> Iterator[pa.RecordBatch]:
            while len(rows) > least:
                some = rows[:ROWS_PER_BATCH]
                del rows[:ROWS_PER_BATCH]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*some), kinds)], names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                     pa.int64(), pa.float64()]
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc, ids = doc.as_py(), np.array([*encode(ranks_file, text.as_py()), end_id], "<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, ids[start:start + capacity].tobytes(), len(ids),
                                 next_sequence, 0, cost(capacity)))
                    next_sequence += 1
                if whole < len(ids):
                    tails.append((doc, whole, ids[whole:].copy(), len(ids)))
                if len(tails) == TAILS_PER_GROUP:
                    next_sequence = pack_tails()
                yield from full_batches(ROWS_PER_BATCH)
        if tails:
            pack_tails()
        yield from full_batches(0)

    schema = T.StructType([T.StructField(id_column, id_type)]).add("start", "long").add("length", "long").add(
        "ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long").add("cost", "double")
    names = schema.names
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, schema)
