"""The best segmentations of texts into the pieces of a SentencePiece vocabulary.

A forward Viterbi pass gives, for every place in a text, the best score of what
lies before it. A backward A* search that takes these scores as its estimate of
what is left never strays: it finds the segmentations in order of their score.

No piece reaches over the start of a word, so a text's lattice falls apart
into words. The pass runs over the different words of many texts at once; the
search runs only on the words whose second-best segmentation costs least, as no
other word can differ among the text's best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.llm.language import ByteTable

SPACE = "▁"
LONG_WORD = 48  # longer words are passed through one by one
WORDS_REMEMBERED = 400_000
PIECES_PER_BATCH = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Pieces:
    """The lattice of a vocabulary: scores of pieces, and bytes for characters it lacks."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        numbers = [i for i in range(model.get_piece_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.model = model
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in numbers}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("a piece of this vocabulary reaches over the start of a word")
        self.longest = max(map(len, self.pieces))
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.missing = min(s for _, s in self.pieces.values() if s > -1e8) - 10
        # ASCII characters are bytes themselves, so those without a piece have one in their byte.
        self.pieces |= {chr(b): (self.byte[b], self.missing) for b in range(128) if chr(b) not in self.pieces}
        self.best: dict[str, tuple[bytes, float, float]] = {}  # ids, score, cost of the second best
        self.several = lru_cache(maxsize=100_000)(self.search)
        texts = list(self.pieces)
        length = np.array(list(map(len, texts)))
        starts = np.cumsum(length) - length
        hashes = self.hashes(*self.sums("".join(texts)), starts, starts + length)
        self.table = ByteTable(hashes, np.array(list(self.pieces.values()), np.float64))

    @staticmethod
    def sums(text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        inverse = pow(int(BASE), -1, 1 << 64)
        return (np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(int(BASE), len(codes)), dtype=np.uint64)]),
                powers(inverse, len(codes) + 1))

    @staticmethod
    def hashes(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each stretch of a text that depends on its characters only."""
        return (sums[ends] - sums[starts]) * inverse[starts]

    def search(self, word: str, count: int) -> list[tuple[float, bytes]]:
        """Up to ``count`` segmentations of a word, best first, as scores and ids.

        From each place only the ``count`` best steps can matter. Among equal
        estimates the search goes on from the place nearest to its goal, so
        that a long word with many equal segmentations takes no longer.
        """
        size = len(word)
        ahead, steps = [0.0], [[]]
        for end in range(1, size + 1):
            reached = []
            for start in range(max(0, end - self.longest), end):
                number, score = self.pieces.get(word[start:end], (None, None))
                if number is None and end - start == 1:
                    number, score = -1, self.missing
                if number is not None:
                    reached.append((ahead[start] + score, start, number, score))
            reached.sort(reverse=True)
            steps.append(reached[:count])
            ahead.append(reached[0][0])
        found, order, heap = [], 0, [(0.0, size, 0, 0.0, None)]
        while heap and len(found) < count:
            _, place, _, behind, path = heappop(heap)
            if place == 0:
                ids = []
                while path:
                    at, number, path = path
                    ids += [number] if number >= 0 else [self.byte[b] for b in word[at].encode()]
                found.append((behind, np.array(ids, np.int32).tobytes()))
            for estimate, start, number, score in steps[place]:
                order += 1
                heappush(heap, (-round(behind + estimate, 6), start, order, behind + score, (start, number, path)))
        return sorted(found, key=lambda some: -some[0])

    def learn(self, words: list[str]) -> None:
        """Remember each word's best segmentation, and what its second best costs."""
        short = sorted((w for w in words if len(w) <= LONG_WORD), key=len, reverse=True)
        text = "".join(short)
        lengths = np.array(list(map(len, short)), np.int64)
        begins = np.cumsum(lengths) - lengths
        slots = np.full((self.longest + 1, len(text)), -1, np.int32)  # by size and start, the piece that stands there
        if text:
            sums, inverse = self.sums(text)
            for size in range(1, min(self.longest, len(text)) + 1):
                places = len(text) - size + 1
                slots[size, :places] = self.table.find((sums[size:] - sums[:places]) * inverse[:places])
        width = int(lengths.max(initial=0)) + 1
        first, second = np.full((2, len(short), width), -np.inf)
        first[:, 0] = 0
        steps, numbers = np.zeros((2, len(short), width), np.int32)
        odd = np.zeros(len(short), bool)
        for end in range(1, width):
            n = int(np.searchsorted(-lengths, -end, side="right"))
            one, two = np.full((2, n), -np.inf)
            for size in range(1, min(end, self.longest) + 1):
                piece = slots[size][begins[:n] + end - size]
                if size == 1:
                    odd[:n] |= piece < 0
                at = np.flatnonzero(piece >= 0)
                number, score = self.table.rows[piece[at]].astype(np.float64).T
                better, other = first[at, end - size] + score, second[at, end - size] + score
                wins = better > one[at]
                two[at] = np.maximum(np.where(wins, one[at], better), np.maximum(two[at], other))
                up = at[wins]
                one[up], steps[up, end], numbers[up, end] = better[wins], size, number[wins]
            first[:n, end], second[:n, end] = one, two
        rows = np.arange(len(short))
        place, ids, used = lengths.copy(), np.zeros((len(short), width), np.int32), np.zeros(len(short), np.int64)
        while (left := (place > 0) & ~odd).any():
            used[left] += 1
            ids[rows[left], width - used[left]] = numbers[rows[left], place[left]]
            place[left] -= steps[rows[left], place[left]]
        score = np.where(odd, 0.0, first[rows, lengths])
        cost = score - second[rows, lengths]
        for word, row, n, s, c, strange in zip(short, ids, used.tolist(), score.tolist(), cost.tolist(), odd.tolist()):
            if not strange:
                self.best[word] = (row[width - n:].tobytes(), s, c)
        # Characters outside the vocabulary are rare and take the plain way, as do long words.
        for word in [w for w, strange in zip(short, odd) if strange] + [w for w in words if len(w) > LONG_WORD]:
            found = self.search(word, 2)
            self.best[word] = (found[0][1], found[0][0], found[0][0] - found[1][0] if len(found) > 1 else np.inf)

    def segment(self, words: list[str], count: int) -> list[tuple[float, bytes]]:
        """Up to ``count`` segmentations of a text's words, best first."""
        known = [self.best[word] for word in words]
        total = sum(score for _, score, _ in known)
        cheapest = nsmallest(count - 1, ((cost, i) for i, (_, _, cost) in enumerate(known) if cost < np.inf))
        # Only these words can differ; the stretches between them are put together once for all results.
        parts, start = [ids for ids, _, _ in known], 0
        plans: list[tuple[float, tuple[bytes, ...]]] = [(0.0, ())]
        for i in sorted(i for _, i in cheapest):
            same, others = b"".join(parts[start:i]), self.several(words[i], count)
            plans = nsmallest(count, [(lost + others[0][0] - score, before + (same, ids))
                                      for lost, before in plans for score, ids in others])
            start = i + 1
        rest = b"".join(parts[start:])
        return [(total - lost, b"".join((*before, rest))) for lost, before in plans]


@lru_cache(maxsize=2)
def pieces_of(model_file: str) -> Pieces:
    """One lattice per Python worker; it remembers the words it has seen."""
    return Pieces(model_file)


def segment_documents(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", count: int = 3
) -> DataFrame:
    """The ``count`` best segmentations of every whole text.

    Returns the id, ``rank`` (from 1), ``score`` (the sum of the pieces'
    scores) and ``ids``. Segmentations differ in their pieces, and equal scores
    may come in either order. Characters the vocabulary lacks become bytes.

    A null or empty text has one segmentation, without pieces; a short text may
    have fewer than asked for. Repeated rows and null ids are kept, other
    columns are ignored, and an empty table gives no rows.
    """
    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_file)
        split = re.compile(f"{SPACE}+[^{SPACE}]*").findall
        for batch in batches:
            owners, ranks, scores, ids = [], [], [], []
            start = size = 0
            texts = batch.column(1)
            while start < len(texts):
                block, characters = [], 0
                while start + len(block) < len(texts) and characters < PIECES_PER_BATCH:
                    text = texts[start + len(block)].as_py()
                    characters += len(text or "")
                    block.append(split(SPACE + text.replace(" ", SPACE)) if text else [])
                if len(pieces.best) > WORDS_REMEMBERED:
                    pieces.best.clear()
                pieces.learn(list(set().union(*block).difference(pieces.best)))
                for i, words in enumerate(block, start):
                    for rank, (score, found) in enumerate(pieces.segment(words, count), 1):
                        owners.append(i)
                        ranks.append(rank)
                        scores.append(score)
                        ids.append(found)
                        size += len(found) // 4
                start += len(block)
                if size >= PIECES_PER_BATCH or start == len(texts):
                    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(ranks, pa.int32()), pa.array(scores, pa.float64()),
                         pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                        [id_column, "rank", "score", "ids"])
                    owners, ranks, scores, ids, size = [], [], [], [], 0

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType)]).add("rank", T.IntegerType()).add(
        "score", T.DoubleType()).add("ids", T.ArrayType(T.IntegerType()))
    return docs.select(id_column, text_column).mapInArrow(segmented, schema)


def decoded(ids: Column, model_file: str) -> Column:
    """The text of a column of piece ids; null stays null."""
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = pieces_of(model_file).model
        for batch in batches:
            yield pa.array([None if row is None else model.decode(row) for row in batch.to_pylist()], pa.string())

    return F.arrow_udf(joined, "string")(ids)
