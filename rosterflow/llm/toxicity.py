"""Toxic spans tagged by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words and word
beginnings that toxic documents share and clean ones lack give each token a
strength of association, and by it the tokens of labelled documents are
labelled. The field learns from these how far each strength can be trusted and
how toxic words follow one another. Its marginals, from the forward-backward
recursion, give a document's score and the offsets of what offends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.sources.scratch import ensure_checkpoints


CHAIN = 128  # words; longer texts are tagged in several chains
TOKENS_PER_BLOCK = 400_000
STRENGTHS = np.arange(1.0, 8.0)  # borders between the levels a token's association is sorted into
TOXIC_STRENGTH = 3.0  # from here on, a token of a toxic document is labelled toxic
WORDS_REMEMBERED = 500_000
RESULT = "struct<score:double,spans:array<struct<start:bigint,end:bigint>>>"


def features(word: str) -> list[str]:
    """A word without case and outer punctuation, and its beginnings of three to six letters."""
    core = re.sub(r"^[\W_]+|[\W_]+$", "", word.lower())
    return [core, *(f"{core[:k]}*" for k in (3, 4, 5, 6) if len(core) >= k)] if core else []


def association(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """How much likelier a word of a toxic text has each feature than one of a clean text, as log odds.

    Two clean occurrences are added to what was counted, so that a few toxic
    ones prove little. Features of fewer than three toxic texts are left out,
    as are weak ones.
    """
    words, spread = (Counter(), Counter()), Counter()
    for text, t in zip(texts, toxic.tolist()):
        own = text.split()
        words[t].update(own)
        if t:
            spread.update({f for word in {*own} for f in features(word)})
    counts = Counter(), Counter()
    for t in (1, 0):
        for word, n in words[t].items():
            for f in features(word):
                if spread[f] >= 3:
                    counts[t][f] += n
    base = np.log((words[0].total() + 1) / (words[1].total() + 1))
    odds = {f: float(np.log(n / (counts[0][f] + 2)) + base) for f, n in counts[1].items()}
    return {f: x for f, x in odds.items() if x >= STRENGTHS[0]}


def chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the chains of texts that lie one after another, longest first."""
    per_text = -(-lengths // CHAIN)
    text = np.repeat(np.arange(len(lengths)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = (np.cumsum(lengths) - lengths)[text] + nth * CHAIN
    sizes = np.minimum(lengths[text] - nth * CHAIN, CHAIN)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order]


def forward_backward(odds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each token is toxic, and the expected number of moves between the two states.

    ``odds`` is how much likelier a token's level makes the toxic state,
    ``moves`` the weight of going from one state to another.
    """
    before, after, expected = np.zeros(len(odds)), np.zeros(len(odds)), np.zeros((2, 2))
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes.max(initial=0)))]
    toxic = np.full(len(starts), 0.5)
    for t, n in enumerate(active):
        at, p = starts[:n] + t, toxic[:n]
        up = odds[at] if t == 0 else odds[at] * ((1 - p) * moves[0, 1] + p * moves[1, 1])
        down = 1.0 if t == 0 else (1 - p) * moves[0, 0] + p * moves[1, 0]
        before[at] = toxic[:n] = up / (up + down)
    rest = np.full(len(starts), 0.5)
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        if t + 1 < len(active):
            n = active[t + 1]
            up, down, p = odds[at[:n] + 1] * rest[:n], 1 - rest[:n], before[at[:n]]
            pairs = [[(1 - p) * moves[0, 0] * down, (1 - p) * moves[0, 1] * up],
                     [p * moves[1, 0] * down, p * moves[1, 1] * up]]
            total = pairs[0][0] + pairs[0][1] + pairs[1][0] + pairs[1][1]
            expected += [[(x / total).sum() for x in row] for row in pairs]
            clean, bad = moves[0, 0] * down + moves[0, 1] * up, moves[1, 0] * down + moves[1, 1] * up
            rest[:n] = bad / (clean + bad)
        p, q = before[at], rest[:active[t]]
        after[at] = p * q / (p * q + (1 - p) * (1 - q))
    return after, expected


class ToxicityTagger:
    """A trained tagger; ``score`` applies it to a text column."""

    def __init__(self, texts: list[str], toxic: list[int], share: float | None = None, steps: int = 150) -> None:
        """Learn from whole texts and their labels: associations from two thirds, all else from the rest.

        ``share`` is how many of all documents are toxic, where the sample's own share differs. With no toxic or no clean text to learn from, every score is 0.
        """
        labels = np.array(toxic, dtype=bool)
        third = np.zeros(len(labels), dtype=bool)
        for kind in (True, False):
            third[np.flatnonzero(labels == kind)[::3]] = True
        self.lexicon: dict[str, float] = {}
        self.level_odds, self.moves = np.zeros(len(STRENGTHS) + 1), np.ones((2, 2))
        self.calibration = np.array([-50.0, 0.0, 0.0])
        self.known: dict[str, int] = {}
        if labels.all() or not labels.any() or labels[third].all() or not labels[third].any():
            return
        self.lexicon = association([t for t, x in zip(texts, third) if not x], labels[~third])
        rest, answers = [t for t, x in zip(texts, third) if x], labels[third]
        levels, lengths = self.levels(rest)
        self._learn_field(levels, lengths, answers, steps)
        evidence = self.evidence(self.tag(levels, lengths), lengths)
        self._calibrate(evidence, answers)
        if share:
            self.calibration[0] += np.log(share / (1 - share)) - np.log(answers.mean() / (1 - answers.mean()))

    def levels(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The level of every word's strongest association, and the texts' lengths in words."""
        known, levels, lengths = self.known, bytearray(), []
        for text in texts:
            words = text.split()
            for word in {*words}.difference(known):
                strongest = max((self.lexicon.get(f, 0.0) for f in features(word)), default=0.0)
                known[word] = int(np.searchsorted(STRENGTHS, strongest, side="right")) if strongest else 0
            levels += bytes(map(known.__getitem__, words))
            lengths.append(len(words))
            if len(known) > WORDS_REMEMBERED:
                known.clear()
        return np.frombuffer(levels, np.uint8), np.array(lengths, dtype=np.int64)

    def tag(self, levels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Chance that each word is toxic."""
        return forward_backward(np.exp(self.level_odds)[levels], *chains(lengths), np.exp(self.moves))[0]

    def _learn_field(self, levels: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Climb the conditional likelihood of the labelled tokens: observed less expected counts."""
        truth = np.repeat(labels, lengths) & (levels >= np.searchsorted(STRENGTHS, TOXIC_STRENGTH, side="right"))
        starts, sizes = chains(lengths)
        seen = np.bincount(levels, truth, len(self.level_odds))
        inner = np.ones(len(levels), dtype=bool)
        inner[starts] = False
        later = np.flatnonzero(inner)
        observed = np.bincount(2 * truth[later - 1] + truth[later], minlength=4).reshape(2, 2)
        total = np.bincount(levels, minlength=len(self.level_odds)) + 1.0
        self.level_odds, self.moves = np.where(np.arange(len(total)) > 2, 1.0, -3.0), np.zeros((2, 2))
        for _ in range(steps):
            chance, expected = forward_backward(np.exp(self.level_odds)[levels], starts, sizes, np.exp(self.moves))
            made = np.bincount(levels, chance, len(total))
            # Steps are scaled by each count's own size, so rare levels learn as fast as common ones.
            self.level_odds += np.clip((seen - made + 0.1) / (np.minimum(seen, total - seen) + made * (1 - made / total) + 1), -1, 1)
            self.level_odds = np.clip(self.level_odds, -12, 12)
            self.moves += np.clip((observed - expected) / (observed + expected + 10), -0.5, 0.5)
            self.moves = np.clip(self.moves - self.moves[0, 0], -4, 4)

    @staticmethod
    def evidence(chance: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Per text: 1, the log of its expected toxic words, and the log of their share of its words."""
        total, ends = np.concatenate([[0.0], np.cumsum(chance)]), np.cumsum(lengths)
        expected = np.maximum(total[ends] - total[ends - lengths], 0)
        return np.stack([np.ones(len(lengths)), np.log(expected + 0.1), np.log(expected / np.maximum(lengths, 1) + 0.001)], axis=1)

    def _calibrate(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Penalized logistic regression from evidence to label, by damped Newton steps."""
        weights, penalty = np.zeros(evidence.shape[1]), np.diag([0.01, 0.2, 0.2])
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
            curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + penalty
            weights = weights + 0.5 * np.linalg.solve(curve, evidence.T @ (labels - p) - penalty @ weights)
        self.calibration = weights

    def scored(self, texts: list[str]) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Score and offending character offsets of each text."""
        levels, lengths = self.levels(texts)
        chance = self.tag(levels, lengths)
        scores = 1 / (1 + np.exp(-np.clip(self.evidence(chance, lengths) @ self.calibration, -50, 50)))
        ends = np.cumsum(lengths)
        offending = np.add.reduceat(np.append(chance > 0.5, False), np.minimum(ends - lengths, len(chance))) * (lengths > 0)
        for text, score, end, length, bad in zip(texts, scores.tolist(), ends, lengths, offending):
            spans: list[tuple[int, int]] = []
            if bad:
                last = -2
                for i, (word, p) in enumerate(zip(re.finditer(r"\S+", text), chance[end - length:end])):
                    if p > 0.5:
                        begun = spans.pop()[0] if last == i - 1 else word.start()
                        spans.append((begun, word.end()))
                        last = i
            yield score, spans

    def score(self, text: Column) -> Column:
        """Score from 0 to 1 and toxic spans of every whole text, as a struct.

        Neighbouring toxic words share a span; offsets count characters, the
        end exclusive. Null, empty and blank texts have no spans and get the
        score of a text without evidence.
        """
        def tagged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
            for batch in batches:
                rows, block, size = [], [], 0
                for value in batch:
                    block.append(value.as_py() or "")
                    size += len(block[-1]) // 6
                    if size > TOKENS_PER_BLOCK:
                        rows += self.scored(block)
                        block, size = [], 0
                rows += self.scored(block) if block else []
                yield pa.array([{"score": s, "spans": [{"start": a, "end": b} for a, b in spans]} for s, spans in rows], kind)

        return F.arrow_udf(tagged, RESULT)(text)


def train_tagger(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    per_label: int = 2000, sample_bytes: int = 40_000_000,
) -> ToxicityTagger:
    """Train on a bounded sample: about ``per_label`` toxic and as many clean documents, drawn by a hash of their ids.

    Texts are learned whole; where they are long, fewer are taken, so that those
    of a label stay within ``sample_bytes``. An id with several labels is toxic
    if one says so; rows without a label, id or text teach nothing.
    """
    ensure_checkpoints(docs.sparkSession)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")).dropna().groupBy("id").agg(
        (F.max("toxic") == 1).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), per_label / sizes.get(True, 1)).otherwise(per_label / sizes.get(False, 1))
    drawn = F.pmod(F.xxhash64("id", F.lit("tagger")), F.lit(1 << 40)) / (1 << 40)
    chosen = known.where(drawn < share).limit(3 * per_label)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").where("text is not null").select(
        "id", "text", "toxic", F.xxhash64("id", "text").alias("place"), F.octet_length("text").alias("size")).limit(4 * per_label).checkpoint()
    room, taken = {True: sample_bytes, False: sample_bytes}, set()
    for r in sorted(sample.select("place", "toxic", "size").collect()):
        if r["size"] <= room[r["toxic"]]:
            room[r["toxic"]] -= r["size"]
            taken.add(r["place"])
    rows = sorted(sample.where(F.col("place").isin(taken)).select("id", "text", "toxic").collect())
    return ToxicityTagger([r["text"] for r in rows], [r["toxic"] for r in rows], sizes.get(True, 0) / max(1, sum(sizes.values())))
