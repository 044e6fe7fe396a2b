"""Secret scans through a trigram index.

Each rule is a regular expression. From its parse tree follows which trigrams
a text must hold to match it, as a Boolean query. Texts are indexed block by
block: the postings of the trigrams that any rule asks for are intersected and
united by the queries, and only the texts left are searched. A rule without
mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
BYTES_PER_BLOCK = 1 << 20
MOST_STRINGS = 64  # alternatives followed through a pattern before the query is cut there


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def compile(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: Formats with a fixed prefix, as their issuers document them.
ISSUED_RULES = (
    Rule("github", r"gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    # Up to its last line. Of a key that is cut off, what looks like one: long runs, and the piece after them.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
         r"|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{40,}+)++(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]++)?)?"),
)


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a matching text must hold, in lower case: of each clause, all trigrams of one alternative."""
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            clauses.append([trigrams(s) for s in sorted(strings)])

    def strings_of(items: list) -> set[str] | None:
        """All strings a part can match, or None if they are too many."""
        found = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                more = strings_of(value[-1])
            elif kind is op.BRANCH:
                each = [strings_of(branch) for branch in value[1]]
                more = None if None in each else set().union(*each)
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                more = strings_of(value[2])
                more = None if more is None else more | {""}
            else:
                more = None
            if more is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in more}
        return found

    run = {""}
    for item in parser.parse(pattern):
        more = strings_of([item])
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
        else:
            close(run)
            run = more or {""}
    close(run)
    return clauses


class SecretScanner:
    """Rules with their trigram queries; ``find`` and ``redact`` apply them to a text column."""

    def __init__(self, rules: tuple[Rule, ...] = BASE_RULES + ISSUED_RULES) -> None:
        self.rules = rules
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        asked = sorted({t for query in self.queries for clause in query for some in clause for t in some if t.isascii()})
        self.number = {t: i for i, t in enumerate(asked)}

    def candidates(self, texts: list[bytes]) -> list[np.ndarray]:
        """Per rule, the texts of a block that may match it."""
        data = np.frombuffer(b"\n\n".join([*texts, b"\n\n"]).lower(), np.uint8)
        ends = np.cumsum([len(t) + 2 for t in texts])
        codes = data[2:] | data[1:-1].astype(np.uint32) << 8 | data[:-2].astype(np.uint32) << 16
        wanted = np.full(1 << 24, -1, np.int16) if not hasattr(self, "wanted") else self.wanted
        if not hasattr(self, "wanted"):
            for t, i in self.number.items():
                wanted[int.from_bytes(t.encode(), "big")] = i
            self.wanted = wanted
        numbers = wanted[codes]
        at = np.flatnonzero(numbers >= 0)
        postings = np.zeros((len(self.number), len(texts) + 1), bool)
        postings[numbers[at], np.searchsorted(ends, at, side="right")] = True
        found = []
        for query in self.queries:
            left = np.ones(len(texts), bool)
            for clause in query:
                left &= np.any([postings[[self.number[t] for t in some if t in self.number], :-1].all(axis=0) for some in clause], axis=0)
            found.append(np.flatnonzero(left))
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "wanted"}

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """(start, rule number, end) of all matches in each text, in order."""
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, maybe) in enumerate(zip(self.rules, self.candidates([t.encode() for t in texts]))):
            search = rule.compile().finditer
            for i in maybe.tolist():
                for match in search(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        spans[i].append((match.start(), number, match.end()))
        return [sorted(s) for s in spans]

    def _scanned(self, batch: pa.Array) -> Iterator[tuple[str | None, list[tuple[int, int, int]]]]:
        block, size = [], 0
        for value in [*batch, None]:
            if value is not None:
                block.append(value.as_py())
                size += len(block[-1] or "")
            if block and (value is None or size > BYTES_PER_BLOCK):
                yield from zip(block, self.scan([text or "" for text in block]))
                block, size = [], 0

    def find(self, text: Column) -> Column:
        """All secrets of every whole text: kind, start and end in characters, by start and then by rule.

        Matches of one rule do not overlap; those of different rules may. Null
        and empty texts have none.
        """
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            for batch in batches:
                yield pa.array([[{"kind": self.rules[r].kind, "start": a, "end": b} for a, r, b in spans]
                                for _, spans in self._scanned(batch)], kind)

        return F.arrow_udf(found, SPANS)(text)

    def redact(self, text: Column, mark: str = "[redacted]") -> Column:
        """The text with every secret replaced by a mark; overlapping secrets share one. Null stays null."""
        def clean(whole: str | None, spans: list[tuple[int, int, int]]) -> str | None:
            kept, end = [], 0
            for a, _, b in spans:
                if a >= end:
                    kept += [whole[end:a], mark]
                end = max(end, b)
            return "".join([*kept, whole[end:]]) if spans else whole

        def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([clean(*row) for row in self._scanned(batch)], pa.string())

        return F.arrow_udf(redacted, "string")(text)
