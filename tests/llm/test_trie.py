"""The prefix tree of conversations, compared with one built from whole prefixes. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rosterflow.llm import trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node, *(n for child in children[node] for n in below(child))]

    rows = []
    for node, some in members.items():
        under = below(node)
        ends = ",".join(str(c) for c in sorted(some) if len(conversations[c]) == len(node))
        rows.append((min(some), len(node), min(members[node[:-1]]) if node else None, len(some), len(children[node]),
                     sum(not children[n] for n in under), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("size", [20_000, 12])
def test_trie_against_whole_prefixes(spark, monkeypatch, size):
    monkeypatch.setattr(trie, "SHARD_SIZE", size)
    draw = random.Random(4)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["é", "ok", ""])) for _ in range(draw.randrange(5))] for c in range(-5, 60)}
    conversations[70] = [("user", "ok")] * 40
    conversations |= {c: [("user", "ok"), ("user", "é")] for c in range(100, 130)}
    rows = [(c, None if i == 0 else i, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = trie.prefix_trie(table, ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(conversations)


def test_repeated_and_missing_rows(spark):
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    assert sorted(map(tuple, trie.prefix_trie(table).collect()), key=repr) == brute_force({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert trie.prefix_trie(table.limit(0)).count() == 0
