"""Tries of conversations against a plain dictionary of beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from flowlens.llm import prefix_trie
from flowlens.llm.prefix_trie import DoubleArray, prefix_nodes


def plain_nodes(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found, total = set(), {}
    for node in sorted(members, key=len, reverse=True):
        below = [total[c] for c in children[node]]
        total[node] = (sum(x for x, _ in below) or 1, sum(y for _, y in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *total[node],
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def tables(spark, talks: dict[int, list[tuple[str | None, str | None]]]):
    rows = [(c, k or None, role, text, "own") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, shared string")
    return turns.repartition(5), spark.createDataFrame([(c,) for c in talks], "conv_id long")


@pytest.mark.parametrize("range_turns, merged", [(200_000, 32), (100, 2), (40, 3), (7, 32)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, range_turns, merged):
    # turns made up for the test
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "MERGED_RANGES", merged)
    draw = random.Random(range_turns)
    talks = {c: [(draw.choice(["user", "", "bot"]), draw.choice(["", "a", "bb", "é🙂", "c" * 50])) for _ in range(draw.randrange(5))] for c in range(300)}
    talks |= {1000 + c: [("user", "same")] * 3 for c in range(200)}  # copies
    talks |= {5000 * c: [("user", "same")] * 3 + [("bot", f"own {c}")] for c in range(1, 60)}  # one hot beginning
    talks |= {-7: [("user", f"turn {k}") for k in range(400)], 7000: [("user", "x" * 1_000_000)], 7001: []}
    got = [tuple(r) for r in prefix_nodes(*tables(spark, talks)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_nodes(talks)


def test_missing_roles_texts_and_rows(spark):
    turns, conversations = tables(spark, {1: [(None, "a"), ("user", None)], 2: [("", "a"), ("user", "")]})
    got = {tuple(r) for r in prefix_nodes(turns, conversations).collect()}
    assert got == plain_nodes({c: [("", "a"), ("user", "")] for c in (1, 2)})
    assert prefix_nodes(turns.limit(0), conversations.limit(0)).count() == 0
    assert {tuple(r) for r in prefix_nodes(turns.limit(0), conversations).collect()} == plain_nodes({1: [], 2: []})


def test_double_array_keeps_every_sequence_apart():
    draw = np.random.default_rng(1)
    sizes = draw.integers(0, 6, 3000)
    symbols, starts = draw.integers(0, 500, sizes.sum()), np.concatenate([[0], np.cumsum(sizes)])
    trie, seen = DoubleArray(symbols, starts), {}
    for depth, (active, nodes, _) in enumerate(trie.walk()):
        for k, node in zip(active, nodes):
            assert seen.setdefault(int(node), tuple(symbols[starts[k]:starts[k] + depth])) == tuple(symbols[starts[k]:starts[k] + depth])
    assert len(seen) == len(set(seen.values())) == (trie.check[:trie.end] >= 0).sum()
