"""Shared conversation beginnings against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gridiron.llm.prefix_trie import shared_beginnings, turn_sequences


def _expected(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = sum(all(len(convs[c]) == len(x) for c in members[x]) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(len(x) == len(node) + 1 for x in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _convs(n: int, alphabet: int, most: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats over few different turns, so that many begin alike."""
    rng = random.Random(seed)
    return {i * 7: [(rng.choice(["user", ""]), "é" * rng.randint(0, alphabet)) for _ in range(rng.randint(1, most))] for i in range(n)}


@pytest.mark.parametrize("parts", [1, 7])
@pytest.mark.parametrize("case", [(1, 1, 1, 0), (60, 1, 6, 1), (300, 3, 5, 2)])
def test_nodes_equal_plain_walk(spark, case, parts):
    convs = _convs(*case)
    convs |= {10_000 + i: convs[0] for i in range(case[0])}  # a large group of equal ones
    rows = [(c, t, *turn, "x") for c, turns in convs.items() for t, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in shared_beginnings(turn_sequences(table)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    want = _expected(convs)
    assert len(got) == len(want) and set(got) == want


def test_null_turns_roles_and_texts(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = shared_beginnings(turn_sequences(table)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got] == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 2, 1)]


def test_conversations_without_turns_and_empty_tables(spark):
    kind = "conv_id long, turns array<struct<digest string, size int>>"
    empty = spark.createDataFrame([(4, []), (3, [])], kind)
    sha = hashlib.sha256(b"3,4").hexdigest()
    assert [tuple(r) for r in shared_beginnings(empty).collect()] == [(3, 0, None, 2, 0, 1, 0, sha)]
    assert shared_beginnings(spark.createDataFrame([], kind)).count() == 0
