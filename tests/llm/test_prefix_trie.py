"""The prefix tree against a brute-force version, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgflow.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(convs):
    """The nodes of {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for i, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted(
        (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(i for i in own if len(convs[i]) == len(node)))).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


def nodes(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    return sorted(tuple(r) for r in prefix_trie.prefix_tree(prefix_trie.conversations(turns)).select(COLUMNS).collect())


@pytest.mark.parametrize("shard", [40, 50_000])
def test_random_conversations(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(shard)
    convs = {}
    for i in range(900):
        start = [("user", "hello there")] if i % 3 else []
        convs[i * 37 - 5000] = start + [(rng.choice("ab"), " ".join("w" * rng.randrange(1, 3) for _ in range(rng.randrange(3)))) for _ in range(rng.randrange(1, 7))]
    # Many copies, whose ids are far apart, and one much longer conversation.
    convs |= {10**9 + i * 3000: [("user", "hello there"), ("a", "again")] for i in range(400)}
    convs[7] = [("user", f"turn {i % 5}") for i in range(300)]
    rows = [(i, n, role, text) for i, turns in convs.items() for n, (role, text) in enumerate(turns)]
    assert nodes(spark, rows) == brute_force(convs)


def test_nulls_order_and_no_rows(spark):
    rows = [(1, 5, "b", "two words"), (1, None, None, None), (2, 0, "", ""), (None, 0, "a", "x"), (2, 10, "b", "two words"), (3, 0, "", "")]
    convs = {1: [("", ""), ("b", "two words")], 2: [("", ""), ("b", "two words")], 3: [("", "")]}
    assert nodes(spark, rows) == brute_force(convs)
    assert nodes(spark, []) == []


def test_conversations_without_turns(spark):
    none = F.array().cast("array<struct<key:bigint,words:int>>")
    rows = spark.range(3).select(F.col("id").alias("conv_id"), none.alias("turns"))
    assert [tuple(r) for r in prefix_trie.prefix_tree(rows).select(COLUMNS).collect()] == brute_force({0: [], 1: [], 2: []})


def test_double_array_follows_only_what_it_holds():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 40, 6000)
    starts = np.arange(0, 6001, 6)
    tree = prefix_trie.DoubleArray(starts, keys)
    held = {tuple(keys[s : s + d]) for s in starts[:-1] for d in range(7)}
    assert (tree.check[: tree.end] != prefix_trie.FREE).sum() == len(held)
    for _ in range(3000):
        path = tuple(rng.integers(0, 41, rng.integers(1, 4)))
        state = np.zeros(1, np.int64)
        for key in path:
            state = tree.follow(state, np.array([key])) if state[0] >= 0 else state
        assert (state[0] >= 0) == (path in held)
