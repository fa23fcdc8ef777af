"""The tree of shared beginnings against brute force. All chat turns are made up for these tests."""

import hashlib
import random

import pytest

from txrisk.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def _expected(conversations):
    """``conversations``: id to list of (role, text)."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    want = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        want.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                     sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(want, key=repr)


def _conversations():
    pick, found = random.Random(4), {}
    for conv_id in range(-3, 160):
        turns = [("user" if i % 2 else "system", pick.choice(["hi", "a longer question é", ""])) for i in range(pick.choice([0, 1, 2, 3, 6]))]
        found[conv_id] = turns
    hot = [("user", "the same"), ("bot", "every time")]
    found |= {9000 + i: list(hot) for i in range(120)} | {20_000: hot + [("user", "x")] * 300, 20_001: hot + [("user", "x")] * 290}
    return found


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_nodes_match_brute_force_however_many_shards(spark, shards):
    conversations = _conversations()
    rows = [(c, i, role, text, 0, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    rows.append((None, 0, "user", "nowhere", 0, ""))
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shards)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == _expected(conversations)


def test_nulls_are_empty_and_missing_turns_come_first(spark):
    rows = [(1, 5, None, "b", 0, ""), (1, None, "user", None, 0, ""), (2, 1, "user", "", 0, ""), (2, 2, "", "b", 0, ""),
            (3, 1, "user", "", 0, ""), (3, 1, "user", "", 0, "")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {1: [("user", ""), ("", "b")], 2: [("user", ""), ("", "b")], 3: [("user", ""), ("user", "")]}
    assert sorted((tuple(r) for r in found), key=repr) == _expected(want)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
