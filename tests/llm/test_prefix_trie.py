"""The trie of shared beginnings against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from corpusloom.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, steps string, k1 int, depth int"


def plain_trie(conversations):
    """Rows of the trie from ``{id: [(role, text), ...]}``, by every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations):
    return [(c, t, role, text, "x", 1, 2) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("seed", range(4))
def test_trie_equals_one_built_turn_by_turn(spark, seed, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 3)
    rng = random.Random(seed)
    turns = [("user", "a"), ("assistant", "é"), ("user", ""), ("", "long " * 50)]
    conversations = {rng.randrange(-50, 10 ** 6): [rng.choice(turns[:2 + seed % 3]) for _ in range(rng.randrange(6))]
                     for _ in range(120)}
    conversations |= {-100: [turns[0]] * 11, -99: [turns[0]] * 8 + [turns[1]] * 5, -98: [turns[0]] * 11}
    frame = spark.createDataFrame(rows_of(conversations), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(frame, ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(conversations)


def test_nulls_repeated_rows_and_ties(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, None, None), (2, None, "", ""), (2, 0, "user", "hi"),
            (None, 0, "user", "hi"), (3, 5, "b", "x"), (3, 5, "a", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = {1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", ""), ("user", "hi")], 3: [("a", "y"), ("b", "x")]}
    assert set(map(tuple, prefix_trie.prefix_trie(frame).collect())) == plain_trie(want)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = prefix_trie.prefix_trie(empty)
    assert found.count() == 0 and found.columns == prefix_trie.NODE
    alone = prefix_trie.prefix_trie(empty, spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")).collect()
    assert set(map(tuple, alone)) == plain_trie({7: []})
