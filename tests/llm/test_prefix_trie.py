"""The tree of conversations against one built turn by turn, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie
from tessera.llm.prefix_trie import ZFastTrie, conversation_trie, numbered_turns, two_fattest


def tree_of(conversations):
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            below[node[:depth]][0] += not children[node]
            below[node[:depth]][1] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(i) for i in sorted(i for i in members[node] if len(conversations[i]) == len(node)))
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], *below[node],
                   hashlib.sha256(ends(node).encode()).hexdigest()) for node, ids in members.items())


def built(spark, conversations):
    rows = [(i, d, *turn) for i, turns in conversations.items() for d, turn in enumerate([("", ""), *turns])]
    df = spark.createDataFrame(rows, "conv_id long, depth long, role string, text string")
    return sorted(tuple(r) for r in conversation_trie(df).collect())


@pytest.mark.parametrize("stretch,batch", [(1024, 200_000), (4, 30)])
def test_equals_a_tree_built_turn_by_turn(spark, monkeypatch, stretch, batch):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", stretch)
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch)
    rng = random.Random(batch)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "é", "yes"]))
    conversations = {i * 3000 - 9000: [turn() for _ in range(rng.choice([0, 1, 3, 9]))] for i in range(60)}
    conversations[5] = [("user", str(i)) for i in range(40)]
    conversations |= {i: conversations[5][:i % 50] for i in range(100, 300)}
    assert built(spark, conversations) == tree_of(conversations)


def test_few_conversations(spark):
    assert built(spark, {}) == []
    assert built(spark, {7: []}) == tree_of({7: []})


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, "b", "x", 0), (1, None, None, "y", 0), (1, None, None, None, 0), (1, 5, "b", "x", 0), (1, -2, "a", None, 0),
            (None, 1, "a", "lost", 0), (2, 9, "a", "z", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    assert sorted(tuple(r) for r in numbered_turns(df).collect()) == [
        (1, 1, "", ""), (1, 2, "", "y"), (1, 3, "a", ""), (1, 4, "b", "x"), (1, 5, "b", "x"), (2, 1, "a", "z")]
    assert numbered_turns(df.limit(0)).collect() == []


def test_search_takes_few_steps():
    assert [two_fattest(*x) for x in ((0, 1), (0, 7), (4, 7), (5, 7), (8, 9), (7, 9), (0, 1000))] == [1, 4, 6, 6, 9, 8, 512]
    length = 4096
    digests = [(0, i) for i in range(length)] * 2
    trie = ZFastTrie(digests)
    trie.insert("start", 0, length, 1)
    looked = []

    class Table(dict):
        def get(self, key):
            looked.append(key)
            return super().get(key)

    trie.handles = Table(trie.handles)
    trie.insert("start", length, length - 1, 2)
    assert len(looked) <= 13 and [(n.low, n.high) for n in trie.nodes] == [(length - 1, length), (0, length - 1)]
