"""The trie of conversations equals one built from all their prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewire.llm import conversation_trie


def plain_trie(conversations):
    """Rows of the trie for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        rows.add((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
                  sum(len(p) == len(path) + 1 for p in below),
                  sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [7, 60, 10_000])
def test_equals_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    # Made-up turns of few different texts, so conversations branch late; many are copies of one, some have no turns.
    talks = {i: [(rng.choice("ua"), rng.choice(["", "é", "ok", "long text"])) for _ in range(rng.randrange(7))] for i in range(120)}
    talks |= {i: [("u", "hello"), ("a", "hi"), ("u", "bye")][:2 + i % 2] for i in range(120, 170)}
    rows = [(c, t, r or None, x or None, "clash") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 0, "u", "nobody's", "clash")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids string").repartition(5)
    got = [tuple(r) for r in conversation_trie.prefix_trie(
        turns, spark.createDataFrame([(c,) for c in talks], "conv_id long")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks)


def test_odd_rows(spark):
    # Made-up turns without a place, with repeated places and rows, and a long conversation shared but for its end.
    rows = [(1, None, "u", "first"), (1, 0, "a", "b"), (1, 0, "a", "b"), (2, 0, None, None)]
    rows += [(c, t, "u", str(t)) for c in (3, 4) for t in range(3000 + c)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["depth"]): r for r in conversation_trie.prefix_trie(turns).collect()}
    assert got[0 + 1, 0]["n_convs"] == 4 and got[1, 0]["n_leaves"] == 3
    assert got[1, 3]["n_children"] == 0 and got[1, 1]["n_children"] == 1
    assert got[3, 3003]["n_convs"] == 2 and got[4, 3004]["parent_conv_id"] == 3
    assert got[3, 1]["saved_tokens"] == sum(len(str(t)) for t in range(3003))
    assert conversation_trie.prefix_trie(turns.where("conv_id = 9")).count() == 0
