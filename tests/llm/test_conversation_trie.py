"""The prefix trie against a plain dictionary of prefixes. All chats are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from frostline.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string"


def by_hand(conversations):
    """The rows of the trie from a dictionary of every prefix's members."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for d in range(len(node) + 1):
            below[node[:d]][0] += not children[node]
            below[node[:d]][1] += (len(who) - 1) * len(node[-1][1]) if node else 0
    rows = set()
    for node, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(who), len(node), parent, len(who), children[node], *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, rows, extra=()):
    steps = conversation_trie.turn_steps(spark.createDataFrame(rows, TURNS))
    ids = steps.select("conv_id").union(spark.createDataFrame([(c,) for c in extra], "conv_id long")).distinct()
    return [tuple(r) for r in conversation_trie.prefix_trie(steps, ids).collect()]


@pytest.mark.parametrize("segment, longest", [(32, 9), (2, 40), (3, 23)])
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, segment, longest):
    monkeypatch.setattr(conversation_trie, "SEGMENT", segment)
    monkeypatch.setattr(conversation_trie, "IDS_BITS", 3)
    rng = random.Random(segment)
    said = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["yes", "", None, "née", "a:b"]))
    stems = [[said() for _ in range(longest)] for _ in range(4)]
    rows, conversations = [], {-7: [], 10**12: []}
    for c in range(-20, 60):
        if c == -7:
            continue
        stem = rng.choice(stems)
        turns = stem[: rng.randrange(1, longest)] + [said() for _ in range(rng.randrange(3))]
        # a turn without a number comes first
        rows += [(c, i or None, role, text) for i, (role, text) in enumerate(turns)]
        conversations[c] = [(role or "", text or "") for role, text in turns]
    rng.shuffle(rows)
    out = trie(spark, rows + [(None, 1, "user", "lost")], extra=[-7, 10**12])
    assert len(out) == len(set(out)) and set(out) == by_hand(conversations)


def test_ties_and_repeats_are_turns_in_order(spark):
    rows = [(1, 1, "b", "x"), (1, 1, "a", "z"), (1, 1, "a", "y"), (1, 1, "a", "y"), (2, 1, "a", "y"), (2, 2, "a", "y")]
    both = {1: [("a", "y"), ("a", "y"), ("a", "z"), ("b", "x")], 2: [("a", "y")] * 2}
    assert set(trie(spark, rows)) == by_hand(both)
    assert trie(spark, []) == []
