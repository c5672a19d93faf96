"""The trie of conversation beginnings against a plain count. All turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from quarterline.llm import prefix_trie as P
from quarterline.llm import rows

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string, parent string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    found = []
    for path, inside in members.items():
        below = [other for other in members if other[:len(path)] == path]
        ends = [i for i in inside if len(conversations[i]) == len(path)]
        parents = {other[:-1] for other in members if other}
        found.append((inside[0], len(path), members[path[:-1]][0] if path else None, len(inside),
                      sum(len(other) == len(path) + 1 for other in below), sum(other not in parents for other in below),
                      sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                      sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return found


@pytest.mark.parametrize("size", [3, 4096])
def test_trie_matches_a_plain_count_whatever_the_shards(spark, monkeypatch, size):
    rng = random.Random(size)
    monkeypatch.setattr(rows, "FREQUENT_ROWS", size)
    made = {}
    for i in rng.sample(range(-50, 5000), 180):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "é b", "hello " * 9])) for _ in range(rng.choice([0, 1, 2, 5, 9]))]
        made[i] = rng.choice(list(made.values()))[:rng.randint(0, 6)] + turns if made and i % 3 else turns
    made[7000] = [("user", str(k)) for k in range(300)]
    given = [(i, turns, "x", "y") for i, turns in made.items()]
    odd = [(None, [("user", "no id")], "x", "y"), given[5], given[5], (8000, None, "x", "y"), (8001, [(None, None)], None, None)]
    made |= {8000: [], 8001: [("", "")]}

    got = P.prefix_trie(spark.createDataFrame(given + odd, SCHEMA), size).collect()
    order = lambda nodes: sorted(nodes, key=lambda n: (n[1], n[0], n[7], n[3]))
    assert order(tuple(r) for r in got) == order(plain_trie(made))


def test_turns_are_ordered_and_an_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([(1, 2.0, "b", "z"), (1, None, None, "first"), (1, 0.0, "a", None), (None, 0.0, "a", "x"), (2, 1.0, "a", "b")],
                                  "conv_id long, turn double, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in P.conversation_turns(turns).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("b", "z")], 2: [("a", "b")]}
    assert P.prefix_trie(P.conversation_turns(turns.limit(0))).count() == 0
