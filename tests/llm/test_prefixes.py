"""The tree of shared beginnings equals one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from shoplens.llm import prefixes
from shoplens.llm.jobs import shared_beginnings

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string"


def plain_tree(conversations):
    """Every node as shared_beginnings returns it, from (conv_id, turns) pairs."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        ended = sorted(conv_id for conv_id, length in members[node] if length == len(node))
        leaves = sum(below[child][0] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = leaves, own + sum(below[child][1] for child in children[node])
        rows.append((min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]),
                     len(children[node]), *below[node], hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("columns, shard_turns", [(1, 20), (2, 300), (32, 40)])
def test_tree_of_random_conversations(spark, monkeypatch, columns, shard_turns):
    monkeypatch.setattr(prefixes, "COLUMNS", columns)
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard_turns)
    pick = random.Random(columns)
    # Made-up turns of few different texts, so that conversations share beginnings.
    turn = lambda: (pick.choice(["user", "assistant"]), "x" * pick.randrange(3) + "é" * pick.randrange(2))
    conversations = [(i, [turn() for _ in range(pick.choice([0, 1, 3, 7]))]) for i in range(150)]
    conversations += [(1000 + i, conversations[5][1]) for i in range(60)]
    pick.shuffle(conversations)
    found = shared_beginnings(spark.createDataFrame([(*x, "other") for x in conversations], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, [], None), (3, [(None, None)], None), (4, [("", "")], None), (4, [("", "")], None)]
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == plain_tree([(1, []), (2, []), (3, [("", "")]), (4, [("", "")]), (4, [("", "")])])
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", None), (1, 0, None, "a"), (1, 0, None, "a"), (2, 5, "user", "x")]
    found = prefixes.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {row.conv_id: [tuple(turn) for turn in row.turns] for row in found.collect()} == {
        1: [("user", ""), ("", "a"), ("", "a"), ("user", "c")], 2: [("user", "x")]}
