"""The tree of conversations against one built by hand in memory, from made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tickflow.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, a int"


def tree_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        ids, below = members[node], children[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = (len(ids) - 1) * words + sum(saved[n] for n in below)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((ids[0], len(node), parent, len(ids), len(below), leaves[node], saved[node], digest))
    return rows


def check(spark, conversations, heavy_rows=100_000, parts=3):
    rows = [(c, i, *turn, "other", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_tree(turns, ids, heavy_rows).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == tree_by_hand(conversations)


@pytest.mark.parametrize("heavy_rows", [2, 100_000])
def test_every_node_equals_the_tree_by_hand(spark, heavy_rows):
    rng = random.Random(5)
    texts = ["", "one", "two  words", "and\tthree more", "ß"]
    conversations = {
        c: [(rng.choice(["user", "system"]), rng.choice(texts)) for _ in range(rng.randint(0, 4))] for c in range(0, 900, 3)
    }
    # Copies of one conversation, and one that goes on for so long that several tasks share it.
    conversations |= {c: [("user", "hello there"), ("assistant", "hello")] for c in range(1000, 1300)}
    conversations |= {-5: [("user", f"turn {i // 2}") for i in range(2000)], 5: [("user", f"turn {i // 2}") for i in range(1500)]}
    check(spark, conversations, heavy_rows)


def test_one_conversation_alone(spark):
    check(spark, {7: [("user", "only"), ("user", "me")]})


def test_nulls_and_repeated_turns(spark):
    # Null turns come first, null texts and roles are empty, a repeated row is said twice.
    rows = [(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", None), (2, -1, "", "a"), (2, 3, "user", "")]
    rows = [(*r, None, None) for r in rows]
    found = {tuple(r) for r in conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == tree_by_hand({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a"), ("user", "")]})


def test_empty_table(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []
