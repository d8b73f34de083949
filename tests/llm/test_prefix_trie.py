"""The tree of conversation openings against one built in memory."""

from __future__ import annotations

import hashlib
import re

import pytest

from reelgrid.llm.prefix_trie import prefix_trie

# Invented turns: shared openings, equal conversations, a repeated row, nulls, an empty text, and a long conversation.
TURNS = [
    *[(c, t, "user" if t % 2 else "bot", f"turn {t} of  many") for c in (1, 2, 3, 10, 11) for t in range(c % 4 + 1)],
    *[(c, 0, "user", "hello there") for c in range(20, 60)], *[(c, 1, "bot", f"answer {c % 3}") for c in range(30, 60)],
    (4, None, "user", "first"), (4, 2, None, "x y"), (5, None, "user", "first"), (5, 2, "", "x y"),
    (6, 1, "user", None), (6, 2, "user", "same"), (6, 2, "user", "same"), (7, 1, "user", ""),
    *[(8, t, "user", f"word {t}") for t in range(300)], *[(9, t, "user", f"word {t}") for t in range(290)],
    (None, 1, "user", "of no conversation")]


def expected(turns, conversations):
    held = {c: [] for c in conversations}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            held[conv].append((role or "", text or ""))
    members = {}
    for conv, path in held.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
        if node:
            children.setdefault(node[:-1], []).append(node)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(held[c]) == len(n)).encode()).hexdigest())
            for n, m in members.items()}


@pytest.mark.parametrize("most_counters", [4, 64, 1 << 20])
def test_equals_a_tree_in_memory_whatever_the_sketch_lets_through(spark, most_counters):
    turns = spark.createDataFrame([(*t, "other") for t in TURNS], "conv_id long, turn long, role string, text string, depth string")
    ids = sorted({t[0] for t in TURNS if t[0] is not None} | {70, 71})  # two have no turns
    rows = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), most_counters).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == expected(TURNS, ids)


def test_no_conversations_have_no_tree(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).collect() == []
    only = prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert {tuple(r) for r in only} == expected([], [5])
