from __future__ import annotations

import hashlib
import random

import pytest

from fxtally.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a long"


def nodes_of(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, found by comparing every start of every conversation."""
    starts = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            starts.setdefault(tuple(turns[:depth]), []).append(conv_id)
    saved = {s: (len(ids) - 1) * (len(s[-1][1].split()) if s else 0) for s, ids in starts.items()}
    children = {s: [t for t in starts if len(t) == len(s) + 1 and t[: len(s)] == s] for s in starts}
    found = set()
    for start, ids in starts.items():
        below = [t for t in starts if t[: len(start)] == start]
        ends = ",".join(str(i) for i in sorted(ids) if len(chats[i]) == len(start))
        parent = min(starts[start[:-1]]) if start else None
        leaves = sum(not children[t] for t in below)
        found.add((min(ids), len(start), parent, len(ids), len(children[start]), leaves, sum(saved[t] for t in below), hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("container_turns", [100_000, 20, 0])
def test_nodes_match_a_plain_search(spark, container_turns):
    # Made-up chats: most start alike, and many are equal.
    rng = random.Random(5)
    chats = {i: [("user", rng.choice(["hi there", "hi", ""])) for _ in range(rng.randint(0, 5))] for i in range(60)}
    chats |= {i: [("user", "hi"), ("assistant", "what now"), ("user", "x " * 9)] for i in range(60, 100)}
    chats[100] = [("user", "hi")] * 45
    rows = [(i, t, role, text, "d", 1) for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, container_turns)
    rows = [tuple(r) for r in trie.collect()]
    assert set(rows) == nodes_of(chats) and len(rows) == len(set(rows))


def test_odd_turns(spark):
    rows = [(1, None, None, None, None, None), (1, 0, "user", "b", None, None), (1, 0, "user", "b", None, None), (2, 5, "", "", None, None), (None, 1, "user", "c", None, None)]
    trie = [tuple(r)[:5] for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()]
    # The repeated turn counts twice, a null turn equals an empty one, and a turn without an id has no node.
    assert sorted(trie, key=lambda r: r[1]) == [(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 1, 1), (1, 3, 1, 1, 0)]
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
