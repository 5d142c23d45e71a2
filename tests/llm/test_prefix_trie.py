"""The conversation prefix trie against a plain trie of Python lists."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfmatch.llm.prefix_trie import SlotTable, number_turns, prefix_trie, trie_nodes

TURNS = "conv_id long, turn long, role string, text string, depth string, one int"


def plain_trie(conversations):
    """``conversations`` maps ids to lists of (role, text); returns one tuple for each node."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def plain_order(rows):
    """Turns of each conversation in order, null turns first, nulls as empty texts."""
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: shared beginnings, one long conversation, copies, nulls, ties and repeated rows."""
    rng = random.Random(7)
    out = []
    for conv in range(-3, 60):
        turns = [("system", "Be brief.")] * (conv % 4 > 0) + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é😀"])) for _ in range(rng.randrange(5))]
        out += [(conv, i, r, t, "x", 1) for i, (r, t) in enumerate(turns)]
    long = [(900, i, "user", str(i % 7), "x", 1) for i in range(500)]
    copy = [(901, *r[1:]) for r in long[:450]] + [(902, *r[1:]) for r in long] + [(903, *r[1:]) for r in long] + [(903, 1000, "user", "more", "x", 1)]
    odd = [(70, None, "user", "b", "x", 1), (70, None, "user", None, "x", 1), (70, 3, None, "c", "x", 1), (70, 3, None, "c", "x", 1), (None, 1, "user", "d", "x", 1)]
    return out + long + copy + odd


@pytest.mark.parametrize("shard_rows, segment_turns", [(1 << 18, 1 << 16), (100, 7), (1 << 18, 64)])
def test_equals_a_plain_trie(spark, rows, shard_rows, segment_turns):
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    others = spark.createDataFrame([(5000,), (4000,), (0,), (None,)], "conv_id long")
    got = trie_nodes(number_turns(turns), others, shard_rows, segment_turns).collect()
    want = plain_order(rows) | {5000: [], 4000: []}
    want.setdefault(0, [])
    assert sorted(map(tuple, got), key=str) == plain_trie(want)


def test_a_conversation_over_many_partitions(spark, rows):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        long = [r for r in rows if r[0] in (900, 901)]
        got = prefix_trie(spark.createDataFrame(long, TURNS)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted(map(tuple, got), key=str) == plain_trie(plain_order(long))


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()


def test_slots_are_a_permutation():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(SlotTable(keys).slots(keys)) == list(range(len(keys)))
