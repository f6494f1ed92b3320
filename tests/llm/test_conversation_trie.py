"""The conversation trie against a plain one. All turns are made up for these tests."""

import hashlib
import random

import pytest

from utxoflow.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string, shard int"


def plain(conversations):
    members = {}
    for conv, turns in {(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in conversations if c is not None}:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns)))
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        rows.append((
            min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(str(c) for c, size in sorted(held) if size == len(node)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def made(seed, count):
    pick = random.Random(seed)
    texts = [("user", "hi"), ("assistant", "hello 🙂"), ("user", ""), (None, "é" * 30), ("user", None), ("u", "serhi")]
    return [(pick.choice([k, k, 5000 * k]), [pick.choice(texts) for _ in range(pick.choice([0, 1, 2, 3, 5, 8]))]) for k in range(1, count)]


def tree(spark, rows):
    frame = spark.createDataFrame([(c, t, "x", 1) for c, t in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, conversation_trie.prefix_trie(frame).collect()), key=repr)


@pytest.mark.parametrize("rows", [
    made(1, 300),
    # Thousands of equal conversations, and families that share a long opening.
    [(k, [("user", "same")] * 4) for k in range(9000)] + [(9000 + k, [("user", "same")] * 3 + [("user", str(k % 7))]) for k in range(40)],
    [(k, [("a", "deep")] * 40 + [("b", str(k))] * (k % 3)) for k in range(200)],
    [(7, None), (7, None), (None, [("user", "no id")]), (-3, []), (12, [("user", "one")]), (12, [("user", "one")])],
    [(1, [])],
    [],
], ids=["random", "copies", "deep", "odd", "turnless", "empty"])
def test_trie_equals_a_plain_one(spark, rows):
    assert tree(spark, rows) == plain(rows)
