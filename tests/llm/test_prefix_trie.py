"""The tree of shared first turns against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from eventide.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int, parent string"


def plain_trie(conversations):
    members = {}
    for c, turns in conversations:
        said = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(said) + 1):
            members.setdefault(said[:d], set()).add((c, len(said)))
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        kids = [below(k) for k in children.get(node, [])]
        own = (len({c for c, _ in members[node]}) - 1) * len(node[-1][1].encode()) if node else 0
        return max(1, sum(k[0] for k in kids)), own + sum(k[1] for k in kids)

    out = []
    for node, who in members.items():
        leaves, saved = below(node)
        ends = ",".join(str(c) for c, n in sorted(who) if n == len(node))
        out.append((min(who)[0], len(node), min(members[node[:-1]])[0] if node else None, len(who),
                    len(children.get(node, [])), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made(rng, count, roles="ua"):  # invented turns of one letter each
    out = []
    for c in range(count):
        if out and rng.random() < 0.3:
            turns = list(rng.choice(out)[1])[:rng.randrange(9)]
        else:
            turns = []
        turns += [(rng.choice(roles), rng.choice(["x", "yy", "é", ""])) for _ in range(rng.choice([0, 1, 2, 5, 30]))]
        out.append((c * 37 - 500, turns))
    return out


@pytest.mark.parametrize("batch", [3, 10_000])
def test_nodes_equal_a_plain_walk(spark, batch):
    rng = random.Random(batch)
    rows = made(rng, 400)
    rows += [(90_000 + i, rows[7][1]) for i in range(300)]  # many equal conversations
    rows += [(100_000, None), (100_001, [(None, None), ("u", "x")]), (100_002, [("", ""), ("u", "x")])]
    table = spark.createDataFrame([(*r, 1, "p") for r in [*rows, rows[3], rows[3]]] + [(None, [("u", "x")], 1, "p")], SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = prefix_trie.prefix_trie(table).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(rows)


def test_ranges_peeled_apart_give_the_same_nodes():
    paths = sorted({bytes(16) * a + b"b" * 16 * b for a in range(9) for b in range(4)})

    def of(some):
        part = prefix_trie.Paths()
        for p in some:
            part.add(p, np.ones(len(p) // 16, np.int64), np.array([[1, len(p), 0, 0, 0]]), ["e"], np.array([len(p) // 16]))
        return part

    def counted(finished):
        return sorted(x for f in finished for x in zip(f["depth"].tolist(), f["n_convs"].tolist(),
                                                       f["n_leaves"].tolist(), f["saved_bytes"].tolist()))

    whole = counted(prefix_trie.peel(of(paths), final=True)[0])
    for cut in range(1, len(paths)):
        done, rest = prefix_trie.peel(of(paths[:cut]))
        more, right = prefix_trie.peel(of(paths[cut:]))
        last = prefix_trie.peel(prefix_trie._reopened(rest + right), final=True)[0]
        assert counted([*done, *more, *last]) == whole


def test_empty_tables_and_conversations_without_turns(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    one = prefix_trie.prefix_trie(spark.createDataFrame([(5, [], 0, "")], SCHEMA)).collect()
    assert [tuple(r) for r in one] == plain_trie([(5, [])])
