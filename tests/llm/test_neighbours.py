"""Neighbours against a search over all rows."""

from __future__ import annotations

import math

import numpy as np

from eventide.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, query, vector, k):
    best = {}
    for i, v in rows:
        if i != query and len(v) == len(vector):
            d = math.sqrt(sum((float(np.float32(a)) - float(np.float32(b))) ** 2 for a, b in zip(v, vector)))
            best[i] = min(d, best.get(i, d))
    return [(i, d) for d, i in sorted((d, i) for i, d in best.items())[:k]]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((3000, 16))
    x[1:400] = x[0]  # a large group of equal vectors, whose ties go by id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = {}
    for r in nearest(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for q in range(0, 3000, 100):
        want = exact(rows, q, rows[q][1], 10)
        distance = {i: d for i, d in exact(rows, q, rows[q][1], 3000)}
        assert len(got[q]) == 10 and all(abs(distance[i] - d) < 1e-9 for i, d in got[q])
        hits += len({i for i, _ in want} & {i for i, _ in got[q]})
        total += 10
    assert hits >= 0.9 * total
    assert [i for i, _ in got[0]] == list(range(1, 11))


def test_queries_far_from_tight_groups(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((17_000, 8))  # enough rows for two functions in each table
    x[:10_000] = np.repeat(x[:500], 20, axis=0) + 1e-4 * rng.standard_normal((10_000, 8))
    x[-5:] *= 100
    x = x.astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    asked = [*range(0, 17_000, 200), *range(16_995, 17_000)]
    got = {i: set() for i in asked}
    for r in nearest(table, table.where(table.vec_id.isin(asked)), 10).collect():
        got[r.query_id].add(r.vec_id)
    assert all(len(g) == 10 for g in got.values())
    hits = {i: len(got[i] & set(np.argsort(((x - x[i]) ** 2).sum(1))[1:11].tolist())) for i in asked}
    assert sum(hits[i] for i in asked if i >= 10_000) >= 9 * sum(i >= 10_000 for i in asked)
    assert all(hits[i] == 10 for i in asked[-5:])


def test_all_candidates_of_a_small_table(spark):
    x = np.random.default_rng(2).standard_normal((10, 4)) * np.logspace(0, 4, 10)[:, None]
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    assert nearest(table, table).count() == 90


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [3.0, 0.0]), (7, [2.0, 0.0]), (8, [1.0, 0.0, 0.0]), (None, [1.0, 1.0]), (9, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = nearest(table, table.where("vec_id in (1, 2, 3, 8)")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 7, 1.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
