"""Runs and collapsed texts against a plain search over all starts and periods."""

from __future__ import annotations

import random
import re

from eventide.llm import periodicity, queries


def plain_runs(words):
    n, found = len(words), set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            smaller = any(all(words[t] == words[t + p] for t in range(i, i + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.add((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_kept(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(5)
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b", "A a A a A a A a",
           "x y x y  x y\tx y\r\nx y x y", "a " * 5000, "\x1c a " * 9]
    for _ in range(300):  # few different words, so that runs touch, overlap and nest
        words = []
        while len(words) < rng.randrange(1, 90):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            words += (unit * rng.randrange(1, 7))[:rng.randrange(1, 60)]
        out.append(" ".join(words))
    return out


def test_runs_equal_a_plain_search(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, runs int")
    found = docs.select("doc_id", "text", periodicity.periodic_runs(spark, docs.text).alias("found")).collect()
    assert len(found) == len(rows) + 1
    some = 0
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        want = [(0, 5000, 1)] if len(words) == 5000 else plain_runs(words)
        assert [tuple(x) for x in r.found.runs] == want, r.text
        assert r.found.kept == plain_kept(words, want)
        some += bool(want)
    assert some > 100


def test_long_periods(spark):
    rng = random.Random(2)
    unit = [str(rng.random()) for _ in range(700)]
    words = ["start", *unit * 4, *unit[:50], "end"]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    r = queries.repetition_report(docs).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (1, 1, 2850, 700, 4071)


def test_report_of_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b - c c c c c c c - d d d d d d d"), (2, "no run"), (3, None)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in queries.repetition_report(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 9, 7, 1, 7000)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
    assert rows[3].collapsed_sha256 == rows[3].runs_sha256 and len(rows[3].runs_sha256) == 64
    assert queries.repetition_report(docs.limit(0)).count() == 0
