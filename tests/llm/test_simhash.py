"""Fingerprints against a plain computation, and components against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from eventide.llm import simhash
from eventide.llm.words import shingles, xxh64

ODD = [None, "", "  \t", "one", "Two words", "a b c", "a b c d e", "x" * 5000, "é ü ß " * 40,
       "same same same " * 300, "A B C", "a b\nc"]


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_hashes_equal_the_library():
    rng = random.Random(1)
    data = np.frombuffer(rng.randbytes(3000), np.uint8)
    start = np.array([rng.randrange(2000) for _ in range(400)])
    end = start + np.array([i % 200 for i in range(400)])
    want = [xxhash.xxh64_intdigest(data[a:b].tobytes(), seed=42) for a, b in zip(start, end)]
    assert xxh64(data, start, end).tolist() == want


def test_fingerprints_of_odd_texts():
    assert simhash.majority_bits(ODD, 3).tolist() == [plain_fingerprint(t) for t in ODD]
    assert len(shingles([b"", b""], 3)[1]) == 0


def test_links_connect_exactly_what_lies_within_three_bits(spark):
    rng = random.Random(7)
    points = {0}
    for _ in range(25):  # chains of flips around random centres
        p = rng.getrandbits(64)
        for _ in range(12):
            points.add(p)
            for _ in range(rng.randint(1, 5)):
                p ^= 1 << rng.randrange(64)
    points = sorted(points)
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(points):
        for b in points[:i]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    links = simhash.link_points(spark.createDataFrame([(p,) for p in signed], "point long"))
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    groups, want = {}, {}
    for p, s in zip(points, signed):
        groups.setdefault(found.get(s, s), set()).add(p)
        want.setdefault(find(p), set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_and_the_documents_that_stay(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, 1), (3, base + " more", 2), (9, "something else entirely here", 3), (9, "something else entirely here", 3),
            (4, None, 4), (2, "", 5), (None, "no id but text", 6), (None, "another one without", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((str(r.doc_id), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == sorted([("5", 3), ("3", 3), ("9", 9), ("9", 9), ("4", 2), ("2", 2), ("None", None), ("None", None)])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 5, 6, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
