"""Shards keep every record, in a repeatable random order."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from eventide.llm.shards import shuffled_shards, write_shards


def test_every_record_has_one_slot(spark):
    rows = [(i, "text " * (i % 50), None) for i in range(2000)] + [(7, "copy", "x")] * 5 + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    for size in (8_000_000, 20_000):
        got = shuffled_shards(docs, 16, seed=3, bucket_bytes=size).collect()
        assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
        slots = {}
        for r in got:
            slots.setdefault(r.shard, []).append(r.slot)
        counts = [len(s) for s in slots.values()]
        assert len(slots) == 16 and max(counts) - min(counts) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        again = shuffled_shards(docs, 16, seed=3, bucket_bytes=size).collect()
        assert sorted(map(str, got)) == sorted(map(str, again))
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.slot, r.shard)) if r.doc_id is not None]
    rising = sum(a < b for a, b in zip(order, order[1:])) / len(order)
    assert 0.45 < rising < 0.55
    other = shuffled_shards(docs, 16, seed=4).collect()
    assert sorted(map(str, other)) != sorted(map(str, got))
    assert shuffled_shards(docs.limit(0), 16).count() == 0


def test_partition_counts_do_not_matter(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat(cast(id as string), 9) as text")
    seen = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in (3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        seen.append(sorted(map(tuple, shuffled_shards(docs.repartition(partitions), 4, bucket_bytes=20_000).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1]
    write_shards(shuffled_shards(docs, 4, bucket_bytes=20_000), f"{tmp_path}/out")
    for shard in range(4):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [x for f in files for x in pq.read_table(f, columns=["slot"])["slot"].to_pylist()]
        assert slots == list(range(750))
