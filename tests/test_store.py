"""Keyed tables that gain only changed rows, and jobs whose second run finds the first one's table."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide import session
from eventide.streaming.store import COMPACT_AFTER, VersionedTables

SCHEMA = "k int, at int, x string"


def test_a_version_writes_only_its_own_rows(spark, tmp_path):
    store = VersionedTables(spark, f"file://{tmp_path}")
    rows = {}
    for version in range(COMPACT_AFTER + 3):
        batch = [(k, version, f"{version}") for k in ({*range(50)} if version == 0 else {version, 60})]
        rows |= {r[0]: r for r in batch}
        store.upsert("t", spark.createDataFrame(batch, SCHEMA), version, SCHEMA, ["k"])
        assert {r.k for r in store.newest("t", SCHEMA, ["k"], uncommitted=True).collect()} == set(rows)
        store.commit(version)
        written = spark.read.parquet(f"file://{tmp_path}/t/v={version}").count()
        assert written == (len(rows) if version in (0, COMPACT_AFTER) else 2)
    assert {r.k: tuple(r) for r in store.newest("t", SCHEMA, ["k"]).collect()} == rows


def test_merging_is_repeatable_and_free_of_order(spark, tmp_path):
    old, new = [(1, 5, "a"), (2, 5, "b")], [(1, 4, "late"), (2, 6, "c"), (2, 6, "c"), (3, 1, "d")]
    for name, feeds in (("x", (old, new)), ("y", (new, old))):
        store = VersionedTables(spark, f"file://{tmp_path}/{name}")
        for feed in feeds:
            store.merge("t", spark.createDataFrame(feed, SCHEMA), SCHEMA, ["k"], [F.col("at")])
        version = store.version()
        assert store.merge("t", spark.createDataFrame(new, SCHEMA), SCHEMA, ["k"], [F.col("at")]) == 0
        assert store.version() == version
        got = sorted(map(tuple, store.newest("t", SCHEMA, ["k"], [F.col("at")]).collect()))
        assert got == [(1, 5, "a"), (2, 6, "c"), (3, 1, "d")]


def change(topic, offset, lsn, op, row):
    """A change message as the log carries it, made up for the test."""
    import json
    side = "before" if op == "d" else "after"
    value = {"before": None, "after": None, side: row, "source": {"table": topic, "lsn": lsn}, "op": op, "ts_ms": 1}
    return (f"shop.cdc.{topic}", 0, offset, None, json.dumps({"id": row["id"]}), json.dumps(value))
