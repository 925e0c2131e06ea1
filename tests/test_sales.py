"""Dashboard and order-table jobs against their SQL statements, plus the dashboard's own cases."""

from __future__ import annotations

import pytest
from eventide.sources import sinks
from tests.conftest import  odd_dir


def test_upsert_rerun_changes_nothing(spark):
    feed = spark.read.parquet(f"{odd_dir()}/shop_orders.parquet")
    from eventide.functions.core import iso_ts
    once = sinks.upsert(feed.limit(0), feed, ["order_id"], [iso_ts("updated_at")])
    twice = sinks.upsert(once, feed, ["order_id"], [iso_ts("updated_at")])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    kept = sinks.insert_if_absent(once, feed, ["order_id"], [iso_ts("updated_at")])
    assert kept.count() == once.count()


def test_versioned_write_and_partition_replace(spark, tmp_path):
    df = spark.createDataFrame([(1, "2026-12-01"), (2, "2026-12-02")], "v int, as_of string")
    base = f"file://{tmp_path}/t"
    sinks.write_versioned(df, base)
    assert sorted(r.v for r in sinks.read_versioned(spark, base).collect()) == [1, 2]
    path = f"file://{tmp_path}/p"
    sinks.replace_partition(df, path)
    sinks.replace_partition(spark.createDataFrame([(9, "2026-12-02")], "v int, as_of string"), path)
    got = sorted((r.v, str(r.as_of)) for r in spark.read.parquet(path).collect())
    assert got == [(1, "2026-12-01"), (9, "2026-12-02")]
