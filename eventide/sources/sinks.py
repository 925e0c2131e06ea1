"""Keyed writes: upserts, insert-if-absent, partition replacement and published tables.

Parquet has no atomic merge and cannot overwrite a folder it is reading, so
every keyed write computes the new table as a DataFrame and writes it to a
new folder; a small pointer file names the current folder.  A rerun of the
same input computes the same table, so it changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key (ties broken by the whole row).

    One aggregation of ``max(struct(order..., row))``; partial aggregation
    combines map-side, so a key with many versions is never gathered whole.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row with the least ``order`` per key; remaining columns break ties in table order."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Stored rows replaced by newer versions of the same key; new keys added.

    The result depends only on the set of versions, so applying a feed twice
    or in another order gives the same table.
    """
    return latest_per_key(target.unionByName(updates), keys, order)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Stored rows kept; for keys not stored yet, the earliest incoming row is added."""
    first = earliest_per_key(rows, keys, order)
    return target.unionByName(first.join(target.select(*keys), keys, "left_anti"))


def write_versioned(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write a table to a fresh folder under ``base`` and point ``base/_current`` at it."""
    spark = df.sparkSession
    folder = f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folder)
    from eventide.session import write_pointer
    write_pointer(spark, f"{base.rstrip('/')}/_current", folder)
    return folder


def read_versioned(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    """The current version of a table written by ``write_versioned``, or None if there is none."""
    from eventide.session import read_pointer
    folder = read_pointer(spark, f"{base.rstrip('/')}/_current")
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(folder)


def replace_partition(df: DataFrame, path: str, col: str = "as_of") -> None:
    """Replace the stored rows of the dates present in ``df``, leaving other dates as they are.

    The rows are gathered by date first, so that the number of files follows the
    dates and not dates times tasks; a date too large for one task is split.
    """
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.hint("rebalance", col).write.mode("overwrite").partitionBy(col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
