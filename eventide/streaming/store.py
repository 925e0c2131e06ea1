"""Tables that a job changes together, switched from one version to the next at once."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import read_pointer, write_pointer
from eventide.sources.sinks import earliest_per_key, latest_per_key
from eventide.sources.tables import scan_or_empty

#: A keyed table is written whole again once so many versions have added rows to it.
COMPACT_AFTER = 16


class VersionedTables:
    """Tables under one folder, each version in folders of its own.

    A micro-batch reads the version before it, writes under its own id and then
    commits that id.  If it stops in between, the current version is untouched,
    and its repeat starts from the same rows again.

    Small tables are written whole (``write``, ``read``).  Keyed tables get only
    the rows that change (``upsert``) and are read as the newest row per key
    (``newest``), so a batch writes in proportion to its own size.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.written: dict[str, list[int]] = {}

    def _committed(self) -> dict:
        text = read_pointer(self.spark, f"{self.root}/_current")
        return json.loads(text) if text else {"version": None, "parts": {}}

    def version(self) -> int | None:
        """The committed version, or None before the first."""
        return self._committed()["version"]

    def read(self, name: str, schema: str, version: int | None = None) -> DataFrame:
        """A small table as committed, or as written so far for ``version``."""
        version = self.version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], schema)
        return scan_or_empty(self.spark, f"{self.root}/{name}/v={version}", schema)

    def write(self, name: str, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/v={version}")

    def newest(self, name: str, schema: str, keys: list[str], order: list[Column] | None = None,
               uncommitted: bool = False) -> DataFrame:
        """The newest row of each key: the greatest ``order``, or without one the last version's.

        With ``uncommitted`` the rows that this store has written since its last
        commit count as well.
        """
        parts = self._committed()["parts"].get(name, [])
        if uncommitted:
            parts = self.written.get(name, parts)
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = (self.spark.read.schema(f"{schema}, v bigint").option("basePath", f"{self.root}/{name}")
                .parquet(*[f"{self.root}/{name}/v={v}" for v in parts]))
        if len(parts) == 1 and order is None:
            return rows.drop("v")
        return latest_per_key(rows, keys, [*(order or []), F.col("v")]).select(
            *T._parse_datatype_string(schema).names)

    def upsert(self, name: str, rows: DataFrame, version: int, schema: str, keys: list[str],
               order: list[Column] | None = None) -> None:
        """Add rows, one per key, to a keyed table; now and then the whole table is written anew."""
        parts = [v for v in self._committed()["parts"].get(name, []) if v != version]
        if len(parts) >= COMPACT_AFTER:
            base = self.newest(name, schema, keys, order)
            rows = (latest_per_key(base.unionByName(rows), keys, order) if order else
                    base.join(rows.select(*keys), keys, "left_anti").unionByName(rows))
            parts = []
        self.write(name, rows, version)
        self.written[name] = [*parts, version]

    def commit(self, version: int) -> None:
        parts = self._committed()["parts"] | self.written
        write_pointer(self.spark, f"{self.root}/_current", json.dumps({"version": version, "parts": parts}))
        self.written = {}

    def next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def clear(self) -> None:
        """Start anew: the next version finds all tables empty."""
        write_pointer(self.spark, f"{self.root}/_current", json.dumps({"version": self.next_version(), "parts": {}}))
        self.written = {}

    def merge(self, name: str, rows: DataFrame, schema: str, keys: list[str], order: list[Column]) -> int:
        """Upsert a batch job's rows as the next version; how many rows of the table changed.

        Rows that are not newer than the stored ones change nothing, so that a
        rerun of the same input leaves the table, and its version, as they are.
        """
        stored = self.newest(name, schema, keys, order)
        columns = stored.columns
        changed = latest_per_key(stored.unionByName(rows.select(columns)), keys, order).select(columns).subtract(stored)
        return self._add(name, changed, schema, keys, order)

    def insert(self, name: str, rows: DataFrame, schema: str, keys: list[str], order: list[Column]) -> int:
        """Add rows of keys that are not stored yet, of each the one with the least ``order``; how many came in."""
        stored = self.newest(name, schema, keys)
        new = earliest_per_key(rows.select(stored.columns), keys, order).join(stored.select(*keys), keys, "left_anti")
        return self._add(name, new.select(stored.columns), schema, keys, None)

    def _add(self, name: str, rows: DataFrame, schema: str, keys: list[str], order: list[Column] | None) -> int:
        version = self.next_version()
        rows = rows.persist()
        n = rows.count()
        if n:
            self.upsert(name, rows, version, schema, keys, order)
            self.commit(version)
        rows.unpersist()
        return n


SEEN_SCHEMA = "lane int, block bigint, seen bigint"
SEEN_KEYS = ["lane", "block"]


def unseen_messages(store: VersionedTables, batch: DataFrame, batch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier one held, each once, however late their copies come.

    The store has one bit for each offset seen, 64 offsets of a topic partition
    to a row, so a long stream needs no memory for it.  The marks of this batch
    count once its version is committed.
    """
    bit = F.coalesce(F.col("kafka_offset").bitwiseAND(63), F.lit(0)).cast("int")
    rows = batch.withColumns({"lane": F.coalesce("kafka_partition", F.lit(-1)),
                              "block": F.coalesce(F.shiftright("kafka_offset", 6), F.lit(-1)), "bit": bit})
    known = store.newest("seen", SEEN_SCHEMA, SEEN_KEYS)
    marks = rows.groupBy(*SEEN_KEYS).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("now"))
    store.upsert("seen", known.join(marks, SEEN_KEYS, "right").select(
        *SEEN_KEYS, F.coalesce("seen", F.lit(0)).bitwiseOR(F.col("now")).alias("seen")), batch_id, SEEN_SCHEMA, SEEN_KEYS)
    once = rows.repartition(*SEEN_KEYS).dropDuplicates([*SEEN_KEYS, "bit"])
    return (known.join(once, SEEN_KEYS, "right").where(F.getbit(F.coalesce("seen", F.lit(0)), F.col("bit")) == 0)
            .select(*batch.columns))
