"""Change capture as a stream: each micro-batch adds the newest change per key to its table.

A table's stored form keeps, per key, the newest change seen so far (op, log
position and row), so deletes survive until a newer change arrives and the
result does not depend on how the log is cut into batches.  A batch is parsed
and written once for all tables; a repeated batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import cdc
from eventide.sources.sinks import latest_per_key
from eventide.streaming.store import VersionedTables

LOG_SCHEMA = "table_name string, id string, op string, lsn bigint, kafka_offset bigint, after_json string"
LOG_KEYS = ["table_name", "id"]
LOG_ORDER = ["lsn", "kafka_offset"]


class ChangeStore(VersionedTables):
    """The newest change per key of all captured tables."""

    def newest_changes(self) -> DataFrame:
        return self.newest("changes", LOG_SCHEMA, LOG_KEYS, [F.col(c) for c in LOG_ORDER])

    def catch_up(self, changes: DataFrame) -> int:
        """Store what parsed changes add to the tables; how many keys changed."""
        return self.merge("changes", newest_changes(changes), LOG_SCHEMA, LOG_KEYS, [F.col(c) for c in LOG_ORDER])

    def current(self, table: str, time_cols: tuple[str, ...] = ()) -> DataFrame:
        """The table as it stands: newest rows, deleted keys left out, typed."""
        live = self.newest_changes().where((F.col("table_name") == table) & (F.col("op") != "d"))
        return cdc.typed_rows(live.select("id", "after_json"), table, time_cols)


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest change per table and key among parsed changes, as the store keeps them."""
    rows = changes.where("table_name is not null").withColumnRenamed("row_id", "id")
    return latest_per_key(rows.select("table_name", "id", "op", "lsn", "kafka_offset", "after_json"), LOG_KEYS,
                          [F.col(c) for c in LOG_ORDER])


def apply_changes(store: ChangeStore, messages: DataFrame, batch_id: int, tables: tuple[str, ...]) -> None:
    """Store the newest change per key of one micro-batch of change messages."""
    done = store.version()
    if done is not None and batch_id <= done:
        return
    newest = newest_changes(cdc.parse_changes(messages, tables))
    store.upsert("changes", newest, batch_id, LOG_SCHEMA, LOG_KEYS, [F.col(c) for c in LOG_ORDER])
    store.commit(batch_id)


def run_cdc(messages: DataFrame, store: ChangeStore, checkpoint: str, tables: tuple[str, ...],
            available_now: bool = False, every: str = "30 seconds"):
    """Start the change-capture query over a stream of change messages."""
    w = (messages.writeStream.foreachBatch(lambda df, bid: apply_changes(store, df, bid, tables))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()
