"""The LinUCB trainer as a stream: history first, then live feedback, models published per batch.

State is the per-arm statistics table (``events``, ``a``, ``b``), stored as
absolute values and versioned by micro-batch id, so a repeated batch is
skipped and a restart resumes from the last stored version.  Each batch
adds its own statistics, inverts only the arms it changed and upserts their
models into the published key-value store (last write wins).  Bad messages
go to a quarantine table with their reason and never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import bandits as bd
from eventide.sources.tables import scan_or_empty
from eventide.streaming.store import VersionedTables, unseen_messages

STATE_SCHEMA = "arm bigint, events bigint, a array<array<double>>, b array<double>"
MODEL_SCHEMA = "key string, product_id string, a_inv array<array<double>>, b array<double>"


class TrainerStore(VersionedTables):
    """Statistics, published models and quarantined messages under one folder."""

    def statistics(self, uncommitted: bool = False) -> DataFrame:
        return self.newest("state", STATE_SCHEMA, ["arm"], uncommitted=uncommitted)

    def models(self) -> DataFrame:
        return self.newest("models", MODEL_SCHEMA, ["key"])

    def quarantine(self) -> DataFrame:
        return scan_or_empty(self.spark, f"{self.root}/quarantine",
                             "kafka_partition int, kafka_offset bigint, value string, reason string")


def publish(models: DataFrame) -> DataFrame:
    return models.select(F.concat(F.lit("linucb:"), F.col("arm").cast("string")).alias("key"),
                         F.col("arm").cast("string").alias("product_id"), "a_inv", "b")


def bootstrap(store: TrainerStore, history: DataFrame) -> None:
    """Load the history file as version -1 (before any live batch), once."""
    if store.version() is not None:
        return
    state = bd.linucb_stats(history)
    store.upsert("state", state, -1, STATE_SCHEMA, ["arm"])
    stored = store.statistics(uncommitted=True)
    store.upsert("models", publish(bd.linucb_solve(stored)), -1, MODEL_SCHEMA, ["key"])
    store.commit(-1)


def apply_feedback(store: TrainerStore, messages: DataFrame, batch_id: int) -> None:
    """Add the new messages of one micro-batch of feedback to the statistics and publish the changed arms."""
    current = store.version()
    if current is not None and batch_id <= current:
        return
    decoded = bd.decode_feedback(unseen_messages(store, messages, batch_id))
    (decoded.where(F.col("status") == "quarantined")
     .select("kafka_partition", "kafka_offset", "value", "reason")
     .write.mode("overwrite").parquet(f"{store.root}/quarantine/batch_id={batch_id}"))
    events = decoded.where(F.col("status") == "ok").select(F.col("product_id").alias("arm"), "reward",
                                                           "context_vector")
    delta = bd.linucb_stats(events, with_identity=False)
    before = store.statistics().join(delta.select("arm"), "arm", "left_semi")
    store.upsert("state", bd.linucb_add(before, delta), batch_id, STATE_SCHEMA, ["arm"])
    changed = store.statistics(uncommitted=True).join(delta.select("arm"), "arm", "left_semi")
    store.upsert("models", publish(bd.linucb_solve(changed)), batch_id, MODEL_SCHEMA, ["key"])
    store.commit(batch_id)


def run_trainer(spark: SparkSession, history: DataFrame, feedback: DataFrame, store: TrainerStore,
                checkpoint: str, every: str = "5 seconds", available_now: bool = False):
    """Start the trainer: history as the initial state, then the feedback stream, one publish per trigger."""
    bootstrap(store, history)
    w = (feedback.writeStream.foreachBatch(lambda df, bid: apply_feedback(store, df, bid))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()
