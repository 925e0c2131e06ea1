"""Raw score messages typed into a table by hour of play; unreadable ones kept in a quarantine.

Each micro-batch writes both tables under its own number before it is
committed.  If it stops between the two writes, its repeat writes the same rows
to the same places, and readers see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.core import ms_to_ts
from eventide.sources.tables import scan_or_empty
from eventide.streaming.store import VersionedTables

TEXT_FIELDS = ("user_id", "team_id", "team_name", "event_type")
#: Whole-number fields and their bits.
NUMBER_FIELDS = {"score": 32, "event_time_millis": 64}
ORDER = ("user_id", "team_id", "team_name", "score", "event_time_millis", "event_type")

SCORES = ("kafka_partition int, kafka_offset bigint, user_id string, team_id string, team_name string, score int, "
          "event_time_millis bigint, event_type string, event_time timestamp")
QUARANTINE = "kafka_partition int, kafka_offset bigint, reason string, value string"


def decode_scores(messages: DataFrame) -> DataFrame:
    """Messages with their six typed fields, ``event_time``, and a ``reason`` where they cannot be read.

    Reasons, the first that applies: ``undecodable`` (no JSON object),
    ``missing_field`` (absent or null), ``wrong_type`` (not text, or not a whole
    number of the field's size).  Fields of unreadable messages are null.
    """
    parsed = messages.withColumn("json", F.try_parse_json("value"))
    kinds = parsed.withColumns({f"kind_{c}": F.schema_of_variant(F.try_variant_get("json", f"$.{c}", "variant")) for c in ORDER})
    missing, wrong = F.lit(False), F.lit(False)
    for c in ORDER:
        kind = F.col(f"kind_{c}")
        missing |= kind.isNull() | (kind == "VOID")
        if c in TEXT_FIELDS:
            wrong |= kind != "STRING"
        else:
            value = F.try_variant_get("json", f"$.{c}", "bigint")
            limit = 1 << NUMBER_FIELDS[c] - 1
            wrong |= (kind != "BIGINT") | ~value.between(-limit, limit - 1)
    is_object = F.startswith(F.schema_of_variant("json"), F.lit("OBJECT"))
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), "undecodable").when(missing, "missing_field").when(wrong, "wrong_type"))
    good = kinds.withColumn("reason", reason)
    kind_of = {c: "string" for c in TEXT_FIELDS} | {"score": "int", "event_time_millis": "bigint"}
    fields = [F.when(F.col("reason").isNull(), F.try_variant_get("json", f"$.{c}", kind_of[c])).alias(c) for c in ORDER]
    return (good.select("kafka_partition", "kafka_offset", "value", "reason", *fields)
            .withColumn("event_time", ms_to_ts("event_time_millis")))


class ScoreTables(VersionedTables):
    """The score table, divided by hour of play, and the quarantine."""

    def _rows(self, name: str, schema: str) -> DataFrame:
        version = self.version()
        return scan_or_empty(self.spark, f"{self.root}/{name}", schema).where(
            F.col("batch_id") <= (-1 if version is None else version))

    def scores(self) -> DataFrame:
        return self._rows("scores", f"{SCORES}, hour timestamp, batch_id bigint")

    def quarantine(self) -> DataFrame:
        return self._rows("quarantine", f"{QUARANTINE}, batch_id bigint")

    def add(self, name: str, rows: DataFrame, batch_id: int, *parts: str) -> None:
        """Write a batch's rows; what an unfinished attempt of the same batch left is replaced."""
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts, "batch_id").parquet(f"{self.root}/{name}"))


def load_batch(store: ScoreTables, messages: DataFrame, batch_id: int) -> None:
    """Type one micro-batch of raw messages and store the good and the bad ones."""
    done = store.version()
    if done is not None and batch_id <= done:
        return
    decoded = decode_scores(messages).persist()
    good = decoded.where("reason is null").drop("reason", "value").withColumn("hour", F.date_trunc("hour", "event_time"))
    store.add("scores", good, batch_id, "hour")
    store.add("quarantine", decoded.where("reason is not null").select("kafka_partition", "kafka_offset", "reason", "value"), batch_id)
    store.commit(batch_id)
    decoded.unpersist()


def run_score_load(messages: DataFrame, store: ScoreTables, checkpoint: str, available_now: bool = False,
                   every: str = "30 seconds"):
    """Start the load over a stream of raw score messages."""
    w = (messages.writeStream.foreachBatch(lambda df, bid: load_batch(store, df, bid))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()
