"""Supplier bids as a stream: arrival-order lateness, windowed totals and late bids, topic to topic.

Spark keeps one watermark per query and has no side output, so lateness is
computed as data, as the batch jobs do: a running maximum of event times per
offset bucket.  Between micro-batches only each topic partition's maximum and
last offset are kept, which continue the maximum and drop re-read copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.core import local_ts, ms_to_ts
from eventide.operators import lateness as lt
from eventide.sources.files import keyed_messages, write_topic
from eventide.sources.tables import scan_or_empty
from eventide.streaming.store import VersionedTables

BID_FIELDS = ["order_id", "bid_time", "price", "item", "supplier"]
BID_SCHEMA = "order_id string, bid_time string, price double, item string, supplier string"
TAGGED = (f"kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz, {BID_SCHEMA}, t bigint, m bigint, "
          "t_streams bigint, t_datastream bigint, streams_tag string, datastream_tag string, table_tag string")
PROGRESS = "kafka_partition int, seen bigint, last_offset bigint"
TOTALS = "window_start string, window_end string, supplier string, total_price double, count bigint"
TOTAL_KEYS = ["window_start", "supplier"]
STATS_TOPIC, SKIPPED_TOPIC = "bids-stats", "bids-skipped"


class BidStore(VersionedTables):
    """Tagged bids, running totals and each topic partition's progress under one folder."""

    def tagged(self) -> DataFrame:
        """All tagged bids committed so far."""
        version = self.version()
        rows = scan_or_empty(self.spark, f"{self.root}/tagged", f"{TAGGED}, v bigint")
        return rows.where(F.col("v") <= (-1 if version is None else version)).drop("v")

    def topics(self) -> str:
        """Where messages go when there is no broker."""
        return f"{self.root}/topics"


def with_tags(tagged: DataFrame) -> DataFrame:
    """Add each rule's fallback time and tag to rows carrying ``t`` and ``m``."""
    arrival_ms = F.unix_millis(F.col("kafka_timestamp").cast("timestamp"))
    d = (tagged.withColumn("t_streams", F.coalesce(F.col("t"), F.col("m")))
         .withColumn("t_datastream", F.coalesce(F.col("t"), arrival_ms)))
    return (d.withColumn("streams_tag", lt.tag_late_by_window(F.col("t_streams"), F.col("m"), grace_ms=5_000))
            .withColumn("datastream_tag", lt.tag_late_by_window(F.col("t_datastream"), F.col("m"),
                                                                grace_ms=10_000, strict=False))
            .withColumn("table_tag", lt.tag_late_by_age(F.col("t"), F.col("m"), 5_000, 5_000)))


def tag_batch(bids: DataFrame, progress: DataFrame) -> DataFrame:
    """New bids of one micro-batch with their tags, going on from the progress of earlier batches."""
    known = F.broadcast(progress)  # one row for each topic partition
    new = (bids.join(known, "kafka_partition", "left")
           .where(F.col("last_offset").isNull() | (F.col("kafka_offset") > F.col("last_offset")))
           .withColumn("t", F.unix_millis(local_ts("bid_time"))))
    inside = lt.running_max_before(new, "kafka_partition", "kafka_offset", "t", "m", drop_copies=True)
    names = [c.split()[0] for c in TAGGED.split(", ")]
    return with_tags(inside.withColumn("m", F.greatest("m", "seen"))).select(*names)


def totals_of(tagged: DataFrame) -> DataFrame:
    """Valid bids of the first rule per 5-second window and supplier."""
    iso, start = "yyyy-MM-dd'T'HH:mm:ss'Z'", lt.window_start_ms(F.col("t_streams"))
    sums = (tagged.where("streams_tag = 'valid'")
            .groupBy(start.alias("ws"), F.coalesce("supplier", F.lit("UNKNOWN")).alias("supplier"))
            .agg(F.sum(F.coalesce("price", F.lit(0.0))).alias("total_price"), F.count(F.lit(1)).alias("count")))
    return sums.select(F.date_format(ms_to_ts("ws"), iso).alias("window_start"),
                       F.date_format(ms_to_ts(F.col("ws") + lt.FIVE_S), iso).alias("window_end"),
                       "supplier", "total_price", "count")


def apply_bids(store: BidStore, batch: DataFrame, batch_id: int, servers: str | None = None) -> None:
    """Tag one micro-batch, add it to the totals and publish the changed totals and the late bids.

    Totals are published as absolute values keyed by supplier, so of several
    messages for one window the last counts, and a repeated batch repeats them.
    """
    done = store.version()
    if done is not None and batch_id <= done:
        return
    progress = store.read("progress", PROGRESS)
    store.write("tagged", tag_batch(batch, progress), batch_id)
    tagged = store.read("tagged", TAGGED, batch_id)
    mine = totals_of(tagged)
    before = store.newest("totals", TOTALS, TOTAL_KEYS).join(mine.select(*TOTAL_KEYS), TOTAL_KEYS, "left_semi")
    totals = before.unionByName(mine).groupBy("window_start", "window_end", "supplier").agg(
        F.sum("total_price").alias("total_price"), F.sum("count").alias("count"))
    store.upsert("totals", totals, batch_id, TOTALS, TOTAL_KEYS)
    changed = store.read("totals", TOTALS, batch_id).join(mine.select(*TOTAL_KEYS), TOTAL_KEYS, "left_semi")
    write_topic(keyed_messages(changed, "supplier", changed.columns), STATS_TOPIC, servers, store.topics(), batch_id)
    late = lt.late_records_json(tagged.where("streams_tag = 'late'"), BID_FIELDS)
    write_topic(late, SKIPPED_TOPIC, servers, store.topics(), batch_id)
    moved = tagged.groupBy("kafka_partition").agg(F.max(F.greatest("t", "m")).alias("seen"),
                                                  F.max("kafka_offset").alias("last_offset"))
    store.write("progress", progress.unionByName(moved).groupBy("kafka_partition").agg(
        F.max("seen").alias("seen"), F.max("last_offset").alias("last_offset")), batch_id)
    store.commit(batch_id)


def run_bids(bids: DataFrame, store: BidStore, checkpoint: str, servers: str | None = None,
             available_now: bool = False, every: str = "5 seconds"):
    """Start the bid query over typed bids; its tagged table feeds the windowed totals of every rule."""
    w = (bids.writeStream.foreachBatch(lambda df, bid: apply_bids(store, df, bid, servers))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def published(store: BidStore) -> DataFrame:
    """Both output topics read back: the last total of each window and supplier, and every late bid."""
    fields = (f"{TOTALS}, order_id string, bid_time string, price double, item string, late boolean")
    version = store.version()
    rows = (scan_or_empty(store.spark, store.topics(), "key string, value string, topic string, batch_id bigint")
            .where(F.col("batch_id") <= (-1 if version is None else version))
            .select("topic", F.col("key").alias("message_key"), "value", "batch_id", F.from_json("value", fields).alias("f")))
    stats = (rows.where(F.col("topic") == STATS_TOPIC).groupBy("topic", "message_key", "f.window_start")
             .agg(F.max_by(F.struct("value", "f"), "batch_id").alias("last"))
             .select("topic", "message_key", "last.value", "last.f"))
    late = rows.where(F.col("topic") == SKIPPED_TOPIC).select("topic", "message_key", "value", "f")
    return stats.unionByName(late).select("topic", "message_key", "value", "f.*").select(
        "topic", "message_key", "value", "window_start", "window_end", "supplier", "total_price", "count",
        "order_id", "bid_time", "price", "item", "late")
