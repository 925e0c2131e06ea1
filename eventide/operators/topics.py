"""Health of topic partitions: lost, reread, resent and disordered messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.lateness import running_max_before

_ID = ["topic", "kafka_partition", "kafka_offset"]


def fingerprinted(rows: DataFrame, topic: str | None = None) -> DataFrame:
    """A topic's rows as (topic, kafka_partition, kafka_offset, at, content), where equal content has an equal digest."""
    if topic is not None:
        rows = rows.withColumn("topic", F.lit(topic))
    fields = [c for c in rows.columns if c not in (*_ID, "kafka_timestamp")]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(*_ID, F.unix_micros(F.col("kafka_timestamp").cast("timestamp")).alias("at"),
                       F.unhex(F.sha2(text, 256)).alias("content"))


def partition_health(rows: DataFrame) -> DataFrame:
    """One row per topic and partition with its messages and what is wrong with them.

    Rows of one offset are copies of one message.  A partition may hold most of
    all messages: they are counted by offset and by content before the partition
    is added up, and compared in time within stretches of offsets.
    """
    part = ["topic", "kafka_partition"]
    messages = rows.groupBy(*_ID).agg(F.count("*").alias("copies"), F.min("at").alias("at"), F.min("content").alias("content"))
    contents = messages.groupBy(*part, "content").agg(
        F.count("*").alias("messages"), F.sum("copies").alias("rows"), F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"))
    totals = contents.groupBy(*part).agg(
        F.sum("messages").alias("messages"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("rows").alias("rows"), F.count("*").alias("contents"))
    timed = messages.select(F.struct(*part).alias("part"), "kafka_offset", "at")
    late = (running_max_before(timed, "part", "kafka_offset", "at", "before").where("at < before")
            .groupBy("part.topic", "part.kafka_partition").agg(F.count("*").alias("disordered_messages")))
    return totals.join(late, part, "left").select(
        *part, "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("rows") - F.col("messages")).alias("reread_rows"),
        (F.col("messages") - F.col("contents")).alias("resent_messages"),
        F.coalesce("disordered_messages", F.lit(0).cast("long")).alias("disordered_messages"))
