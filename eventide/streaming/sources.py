"""Stream sources: a partitioned topic, or files with the topic's columns.

On a cluster with the Kafka connector, ``kafka_topic`` reads a topic (or a
pattern of topics) from the earliest offset; the checkpoint records the
offsets, so a restarted query resumes where it stopped without reading a
message twice.  Without a broker, ``file_topic`` reads Parquet files that
carry the same columns (partition, offset, timestamp, key, value or the
decoded fields).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.tables import schema_of


def kafka_topic(spark: SparkSession, servers: str, topic: str | None = None, pattern: str | None = None,
                max_offsets: int | None = None) -> DataFrame:
    """Messages of a topic (or every topic matching ``pattern``) from the earliest offset."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("startingOffsets", "earliest").option("failOnDataLoss", "false"))
    r = r.option("subscribePattern", pattern) if pattern else r.option("subscribe", topic)
    if max_offsets:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets))
    return r.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


#: Columns of raw messages as ``kafka_topic`` gives them, for topics stored as files.
MESSAGES = "key string, value string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz"


def file_topic(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A stream over Parquet files with a stored table's fixed schema, or with the columns given instead of its name.

    A batch takes all files it finds.
    """
    return spark.readStream.schema(table if " " in table else schema_of(table)).parquet(path)


def replay(df: DataFrame, path: str, start: Callable[[], StreamingQuery], slices: int = 4,
           order: str = "kafka_timestamp") -> None:
    """Feed a table to a stream in arrival order, a slice at a time.

    Slice bounds are approximate quantiles of ``order``; rows without a value
    come first.  Each slice is written by as many tasks as its scan has, then
    ``start`` resumes the query on the files under ``path`` until it has read
    them all.
    """
    at = F.col(order)
    cuts = df.select(F.percentile_approx(at, [i / slices for i in range(1, slices)], 1000)).first()[0] \
        if slices > 1 else []
    below = None
    for cut in [*sorted(set(cuts or [])), None]:
        part = df if below is None else df.where(at > F.lit(below))
        if cut is not None:
            part = part.where((at <= F.lit(cut)) | at.isNull() if below is None else at <= F.lit(cut))
        part.write.mode("append").parquet(path)
        start().awaitTermination()
        below = cut
