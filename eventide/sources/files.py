"""Headed CSV tables and keyed message output.

CSV files (users, products, features, visit history) are read with a fixed
schema and quoted fields; messages are written as (key, value) pairs to a
Kafka topic when the connector is present, or to Parquet with the same
columns, at least once in both cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A headed CSV table with quoted fields, read with a fixed schema (no inference)."""
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a headed CSV table with quoted fields, replacing what is stored at ``path``."""
    (df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .csv(path))


def keyed_messages(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, value) message pairs: the key column as text, the fields as a JSON object (nulls kept)."""
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def write_topic(messages: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
                batch_id: int | None = None) -> None:
    """Write (key, value) messages to a Kafka topic, or, without a broker, append them to Parquet.

    With a ``batch_id`` the files of that batch are replaced, so a repeated
    micro-batch leaves one copy there; a broker gets its messages again.
    """
    if servers:
        (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    elif path and batch_id is not None:
        messages.select("key", "value").write.mode("overwrite").parquet(f"{path}/topic={topic}/batch_id={batch_id}")
    elif path:
        messages.select(F.lit(topic).alias("topic"), "key", "value").write.mode("append").parquet(path)
    else:
        raise ValueError("write_topic needs a broker address or a path")
