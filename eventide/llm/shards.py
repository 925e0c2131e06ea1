"""Shuffled shards of a corpus that fits no machine's memory.

The first pass scatters whole records into buckets that fit in memory, by a
seeded hash.  The second shuffles each bucket in memory and deals its records
over the shards.  Together they give a uniform random order of all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Mean bytes of text in a bucket; a task holds a few copies of one bucket, and only of one.
BUCKET_BYTES = 64_000_000


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, text_col: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every record with ``shard`` (from 0) and ``slot``, its place in the shard.

    Shards differ by at most one record, and slots run from 0 without gaps.
    The order depends on the seed, the bucket size and the records alone.  Null and empty texts
    are records like any other, repeated rows stay, an empty table gives none.
    Columns of the input named shard or slot are replaced; map columns cannot
    be hashed and are not supported.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), *docs.columns), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(F.xxhash64(F.lit(seed + 1), *docs.columns).alias("order"), F.struct(*docs.columns).alias("row"))
        .alias("record"))
    begins = (scattered.groupBy("bucket").agg(F.count("*").alias("n"))
              .select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("begin")))
    # Each bucket is a partition of its own number, which seeds its shuffle, and its records are sorted first:
    # neither the session's partition counts nor a task that runs again change the order.
    filled = (scattered.repartitionById(buckets, "bucket").groupBy("bucket")
              .agg(F.sort_array(F.collect_list("record")).alias("records")).join(F.broadcast(begins), "bucket"))
    dealt = filled.select("begin", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
    place = F.col("begin") + F.col("at")
    return dealt.select("record.row.*", (place % shards).cast("int").alias("shard"),
                        F.floor(place / shards).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own; its files, in order of their names, hold ascending slots."""
    sharded.write.partitionBy("shard").parquet(path)
