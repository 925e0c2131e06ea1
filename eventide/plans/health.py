"""Checks of the stored topics before anyone builds totals on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.topics import fingerprinted, partition_health
from eventide.sources.tables import read_table


def topic_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Lost, reread, resent and disordered messages of every topic partition."""
    topics = [fingerprinted(read_table(spark, root, t), t) for t in ("game_scores", "supplier_bids", "rec_feedback")]
    topics.append(fingerprinted(read_table(spark, root, "shop_changes")))
    return partition_health(reduce(DataFrame.unionByName, topics))


#: What makes up a message of each topic.
_CONTENTS = {
    "game_scores": "user_id, team_id, team_name, score, event_time_millis, event_type",
    "supplier_bids": "order_id, bid_time, price, item, supplier",
    "rec_feedback": "key, value",
    "shop_changes": "key, value",
}

TOPIC_HEALTH_REPORT_SQL = f"""
WITH m AS ({' UNION ALL '.join(f'''
  SELECT {'topic' if t == 'shop_changes' else f"'{t}'"} AS topic, kafka_partition, kafka_offset, min(kafka_timestamp) AS sent,
         count(*) AS copies, min(CAST(to_json(row({c})) AS VARCHAR)) AS content
  FROM {t} GROUP BY ALL''' for t, c in _CONTENTS.items())}),
w AS (SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, content ORDER BY kafka_offset) > 1 AS resent,
             sent < max(sent) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS disordered FROM m)
SELECT topic, kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       CAST(sum(copies) - count(*) AS BIGINT) AS reread_rows, count(*) FILTER (WHERE resent) AS resent_messages,
       count(*) FILTER (WHERE disordered) AS disordered_messages
FROM w GROUP BY topic, kafka_partition
"""
