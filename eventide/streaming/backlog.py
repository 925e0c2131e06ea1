"""Orders by status at the end of every day, kept up by a nightly load of the shop's change log.

A load takes the messages that arrived on the days since the last one and
stores the current orders and items together with the new days' figures, so
the next night reads neither old messages nor old figures again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.core import iso_ts
from eventide.operators import cdc
from eventide.sources.sinks import latest_per_key
from eventide.streaming.cdc import LOG_KEYS, LOG_ORDER, LOG_SCHEMA, ChangeStore

BACKLOG_SCHEMA = "day date, status string, orders bigint, value double, oldest_created timestamp"


class BacklogStore(ChangeStore):
    """Current orders and items, the figures of all loaded days, and the last day loaded."""

    def backlog(self) -> DataFrame:
        return self.newest("backlog", BACKLOG_SCHEMA, ["day", "status"])

    def last_day(self) -> dt.date | None:
        row = self.read("loaded", "day date").first()
        return row["day"] if row else None


def standing_rows(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What each row of a table looked like at the end of which days: (table_name, after_json, since, until).

    ``daily`` has one change per row and day of arrival.  A change that arrives
    after a newer one of its row changes nothing.  ``until`` is the first day on
    which the row no longer looked so; deleted rows are left out.
    """
    days = Window.partitionBy(*LOG_KEYS).orderBy("day")
    newest = F.max(F.struct(*LOG_ORDER, "op", "after_json")).over(days.rowsBetween(Window.unboundedPreceding, 0))
    return (daily.select("table_name", newest.alias("row"), F.greatest("day", F.lit(first)).alias("since"),
                         F.lead("day", 1, last + dt.timedelta(1)).over(days).alias("until"))
            .where((F.col("row.op") != "d") & (F.col("since") < F.col("until")))
            .select("table_name", "row.after_json", "since", "until"))


def status_by_day(standing: DataFrame) -> DataFrame:
    """Per day and status: orders, the value of their items and the time of the oldest order.

    Orders and items are first added up by the days between which they stood
    unchanged.  Only these sums, whose number depends on the days and not on the
    orders, are then spread over the single days.
    """
    def typed(table: str) -> DataFrame:
        row = F.from_json("after_json", cdc.ROW_SCHEMAS[table])
        return standing.where(F.col("table_name") == table).select(row.alias("row"), "since", "until")

    orders = typed("orders").select("row.id", "row.status", iso_ts("row.created_at").alias("created"), "since", "until")
    items = typed("order_items").select(F.col("row.order_id").alias("id"), F.col("since").alias("from"), F.col("until").alias("to"),
                                        (F.col("row.quantity") * F.col("row.sale_price")).alias("value"))
    span = ["status", "since", "until"]
    counts = orders.groupBy(*span).agg(F.count("*").alias("orders"), F.min("created").alias("oldest_created"))
    values = (orders.join(items, "id").select("status", F.greatest("since", "from").alias("since"),
                                              F.least("until", "to").alias("until"), "value")
              .where("since < until").groupBy(*span).agg(F.sum("value").alias("value")))
    return (counts.unionByName(values, allowMissingColumns=True)
            .withColumn("day", F.explode(F.sequence("since", F.date_sub("until", 1))))
            .groupBy("day", "status")
            .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
                 F.min("oldest_created").alias("oldest_created")))


def load_days(store: BacklogStore, messages: DataFrame, upto: dt.date | None = None) -> int:
    """Load the days after the last loaded one, up to ``upto`` or the last with messages; how many days.

    A day is loaded once, after it has ended.  Loading a day again changes
    nothing, and it makes no difference how many days one load takes.
    """
    done = store.last_day()
    arrived = F.col("kafka_timestamp")
    if done is not None:
        messages = messages.where(arrived >= F.lit(done + dt.timedelta(1)).cast("timestamp_ntz"))
    if upto is not None:
        messages = messages.where(arrived < F.lit(upto + dt.timedelta(1)).cast("timestamp_ntz"))
    changes = cdc.parse_changes(messages, ("orders", "order_items")).where("table_name is not null")
    order = [F.col(c) for c in LOG_ORDER]
    daily = latest_per_key(changes.select("table_name", F.col("row_id").alias("id"), "op", *LOG_ORDER, "after_json",
                                          arrived.cast("date").alias("day")), [*LOG_KEYS, "day"], order).persist()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        daily.unpersist()
        return 0
    before = None if done is None else store.newest_changes().withColumn("day", F.lit(done))
    first = first if done is None else done + dt.timedelta(1)
    known = daily if before is None else before.unionByName(daily)
    version = store.next_version()
    store.upsert("backlog", status_by_day(standing_rows(known, first, last)), version, BACKLOG_SCHEMA, ["day", "status"])
    store.upsert("changes", latest_per_key(daily.drop("day"), LOG_KEYS, order), version, LOG_SCHEMA, LOG_KEYS, order)
    store.write("loaded", store.spark.createDataFrame([(last,)], "day date"), version)
    store.commit(version)
    daily.unpersist()
    return (last - first).days + 1
