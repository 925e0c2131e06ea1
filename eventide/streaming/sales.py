"""The live dashboard as a stream: order items are upserted by key as they arrive, and each
refresh recomputes the KPIs over the lookback window ending at the newest item seen.

Snapshots are written per micro-batch (a repeated batch rewrites its own
snapshot), and the change since the previous refresh is a ``lag`` over the
small snapshot table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.core import iso_ts
from eventide.plans import sales
from eventide.sources import sinks
from eventide.sources.tables import SCHEMAS, scan_or_empty, schema_of
from eventide.streaming.store import VersionedTables

SNAPSHOT_SCHEMA = "refresh_at timestamp, orders bigint, items bigint, sales bigint"


class DashboardStore(VersionedTables):
    """The newest version of every item, and the KPIs of each refresh."""

    def items(self, uncommitted: bool = False) -> DataFrame:
        return self.newest("items", SCHEMAS["shop_order_items"], ["item_id"], [iso_ts("updated_at")], uncommitted)

    def snapshots(self) -> DataFrame:
        return scan_or_empty(self.spark, f"{self.root}/snapshots", SNAPSHOT_SCHEMA + ", batch_id bigint")


def refresh(store: DashboardStore, users: DataFrame, products: DataFrame, batch: DataFrame, batch_id: int,
            lookback: str = "5 minutes") -> None:
    """Upsert one micro-batch of item versions, then store the KPIs over the lookback."""
    if batch_id <= (-1 if store.version() is None else store.version()):
        return
    order = [iso_ts("updated_at")]
    newest = sinks.latest_per_key(batch.select(*schema_of("shop_order_items").names), ["item_id"], order)
    store.upsert("items", newest, batch_id, SCHEMAS["shop_order_items"], ["item_id"], order)
    items = store.items(uncommitted=True)
    now = items.select(F.max(iso_ts("created_at"))).scalar()
    recent = items.where((iso_ts("created_at") >= now - F.expr(f"INTERVAL {lookback}"))
                         & (iso_ts("created_at") <= now))
    kpi = sales.kpis(sales.star_items(recent, users, products))
    (kpi.select(now.alias("refresh_at"), "orders", "items", "sales")
     .write.mode("overwrite").parquet(f"{store.root}/snapshots/batch_id={batch_id}"))
    store.commit(batch_id)


def run_dashboard(spark: SparkSession, items: DataFrame, users: DataFrame, products: DataFrame,
                  store: DashboardStore, checkpoint: str, available_now: bool = False, every: str = "5 seconds"):
    """Start the dashboard query over a stream of order item versions."""
    w = (items.writeStream.foreachBatch(lambda df, bid: refresh(store, users, products, df, bid))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def with_deltas(snapshots: DataFrame) -> DataFrame:
    """Each refresh's KPIs and their change since the previous refresh (the first against 0)."""
    w = Window.orderBy("batch_id")
    return snapshots.select(
        "batch_id", "refresh_at", "orders", "items", "sales",
        *[(F.col(k) - F.lag(k, 1, 0).over(w)).alias(f"d_{k}") for k in ("orders", "items", "sales")])
