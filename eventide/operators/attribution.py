"""Credit for orders, given to the visits that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import running_max_before
from eventide.operators.leaderboard import running_sum

#: Visits and orders of one buyer are brought together by day.
DAY = 86_400_000_000


def touches(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Orders (user_id, at) and visits (user_id, session_id, at, source) in one table of positions in time.

    Times are microseconds.  A visit stands before an order of the same time.
    Of visits that start together, only the one with the smallest session id
    can be an order's last touch (``latest``).
    """
    together = Window.partitionBy("user_id", "at").orderBy("session_id")
    v = visits.select("user_id", "session_id", (F.col("at") * 2).alias("position"), "source", F.lit(1).alias("touch"),
                      F.when(F.row_number().over(together) == 1, F.struct(F.col("at"), "source")).alias("latest"))
    return v.unionByName(orders.select("user_id", (F.col("at") * 2 + 1).alias("position"), F.lit(0).alias("touch")),
                         allowMissingColumns=True)


def credited(both: DataFrame) -> DataFrame:
    """Per source: orders whose first and whose last touch it was, and orders split evenly over their touches.

    ``both`` comes from ``touches`` and is read several times, so it should be
    stored.  Orders without a touch count under a null source.

    An order with n touches gives each of them 1/n.  Seen from a visit, that is
    the sum of 1/n over all later orders of the buyer, so two running sums give
    all shares, and no visit is ever paired with an order.
    """
    known = both.where("user_id is not null")
    last = running_max_before(known, "user_id", "position", "latest", "last", 2 * DAY)
    day = F.floor(F.col("position") / (2 * DAY))
    counted = running_sum(last.withColumn("day", day), ["user_id"], "day", [F.col("position")], "touch", "n")
    weight = F.when((F.col("touch") == 0) & (F.col("n") > 0), 1 / F.col("n")).otherwise(0.0)
    shared = running_sum(counted.withColumns({"weight": weight, "day": -day}), ["user_id"], "day",
                         [F.desc("position")], "weight", "share")
    first = (known.where("touch = 1").groupBy("user_id")
             .agg(F.min(F.struct("position", "session_id", "source")).alias("first")))
    no, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def rows(df: DataFrame, source, first_orders, last_orders, shared_orders) -> DataFrame:
        return df.select(source.alias("source"), first_orders.alias("first_orders"), last_orders.alias("last_orders"),
                         shared_orders.alias("shared_orders"))

    touched = counted.where("touch = 0 and n > 0")
    lone = counted.where("touch = 0 and n = 0").select("touch").unionByName(both.where("user_id is null").select("touch"))
    parts = [rows(shared.where("touch = 1 and share > 0"), F.col("source"), no, no, F.col("share")),
             rows(touched.select("user_id").join(first, "user_id"), F.col("first.source"), one, no, F.lit(0.0)),
             rows(touched, F.col("last.source"), no, one, F.lit(0.0)),
             rows(lone, F.lit(None).cast("string"), one, one, F.lit(1.0))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("source").agg(*[F.sum(c).alias(c) for c in ("first_orders", "last_orders", "shared_orders")])
