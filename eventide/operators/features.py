"""Daily feature rollups, calendar lags, point-in-time joins and validation rules.

Everything is keyed by ``location_id`` so the jobs scale by station; windows
run per (key, time bucket) so a long history never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.core import mean_rounded

DAY_MS = 86_400_000


def daily_means(readings: DataFrame, lo: float = 0.0, hi: float = 500.0) -> DataFrame:
    """Rounded daily mean PM2.5 per (location_id, day) and the number of hourly values.

    Readings outside ``[lo, hi]`` are excluded; readings sharing a
    (location_id, measured_at) are averaged into one hourly value first.
    """
    valid = readings.where(F.col("pm2_5").between(lo, hi))
    hourly = valid.groupBy("location_id", "measured_at").agg(F.avg(F.col("pm2_5").cast("decimal(24,8)")).alias("v"))
    return (hourly.groupBy("location_id", F.to_date("measured_at").alias("day"))
            .agg(mean_rounded("v", 2).alias("pm2_5"), F.count(F.lit(1)).cast("int").alias("readings")))


def calendar_lags(daily: DataFrame, keys: list[str], day: str, value: str, lags: list[int],
                  names: list[str] | None = None) -> DataFrame:
    """Add the value exactly k calendar days earlier for each k; rows missing any lag are dropped.

    Each row is shifted forward by every k and the shifted copies are
    gathered with one aggregation, instead of one self-join per lag.
    """
    names = names or [f"lag{k}" for k in lags]
    shifted = daily.select(*keys, F.explode(F.array(*[F.struct(F.lit(k).alias("k"),
                                                               F.date_add(F.col(day), k).alias("_d"))
                                                      for k in lags])).alias("s"), F.col(value).alias("_v"))
    shifted = shifted.select(*keys, F.col("s._d").alias(day), F.col("s.k").alias("k"), "_v")
    pivot = shifted.groupBy(*keys, day).agg(*[F.max(F.when(F.col("k") == k, F.col("_v"))).alias(n)
                                             for k, n in zip(lags, names)],
                                           *[F.max(F.when(F.col("k") == k, F.lit(True))).alias(f"_has{k}")
                                             for k in lags])
    cond = F.lit(True)
    for k in lags:
        cond = cond & F.col(f"_has{k}").isNotNull()
    return (daily.join(pivot.where(cond), [*keys, day])
            .drop(*[f"_has{k}" for k in lags]))


def daily_weather(hourly: DataFrame) -> DataFrame:
    """Per (location_id, day, lead_days): mean temperature and wind, wet hours, hours, issue date.

    Of several issues of one (station, hour, lead) the latest ``issued_at``
    is kept; exact repeats count once.  Each value is a ``max_by`` over
    ``issued_at``, whose fixed-width buffers keep the reduction a hash
    aggregate (one issue time never carries two different forecasts).
    """
    latest = (hourly.groupBy("location_id", "forecast_for", "lead_days")
              .agg(F.struct(*[F.max_by(c, "issued_at").alias(c)
                              for c in ("temperature_2m", "wind_speed_10m", "precipitation")]).alias("r")))
    return (latest.groupBy("location_id", F.to_date("forecast_for").alias("day"), "lead_days")
            .agg(mean_rounded("r.temperature_2m", 2).alias("temperature_2m"),
                 mean_rounded("r.wind_speed_10m", 2).alias("wind_speed_10m"),
                 F.count_if(F.col("r.precipitation") > 0).cast("int").alias("wet_hours"),
                 F.count(F.lit(1)).cast("int").alias("hours"))
            .select("location_id", "day", "lead_days", F.date_sub("day", F.col("lead_days")).alias("issued_on"),
                    "temperature_2m", "wind_speed_10m", "wet_hours", "hours"))


def daily_air_quality(daily: DataFrame) -> DataFrame:
    """Daily means with the weekend flag and the previous calendar day's mean (first days dropped)."""
    lagged = calendar_lags(daily, ["location_id"], "day", "pm2_5", [1], ["pm2_5_lag1"])
    return lagged.select("location_id", "day", "pm2_5", "readings",
                         (F.weekday("day") >= 5).alias("is_weekend"), "pm2_5_lag1")


def point_in_time_join(entities: DataFrame, features: DataFrame, keys: list[str], entity_ts: str,
                       feature_ts: str, feature_cols: list[str], ttl_ms: int,
                       bucket_ms: int | None = None) -> DataFrame:
    """Left as-of join: for each entity row, the newest feature row of the same keys with
    ``t - ttl <= time <= t`` (both ends included), else nulls.

    ``entity_ts`` and ``feature_ts`` are epoch-ms columns.  The whole feature
    row travels as one struct, so a null feature is never filled from an
    older row.  Both sides are unioned and scanned in time order per
    (keys, time bucket); feature rows within ``ttl`` of a bucket's start
    are copied into that bucket, so no key's history is sorted in one task.
    At equal times a feature row sorts before the entity row, so it is seen.
    """
    width = max(bucket_ms or 0, ttl_ms, 1)
    ecols = entities.columns
    feat = features.select(*keys, F.col(feature_ts).alias("_t"),
                           F.struct(F.col(feature_ts).alias("_ft"), *[F.col(c) for c in feature_cols]).alias("_f"))
    b = F.floor(F.col("_t") / width)
    left = entities.select(*ecols, F.col(entity_ts).alias("_t")).select(
        *ecols, "_t", b.alias("_b"), F.lit(1).alias("_side"))
    own = feat.select(*keys, "_t", "_f", b.alias("_b"), F.lit(0).alias("_side"))
    halo = (feat.where(F.col("_t") >= (b + 1) * width - ttl_ms)
            .select(*keys, "_t", "_f", (b + 1).alias("_b"), F.lit(0).alias("_side")))
    both = left.unionByName(own, allowMissingColumns=True).unionByName(halo, allowMissingColumns=True)
    w = (Window.partitionBy(*keys, "_b").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    m = F.last("_f", ignorenulls=True).over(w)
    found = (both.withColumn("_m", m).where(F.col("_side") == 1)
             .withColumn("_m", F.when(F.col("_m._ft") >= F.col("_t") - ttl_ms, F.col("_m"))))
    return found.select(*ecols, *[F.col("_m")[c].alias(c) for c in feature_cols])


@dataclass(frozen=True)
class Rule:
    """One validation rule on one column: ``range`` (with bounds) or ``not_null``."""

    column: str
    kind: str
    lo: float | None = None
    hi: float | None = None
    hi_open: bool = False

    @property
    def name(self) -> str:
        return f"{self.column}:{self.kind}"

    def fails(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        bad = F.lit(False)
        if self.lo is not None:
            bad = bad | (c < self.lo)
        if self.hi is not None:
            bad = bad | ((c >= self.hi) if self.hi_open else (c > self.hi))
        return c.isNotNull() & bad


def rule_counts(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Failures and checked rows per rule, in one pass over the table."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(r.fails()).alias(f"_r{i}") for i, r in enumerate(rules)])
    stacked = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"_r{i}").alias("failures"))
                                  for i, r in enumerate(rules)]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("s"), "_rows").select(
        "table_name", "s.rule", "s.failures", F.col("_rows").alias("rows"))


def quarantine(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows breaking any rule, with the names of the rules they break."""
    names = F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules]))
    return df.withColumn("failed_rules", names).where(F.size("failed_rules") > 0)


def validate(df: DataFrame, table: str, rules: list[Rule], on_fail: str = "raise") -> DataFrame:
    """Check rules before a write.

    ``raise``: any failure refuses the write with an error naming the rules.
    ``count``: returns the per-rule counts and leaves routing to the caller
    (see ``quarantine``).
    """
    counts = rule_counts(df, table, rules)
    if on_fail == "raise":
        bad = [(r.rule, r.failures) for r in counts.where(F.col("failures") > 0).collect()]
        if bad:
            raise ValueError(f"{table}: validation failed: {bad}")
    return counts


AIR_RULES = [Rule("pm2_5", "range", 0.0, 500.0), Rule("location_id", "not_null"),
             Rule("measured_at", "not_null"), Rule("pm2_5", "not_null")]

WEATHER_RULES = [Rule("lead_days", "range", 1, 7), Rule("temperature_2m", "range", -60.0, 60.0),
                 Rule("precipitation", "range", 0.0, 500.0), Rule("wind_speed_10m", "range", 0.0, 400.0),
                 Rule("wind_direction_10m", "range", 0.0, 360.0, hi_open=True)] + [
    Rule(c, "not_null") for c in ["location_id", "forecast_for", "issued_at", "lead_days", "temperature_2m",
                                  "precipitation", "wind_speed_10m", "wind_direction_10m"]]

DAILY_AIR_RULES = [Rule("pm2_5", "range", 0.0, 500.0), Rule("location_id", "not_null"), Rule("day", "not_null"),
                   Rule("pm2_5", "not_null")]

DAILY_WEATHER_RULES = [Rule("lead_days", "range", 1, 7), Rule("wet_hours", "range", 0, 24),
                       Rule("location_id", "not_null"), Rule("day", "not_null")]


def outages(readings: DataFrame, lo: float = 0.0, hi: float = 500.0) -> DataFrame:
    """Every stretch of hours without a usable reading, between two hours of the station that have one.

    A reading is usable if its value lies in [lo, hi].  ``value_before`` and
    ``value_after`` are the means of the usable hours on either side.
    """
    hours = (readings.where(F.col("pm2_5").between(lo, hi))
             .groupBy("location_id", F.date_trunc("hour", F.col("measured_at").cast("timestamp")).alias("hour"))
             .agg(F.avg("pm2_5").alias("value")))
    w = Window.partitionBy("location_id").orderBy("hour")
    gap = hours.select("location_id", "hour", "value", F.lag("hour").over(w).alias("before"), F.lag("value").over(w).alias("was"))
    missing = F.expr("cast((unix_seconds(hour) - unix_seconds(before)) div 3600 - 1 as bigint)")
    return gap.withColumn("hours", missing).where("hours > 0").select(
        "location_id", (F.col("before") + F.expr("INTERVAL 1 HOUR")).alias("outage_start"),
        (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("outage_end"), "hours",
        F.col("was").alias("value_before"), F.col("value").alias("value_after"))
