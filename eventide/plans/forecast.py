"""Forecast pipeline jobs: daily feature loads, training, sweeps, daily inference and backtests.

Durable outputs (feature tables, pinned training sets, models, stored
forecasts) live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.core import round_half_up
from eventide.operators import feature_views as fv
from eventide.operators import features as ft
from eventide.operators import forecasting as fc
from eventide.plans import air
from eventide.sources.sinks import replace_partition
from eventide.sources.tables import read_table, scan_or_empty

WEATHER = ["temperature_2m", "wind_speed_10m", "wet_hours"]
#: Feature sets of the two served models, by version.
MODEL_FEATURES = {"12": WEATHER + ["is_weekend"], "7": WEATHER}
#: Run date of the daily inference job.
RUN_AS_OF = "2026-12-24"
BACKTEST_DAYS = 30

DAILY_WEATHER_SCHEMA = ("location_id string, day date, lead_days int, issued_on date, temperature_2m double, "
                        "wind_speed_10m double, wet_hours int, hours int")
DAILY_AIR_SCHEMA = ("location_id string, day date, pm2_5 double, readings int, is_weekend boolean, "
                    "pm2_5_lag1 double")
PREDICTION_SCHEMA = ("location_id string, day date, lead_days int, pm2_5 double, model_version string, "
                     "as_of date")


class FeatureStore:
    """Daily feature tables and stored forecasts under one shared folder.

    Tables are partitioned by day (forecasts by run date) and a load
    replaces exactly the partitions it computed, which makes it an upsert
    by key: a rerun writes the same rows again.  A reset starts a new
    generation folder, which empties the feature tables and the stored
    forecasts without deleting anything.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _generation(self) -> str:
        return session.read_pointer(self.spark, f"{self.root}/_generation") or "g0"

    def reset(self) -> None:
        session.write_pointer(self.spark, f"{self.root}/_generation", f"g-{uuid.uuid4().hex}")

    def path(self, table: str) -> str:
        return f"{self.root}/{self._generation()}/{table}"

    def write(self, df: DataFrame, table: str, partition: str) -> None:
        replace_partition(df, self.path(table), partition)

    def read(self, table: str, schema: str) -> DataFrame:
        return scan_or_empty(self.spark, self.path(table), schema)


def load_daily_features(spark: SparkSession, readings: DataFrame, weather: DataFrame, store: FeatureStore,
                        first_day: str, last_day: str, origin: str) -> None:
    """One load of the daily tables for days ``first_day`` to ``last_day``.

    A daily run and a backfill use this same path, so a day gets the same
    rows either way.  The load reads its days plus the day before (for the
    lag), validates the rows and replaces those days in the store.
    """
    if first_day < origin:
        raise ValueError(f"{first_day} is before the first reading day {origin}")
    d0, d1 = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    r = readings.where(F.to_date("measured_at").between(F.date_sub(d0, 1), d1))
    w = weather.where(F.to_date("forecast_for").between(d0, d1))
    air_rows = ft.daily_air_quality(ft.daily_means(r)).where(F.col("day").between(d0, d1)).persist()
    wx_rows = ft.daily_weather(w).persist()
    ft.validate(air_rows, "daily_air_quality", ft.DAILY_AIR_RULES, "raise")
    ft.validate(wx_rows, "daily_weather", ft.DAILY_WEATHER_RULES, "raise")
    store.write(air_rows.select(*[c.split()[0] for c in DAILY_AIR_SCHEMA.split(", ")]), "daily_air_quality", "day")
    store.write(wx_rows.select(*[c.split()[0] for c in DAILY_WEATHER_SCHEMA.split(", ")]), "daily_weather", "day")
    air_rows.unpersist()
    wx_rows.unpersist()


def backfill(spark: SparkSession, root: str, store: FeatureStore, chunk_days: int = 366,
             reset: bool = False) -> DataFrame:
    """Load the whole reading history as a run of loads of ``chunk_days`` days each."""
    readings = read_table(spark, root, "air_readings")
    weather = read_table(spark, root, "weather_hourly")
    span = readings.agg(F.to_date(F.min("measured_at")).alias("a"), F.to_date(F.max("measured_at")).alias("b")).first()
    if span.a is None:
        return store.read("daily_air_quality", DAILY_AIR_SCHEMA)
    if reset:
        store.reset()
    day = span.a
    while day <= span.b:
        end = min(day + dt.timedelta(days=chunk_days - 1), span.b)
        load_daily_features(spark, readings, weather, store, day.isoformat(), end.isoformat(), span.a.isoformat())
        day = end + dt.timedelta(days=1)
    return store.read("daily_air_quality", DAILY_AIR_SCHEMA)


def feature_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily air-quality table after loading the whole history in daily-load chunks."""
    store = FeatureStore(spark, session.state_path(spark, "feature_store", fresh=True))
    out = backfill(spark, root, store)
    return out.select("location_id", "day", "pm2_5", "readings", "is_weekend", "pm2_5_lag1")


def feature_views(spark: SparkSession, root: str) -> list[fv.FeatureView]:
    """The stored weather and air-quality views and the on-demand calendar view."""
    wx = air.daily_weather_rows(spark, root).withColumn("t", air.day_ms("day"))
    daq = air.daily_air_quality(spark, root).withColumn("t", air.day_ms("day"))
    return [
        fv.FeatureView("daily_weather", ("location_id", "lead_days"), "t", air.WEATHER_TTL_MS, wx),
        fv.FeatureView("daily_air_quality", ("location_id",), "t", air.WEATHER_TTL_MS, daq, at="run_t"),
        fv.FeatureView("calendar", on_demand={
            "is_weekend": lambda: F.when(F.weekday("day") >= 5, 1.0).otherwise(0.0),
            "day_of_week": lambda: F.weekday("day")}),
    ]


#: Feature references of the served models' retrieval.
FEATURE_REFS = ["daily_weather:temperature_2m", "daily_weather:wind_speed_10m", "daily_weather:wet_hours",
                "calendar:is_weekend", "daily_air_quality:pm2_5_lag1"]


def historical_features(spark: SparkSession, root: str) -> DataFrame:
    """Forecast requests with every referenced feature, each fetched once.

    Weather and calendar are those of the forecast day; measured values are
    looked up at the run date, so a request sees nothing measured after it.
    """
    req = air.forecast_requests(spark, root).withColumns({"t": air.day_ms("day"), "run_t": air.day_ms("as_of")})
    out = fv.historical_features(req, "t", feature_views(spark, root), FEATURE_REFS, bucket_ms=30 * air.DAY_MS)
    return out.drop("t", "run_t")


def pin_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Store this run's training rows in their own folder; report count, checksum and a re-check."""
    frame = air.training_frame(spark, root)
    pinned = fc.pin_training_set(frame, session.state_path(spark, "training_sets"))
    ok = fc.verify_pinned(spark, pinned)
    return spark.createDataFrame([(pinned.run_id, pinned.path, pinned.rows, pinned.checksum, ok)],
                                 "run_id string, path string, rows bigint, checksum string, unchanged boolean")


def train_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit next-day trees on the early days; score them and the baseline on the last fifth of days.

    The fitted model is stored under a new version with its metrics and the
    pinned training rows it was fitted on.
    """
    frame = air.training_frame(spark, root)
    res = fc.train_and_score(frame, MODEL_FEATURES["12"])
    version = uuid.uuid4().hex
    base = session.state_path(spark, "models", version)
    res.model.write().overwrite().save(f"{base}/model")
    res.metrics.write.mode("errorifexists").parquet(f"{base}/metrics")
    spark.createDataFrame(res.importance, "feature string, importance double").write.parquet(f"{base}/importance")
    fc.pin_training_set(res.train, f"{base}/training_rows", version)
    return spark.read.parquet(f"{base}/metrics")


def sweep_frame(spark: SparkSession, root: str) -> DataFrame:
    lags = air.pm25_calendar_lags(spark, root).select("location_id", "day", "lag1", "lag2", "lag3")
    return air.training_frame(spark, root).join(lags, ["location_id", "day"])


#: Nested feature sets of the sweep, in order.
SWEEP_SETS = [WEATHER, WEATHER + ["is_weekend"], WEATHER + ["is_weekend", "lag1"],
              WEATHER + ["is_weekend", "lag1", "lag2"], WEATHER + ["is_weekend", "lag1", "lag2", "lag3"]]


def feature_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Score nested feature sets on the same rows and split; pick where adding stops paying."""
    frame = sweep_frame(spark, root).cache()
    train, test = fc.ordered_split(frame)
    train, test = train.cache(), test.cache()
    models = fc.fit_many([(train, cols) for cols in SWEEP_SETS], "pm2_5")
    maes = []
    for model in models:
        m = fc.regression_metrics(fc.predict(model, test), "pm2_5", "prediction").first()
        maes.append(None if m.mae is None else _round2(m.mae))
    for df in (train, test, frame):
        df.unpersist()
    chosen = fc.choose_feature_set(maes)
    rows = [(i + 1, ",".join(cols), maes[i], i == chosen) for i, cols in enumerate(SWEEP_SETS)]
    return spark.createDataFrame(rows, "position int, features string, mae double, chosen boolean")


def _round2(x: float) -> float:
    """Half-up rounding to 2 places of a metric that reached the driver."""
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def horizon_sweep(spark: SparkSession, root: str, leads: list[int] = air.LEADS) -> DataFrame:
    """Per lead: test MAE with and without the lead-day lag of PM2.5, on the same rows and split.

    The fourteen fits are independent, so they are submitted together.
    """
    daily = air.daily_means(spark, root).select("location_id", "day", "pm2_5").cache()
    splits, counts, jobs, cached = [], [], [], []
    for lead in leads:
        frame = air.training_rows(spark, root, lead)
        lag = ft.calendar_lags(daily, ["location_id"], "day", "pm2_5", [lead], ["lag"]).select(
            "location_id", "day", "lag")
        rows = frame.join(lag, ["location_id", "day"]).cache()
        train, test = fc.ordered_split(rows)
        train, test = train.cache(), test.cache()
        cached += [rows, train, test]
        splits.append(test)
        counts.append(rows.count())
        jobs += [(train, WEATHER + ["is_weekend"]), (train, WEATHER + ["is_weekend", "lag"])]
    models = fc.fit_many(jobs, "pm2_5")
    out = []
    for i, lead in enumerate(leads):
        maes = []
        for model in models[2 * i: 2 * i + 2]:
            m = fc.regression_metrics(fc.predict(model, splits[i]), "pm2_5", "prediction").first()
            maes.append(None if m.mae is None else _round2(m.mae))
        out.append((lead, counts[i], maes[0], maes[1]))
    for df in [daily, *cached]:
        df.unpersist()
    return spark.createDataFrame(out, "lead_days int, rows bigint, mae_without double, mae_with double")


def train_served_models(spark: SparkSession, root: str, before: str | None = None,
                        features: dict[str, list[str]] = MODEL_FEATURES) -> dict[str, object]:
    """One model per version, each on its own features, over the training days or all days before a date."""
    frame = air.training_frame(spark, root).cache()
    train = frame.where(F.col("day") < F.lit(before).cast("date")) if before else fc.ordered_split(frame)[0]
    models = fc.fit_many([(train, columns) for columns in features.values()], "pm2_5")
    frame.unpersist()
    return dict(zip(features, models))


def served_models(spark: SparkSession, root: str) -> dict[str, object]:
    """The stored champion and challenger; they are fitted and stored if no run has done so yet."""
    store = fc.ModelStore(spark, session.table_path(spark, root, "served_models"))
    if not store.aliases():
        for version, model in train_served_models(spark, root).items():
            store.save(version, model)
        store.serve(dict(zip(("champion", "challenger"), MODEL_FEATURES)))
    return {version: store.load(version) for version in store.aliases().values()}


def request_features(requests: DataFrame, weather: DataFrame,
                     features: dict[str, list[str]] = MODEL_FEATURES) -> DataFrame:
    """The requests with all features that the models need; one missing fails the run.

    Weather comes from forecasts issued on or before the run date.
    """
    feats = air.weather_at(requests, weather).withColumn(
        "temperature_2m", F.col("temperature_2m").cast("double")).withColumn(
        "wind_speed_10m", F.col("wind_speed_10m").cast("double")).withColumn(
        "wet_hours", F.col("wet_hours").cast("double")).withColumn(
        "is_weekend", F.when(F.weekday("day") >= 5, 1.0).otherwise(0.0))
    known = weather.select("location_id", "lead_days", "day", "issued_on")
    feats = (feats.join(known, ["location_id", "lead_days", "day"], "left")
             .withColumn("_known", F.col("issued_on") <= F.col("as_of")).drop("issued_on"))
    need = sorted({c for cols in features.values() for c in cols})
    any_null = F.lit(False)
    for c in need:
        any_null = any_null | F.col(c).isNull()
    missing = feats.where(F.col("_known").isNull() | ~F.col("_known") | any_null).limit(1).count()
    if missing:
        raise RuntimeError("a forecast request lacks a feature; nothing is written")
    return feats


def forecast(requests: DataFrame, weather: DataFrame, models: dict[str, object],
             features: dict[str, list[str]] = MODEL_FEATURES) -> DataFrame:
    """Seven-day forecasts for the requests with every served model, rounded and never negative.

    Requests carry ``location_id``, ``as_of``, ``lead_days`` and ``day``.  A
    missing model or any missing feature fails the run before anything is
    written.
    """
    if not models or any(m is None for m in models.values()):
        raise RuntimeError("no served model")
    return predicted(request_features(requests, weather, features), models, features)


def predicted(feats: DataFrame, models: dict[str, object],
              features: dict[str, list[str]] = MODEL_FEATURES) -> DataFrame:
    """The forecasts of every model for requests that have their features."""
    parts = []
    for version, model in models.items():
        p = fc.predict(model, feats.select("location_id", "as_of", "day", "lead_days", *features[version]))
        parts.append(p.select("location_id", "as_of", "day", F.col("lead_days").cast("int"),
                              F.greatest(round_half_up("prediction", 2), F.lit(0.0)).alias("pm2_5"),
                              F.lit(version).alias("model_version")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_run(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Daily inference for one run date; the run's rows replace that date in the stored forecasts."""
    stations = read_table(spark, root, "air_readings", ["location_id"]).distinct()
    req = air.forecast_requests_for(stations.select("location_id", F.lit(as_of).cast("date").alias("as_of")))
    req = req.withColumn("lead_days", F.col("lead_days").cast("int"))
    out = forecast(req, air.daily_weather_rows(spark, root), served_models(spark, root))
    store = FeatureStore(spark, session.state_path(spark, "forecast_store", fresh=True))
    store.write(out, "predictions", "as_of")
    stored = store.read("predictions", PREDICTION_SCHEMA)
    return stored.where(F.col("as_of") == F.lit(as_of).cast("date")).select(
        "location_id", "as_of", "day", "lead_days", "pm2_5", "model_version")


#: The served feature sets of the forecast service, its run dates, and the day the challenger is promoted.
SERVICE_FEATURES = {"v1": WEATHER, "v2": [*WEATHER, "is_weekend"]}
SERVICE_DAYS = [f"2026-12-{d}" for d in range(18, 25)]
PROMOTION_DAY = "2026-12-21"
SERVED = "location_id string, lead_days int, alias string, day date, feature_set string, pm2_5 double, as_of date"


def serve_day(stations: DataFrame, weather: DataFrame, models: fc.ModelStore, forecasts: FeatureStore, as_of: str) -> None:
    """One daily run with the stored models; its rows replace those stored for that date, and no others.

    Without a champion, or with a feature missing, it fails before anything is written.
    """
    aliases = models.aliases()
    if "champion" not in aliases:
        raise RuntimeError("no champion is served")
    requests = air.forecast_requests_for(stations.select("location_id", F.lit(as_of).cast("date").alias("as_of")))
    found = forecast(requests.withColumn("lead_days", F.col("lead_days").cast("int")), weather,
                     {v: models.load(v) for v in aliases.values()}, SERVICE_FEATURES)
    alias = F.create_map(*[F.lit(x) for a, v in aliases.items() for x in (v, a)])[F.col("model_version")]
    forecasts.write(found.select("location_id", "lead_days", alias.alias("alias"), "day",
                                 F.col("model_version").alias("feature_set"), "pm2_5", "as_of"), "served", "as_of")


def forecast_service_week(spark: SparkSession, root: str) -> DataFrame:
    """A week of daily runs with models fitted once before it, the challenger promoted midweek."""
    place = session.table_path(spark, root, "forecast_service")
    models, forecasts = fc.ModelStore(spark, place), FeatureStore(spark, f"{place}/forecasts")
    for version, model in train_served_models(spark, root, SERVICE_DAYS[0], SERVICE_FEATURES).items():
        models.save(version, model)
    models.serve({"champion": "v1", "challenger": "v2"})
    stations = read_table(spark, root, "air_readings", ["location_id"]).distinct()
    weather = air.daily_weather_rows(spark, root).persist()
    for as_of in SERVICE_DAYS:
        if as_of == PROMOTION_DAY:
            models.promote()
        serve_day(stations, weather, models, forecasts, as_of)
    weather.unpersist()
    return forecasts.read("served", SERVED).select("location_id", "as_of", "lead_days", "alias", "day", "feature_set", "pm2_5")


def backtest(spark: SparkSession, root: str, days: int = BACKTEST_DAYS) -> DataFrame:
    """The daily forecast replayed for the last ``days`` run dates, all dates in one plan.

    Run dates end at the last reading day minus 7 days, so every forecast day
    has a measurement; each run uses only weather forecasts issued by then, and the
    models have seen no day from the first run date on.
    """
    span = (read_table(spark, root, "air_readings").groupBy("location_id")
            .agg(F.to_date(F.max("measured_at")).alias("last")))
    runs = span.select("location_id", F.explode(F.sequence(F.date_sub("last", 7 + days - 1),
                                                           F.date_sub("last", 7))).alias("as_of"))
    req = air.forecast_requests_for(runs).withColumn("lead_days", F.col("lead_days").cast("int"))
    first = runs.agg(F.min("as_of")).first()[0]
    feats = request_features(req, air.daily_weather_rows(spark, root))  # before any model is fitted
    out = predicted(feats, train_served_models(spark, root, before=None if first is None else first.isoformat()))
    return out.select("location_id", "as_of", "day", "lead_days", "pm2_5", "model_version")


def backtest_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE per version and lead of the backtest, as the error report computes it."""
    e = air.errors_of(backtest(spark, root), air.daily_means(spark, root))
    return air.error_table(e).where(F.col("window") == "all")



def backtest_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """MAE per model version and lead of the 30-day backtest against the measured daily means."""
    return backtest_errors(spark, root).select("model_version", "lead_days", "mae", "predictions")
