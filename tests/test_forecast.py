"""Forecast pipeline: backfill equals the one-shot rollup, splits, sweeps, inference and pinning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import forecasting as fc
from eventide.plans import air, forecast
from eventide.sources.sinks import replace_partition
from tests.conftest import assert_same, duck, odd_dir, sf_dir


def test_backfill_equals_rollup_whatever_the_split(spark, tmp_path):
    d = odd_dir()
    want = duck(d, air.DAILY_AIR_QUALITY_SQL)
    store = forecast.FeatureStore(spark, f"file://{tmp_path}/a")
    got = forecast.backfill(spark, d, store, chunk_days=9)
    assert_same(got.select(*want.columns), want, ["location_id", "day"])
    # a rerun of some days, then a different split, change nothing
    forecast.backfill(spark, d, store, chunk_days=40)
    assert_same(store.read("daily_air_quality", forecast.DAILY_AIR_SCHEMA).select(*want.columns), want,
                ["location_id", "day"])
    store.reset()
    assert store.read("daily_air_quality", forecast.DAILY_AIR_SCHEMA).count() == 0


def test_load_refuses_days_before_origin(spark, tmp_path):
    d = odd_dir()
    store = forecast.FeatureStore(spark, f"file://{tmp_path}/b")
    r = spark.read.parquet(f"{d}/air_readings.parquet")
    w = spark.read.parquet(f"{d}/weather_hourly.parquet")
    with pytest.raises(ValueError):
        forecast.load_daily_features(spark, r, w, store, "2026-10-19", "2026-10-20", "2026-10-20")


def test_ordered_split_keeps_days_whole(spark):
    rows = [(f"s{i % 2}", dt.date(2026, 9, 1) + dt.timedelta(days=(i * 7) % 30)) for i in range(60)]
    df = spark.createDataFrame(rows, "location_id string, day date")
    train, test = fc.ordered_split(df)
    test_days = sorted({r.day for r in test.collect()})
    assert len(test_days) == 6 and test_days[0] == dt.date(2026, 9, 25)
    assert train.count() + test.count() == 60
    assert not ({r.day for r in train.collect()} & set(test_days))


def test_choose_feature_set_golden_cases():
    assert fc.choose_feature_set([2.0, 0.7, 0.69]) == 1
    assert fc.choose_feature_set([2.0, 1.0, 0.5]) == 2


def test_model_beats_baseline_and_metrics_shape(spark):
    out = forecast.train_forecast_model(spark, sf_dir()).toPandas().set_index("predictor")
    exp = duck(sf_dir(), air.TRAINING_FRAME_SQL)
    days = sorted(exp.day.unique())
    n_test = -(-len(days) * 2 // 10)
    assert out.loc["model", "test_rows"] == out.loc["baseline", "test_rows"]
    assert out.loc["baseline", "test_rows"] + out.loc["baseline", "train_rows"] == len(exp)
    test = exp[exp.day.isin(days[-n_test:])]
    assert out.loc["baseline", "mae"] == pytest.approx((test.pm2_5 - test.baseline).abs().mean())
    assert out.loc["model", "mae"] < out.loc["baseline", "mae"]


def test_forecast_run_rows_and_days(spark):
    out = forecast.forecast_run(spark, sf_dir()).toPandas()
    assert len(out) == 7 * 2
    assert set(out.model_version) == {"12", "7"}
    assert (out.pm2_5 >= 0).all()
    assert sorted({(r.day - r.as_of).days for r in out.itertuples()}) == list(range(1, 8))


def test_forecast_fails_without_model(spark):
    with pytest.raises(RuntimeError):
        forecast.forecast(spark.range(1), spark.range(1), {})


def test_backtest_row_set(spark):
    out = forecast.backtest(spark, sf_dir())
    assert out.count() == 30 * 7 * 2
    assert out.where(F.col("pm2_5").isNull()).count() == 0


def test_pinned_set_detects_change(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    pinned = fc.pin_training_set(df, f"file://{tmp_path}/pins")
    assert fc.verify_pinned(spark, pinned)
    other = fc.PinnedSet(pinned.run_id, pinned.path, pinned.rows, str(int(pinned.checksum) + 1))
    assert not fc.verify_pinned(spark, other)


def test_historical_features_fetch_each_once(spark):
    out = forecast.historical_features(spark, odd_dir())
    cols = [c for c in out.columns if "__" in c]
    assert cols == ["daily_weather__temperature_2m", "daily_weather__wind_speed_10m", "daily_weather__wet_hours",
                    "calendar__is_weekend", "daily_air_quality__pm2_5_lag1"]
    assert out.count() == air.forecast_requests(spark, odd_dir()).count()


def test_requests_see_nothing_measured_after_the_run_date(spark):
    from eventide.plans import air, forecast
    d = sf_dir()
    got = forecast.historical_features(spark, d).toPandas()
    lag = {(r.location_id, r.day): r.pm2_5_lag1 for r in air.daily_air_quality(spark, d).collect()}
    name = "daily_air_quality__pm2_5_lag1"
    seen = got[got[name].notna()]
    exact = [r for r in seen.to_dict("records") if (r["location_id"], r["as_of"]) in lag]
    assert exact and all(r[name] == lag[r["location_id"], r["as_of"]] for r in exact)


def test_a_week_of_served_forecasts(spark):
    import datetime as dt
    d = sf_dir()
    week = forecast.forecast_service_week(spark, d).toPandas()
    stations = week.location_id.nunique()
    assert len(week) == stations * 7 * 7 * 2 and (week.pm2_5 >= 0).all()
    assert ((week.day - week.as_of) == week.lead_days.map(lambda n: dt.timedelta(days=n))).all()
    served = week.groupby(["as_of", "alias"]).feature_set.unique().map(list)
    for (as_of, alias), sets in served.items():
        assert sets == [{"champion": "v1", "challenger": "v2"}[alias] if as_of < dt.date(2026, 12, 21)
                        else {"champion": "v2", "challenger": "v1"}[alias]]
    place = forecast.session.table_path(spark, d, "forecast_service")
    models, stored = forecast.fc.ModelStore(spark, place), forecast.FeatureStore(spark, f"{place}/forecasts")
    days = forecast.read_table(spark, d, "air_readings", ["location_id"]).distinct()
    weather = forecast.air.daily_weather_rows(spark, d)
    forecast.serve_day(days, weather, models, stored, "2026-12-24")  # a date run again changes nothing
    again = stored.read("served", forecast.SERVED).toPandas()
    key = ["location_id", "as_of", "lead_days", "alias"]
    assert again[week.columns].sort_values(key).values.tolist() == week.sort_values(key).values.tolist()
    with pytest.raises(RuntimeError, match="no champion"):
        forecast.serve_day(days, weather, forecast.fc.ModelStore(spark, f"{place}/none"), stored, "2026-12-24")


def test_a_fit_runs_in_as_few_tasks_as_its_rows_need(spark):
    rows = spark.range(400).selectExpr("cast(id % 7 as double) x", "cast(id % 7 as double) pm2_5").repartition(40)
    sc = spark.sparkContext
    sc.setJobGroup("a small fit", "")
    fc.fit_trees(rows, ["x"], "pm2_5", fc.TreeParams(max_iter=2))
    tracker, tasks = sc.statusTracker(), 0
    for job in tracker.getJobIdsForGroup("a small fit"):
        stages = [tracker.getStageInfo(s) for s in tracker.getJobInfo(job).stageIds]
        tasks += sum(s.numTasks for s in stages if s)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < tasks < 300


def test_a_stored_day_is_one_file_however_many_tasks_hold_its_rows(spark, tmp_path):
    rows = spark.range(600).selectExpr("id", "date_add(date'2026-09-01', cast(id % 3 as int)) day").repartition(20)
    replace_partition(rows, f"file://{tmp_path}/t", "day")
    assert len(list(tmp_path.glob("t/day=*/*.parquet"))) == 3
    assert spark.read.parquet(f"file://{tmp_path}/t").count() == 600
