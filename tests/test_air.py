"""Air-quality feature and report jobs against their SQL statements, plus golden cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators import features as ft
from eventide.plans import air
from tests.conftest import assert_same, duck, odd_dir, sf_dir

CASES = [
    (air.daily_air_quality, air.DAILY_AIR_QUALITY_SQL, ["location_id", "day"]),
    (air.daily_weather, air.DAILY_WEATHER_SQL, ["location_id", "day", "lead_days"]),
    (air.validate_readings, air.VALIDATE_READINGS_SQL, ["table_name", "rule"]),
    (air.pm25_calendar_lags, air.PM25_CALENDAR_LAGS_SQL, ["location_id", "day"]),
    (air.forecast_requests, air.FORECAST_REQUESTS_SQL, ["location_id", "as_of", "lead_days"]),
    (air.weather_point_in_time, air.WEATHER_POINT_IN_TIME_SQL, ["location_id", "day", "lead_days"]),
    (air.training_frame, air.TRAINING_FRAME_SQL, ["location_id", "day"]),
    (air.reading_coverage, air.READING_COVERAGE_SQL, ["location_id"]),
    (air.weekend_effect, air.WEEKEND_EFFECT_SQL, ["location_id", "is_weekend"]),
    (air.prediction_errors, air.PREDICTION_ERRORS_SQL, ["location_id", "as_of", "day", "model_version"]),
    (air.error_by_version_and_lead, air.ERROR_BY_VERSION_AND_LEAD_SQL, ["window", "model_version", "lead_days"]),
    (air.champion_vs_challenger, air.CHAMPION_VS_CHALLENGER_SQL, ["lead_days"]),
    (air.latest_forecast, air.LATEST_FORECAST_SQL, ["location_id", "day", "model_version"]),
    (air.last_day_vs_measured, air.LAST_DAY_VS_MEASURED_SQL, ["location_id", "as_of", "model_version"]),
    (air.compare_forecast_days, air.COMPARE_FORECAST_DAYS_SQL, ["location_id", "first_day", "second_day"]),
    (air.pm25_range_summary, air.PM25_RANGE_SUMMARY_SQL, ["location_id"]),
    (air.error_history, air.ERROR_HISTORY_SQL, None),
    (air.forecast_regression_metrics, air.FORECAST_REGRESSION_METRICS_SQL, ["model_version", "lead_days"]),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, keys, root):
    d = odd_dir() if root == "odd" else sf_dir(root)
    assert_same(job(spark, d), duck(d, sql), keys, tol=1e-9, ordered=keys is None)


def test_point_in_time_golden_case(spark):
    # features (day, lead, temperature) and requests (day, lead): a one-day TTL would serve
    # yesterday's row, so the 12-hour TTL leaves the request for day 23 at lead 1 empty
    feats = spark.createDataFrame([(21, 1, 21.0), (22, 1, 22.0), (22, 2, 122.0), (23, 2, 123.0)],
                                  "d int, lead_days int, temperature double").withColumn("loc", F.lit("a"))
    reqs = spark.createDataFrame([(22, 1), (23, 1), (23, 2)], "d int, lead_days int").withColumn("loc", F.lit("a"))
    ms = F.col("d").cast("long") * ft.DAY_MS
    out = ft.point_in_time_join(reqs.withColumn("t", ms), feats.withColumn("t", ms), ["loc", "lead_days"],
                                "t", "t", ["temperature"], 12 * 3_600_000, bucket_ms=ft.DAY_MS)
    got = {(r.d, r.lead_days): r.temperature for r in out.collect()}
    assert got == {(22, 1): 22.0, (23, 1): None, (23, 2): 123.0}


def test_point_in_time_buckets_reach_back(spark):
    feats = spark.createDataFrame([(0, 1.0), (95, None), (250, 3.0)], "t long, v double").withColumn("k", F.lit(1))
    reqs = spark.createDataFrame([(99,), (101,), (249,), (251,), (300,), (351,)], "t long").withColumn("k", F.lit(1))
    out = ft.point_in_time_join(reqs, feats, ["k"], "t", "t", ["v"], ttl_ms=100, bucket_ms=100)
    got = {r.t: r.v for r in out.collect()}
    # the null feature row at 95 is the newest row for 99 and 101: its null is not filled from t=0
    assert got == {99: None, 101: None, 249: None, 251: 3.0, 300: 3.0, 351: None}


def test_calendar_lags_count_days_not_rows(spark):
    d = spark.createDataFrame([("a", f"2026-09-{20 + i}", float(i + 1)) for i in range(4)],
                              "location_id string, day string, v double").withColumn("day", F.col("day").cast("date"))
    d = d.where(F.col("day") != F.lit("2026-09-21").cast("date"))
    out = ft.calendar_lags(d, ["location_id"], "day", "v", [1, 3]).collect()
    assert [(str(r.day), r.lag1, r.lag3) for r in out] == [("2026-09-23", 3.0, 1.0)]


def test_regression_metrics_golden_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (4.0, 5.0)], "a double, p double")
    r = air.regression_metrics(df, "a", "p", []).first()
    assert (r.mae, r.rmse) == (1.0, 1.0) and r.r2 == pytest.approx(0.2)


def test_lower_of_golden_case(spark):
    df = spark.createDataFrame([(1.8, 0.8), (0.7, 0.8), (0.8, 0.8), (1.0, None), (None, None)], "c double, h double")
    got = [r.x for r in df.select(air.lower_of(F.col("c"), F.col("h")).alias("x")).collect()]
    assert got == ["challenger", "champion", "equal", "champion", "champion"]


def test_strict_validation_refuses_bad_rows(spark):
    df = spark.createDataFrame([("a", -1.0), ("a", 501.0), ("a", 5.0)], "location_id string, pm2_5 double")
    rules = [ft.Rule("pm2_5", "range", 0.0, 500.0)]
    with pytest.raises(ValueError):
        ft.validate(df, "t", rules, "raise")
    assert ft.quarantine(df, rules).count() == 2
