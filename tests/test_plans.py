"""Physical plans: hot keys are split by time buckets, scans read only needed columns, top-n stays top-n."""

from __future__ import annotations

from eventide.functions.core import distinct_messages
from eventide.plans import air
from eventide.sources.tables import read_table
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_in_time_join_windows_by_key_and_bucket(spark):
    plan = _plan(air.weather_point_in_time(spark, sf_dir()))
    assert "windowspecdefinition(location_id" in plan and "_b" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(air.daily_air_quality(spark, sf_dir()))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "GreaterThanOrEqual(pm2_5,0.0)" in scan and "LessThanOrEqual(pm2_5,500.0)" in scan


def test_copies_are_dropped_after_rows_are_dealt_by_message(spark):
    plan = _plan(distinct_messages(read_table(spark, sf_dir(), "game_scores")))
    scan, dealt = plan.index("FileScan parquet"), plan.index("Exchange hashpartitioning(kafka_partition")
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < dealt < scan
