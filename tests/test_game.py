"""Leaderboard jobs against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators import leaderboard as lb


def _scores(spark, rows):
    cols = "user_id string, team_id string, team_name string, score int, event_time_millis bigint"
    df = spark.createDataFrame(rows, cols)
    return (df.withColumn("kafka_partition", F.lit(0))
            .withColumn("kafka_offset", F.monotonically_increasing_id())
            .withColumn("t", F.col("event_time_millis")))


def test_boards_break_ties_and_split_reused_names(spark):
    s = _scores(spark, [
        ("USR-2", "0000000002", "Red-Fox", 10, 1000),
        ("USR-1", "0000000001", "Red-Fox", 10, 1000),
        ("USR-3", "0000000003", "Blue-Owl", 5, 1000),
        ("USR-4", "0000000004", "Grey-Elk", 0, 1000),
    ])
    teams = [tuple(r) for r in lb.top_teams(s).collect()]
    assert teams == [(1, "0000000001", "Red-Fox", 10), (2, "0000000002", "Red-Fox", 10),
                     (3, "0000000003", "Blue-Owl", 5), (4, "0000000004", "Grey-Elk", 0)]
    players = [r.user_id for r in lb.top_players(s).collect()]
    assert players == ["USR-1", "USR-2", "USR-3", "USR-4"]
    mvps = lb.team_mvps(s).collect()
    # the all-zero team has no share and stays off the board
    assert [r.user_id for r in mvps] == ["USR-1", "USR-2", "USR-3"]
    assert all(r.contrib_ratio == 1.0 for r in mvps)


def test_hot_streak_spans_include_both_ends(spark):
    s = _scores(spark, [
        ("USR-1", "1", "a", 10, 100_000),
        ("USR-1", "1", "a", 4, 90_000),   # exactly 10 s old: in both spans
        ("USR-1", "1", "a", 1, 40_000),   # exactly 60 s old: in the long span
        ("USR-1", "1", "a", 100, 39_999),  # just outside
        ("USR-2", "2", "b", 0, 5_000),    # long mean 0: left out
    ])
    rows = lb.hot_streaks(s).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.short_term_avg == pytest.approx(7.0)
    assert r.long_term_avg == pytest.approx(5.0)
    assert r.hotness == pytest.approx(1.4)


def test_trailing_avg_buckets_equal_plain_window(spark):
    rows = [("u1" if i % 3 else "u2", "t", "n", i % 21, 1_000 * (i * 7 % 500)) for i in range(600)]
    s = _scores(spark, rows)
    small = lb.trailing_avg(s, "user_id", "t", "score", {"a": 10_000, "b": 60_000}, bucket_ms=60_000)
    big = lb.trailing_avg(s, "user_id", "t", "score", {"a": 10_000, "b": 60_000}, bucket_ms=10_000_000)
    cols = ["kafka_offset", "a", "b"]
    assert sorted(map(tuple, small.select(cols).collect())) == sorted(map(tuple, big.select(cols).collect()))


def test_peak_overlap_touching_spans_overlap(spark):
    spans = spark.createDataFrame([("t", 0, 10), ("t", 10, 20), ("t", 15, 30), ("u", 5, 5)],
                                  "g string, s long, e long")
    got = {r.g: (r.peak, r.peak_at) for r in lb.peak_overlap(spans, ["g"], "s", "e", bucket=7).collect()}
    assert got == {"t": (2, 10), "u": (1, 5)}
