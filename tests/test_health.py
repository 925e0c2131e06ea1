"""Topic health and order credit against their statements and hand-made cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventide.operators import attribution
from eventide.operators.topics import fingerprinted, partition_health
from eventide.plans import health
from tests.conftest import assert_same, duck, odd_dir, sf_dir


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_report_matches_sql(spark, root):
    d = odd_dir() if root == "odd" else sf_dir(root)
    assert_same(health.topic_health_report(spark, d), duck(d, health.TOPIC_HEALTH_REPORT_SQL), ["topic", "kafka_partition"])


def test_every_fault_is_counted(spark):
    at = lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    rows = [(0, 4, at(1), "a", None), (0, 5, at(9), None, "a"), (0, 5, at(9), None, "a"),
            (0, 8, at(5), "a", None), (0, 70_000, at(8), "b", None), (1, 0, at(0), "a", None)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_timestamp timestamp_ntz, x string, y string")
    got = {r.kafka_partition: tuple(r)[2:] for r in partition_health(fingerprinted(df, "t")).collect()}
    assert got == {0: (4, 4, 70_000, 69_993, 1, 1, 2), 1: (1, 0, 0, 0, 0, 0, 0)}


def test_credit_equals_pairing_every_order_with_its_visits(spark):
    rng = random.Random(5)
    hours = 3_600_000_000
    orders = [(rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(100) * hours) for _ in range(200)]
    visits = [(rng.choice("aaab"), f"s{i:03}", rng.randrange(10, 100) * hours, rng.choice(["Email", "Search", None]))
              for i in range(150)]
    want: dict = {}
    for user, at in orders:
        seen = sorted((v[2], v[1], v[3]) for v in visits if v[0] == user and v[2] <= at)
        latest = min((v for v in seen if v[0] == seen[-1][0]), key=lambda v: v[1]) if seen else (0, "", None)
        for source, part in [((seen or [latest])[0][2], 0), (latest[2], 1)]:
            want.setdefault(source, [0, 0, 0.0])[part] += 1
        for source in [v[2] for v in seen] or [None]:
            want.setdefault(source, [0, 0, 0.0])[2] += 1 / max(1, len(seen))
    both = attribution.touches(spark.createDataFrame(orders, "user_id string, at long"),
                               spark.createDataFrame(visits, "user_id string, session_id string, at long, source string"))
    got = {r.source: list(r)[1:] for r in attribution.credited(both).collect()}
    assert got.keys() == want.keys()
    for source, (first, last, shared) in want.items():
        assert got[source] == [first, last, pytest.approx(shared)]
