"""Tables that one run leaves for the next: boards, the order backlog and quarantines."""

from __future__ import annotations

import datetime as dt
import json

from eventide import session
from eventide.plans import air, recommender as rec
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import backlog
from eventide.streaming.boards import BoardStore, board_schema, catch_up
from tests.conftest import  odd_dir, sf_dir

MESSAGE = "user_id string, team_id string, team_name string, score int, kafka_partition int, kafka_offset bigint"


def _board(store, name="top_teams"):
    return [tuple(r) for r in store.read(name, board_schema(name)).orderBy("rnk").collect()]


def test_boards_count_each_message_once_over_several_runs(spark):
    store = BoardStore(spark, session.state_path(spark, "test_boards", fresh=True))
    rows = [("u1", "t1", "Red", 5, 0, 0), ("u2", "t2", "Blue", 7, 1, 0), ("u1", "t1", "Red", 5, 0, 0)]
    topic = lambda: spark.createDataFrame(rows, MESSAGE)
    assert catch_up(store, topic())
    assert _board(store) == [(1, "t2", "Blue", 7), (2, "t1", "Red", 5)]
    assert not catch_up(store, topic())
    version = store.version()
    rows += [("u3", "t1", "Rose", 4, 0, 3), ("u3", "t3", "Green", 1, 2, 9)]  # a partition that is new
    assert catch_up(store, topic()) and store.version() == version + 1
    assert _board(store) == [(1, "t1", "Rose", 9), (2, "t2", "Blue", 7), (3, "t3", "Green", 1)]
    changed = store.changes().where(f"batch_id = {version + 1} and board = 'top_teams'")
    assert {r.rnk for r in changed.collect()} == {1, 2, 3}


def test_boards_start_anew_when_the_topic_was_replaced(spark):
    store = BoardStore(spark, session.state_path(spark, "test_boards", fresh=True))
    catch_up(store, spark.createDataFrame([("u1", "t1", "Red", 5, 0, i) for i in range(3)], MESSAGE))
    assert catch_up(store, spark.createDataFrame([("u2", "t2", "Blue", 1, 0, i) for i in range(5)], MESSAGE))
    assert _board(store) == [(1, "t2", "Blue", 5)]


def test_board_of_an_empty_topic_is_empty(spark):
    store = BoardStore(spark, session.state_path(spark, "test_boards", fresh=True))
    assert not catch_up(store, spark.createDataFrame([], MESSAGE)) and _board(store) == []


def _change(day, offset, lsn, table, op, **row):
    value = {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": 0,
             "source": {"table": table, "lsn": lsn, "ts_ms": 0, "snapshot": "false"}}
    return (f"shop.cdc.{table}", 0, offset, dt.datetime(2026, 1, day, 12), "{}", json.dumps(value))


def test_backlog_ignores_old_changes_that_come_late_and_fills_quiet_days(spark):
    rows = [
        _change(1, 0, 10, "orders", "c", id="a", status="Processing", created_at="2026-01-01T08:00:00Z"),
        _change(1, 1, 11, "order_items", "c", id="i", order_id="a", quantity=2, sale_price=1.5),
        _change(3, 2, 30, "orders", "u", id="a", status="Shipped", created_at="2026-01-01T08:00:00Z"),
        _change(4, 3, 20, "orders", "u", id="a", status="Cancelled", created_at="2026-01-01T08:00:00Z"),
        _change(5, 4, 40, "order_items", "d", id="i"),
        _change(6, 5, 50, "orders", "d", id="a"),
        ("shop.cdc.orders", 0, 6, dt.datetime(2026, 1, 9), "{}", None)]
    expected = [(1, "Processing", 1, 3.0), (2, "Processing", 1, 3.0), (3, "Shipped", 1, 3.0), (4, "Shipped", 1, 3.0),
                (5, "Shipped", 1, 0.0)]
    messages = spark.createDataFrame(rows, SCHEMAS["shop_changes"])
    for stops in ([None], [dt.date(2026, 1, n) for n in range(1, 7)]):
        store = backlog.BacklogStore(spark, session.state_path(spark, "test_backlog", fresh=True))
        for stop in stops:
            backlog.load_days(store, messages, stop)
        got = [(r.day.day, r.status, r.orders, r.value) for r in store.backlog().orderBy("day").collect()]
        assert got == expected[:len(got)] and len(got) == len(expected)


def test_validation_puts_the_failing_rows_aside(spark):
    d = odd_dir()
    counts = {(r.table_name, r.rule): r.failures for r in air.validate_readings(spark, d).collect()}
    for table in ("air_readings", "weather_hourly"):
        broken = air.quarantined_rows(spark, d, table).selectExpr("explode(failed_rules) as rule").groupBy("rule").count()
        assert {(table, r["rule"]): r["count"] for r in broken.collect()} == {
            k: n for k, n in counts.items() if k[0] == table and n}


def test_bad_feedback_is_in_the_side_table(spark):
    d = sf_dir()
    bad = rec.feedback_decode_quarantine(spark, d).where("status = 'quarantined'").select("kafka_partition", "kafka_offset", "reason")
    kept = rec.read_versioned(spark, session.table_path(spark, d, "quarantine/feedback"))
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, kept.select(bad.columns).collect())) != []
