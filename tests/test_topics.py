"""Raw topics typed into tables and published again, with stops in between."""

from __future__ import annotations

import json

import pytest
from eventide.streaming import scores

GOOD = {"user_id": "USR", "team_id": "1", "team_name": "red é ", "score": 3, "event_time_millis": 1789776000000, "event_type": "normal"}


def messages(spark):
    """Messages made up for the test, most of them broken on purpose."""
    cases = [(json.dumps(GOOD), None), (json.dumps(GOOD)[:-1], "undecodable"), ("[1]", "undecodable"), (None, "undecodable"), ("", "undecodable"),
             (json.dumps(GOOD | {"score": "3"}), "wrong_type"), (json.dumps(GOOD | {"score": 3.5}), "wrong_type"),
             (json.dumps(GOOD | {"score": 3_000_000_000}), "wrong_type"), (json.dumps(GOOD | {"event_time_millis": 1 << 70}), "wrong_type"),
             (json.dumps(GOOD | {"team_id": 7}), "wrong_type"), (json.dumps(GOOD | {"team_id": None, "score": "x"}), "missing_field"),
             (json.dumps({k: v for k, v in GOOD.items() if k != "event_type"}), "missing_field"),
             (json.dumps(GOOD | {"score": -2_147_483_648, "more": [1]}), None)]
    rows = [(None, value, 0, i) for i, (value, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "key string, value string, kafka_partition int, kafka_offset bigint"), [c[1] for c in cases]


def test_reasons_of_unreadable_scores(spark):
    rows, reasons = messages(spark)
    got = {r.kafka_offset: r for r in scores.decode_scores(rows).collect()}
    assert [got[i].reason for i in range(len(reasons))] == reasons
    assert {k: got[0][k] for k in GOOD} == GOOD and got[0].event_time.isoformat() == "2026-09-19T00:00:00"
    assert got[5].user_id is None


def test_a_stop_between_the_two_writes(spark, tmp_path, monkeypatch):
    rows, reasons = messages(spark)
    store = scores.ScoreTables(spark, f"file://{tmp_path}")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        def add(name, *rest):
            if name == "quarantine":
                raise RuntimeError("stopped")
            scores.ScoreTables.add(store, name, *rest)
        m.setattr(store, "add", add)
        scores.load_batch(store, rows, 0)
    assert store.scores().count() == 0
    for _ in range(2):
        scores.load_batch(store, rows, 0)
        assert store.scores().count() == reasons.count(None)
        assert store.quarantine().count() == len(reasons) - reasons.count(None)
    assert (tmp_path / "scores" / "hour=2026-09-19 00%3A00%3A00").is_dir()
