"""Jobs against their statements, and the tenure board against every minute of a small day."""

from __future__ import annotations

import random

import pytest

from eventide.operators import leaderboard as lb
from eventide.plans import air
from tests.conftest import assert_same, duck, odd_dir, sf_dir


@pytest.mark.parametrize("job, sql, keys", [
    (air.station_outages, air.STATION_OUTAGES_SQL, ["location_id", "outage_start"]),
    ])
def test_job_equals_its_statement(spark, job, sql, keys):
    for d in (odd_dir(), sf_dir()):
        assert_same(job(spark, d), duck(d, sql), keys)


def test_tenure_minute_by_minute(spark):
    rng = random.Random(4)
    rows = [(f"t{rng.randrange(30)}", rng.choice("xyz"), rng.randint(-5, 9), rng.choice([1, 2, 3, rng.randint(1, 400)]))
            for _ in range(900)]  # scores below zero too, so that teams fall back
    want = {}
    for t in range(1, 301):
        totals = {}
        for team, name, score, minute in rows:
            if minute <= t:
                total, best = totals.get(team, (0, ""))
                totals[team] = (total + score, max(best, name))
        for rank, team in enumerate(sorted(totals, key=lambda k: (-totals[k][0], totals[k][1], k))[:4], 1):
            want.setdefault(team, []).append((t, rank))
    got = lb.tenure(spark.createDataFrame(rows, "team_id string, team_name string, score int, minute int"), 300, 4)
    assert {r.team_id: tuple(r)[1:] for r in got.collect()} == {
        k: (len(v), sum(r == 1 for _, r in v), min(r for _, r in v), v[0][0], v[-1][0]) for k, v in want.items()}
