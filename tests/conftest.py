"""Shared fixtures: one local session, the data folder, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from eventide.session import build_session

RAW_TABLES = ["game_scores", "supplier_bids", "shop_changes", "catalog_products", "shop_users",
              "shop_orders", "shop_order_items", "air_readings", "weather_hourly", "pm25_predictions",
              "rec_feedback", "rec_history_lines"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="eventide-ckpt-")
    s = build_session("local[4]", "eventide-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def odd_dir() -> str:
    base = os.environ["TEST_DATA_DIR"]
    cand = os.path.join(base, "odd")
    return cand


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        if len(sa) == 10 or len(sb) == 10:  # a date beside a midnight timestamp
            return sa[:10] == sb[:10] and sa[10:].strip("0: ") == sb[10:].strip("0: ")
        return sa[:23] == sb[:23]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, tol: float = 1e-9,
                ordered: bool = False):
    """The Spark result equals the expected rows (same columns, order-free unless asked)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"rows: got {len(g)}, expected {len(e)}"
    if not ordered:
        if keys:
            idx = [list(got.columns).index(k) for k in keys]
            g.sort(key=lambda r: _key([r[i] for i in idx]))
            e.sort(key=lambda r: _key([r[i] for i in idx]))
        else:
            g.sort(key=_key)
            e.sort(key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
