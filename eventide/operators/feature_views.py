"""Feature views: named sets of columns over a keyed, timed table, or computed on demand.

A reference ``view:column`` names one feature.  Retrieval groups the
references by view and runs one point-in-time join per stored view with
only the referenced columns, so every needed feature is fetched once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.features import point_in_time_join


@dataclass(frozen=True)
class FeatureView:
    """A stored view (``source`` with entity ``keys`` and an epoch-ms ``ts``) or an
    on-demand view (column expressions over the request row)."""

    name: str
    keys: tuple[str, ...] = ()
    ts: str | None = None
    ttl_ms: int = 0
    source: DataFrame | None = None
    at: str | None = None  # the request's time to look up at, if not the one of the whole request
    on_demand: dict[str, Callable[[], Column]] = field(default_factory=dict)


def parse_refs(refs: list[str]) -> dict[str, list[str]]:
    """``view:column`` references grouped by view, each column once, in first-seen order."""
    out: dict[str, list[str]] = {}
    for ref in refs:
        view, _, col = ref.partition(":")
        if not view or not col:
            raise ValueError(f"feature reference must be view:column, got {ref!r}")
        cols = out.setdefault(view, [])
        if col not in cols:
            cols.append(col)
    return out


def historical_features(entities: DataFrame, entity_ts: str, views: list[FeatureView], refs: list[str],
                        bucket_ms: int | None = None) -> DataFrame:
    """Attach every referenced feature to each entity row as ``<view>__<column>``."""
    by_name = {v.name: v for v in views}
    out = entities
    for view_name, cols in parse_refs(refs).items():
        if view_name not in by_name:
            raise KeyError(f"unknown feature view {view_name!r}")
        v = by_name[view_name]
        if v.source is None:
            missing = [c for c in cols if c not in v.on_demand]
            if missing:
                raise KeyError(f"view {view_name!r} has no features {missing}")
            out = out.select("*", *[v.on_demand[c]().alias(f"{view_name}__{c}") for c in cols])
            continue
        src = v.source.select(*v.keys, v.ts, *[F.col(c).alias(f"{view_name}__{c}") for c in cols])
        out = point_in_time_join(out, src, list(v.keys), v.at or entity_ts, v.ts, [f"{view_name}__{c}" for c in cols],
                                 v.ttl_ms, bucket_ms)
    return out
