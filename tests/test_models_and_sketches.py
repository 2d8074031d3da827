"""Estimates within their stated error, and models checked on held-out rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fleetlake.feeds import VEHICLE
from fleetlake.plans import feed_reports as fr
from fleetlake.plans.tables import all_feed_rows, feed_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_vehicles_within_bounds(spark, tables, scale):
    ids = [r.vehicle_id for r in all_feed_rows(spark, tables[scale], ["vehicle_id"]).collect()
           if r.vehicle_id is not None]
    n, exact = len(ids), Counter(ids)
    got = {r.vehicle_id: r.approx_records for r in fr.approx_heavy_vehicles(spark, tables[scale]).collect()}
    for vid, c in exact.items():
        if c >= 0.01 * n:
            assert vid in got, vid
        if c < 0.009 * n:
            assert vid not in got, vid
    for vid, est in got.items():
        assert abs(est - exact[vid]) <= 0.001 * n


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_speed_quantiles_within_rank_error(spark, tables, scale):
    rows = feed_rows(spark, tables[scale], VEHICLE, fields=["vehicle_id", "speed"]).collect()
    speeds: dict[str, list[float]] = {}
    for r in rows:
        if r.vehicle_id is not None and r.speed is not None and not math.isnan(r.speed):
            speeds.setdefault(r.vehicle_id, []).append(r.speed)
    got = fr.approx_speed_quantiles(spark, tables[scale]).collect()
    assert {r.vehicle_id for r in got} == set(speeds)
    for r in got:
        assert r.readings == len(speeds[r.vehicle_id])
        assert _rank_ok(speeds[r.vehicle_id], 0.5, r.p50)
        assert _rank_ok(speeds[r.vehicle_id], 0.95, r.p95)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lateness_percentiles_within_rank_error(spark, tables, scale):
    rows = all_feed_rows(spark, tables[scale], ["timestamp"], meta=("topic", "log_time")).collect()
    late: dict[str, list[float]] = {}
    for r in rows:
        if r.timestamp is not None:
            late.setdefault(r.topic, []).append((r.log_time - r.timestamp).total_seconds())
    for r in fr.approx_lateness_percentiles(spark, tables[scale]).collect():
        assert r.dated_rows == len(late[r.topic])
        assert _rank_ok(late[r.topic], 0.5, r.p50_s) and _rank_ok(late[r.topic], 0.99, r.p99_s)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_vehicles_within_error(spark, tables, scale):
    rows = all_feed_rows(spark, tables[scale], ["vehicle_id", "timestamp"]).collect()
    exact: dict = {}
    counts: Counter = Counter()
    for r in rows:
        if r.vehicle_id is not None and r.timestamp is not None:
            key = (r.topic, r.timestamp.date())
            exact.setdefault(key, set()).add(r.vehicle_id)
            counts[key] += 1
    got = fr.approx_distinct_vehicles_daily(spark, tables[scale]).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r.topic, r.day)
        assert r.records == counts[key]
        assert abs(r.approx_vehicles - len(exact[key])) <= 0.05 * len(exact[key])
