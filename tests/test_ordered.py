"""Running aggregates: the ranged plan for hot keys equals a plain window and a brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.ordered import running, split_ranges


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    # One hot key with most rows, a few small keys, repeated order values and NULL inputs.
    for key, n in (("hot", 400), ("a", 5), ("b", 1), ("c", 30)):
        for i in range(n):
            t = dt.datetime(2026, 5, 4) + dt.timedelta(seconds=rnd.randrange(0, 20_000))
            value = None if rnd.random() < 0.05 else rnd.randrange(-50, 50) / 4
            rows.append((key, i, t, value))
    return rows


def _brute(rows, inclusive, ties):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        for r in rs:
            if ties == "rows":
                before = [x for x in rs if (x[2], x[1]) < (r[2], r[1]) or (inclusive and x is r)]
            else:
                before = [x for x in rs if x[2] < r[2] or (inclusive and x[2] == r[2])]
            vals = [x[3] for x in before if x[3] is not None]
            times = [x[2] for x in before]
            out[(key, r[1])] = (sum(vals) if vals else None, max(times) if times else None)
    return out


@pytest.mark.parametrize("ranges", [1, 60, None])
@pytest.mark.parametrize("inclusive,ties", [(True, "rows"), (False, "rows"), (False, "range"), (True, "range")])
def test_running_matches_brute_force(spark, ranges, inclusive, ties):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, i int, t timestamp, v double")
    order = ["t", "i"] if ties == "rows" else ["t"]
    got = running(df, ["k"], order, {"s": ("sum", "v"), "m": ("max", "t")},
                  inclusive=inclusive, ties=ties, ranges=ranges)
    assert got.columns == ["k", "i", "t", "v", "s", "m"]
    want = _brute(rows, inclusive, ties)
    result = {(r.k, r.i): (r.s, r.m) for r in got.collect()}
    assert len(result) == len(rows)
    for key, (s, m) in want.items():
        gs, gm = result[key]
        assert (gs is None and s is None) or abs(gs - s) < 1e-9, key
        assert gm == m, key


def test_ranges_stay_balanced_with_one_far_timestamp(spark):
    rows = [("hot", i, dt.datetime(2026, 5, 4) + dt.timedelta(seconds=i)) for i in range(20_000)]
    rows.append(("hot", 20_000, dt.datetime(2126, 5, 4)))
    df = spark.createDataFrame(rows, "k string, i int, t timestamp")
    sizes = [r["count"] for r in split_ranges(df, ["k", "t"], 20).groupBy("_range").count().collect()]
    assert len(sizes) >= 15 and max(sizes) < 3_000


def test_positions_are_identical_for_any_number_of_ranges(spark, tables, monkeypatch):
    from fleetlake.operators import ordered
    from fleetlake.plans.trip_jobs import dead_reckoning
    found = []
    for ranges in (1, 7, 64):
        monkeypatch.setattr(ordered, "DEFAULT_RANGES", ranges)
        found.append(sorted(map(tuple, dead_reckoning(spark, tables["sf0.01"]).collect())))
    assert found[0] == found[1] == found[2]
