"""Hand-built journeys: arrival bounds, cuts at arrival and the first step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.feeds import DESTINATION, ORIGIN
from fleetlake.functions.routes import route_step
from fleetlake.operators import trips

START = dt.datetime(2026, 5, 4, 8, 0)
PLAN = "journey_id long, vehicle_id string, origin_lat double, origin_lon double, dest_lat double, dest_lon double, start_time timestamp, steps int"
STEPS = "journey_id long, seq int, gap_s int, d_lat double, d_lon double"


def _kept(spark, journeys, steps):
    j = spark.createDataFrame(journeys, PLAN)
    s = spark.createDataFrame(steps, STEPS)
    return {(r.journey_id, r.seq) for r in trips.trips_until_arrival(j, s).collect()}


def test_arrival_cases(spark):
    # Made-up journeys from (0, 0) towards (1, -1): north-west, like the default route.
    journeys = [(i, f"v{i}", 0.0, 0.0, 1.0, -1.0, START, 4) for i in range(1, 6)]
    steps = [
        # 1: reaches the destination exactly on step 2, then keeps going.
        (1, 1, 30, 0.5, -0.5), (1, 2, 30, 0.5, -0.5), (1, 3, 30, 0.5, -0.5),
        # 2: passes only the latitude bound, never the longitude one.
        (2, 1, 30, 2.0, -0.5), (2, 2, 30, 0.0, 0.0),
        # 3: arrives on its first step.
        (3, 1, 30, 1.0, -1.0), (3, 2, 30, 0.0, 0.0),
        # 4: lands exactly on the destination at step 2, then moves back out of the region.
        (4, 1, 30, 0.4, -0.4), (4, 2, 30, 0.6, -0.6), (4, 3, 30, -0.5, 0.5), (4, 4, 30, 0.0, 0.0),
        # 5: never arrives; one step has no values.
        (5, 1, 30, 0.1, -0.1), (5, 2, None, None, None), (5, 3, 30, 0.1, -0.1),
    ]
    kept = _kept(spark, journeys, steps)
    assert {s for j, s in kept if j == 1} == {1}
    assert {s for j, s in kept if j == 2} == {1, 2}
    assert {s for j, s in kept if j == 3} == set()
    assert {s for j, s in kept if j == 4} == {1}
    assert {s for j, s in kept if j == 5} == {1, 2, 3}


def test_first_step_is_origin_plus_one_step_and_gap(spark):
    j = spark.createDataFrame([(1, "v", 51.0, -1.0, 52.0, -2.0, START, 100)], PLAN)
    s = spark.createDataFrame([(1, 1, 42, 0.25, -0.125)], STEPS)
    row = trips.reconstruct(j, s).first()
    assert row.event_time == START + dt.timedelta(seconds=42)
    assert (row.latitude, row.longitude) == (51.25, -1.125)


def test_default_route_step(spark):
    df = spark.createDataFrame([(ORIGIN[0], ORIGIN[1], DESTINATION[0], DESTINATION[1], None),
                                (0.0, 0.0, 1.0, 1.0, 0), (0.0, 0.0, 1.0, 1.0, -3)],
                               "olat double, olon double, dlat double, dlon double, steps int")
    rows = df.select(route_step(F.col("olat"), F.col("dlat"), F.col("steps")).alias("a"),
                     route_step(F.col("olon"), F.col("dlon"), F.col("steps")).alias("b")).collect()
    assert abs(rows[0].a - 0.009788) < 1e-12 and abs(rows[0].b + 0.017626) < 1e-12
    assert rows[1].a is None and rows[2].b is None


def test_readings_cut_at_quadrant_arrival(spark):
    # Made-up readings of one vehicle, in and out of the arrival region, one repeated row.
    lat, lon = DESTINATION
    rows = [(1, "v", 1, START, lat - 0.1, lon + 0.1), (2, "v", 2, START, lat, lon),
            (3, "v", 3, START, lat - 1, lon + 1), (3, "v", 3, START, lat - 1, lon + 1),
            (4, "w", 1, START, None, lon - 1), (5, "w", 2, START, lat + 1, lon + 0.5)]
    df = spark.createDataFrame(rows, "reading_id long, vehicle_id string, seq long, timestamp timestamp, latitude double, longitude double")
    assert {r.reading_id for r in trips.readings_until_arrival(df).collect()} == {1, 4, 5}
    assert {r.reading_id for r in trips.in_arrival_region(df).collect()} == {2}
