"""Incident events and journey adherence against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetlake.operators.adherence import adherence
from fleetlake.operators.incident_events import same_events
from fleetlake.plans.movement_reports import merge_incident_reports
from fleetlake.plans.trip_jobs import journey_adherence
from tests.compare import close, norm

START = dt.datetime(2026, 5, 4)


def km(lat1, lon1, lat2, lon2):
    a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def brute_events(rows):
    event = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and (
        (a[2] is not None and a[2] == b[2])
        or (a[1] == b[1] and abs(a[3] - b[3]) <= dt.timedelta(minutes=10) and km(*a[4:], *b[4:]) <= 2))]
    while any(event[a] != event[b] for a, b in links):
        for a, b in links:
            event[a] = event[b] = min(event[a], event[b])
    sizes = list(event.values())
    return sorted((i, e, sizes.count(e)) for i, e in event.items())


@pytest.mark.parametrize("centre", [(51.5, -0.12), (89.99, 30.0), (-17.0, 179.999)])
def test_events_equal_brute_force(spark, centre):
    """Made-up reports along a road, in crowded places, near a pole and across the date line."""
    chance = random.Random(str(centre))
    rows = []
    for k in range(400):
        spread = chance.choice([0.002, 0.05, 0.3])
        lon = (centre[1] + chance.gauss(0, spread) + 180) % 360 - 180
        rows.append((f"r{k:03d}", chance.choice(["Fire", "Police"]), chance.choice([None, None, f"i{chance.randrange(150)}"]),
                     START + dt.timedelta(seconds=chance.randrange(20_000)), min(90.0, centre[0] + chance.gauss(0, spread)), lon))
    df = spark.createDataFrame(rows, "id string, type string, incident_id string, timestamp timestamp, lat double, lon double")
    got = sorted(map(tuple, same_events(df).collect()))
    assert got == brute_events(rows)
    assert 1 < len({e for _, e, _ in got}) < 300


def test_exact_bounds_and_empty_reports(spark):
    schema = "id string, type string, incident_id string, timestamp timestamp, lat double, lon double"
    rows = [("a", "Fire", None, START, 0.0, 0.0), ("b", "Fire", None, START + dt.timedelta(minutes=10), 0.0, 0.0),
            ("c", "Fire", None, START + dt.timedelta(minutes=20, microseconds=1), 0.0, 0.0)]
    assert sorted(map(tuple, same_events(spark.createDataFrame(rows, schema)).collect())) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    assert same_events(spark.createDataFrame([], schema)).count() == 0


def test_incident_job_keeps_each_report_once(spark, tables):
    rows = merge_incident_reports(spark, tables["odd"]).collect()
    assert rows and len({r.id for r in rows}) == len(rows)
    assert all(r.event_id <= r.id for r in rows)


def brute_adherence(journeys, records):
    found = []
    for j, vehicle, olat, olon, dlat, dlon, start in journeys:
        own = []
        for _, v, t, lat, lon in records:
            if v == vehicle and t is not None:
                latest = max(((k[6], k[0]) for k in journeys if k[1] == v and k[6] <= t), default=None)
                if latest and latest[1] == j and t - latest[0] <= dt.timedelta(hours=6):
                    own.append((t, lat, lon))

        def there(p, o, d):
            return p >= d if d > o else p <= d if d < o else True
        placed = [(t, lat, lon) for t, lat, lon in own if lat is not None and lon is not None]
        arrived = min((t for t, lat, lon in placed if there(lat, olat, dlat) and there(lon, olon, dlon)), default=None)
        away = []
        for t, lat, lon in placed:
            if arrived is None or t < arrived:
                length = (dlat - olat) ** 2 + (dlon - olon) ** 2
                u = max(0, min(1, ((lat - olat) * (dlat - olat) + (lon - olon) * (dlon - olon)) / length)) if length else 0
                away.append(km(lat, lon, olat + u * (dlat - olat), olon + u * (dlon - olon)))
        found.append((j, len(own), min((t for t, _, _ in own), default=None), arrived, max(away, default=None)))
    return sorted(found)


def test_adherence_equals_brute_force(spark):
    chance = random.Random(3)
    journeys = []
    for j in range(40):
        olat, olon = chance.uniform(50, 53), chance.uniform(-2, 0)
        dlat, dlon = chance.choice([(olat, olon), (olat + .2, olon), (olat + .3, olon - .4), (olat - .2, olon + .3)])
        journeys.append((j, f"v{j % 7}", olat, olon, dlat, dlon, START + dt.timedelta(hours=chance.choice([0, 1, 2, 5, 13]))))
    records = []
    for k in range(1200):
        j = chance.choice(journeys)
        share = chance.uniform(0, 1.2)
        place = [j[2] + share * (j[4] - j[2]) + chance.gauss(0, .01), j[3] + share * (j[5] - j[3]) + chance.gauss(0, .01)]
        if chance.random() < 0.05:
            place[chance.randrange(2)] = None
        records.append((f"r{k}", chance.choice([j[1], j[1], None]) if k % 50 == 0 else j[1],
                        None if k % 97 == 0 else START + dt.timedelta(seconds=chance.randrange(80_000)), *place))
    got = adherence(
        spark.createDataFrame(journeys, "journey_id long, vehicle_id string, origin_lat double, origin_lon double, dest_lat double, dest_lon double, start_time timestamp"),
        spark.createDataFrame(records, "id string, vehicle_id string, timestamp timestamp, lat double, lon double")).collect()
    want = [tuple(map(norm, r)) for r in brute_adherence(journeys, records)]
    assert sum(r[3] is not None for r in want) > 5
    assert close(tuple(sorted(tuple(map(norm, r)) for r in got)), tuple(want), rel=1e-7)


def test_adherence_job_has_a_row_per_journey(spark, tables):
    rows = journey_adherence(spark, tables["sf0.001"]).collect()
    assert len(rows) == spark.read.parquet(f"{tables['sf0.001']}/journeys.parquet").count()
    assert any(r.records and r.off_route_km is not None for r in rows)
