"""Simplified and shared trips, live alarms, journey progress and rolling activity against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

import pytest

from fleetlake.feeds import EMERGENCY, VEHICLE
from fleetlake.operators.adherence import journey_slots
from fleetlake.operators.movements import nearest_vehicles
from fleetlake.operators.sketches import daily_summaries, rolling_activity
from fleetlake.operators.tracks import simplify, unlinked
from fleetlake.plans.movement_reports import share_trips, simplify_tracks
from fleetlake.sources.message_log import ENVELOPE, FileLog, read_log
from fleetlake.streaming import live
from fleetlake.streaming.ingest import feed_stream, wait_all
from fleetlake.streaming.tables import KeyedTable, upsert_stream
from tests.test_events_and_adherence import km

START = dt.datetime(2026, 5, 4)
POINTS = "vehicle_id string, session_start timestamp, id string, timestamp timestamp, lat double, lon double, speed double"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def km_from_line(p, a, b):
    d = (b[0] - a[0], b[1] - a[1])
    length = d[0] ** 2 + d[1] ** 2
    share = min(1.0, max(0.0, ((p[0] - a[0]) * d[0] + (p[1] - a[1]) * d[1]) / length)) if length else 0.0
    return km(*p, a[0] + share * d[0], a[1] + share * d[1])


def brute_track(track, tolerance):
    """Ids kept of ``(id, (lat, lon))`` in order."""
    if len(track) < 3:
        return [i for i, _ in track]
    far = [km_from_line(p, track[0][1], track[-1][1]) for _, p in track[1:-1]]
    if max(far) <= tolerance:
        return [track[0][0], track[-1][0]]
    middle = far.index(max(far)) + 1
    return brute_track(track[:middle + 1], tolerance) + brute_track(track[middle:], tolerance)[1:]


def made_up_trips():
    """Wandering vehicles, one that jumps about, a round trip, and trips that stand still or are too short."""
    chance, rows, number = random.Random(5), [], 0
    for vehicle, size, step in (("a", 300, 0.002), ("b", 700, 0.3), ("c", 40, 0.0), ("d", 1, 0.1), ("e", 2, 0.1), ("f", 90, 0.01)):
        lat, lon = 52.0, -1.0
        for n in range(size):
            rows.append((vehicle, START, f"r{number:05d}", at(30 * (n // 2 if vehicle == "f" else n)), lat, lon, 20.0))
            lat, lon, number = lat + chance.gauss(0, step), lon + chance.gauss(0, step), number + 1
    return rows + [("g", START, "g1", at(0), 50.0, 0.0, None), ("g", START, "g2", at(60), 50.1, 0.1, None), ("g", START, "g3", at(120), 50.0, 0.0, None)]


@pytest.mark.parametrize("stretch", [100_000, 20])
def test_simplified_tracks_equal_brute_force(spark, stretch):
    rows = made_up_trips()
    expected = set()
    for vehicle in "abcefg":
        own = sorted((r[3], r[2], r[4:6]) for r in rows if r[0] == vehicle)
        expected |= set(brute_track([(i, p) for _, i, p in own], 0.2))
    got = [r.id for r in simplify(spark.createDataFrame(rows, POINTS), 0.2, stretch).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert "g2" in expected and 20 < len(expected) < len(rows)


def test_no_trips_give_no_points(spark):
    empty = spark.createDataFrame([], POINTS)
    assert simplify(empty).count() == 0 and unlinked(empty, "made up").count() == 0


def test_simplified_job_keeps_ends_of_odd_rows(spark, tables):
    rows = simplify_tracks(spark, tables["odd"]).collect()
    assert rows and len({r.id for r in rows}) == len(rows)


def test_shared_trips_hide_vehicles_and_ends(spark):
    rows = made_up_trips()
    points = spark.createDataFrame(rows, POINTS)
    shared = unlinked(points, "made up").collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r[3], r[2])):
        ends.setdefault(r[0], [r, r])
        if r[3] > ends[r[0]][1][3]:
            ends[r[0]][1] = r
    expected = sorted((r[3], r[4], r[5]) for r in rows if ends[r[0]][0][3] < ends[r[0]][1][3]
                      and all(km(*r[4:6], *e[4:6]) > 1 for e in ends[r[0]]))
    assert sorted((r.timestamp, r.latitude, r.longitude) for r in shared) == expected and expected
    tokens = {r.trip for r in shared}
    assert tokens == {r.trip for r in unlinked(points, "made up").collect()}
    assert not tokens & {r.trip for r in unlinked(points, "another").collect()}
    assert "made up" not in unlinked(points, "made up")._jdf.queryExecution().toString()


def test_sharing_needs_a_secret(spark, tables):
    for secret in ("", "  ", None):
        with pytest.raises(ValueError):
            share_trips(spark, tables["odd"], secret)


def test_nearest_vehicles_near_and_far(spark):
    """Made-up vehicles crowded round one incident, and incidents far from everybody."""
    chance = random.Random(3)
    schema = "id string, vehicle_id string, timestamp timestamp, lat double, lon double"
    seen = [(f"s{n:04d}", f"v{chance.randrange(60)}", at(chance.randrange(3000)), 52 + chance.gauss(0, 0.3), chance.gauss(0, 0.3)) for n in range(900)]
    asked = [("i1", "v3", at(1500), 52.0, 0.0), ("i2", None, at(900), -40.0, 179.9), ("i3", "v9", at(2000), 54.0, 1.0), ("i4", "v1", at(9000), 52.0, 0.0)]
    expected = []
    for i, own, t, lat, lon in asked:
        latest = {}
        for s in sorted((s for s in seen if dt.timedelta(0) <= t - s[2] <= dt.timedelta(minutes=10)), key=lambda s: (s[2], s[0])):
            latest[s[1]] = s
        near = sorted((km(lat, lon, *s[3:]), v, (t - s[2]).total_seconds()) for v, s in latest.items() if v != own)[:5]
        expected += [(i, n, v, round(d, 6), age) for n, (d, v, age) in enumerate(near, 1)]
    got = nearest_vehicles(spark.createDataFrame(asked, schema), spark.createDataFrame(seen, schema)).collect()
    assert sorted((r.incident_record_id, r.rank, r.vehicle_id, round(r.distance_km, 6), r.age_s) for r in got) == expected
    assert len(expected) == 15


def write_waves(spark, folder, waves):
    """Log files read one after another: each wave holds ``(topic, broker time, payload)``, made up here."""
    for wave in waves:
        rows = [(b"k", json.dumps(p).encode(), topic, 0, n, t, 0) for n, (topic, t, p) in enumerate(wave)]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    return FileLog(folder)


def kept(spark, view, folder, keys):
    table = KeyedTable(f"{folder}/table", tuple(keys), view.schema)
    wait_all([upsert_stream(view, table, f"{folder}/checkpoint", trigger={"availableNow": True})])
    return table.read(spark)


def test_alarms_open_close_and_are_withdrawn(spark, scratch):
    def message(vehicle, seconds):
        return ("gps_data", at(seconds), {"vehicle_id": vehicle})

    def alarms():
        view = live.presence(read_log(spark, FileLog(f"{scratch}/log"), max_per_trigger=1))
        return sorted((r.vehicle_id, (r.silent_since - START).seconds, r.resumed_at and (r.resumed_at - START).seconds)
                      for r in live.silences(kept(spark, view, f"{scratch}/out", ["vehicle_id", "slot"])).collect())
    write_waves(spark, f"{scratch}/log", [[message("A ", 0), message("b", 0)], [message("b", 600)], [message(None, 601)]])
    assert alarms() == [("a", 0, None)]  # raised while it is silent; exactly ten minutes are no silence
    write_waves(spark, f"{scratch}/log", [[message("a", 1000), message("b", 1100)]])
    assert alarms() == [("a", 0, 1000)]
    write_waves(spark, f"{scratch}/log", [[message("a", 500)]])
    assert alarms() == []


def test_an_earlier_delivery_read_later_corrects_the_alert(spark, scratch):
    report = {"id": "e1", "vehicle_id": "v", "incident_id": "i", "type": "Fire", "status": "Active", "timestamp": "2026-05-04T00:00:00"}
    log = write_waves(spark, f"{scratch}/log", [[("emergency_data", at(60), report)], [("emergency_data", at(5), report)], [("emergency_data", at(90), report)]])
    view = live.active_incidents(feed_stream(spark, log, EMERGENCY, watermark=None, meta=("log_time",), max_per_trigger=1))
    assert [(r.id, r.received_at, r.delay_s) for r in kept(spark, view, scratch, ["id"]).collect()] == [("e1", at(5), 5.0)]


def test_progress_never_goes_back(spark, scratch):
    def report(n, seconds, lat):
        return ("vehicle_data", at(0), {"id": f"r{n}", "vehicle_id": "v", "timestamp": at(seconds).isoformat(), "location": [lat, 0.0]})
    journeys = spark.createDataFrame(
        [(1, "v", 50.0, 0.0, 51.0, 0.0, at(0)), (2, "v", 51.0, 0.0, 52.0, 0.0, at(7200)), (3, "v", 51.0, 0.0, 50.0, 0.0, at(7200)), (4, "w", 0.0, 0.0, 1.0, 0.0, at(0))],
        "journey_id long, vehicle_id string, origin_lat double, origin_lon double, dest_lat double, dest_lon double, start_time timestamp")
    # Journeys 2 and 3 start together, so the records belong to journey 3.
    log = write_waves(spark, f"{scratch}/log", [[report(1, 1000, 50.5), report(2, 7200, 50.75)], [report(3, 500, 50.1)], [report(4, 7200 + 21600, 50.5), report(5, 7201 + 21600, 50.0)]])
    view = live.journey_progress(feed_stream(spark, log, VEHICLE, watermark=None, max_per_trigger=1), journey_slots(journeys))
    got = sorted((r.journey_id, r.id, r.arrived, round(r.progress, 9), round(r.remaining_s, 6)) for r in kept(spark, view, scratch, ["journey_id"]).collect())
    assert got == [(1, "r1", False, 0.5, 1000.0), (3, "r4", False, 0.5, 21600.0)]


def test_rolling_activity_within_its_error(spark):
    chance = random.Random(1)
    rows = [(f"v{chance.randrange(400)}" if n % 50 else "", START + dt.timedelta(days=chance.choice([0, 1, 5, 8, 40]), seconds=n), chance.choice([None, float("nan"), chance.random()]))
            for n in range(20_000)] + [("x", START + dt.timedelta(days=90), None)]
    vehicles = spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp, speed double")
    found = {(r.span_days, r.day): r for r in rolling_activity(daily_summaries(vehicles)).collect()}
    days = {t.date() for _, t, _ in rows}
    assert set(found) == {(s, d) for s in (7, 28) for d in days}
    for (span, day), r in found.items():
        covered = [x for x in rows if 0 <= (day - x[1].date()).days < span]
        speeds = [x[2] for x in covered if x[2] is not None and x[2] == x[2]]
        assert r.records == len(covered)
        assert r.approx_vehicles == pytest.approx(len({x[0] for x in covered}), rel=0.05)
        assert r.median_speed == (pytest.approx(statistics.median(speeds), abs=0.02) if speeds else None)
