"""Jobs over readings and journeys, compared with their check SQL in DuckDB."""

from __future__ import annotations

import pytest

from fleetlake.plans import trip_jobs as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.arrival_filter, jobs.ARRIVAL_FILTER_SQL),
    (jobs.trip_until_arrival, jobs.TRIP_UNTIL_ARRIVAL_SQL),
    (jobs.event_times, jobs.EVENT_TIMES_SQL),
    (jobs.dead_reckoning, jobs.DEAD_RECKONING_SQL),
    (jobs.trip_reconstruction, jobs.TRIP_RECONSTRUCTION_SQL),
    (jobs.trip_summary, jobs.TRIP_SUMMARY_SQL),
    (jobs.trip_distance, jobs.TRIP_DISTANCE_SQL),
    (jobs.route_step, jobs.ROUTE_STEP_SQL),
    (jobs.journey_plan_validation, jobs.JOURNEY_PLAN_VALIDATION_SQL),
    (jobs.journey_step_audit, jobs.JOURNEY_STEP_AUDIT_SQL),
    (jobs.record_ids, jobs.RECORD_IDS_SQL),
    (jobs.split_feeds, jobs.SPLIT_FEEDS_SQL),
    (jobs.route_topics, jobs.ROUTE_TOPICS_SQL),
    (jobs.topic_sink, jobs.TOPIC_SINK_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, tables, scale, job, sql):
    assert_same(job(spark, tables[scale]), duck(sql, tables[scale]), rel=1e-9)


@pytest.mark.parametrize("job,sql", [(jobs.trip_reconstruction, jobs.TRIP_RECONSTRUCTION_SQL),
                                     (jobs.trip_distance, jobs.TRIP_DISTANCE_SQL)],
                         ids=["trip_reconstruction", "trip_distance"])
def test_long_journeys_split_into_ranges(spark, tables, monkeypatch, job, sql):
    from fleetlake.operators import ordered
    # Cut journeys into ranges of about 25 steps, as for journeys far longer than usual.
    monkeypatch.setattr(ordered, "DEFAULT_RANGES", 80)
    assert_same(job(spark, tables["sf0.01"]), duck(sql, tables["sf0.01"]), rel=1e-9)


def test_records_match_the_latest_step_before_them(spark, monkeypatch):
    import datetime as dt
    import random

    from fleetlake.operators import ordered
    from fleetlake.operators.trips import match_records_to_steps

    rnd = random.Random(3)
    t0 = dt.datetime(2026, 5, 4, 8)
    # Made-up journeys: a busy vehicle with two journeys and a quiet one.
    steps, records = [], []
    for vid, journeys in (("hot", (1, 2)), ("quiet", (3,))):
        for j in journeys:
            start = t0 + dt.timedelta(hours=3 * j)
            for seq in range(1, 41):
                steps.append((vid, j, seq, start + dt.timedelta(seconds=45 * seq), 52.0 + seq / 100, -1.0))
        for i in range(150 if vid == "hot" else 10):
            ts = t0 + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600 * 2))
            records.append((vid, f"{vid}-{i}", ts, 52.1, -1.0))
    sdf = spark.createDataFrame(steps, "vehicle_id string, journey_id long, seq int, event_time timestamp, latitude double, longitude double")
    rdf = spark.createDataFrame(records, "vehicle_id string, id string, timestamp timestamp, lat double, lon double")

    def brute():
        out = {}
        for vid, rid, ts, _, _ in records:
            before = [s for s in steps if s[0] == vid and s[3] <= ts]
            if before:
                best = max(before, key=lambda s: (s[3], s[1], s[2]))
                if (ts - best[3]).total_seconds() <= 60:
                    out[rid] = (best[1], best[2])
        return out

    want = brute()
    assert want
    for ranges in (1, 16):
        monkeypatch.setattr(ordered, "DEFAULT_RANGES", ranges)
        got = {r.id: (r.journey_id, r.seq) for r in match_records_to_steps(sdf, rdf).collect()}
        assert got == want, ranges
