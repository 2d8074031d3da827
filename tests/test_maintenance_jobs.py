"""Live ingest into lasting tables, publishing, erasure, and repair of quarantined messages."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import BY_TOPIC, FEEDS
from fleetlake.operators.repair import repaired_payload
from fleetlake.operators.trips import readings_until_arrival
from fleetlake.plans import lake_jobs, maintenance_jobs as jobs
from fleetlake.plans.tables import feed_rows, message_log
from fleetlake.sources.lake import new_database
from fleetlake.sources.message_log import FileLog


def test_later_sessions_read_what_live_ingest_landed(spark, tables, scratch):
    log = spark.read.parquet(f"{tables['odd']}/feed_messages.parquet")
    rows = {r.table_name: r.rows for r in jobs.live_lake(spark, tables["odd"]).collect()}
    assert rows == {f.topic: log.filter(F.col("topic") == f.topic).count() for f in FEEDS}
    database = new_database(spark)
    for _ in range(2):  # the second run finds nothing new
        jobs.live_ingest(spark, message_log(tables["odd"]), f"{scratch}/lake", ["gps"], {"availableNow": True}, database)
        assert spark.newSession().table(f"{database}.gps_data").count() == rows["gps_data"]
    for kinds, root in ((["gps", "boats"], f"{scratch}/none"), (["gps"], " ")):
        with pytest.raises(ValueError):
            jobs.live_ingest(spark, message_log(tables["odd"]), root, kinds, {"availableNow": True}, database)


def test_readings_reach_the_tables_once(spark, tables, scratch):
    readings = spark.read.parquet(f"{tables['odd']}/readings.parquet")
    want = Counter(r.vehicle_id for r in readings_until_arrival(readings).collect())
    got = jobs.readings_to_lake(spark, tables["odd"]).collect()
    assert {(r.vehicle_id, r.topic): r.records for r in got} == {(v, f.topic): n for v, n in want.items() for f in FEEDS}
    assert all(r.first_time <= r.last_time for r in got)
    log = FileLog(f"{scratch}/log")
    for _ in range(2):
        jobs.publish_readings(readings, log)
    assert spark.read.parquet(log.folder).select("key").distinct().count() == 5 * sum(want.values())


def test_erased_vehicles_leave_no_row(spark, tables):
    got = {r.topic: (r.erased_rows, r.kept_rows) for r in jobs.erase_vehicles(spark, tables["odd"]).collect()}
    for feed in FEEDS:
        ids = [r.vehicle_id for r in feed_rows(spark, tables["odd"], feed, fields=["vehicle_id"]).collect()]
        erased = sum(v is not None and v.strip().lower() == "vh-default" for v in ids)
        assert got[feed.topic] == (erased, len(ids) - erased)


# Made-up payloads: before and after repair.
PAYLOADS = [('[{"id":"a","speed":"12.5"}]', '{"id":"a","speed":12.5}'), (' [ {"id":"a"} ] ', ' {"id":"a"} '),
            ('{"year":"2020","speed" : "-1e3"}', '{"year":2020,"speed" : -1e3}'), ('{"speed":"fast"}', '{"speed":"fast"}'),
            ('{"speed":" 5"}', '{"speed":" 5"}'), ('{"speed":"05"}', '{"speed":"05"}'), ('{"make":"5"}', '{"make":"5"}'),
            (r'{"description":"\"speed\":\"5\""}', r'{"description":"\"speed\":\"5\""}'), (None, None)]


def test_repaired_payloads(spark):
    df = spark.createDataFrame([(k, before) for k, (before, _) in enumerate(PAYLOADS)], "k int, payload string")
    got = dict(df.select("k", repaired_payload(F.col("payload"))).collect())
    assert got == {k: after for k, (_, after) in enumerate(PAYLOADS)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_repaired_messages_land_once_and_leave_the_quarantine(spark, tables, scale):
    lake, database = lake_jobs.land_or_quarantine(spark, tables[scale]), new_database(spark)
    held = spark.read.parquet(f"{lake.base}/quarantine")
    landed = {f.topic: spark.read.parquet(lake.data(f.topic)).count() for f in FEEDS}
    for _ in range(2):  # the second run lands nothing
        verdicts = jobs.repair_quarantine(spark, lake, database)
        assert verdicts.count() == held.count()
        repaired = verdicts.filter("reason is null")
        extra = Counter(r.topic for r in repaired.collect())
        assert {f.topic: spark.table(f"{database}.{f.topic}").count() for f in FEEDS} == {t: n + extra[t] for t, n in landed.items()}
        left = spark.table(f"{database}.quarantine")
        assert left.count() == held.count() - repaired.count() and left.exceptAll(held).count() == 0
    assert scale == "odd" or sum(extra.values()) > 0
    for r in repaired.collect():
        value = json.loads(r.held_payload)
        value = value[0] if isinstance(value, list) else value
        assert r[BY_TOPIC[r.topic].kind]["id"] == value["id"]
