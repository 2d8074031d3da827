"""Lake and log jobs checked against plain-Python computations over the same tables."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import BY_TOPIC, FEEDS, VEHICLE
from fleetlake.operators.decode import decode_feed
from fleetlake.plans import feed_reports as fr
from fleetlake.plans import lake_jobs as lj
from fleetlake.plans import trip_jobs as tj
from fleetlake.plans.tables import feed_rows
from tests.test_codec import py_decode


def _raw(tables, scale):
    return pq.read_table(f"{tables[scale]}/feed_messages.parquet").to_pylist()


def _object(value):
    if not value:
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(value.decode("utf-8", errors="replace").lstrip())
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_payload_text(spark, tables, scale):
    want = Counter((r["topic"], r["partition"], r["offset"],
                    None if r["value"] is None else r["value"].decode("utf-8", errors="replace"))
                   for r in _raw(tables, scale))
    got = Counter(tuple(r) for r in lj.payload_text(spark, tables[scale]).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_unknown_payload_fields(spark, tables, scale):
    want: Counter = Counter()
    for r in _raw(tables, scale):
        obj = _object(r["value"])
        if obj is not None and r["topic"] in BY_TOPIC:
            for key in set(obj) - set(BY_TOPIC[r["topic"]].columns):
                want[(r["topic"], key)] += 1
    got = {(r.topic, r.field): r.messages for r in fr.unknown_payload_fields(spark, tables[scale]).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quarantine_takes_exactly_the_undecodable(spark, tables, scale):
    raw = _raw(tables, scale)
    got = {(r.topic, r.partition, r.offset): r.reason for r in lj.decode_quarantine(spark, tables[scale]).collect()}
    for r in raw:
        feed = BY_TOPIC.get(r["topic"])
        if feed is None:
            continue
        fields = py_decode(r["value"], feed.schema)
        pos = (r["topic"], r["partition"], r["offset"])
        if not r["value"]:
            assert got.get(pos) == "null_value", pos
        elif _object(r["value"]) is None:
            assert got.get(pos) == "not_object", pos
        elif got.get(pos) is None:
            assert all(fields[c] is not None for c in ("id", "vehicle_id", "timestamp")), pos
        else:
            assert got[pos] in ("malformed_field", "missing_required"), pos
            if got[pos] == "missing_required":
                assert any(fields[c] is None for c in ("id", "vehicle_id", "timestamp")), pos


def test_day_partitions_and_layout_and_catalog(spark, tables):
    scale = tables["odd"]
    by_day = {(r.topic, r.event_date): r.rows for r in lj.land_partitioned_by_day(spark, scale).collect()}
    for feed in FEEDS:
        want = Counter(r.d for r in feed_rows(spark, scale, feed).select(
            F.to_date("timestamp").alias("d")).collect())
        assert {d: n for (t, d), n in by_day.items() if t == feed.topic} == dict(want), feed.topic
    layout = {r.folder: r.rows for r in lj.lake_layout(spark, scale).collect()}
    log = spark.read.parquet(f"{scale}/feed_messages.parquet")
    assert layout == {f"data/{f.topic}": log.filter(F.col("topic") == f.topic).count() for f in FEEDS}
    catalog = lj.lake_catalog(spark, scale).collect()
    assert len(catalog) == 40
    for feed in FEEDS:
        cols = sorted((r.position, r.column_name, r.data_type) for r in catalog if r.table_name == feed.topic)
        assert cols == [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(feed.schema.fields)]


def test_topic_source_reads_one_topic(spark, tables):
    want = Counter((r["key"].decode(), r["partition"], r["offset"]) for r in _raw(tables, "odd")
                   if r["topic"] == "traffic_data")
    got = Counter((r.key, r.partition, r.offset) for r in lj.topic_source(spark, tables["odd"]).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_round_trip_has_no_mismatches(spark, tables, scale):
    rows = lj.feed_round_trip(spark, tables[scale]).collect()
    log = spark.read.parquet(f"{tables[scale]}/feed_messages.parquet")
    for r in rows:
        assert r.mismatches == 0
        assert r.records == log.filter(F.col("topic") == r.topic).count()


def test_json_encode_keys_and_values(spark, tables):
    enc = lj.json_encode(spark, tables["odd"])
    rows = feed_rows(spark, tables["odd"], VEHICLE)
    assert enc.count() == rows.count()
    back = decode_feed(enc.select(F.col("value").cast("binary").alias("value")), VEHICLE)
    assert back.filter(F.col("id").isNull()).count() == rows.filter(F.col("id").isNull()).count()
    keys = Counter(r.key for r in enc.collect())
    assert keys == Counter(r.id for r in rows.collect())


def test_publish_journey_feeds_cuts_splits_and_keys(spark, tables):
    scale = tables["odd"]
    out = tj.publish_journey_feeds(spark, scale).collect()
    kept = {r.reading_id for r in tj.trip_until_arrival(spark, scale).collect()}
    assert {r.reading_id for r in out} == kept
    assert Counter(r.topic for r in out) == {f.topic: len(kept) for f in FEEDS}
    ids = {(r.reading_id, r.kind): r.record_id for r in tj.record_ids(spark, scale).collect()}
    readings = {r.reading_id: r for r in spark.read.parquet(f"{scale}/readings.parquet").collect()}
    for m in out:
        feed = BY_TOPIC[m.topic]
        value = json.loads(m.value)
        assert list(value) == feed.columns
        assert m.key == value["id"] == ids[(m.reading_id, feed.kind)]
        src = readings[m.reading_id]
        assert value["vehicle_id"] == src.vehicle_id
        if "location" in value:
            assert value["location"] == [src.latitude, src.longitude]
        if feed.kind == "gps":
            assert value["speed"] == src.gps_speed
            assert value["vehicle_type"] == (src.vehicle_type or "private")
        if feed.kind == "emergency":
            assert value["incident_id"] == ids[(m.reading_id, "incident")]
