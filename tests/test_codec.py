"""Payload decoding and encoding, checked against an independent Python decoder."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, VEHICLE, WEATHER
from fleetlake.functions.geo import unpack_latitude, unpack_longitude
from fleetlake.functions.times import iso_text
from fleetlake.operators.decode import decode_any, decode_feed, decode_feed_flagged
from fleetlake.operators.messages import encode_feed
from fleetlake.sources.message_log import ENVELOPE

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
UTC = dt.timezone.utc


# --- an independent decoder -------------------------------------------------------------

def _as_string(v):
    return v if isinstance(v, str) else None


def _as_location(v):
    return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"), allow_nan=True)


def _as_double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity", "+Infinity"):
        return float(v.replace("+", ""))
    return None


def _as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def _as_timestamp(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return dt.datetime.fromtimestamp(v, UTC).replace(tzinfo=None)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(UTC).replace(tzinfo=None)
        return t
    return None


CONVERT = {"string": _as_string, "double": _as_double, "int": _as_int, "timestamp": _as_timestamp}


def py_decode(value: bytes | None, schema):
    """One payload decoded by the documented rules, field by field."""
    names = [f.name for f in schema.fields]
    if not value:
        return {n: None for n in names}
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {n: None for n in names}
    return {f.name: (_as_location if f.name == "location" else CONVERT[f.dataType.simpleString()])(obj.get(f.name))
            for f in schema.fields}


def same(a, b, column: str) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if column == "location":
        try:
            return json.loads(a) == json.loads(b)
        except ValueError:
            return a == b
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_matches_independent_decoder(spark, tables, scale):
    path = f"{tables[scale]}/feed_messages.parquet"
    log = spark.read.parquet(path)
    raw = pq.read_table(path, columns=["topic", "partition", "offset", "value"]).to_pylist()
    for feed in FEEDS:
        want = [(r["partition"], r["offset"], py_decode(r["value"], feed.schema))
                for r in raw if r["topic"] == feed.topic]
        got = decode_feed(log.filter(F.col("topic") == feed.topic), feed,
                          meta=("partition", "offset")).collect()
        assert len(got) == len(want), feed.topic
        got_by_pos: dict = {}
        for row in got:
            got_by_pos.setdefault((row["partition"], row["offset"]), []).append(row.asDict())
        for part, off, fields in want:
            candidates = got_by_pos[(part, off)]
            assert any(all(same(g[c], fields[c], c) for c in feed.columns) for g in candidates), \
                (feed.topic, part, off, fields, candidates[0])


def _log(spark, payloads: list[bytes | None], topic: str):
    rows = [(None, p, topic, 0, i, dt.datetime(2026, 5, 4, 12), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


# Made-up payloads covering each decoding rule.
EDGE = [
    (b'{"id":"a","timestamp":"2024-01-01T10:00:00.123456","location":[1.50, -2.25],"speed":3,"year":4,"x":1}',
     {"id": "a", "timestamp": dt.datetime(2024, 1, 1, 10, 0, 0, 123456), "location": "[1.5,-2.25]",
      "speed": 3.0, "year": 4}, False),
    (b'{"id":"a","timestamp":"2024-01-01T10:00:00+02:00"}',
     {"id": "a", "timestamp": dt.datetime(2024, 1, 1, 8)}, False),
    (b'{"id":"a","timestamp":1704103200}', {"id": "a", "timestamp": dt.datetime(2024, 1, 1, 10)}, False),
    (b'{"id":"a","timestamp":"nope","year":1}', {"id": "a", "year": 1}, True),
    (b'{"id":"a","speed":"fast","year":1}', {"id": "a", "year": 1}, True),
    (b'{"id":"a","speed":"1.5","year":1.5}', {"id": "a"}, True),
    (b'{"id":"a","year":3000000000}', {"id": "a"}, True),
    (b'{"ID":"a","year":1}', {"year": 1}, False),
    (b'{"id":"a","speed":NaN}', {"id": "a", "speed": float("nan")}, False),
    (b'{"id":"a","year":1,"speed":', {}, True),
    (b'junk', {}, True),
    (b'[{"id":"a"}]', {}, True),
    (b'{}', {}, False),
    (b'{"id":"a"} junk', {}, True),
    (b'{"id":"a"}{"id":"b"}', {}, True),
    (b'{"id":"a"},{"id":"b"}', {}, True),
    (b'{"id":"a"}} junk', {}, True),
    (b'{"id":"a"},"record":{"id":"b"}', {}, True),
    (b'{"id":"a"},"x":1', {}, True),
    (b'{"id":"a"}]} junk', {}, True),
    (b'{"id":"a"}],"x":[1', {}, True),
    (b'{"id":"a"}],"parts":[{"id":"b"}', {}, True),
    (b'{"id":"a"},{"~mark":"1"}]}', {}, True),
    (b'{"id":"a"} // more', {}, True),
    (b"{'id':'a'}", {}, True),
    (b'   ', {}, True),
    (b'null', {}, True),
    (b' {"id":"a"} ', {"id": "a"}, False),
    (b'{"id":"a","timestamp":"10:00"}', {"id": "a"}, True),
    (b'{"id":"a","timestamp":true}', {"id": "a"}, True),
    (b'{"id":"a","timestamp":1704103200.5}', {"id": "a", "timestamp": dt.datetime(2024, 1, 1, 10, 0, 0, 500000)}, False),
    (b'{"id":"a","make":5,"model":null}', {"id": "a"}, True),
    (b'{"id":"a","make":["x"],"direction":""}', {"id": "a", "direction": ""}, True),
    (b'', {}, False),
    (None, {}, False),
    (b'{"id":"a\xffb","year":2}', {"id": "a�b", "year": 2}, False),
]


def test_decode_edge_cases(spark):
    df = decode_feed_flagged(_log(spark, [p for p, _, _ in EDGE], VEHICLE.topic), VEHICLE,
                             meta=("offset",))
    got = {r["offset"]: r.asDict() for r in df.collect()}
    assert len(got) == len(EDGE)
    for i, (_, expected, flagged) in enumerate(EDGE):
        row = got[i]
        for c in VEHICLE.columns:
            want = expected.get(c)
            assert same(row[c], want, c), (i, c, row[c], want)
        assert row["malformed"] is flagged, (i, row["malformed"])


def test_decode_any_equals_per_topic_decode(spark, tables):
    log = spark.read.parquet(f"{tables['odd']}/feed_messages.parquet")
    both = decode_any(log, None, meta=("topic", "partition", "offset"))
    for feed in FEEDS:
        one = decode_feed(log.filter(F.col("topic") == feed.topic), feed,
                          meta=("topic", "partition", "offset"))
        mine = both.filter(F.col("topic") == feed.topic).select(*one.columns)
        assert mine.exceptAll(one).count() == 0 and one.exceptAll(mine).count() == 0, feed.topic


def test_payload_bytes_become_text_once(spark):
    """The parser reads the text several times; each reading would decode the bytes anew."""
    plan = decode_feed(spark.createDataFrame([], ENVELOPE), VEHICLE)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("makeValid") == 1


def test_encode_then_decode_gives_rows_back(spark, tables):
    log = spark.read.parquet(f"{tables['odd']}/feed_messages.parquet")
    for feed in FEEDS:
        rows = decode_feed(log.filter(F.col("topic") == feed.topic), feed)
        msgs = encode_feed(rows, feed, keep=feed.columns)
        back = decode_feed(msgs.select(F.col("value").cast("binary").alias("value")), feed)
        original = [r.asDict() for r in rows.collect()]
        decoded = [r.asDict() for r in back.collect()]
        key = lambda d: json.dumps({k: str(v) for k, v in d.items() if k != "location"}, sort_keys=True)
        original.sort(key=key)
        decoded.sort(key=key)
        for a, b in zip(original, decoded):
            assert all(same(a[c], b[c], c) for c in feed.columns), (a, b)


def test_encoded_value_shape(spark):
    # Made-up record with text needing escapes and a NULL field.
    rows = spark.createDataFrame(
        [("id-1", "v 1", dt.datetime(2026, 5, 4, 1, 2, 3), '[51.5,-0.1]', float("nan"), 'say "hi"',
          None, "m", 2020, "Hybrid")], VEHICLE.ddl)
    msg = encode_feed(rows, VEHICLE).first()
    assert msg["key"] == "id-1"
    value = json.loads(msg["value"])
    assert list(value) == VEHICLE.columns
    assert value["timestamp"] == "2026-05-04T01:02:03.000000"
    assert value["location"] == [51.5, -0.1]
    assert value["make"] is None and value["direction"] == 'say "hi"'
    assert isinstance(value["speed"], float) and math.isnan(value["speed"])


def test_iso_text_and_location_pair(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 5, 4, 1, 2, 3, 40), "[52.5,-1.9]"), (None, "[51.0]"), (None, None),
         (dt.datetime(2026, 5, 4), "7")], "t timestamp, location string")
    got = df.select(iso_text(F.col("t")).alias("s"), unpack_latitude(F.col("location")).alias("lat"),
                    unpack_longitude(F.col("location")).alias("lon")).collect()
    assert [r.s for r in got] == ["2026-05-04T01:02:03.000040", None, None, "2026-05-04T00:00:00.000000"]
    assert [(r.lat, r.lon) for r in got] == [(52.5, -1.9), (51.0, None), (None, None), (None, None)]


def test_json_decode_job_flags(spark, tables):
    log = spark.read.parquet(f"{tables['odd']}/feed_messages.parquet").filter(
        F.col("topic") == WEATHER.topic)
    flagged = decode_feed_flagged(log, WEATHER, meta=("partition", "offset"))
    assert flagged.count() == log.count()
    assert flagged.filter("malformed").count() > 0


def test_each_coordinate_is_read_by_itself(spark):
    # Made-up pairs that mix numbers with other values.
    texts = ['["a",1]', '[2.5,"b"]', '["1",2]', "[null,3]", "[4]", '{"a":1}', "[5e0,-6]", "junk", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", unpack_latitude(F.col("t")).alias("lat"), unpack_longitude(F.col("t")).alias("lon")).orderBy("i")
    assert [(r.lat, r.lon) for r in got.collect()] == [
        (None, 1.0), (2.5, None), (None, 2.0), (None, 3.0), (4.0, None), (None, None), (5.0, -6.0), (None, None),
        (None, None)]
