"""Feed records to messages and back: encoding, splitting wide readings, topic routing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import DEFAULT_VEHICLE_TYPE, FEEDS, GPS, Feed
from fleetlake.functions.codec import decode_record, encode_value, encoded_field, payload_text
from fleetlake.functions.geo import pack_location, unpack_location
from fleetlake.functions.ids import record_id

# Kinds of id made from one reading: one per feed record, plus the incident it reports.
ID_KINDS = ("vehicle", "gps", "traffic", "weather", "emergency", "incident")


def encode_feed(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Landed feed rows as messages: ``key`` (the record id) and ``value`` (one JSON object
    with the feed's fields in schema order), both text; ``keep`` columns are carried along.
    """
    fields = [(f.name, encoded_field(f.name, f.dataType, F.col(f.name))) for f in feed.schema.fields]
    return df.select(*keep, F.col("id").alias("key"), encode_value(fields).alias("value"))


def _reading_fields(feed: Feed, location: Column) -> list[tuple[str, Column]]:
    """Where each field of ``feed`` comes from in a wide reading."""
    out = []
    for f in feed.schema.fields:
        n = f.name
        if n == "id":
            c = record_id(F.lit(feed.kind), F.col("reading_id"))
        elif n == "incident_id":
            c = record_id(F.lit("incident"), F.col("reading_id"))
        elif n == "location":
            c = location
        elif n == "speed" and feed is GPS:
            c = F.col("gps_speed")
        elif n == "vehicle_type":
            c = F.coalesce(F.col("vehicle_type"), F.lit(DEFAULT_VEHICLE_TYPE))
        else:
            c = F.col(n)
        out.append((n, c))
    return out


def split_feeds(readings: DataFrame) -> DataFrame:
    """Five rows per reading, one per feed, sharing vehicle and time.

    Columns: ``reading_id``, ``feed`` (kind), ``id``, ``vehicle_id``, ``timestamp``,
    ``location`` (``[latitude, longitude]``, NULL for GPS) and ``vehicle_type`` (GPS only,
    ``private`` when the reading has none).  One pass, no shuffle: each reading expands in
    place through ``explode`` over a five-element array.
    """
    loc = pack_location(F.col("latitude"), F.col("longitude"))
    records = F.array(*[
        F.struct(
            F.lit(feed.kind).alias("feed"),
            record_id(F.lit(feed.kind), F.col("reading_id")).alias("id"),
            (F.lit(None).cast("array<double>") if feed is GPS else loc).alias("location"),
            (F.coalesce(F.col("vehicle_type"), F.lit(DEFAULT_VEHICLE_TYPE)) if feed is GPS
             else F.lit(None).cast("string")).alias("vehicle_type"),
        ) for feed in FEEDS])
    return (readings.select("reading_id", "vehicle_id", "timestamp", F.explode(records).alias("r"))
            .select("reading_id", "r.feed", "r.id", "vehicle_id", "timestamp", "r.location",
                    "r.vehicle_type"))


def reading_messages(readings: DataFrame) -> DataFrame:
    """Every reading as five encoded messages: ``reading_id``, ``topic``, ``key``, ``value``.

    Record ids are deterministic (a replayed reading gets the same keys); the location is
    ``[latitude, longitude]``, GPS speed comes from ``gps_speed``, a missing vehicle type is
    ``private`` and timestamps are written as zoneless UTC text with six fraction digits.
    The five encodings are built side by side and exploded, so the readings are scanned once.
    """
    loc = pack_location(F.col("latitude"), F.col("longitude"))
    msgs = []
    for feed in FEEDS:
        fields = [(n, encoded_field(n, feed.schema[n].dataType, c) if n != "location" else c)
                  for n, c in _reading_fields(feed, loc)]
        msgs.append(F.struct(F.lit(feed.topic).alias("topic"),
                             record_id(F.lit(feed.kind), F.col("reading_id")).alias("key"),
                             encode_value(fields).alias("value")))
    return (readings.select("reading_id", F.explode(F.array(*msgs)).alias("m"))
            .select("reading_id", "m.topic", "m.key", "m.value"))


def round_trip_mismatches(log: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Per topic: decoded rows, and rows whose encode-then-decode copy differs in any column
    (NULL equal to NULL, NaN equal to NaN, locations compared by their numbers).

    One pass over the log for all topics: each payload is decoded against its own topic's
    schema only, encoded and decoded again, each parse done once (``inline`` keeps the
    decoded structs from being re-parsed by later expressions).
    """
    text = payload_text(F.col("value"))
    rows = log.filter(F.col("topic").isin([f.topic for f in feeds]))
    first = rows.select("topic", F.inline(F.array(F.struct(
        *[F.when(F.col("topic") == f.topic, decode_record(text, f.schema)).alias(f.kind) for f in feeds]))))
    encoded = [F.when(F.col("topic") == f.topic, encode_value(
        [(c.name, encoded_field(c.name, c.dataType, F.col(f"{f.kind}.{c.name}"))) for c in f.schema.fields]))
        for f in feeds]
    with_text = first.select("topic", *[f.kind for f in feeds], F.coalesce(*encoded).alias("_json"))
    second = with_text.select("topic", *[f.kind for f in feeds], F.inline(F.array(F.struct(
        *[F.when(F.col("topic") == f.topic, decode_record(F.col("_json"), f.schema)).alias(f"back_{f.kind}")
          for f in feeds]))))

    def same(f: Feed):
        checks = []
        for c in f.columns:
            a, b = F.col(f"{f.kind}.{c}"), F.col(f"back_{f.kind}.{c}")
            if c == "location":
                a, b = unpack_location(a), unpack_location(b)
            checks.append(a.eqNullSafe(b))
        return reduce(lambda x, y: x & y, checks)

    agrees = F.coalesce(*[F.when(F.col("topic") == f.topic, same(f)) for f in feeds])
    counts = second.groupBy("topic").agg(F.count(F.lit(1)).alias("records"),
                                         F.count(F.when(~agrees, 1)).alias("mismatches"))
    topics = log.sparkSession.createDataFrame([(f.topic,) for f in feeds], "topic string")
    return (topics.join(counts, "topic", "left")
            .select("topic", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("mismatches", F.lit(0)).cast("long").alias("mismatches")))
