"""Decode message-log rows into feed records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import FEEDS, Feed
from fleetlake.functions.codec import is_malformed, parse, parsed_record, payload_text, raw_schema, typed_fields

# Envelope columns a caller may keep beside the record; the broker time is renamed so that
# it never clashes with the payload's own ``timestamp``.
META = {
    "topic": "topic",
    "partition": "partition",
    "offset": "offset",
    "key": "key",
    "log_time": "timestamp",
    "value": "value",
}


def _meta(names: Sequence[str]):
    return [F.col(META[n]).alias(n) for n in names]


def _prune(schema: T.StructType, fields: Sequence[str] | None) -> T.StructType:
    return schema if fields is None else T.StructType([schema[n] for n in fields])


def _parsed_once(log: DataFrame, keep: Sequence[Column], schemas: Mapping[str, T.StructType],
                 only: Mapping[str, Column] | None = None) -> DataFrame:
    """Project ``keep`` and, per name in ``schemas``, the payload parsed by that schema as a struct
    of ``record`` and ``damaged``; where ``only`` has a condition for the name, just its rows.

    The parsed text is produced by ``inline`` over a one-element array: predicates on decoded
    fields then stay above the parse instead of being pushed below it, where Catalyst would
    repeat ``from_json`` inside the filter.  Fields are typed afterwards, as plain columns.  The text
    has an ``inline`` of its own, as the parser reads it several times and each would decode the bytes anew.
    """
    log, text = log.select("*", F.inline(F.array(F.struct(payload_text(F.col("value")).alias("_text"))))), F.col("_text")
    parsed = {n: parse(text, raw_schema(s)) for n, s in schemas.items()}
    if only:
        parsed = {n: F.when(only[n], p) for n, p in parsed.items()}
    rows = log.select(*keep, text, F.inline(F.array(F.struct(*[p.alias(f"_{n}") for n, p in parsed.items()]))))
    return rows.select(*[c for c in rows.columns if c != "_text" and c[1:] not in schemas],
                       *[F.struct(*parsed_record(F.col(f"_{n}"), F.col("_text"))).alias(f"_{n}") for n in schemas])


def decode_feed(log: DataFrame, feed: Feed, meta: Sequence[str] = (),
                fields: Sequence[str] | None = None) -> DataFrame:
    """One row per message: the ``meta`` columns, then the feed's columns in schema order
    (or only ``fields``, which then are the only ones parsed).

    Every message gives exactly one row; damaged payloads give NULL fields (see
    :mod:`fleetlake.functions.codec`).  ``log`` should hold only this feed's topic.
    """
    schema = _prune(feed.schema, fields)
    rows = _parsed_once(log, _meta(meta), {"payload": schema})
    return rows.select(*meta, *typed_fields(F.col("_payload.record"), schema))


def decode_feed_flagged(log: DataFrame, feed: Feed, meta: Sequence[str] = ()) -> DataFrame:
    """:func:`decode_feed` plus ``malformed``: the payload is not one JSON object, or a present
    non-null field does not fit its type.  NULL or empty values, ``{}``, missing fields, NaN
    and repaired UTF-8 are not malformed."""
    rows, record = _parsed_once(log, _meta(meta), {"payload": feed.schema}), F.col("_payload.record")
    return rows.select(*meta, *typed_fields(record, feed.schema), is_malformed(F.col("_payload.damaged"), record, feed.schema))


def union_schema(feeds: Sequence[Feed] = FEEDS) -> T.StructType:
    """All feed fields once each, in first-seen order (shared names share one type)."""
    seen: dict[str, T.StructField] = {}
    for f in feeds:
        for field in f.schema.fields:
            prev = seen.setdefault(field.name, field)
            if prev.dataType != field.dataType:
                raise TypeError(f"field {field.name} has two types across feeds")
    return T.StructType(list(seen.values()))


def decode_any(log: DataFrame, fields: Sequence[str] | None = None,
               meta: Sequence[str] = ("topic",), feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Decode messages of several topics in one pass over the log.

    The payload is parsed once against the union of the feeds' schemas; a field is kept only
    for topics whose schema has it, so every value equals what :func:`decode_feed` gives for
    the message's own topic.  Rows of other topics are dropped.
    """
    schema = union_schema(feeds)
    names = list(fields) if fields is not None else [f.name for f in schema.fields]
    meta = list(meta) if "topic" in meta else ["topic", *meta]
    schema = _prune(schema, names)
    rows = _parsed_once(log.filter(F.col("topic").isin([f.topic for f in feeds])), _meta(meta), {"payload": schema})
    rows = rows.select(*meta, *typed_fields(F.col("_payload.record"), schema))
    cols = []
    for n in names:
        owners = [f.topic for f in feeds if n in f.columns]
        value = F.col(n)
        if len(owners) < len(feeds):
            value = F.when(F.col("topic").isin(owners), value)
        cols.append(value.alias(n))
    return rows.select(*meta, *cols)


# Why a message cannot land, in the order the checks apply.
REJECT_REASONS = ("null_value", "not_object", "malformed_field", "missing_required")


def classify_all(log: DataFrame, feeds: Sequence[Feed] = FEEDS, keep: Sequence[str] = ()) -> DataFrame:
    """Decode the messages of several topics and give each a ``reason`` it cannot land, or NULL.

    Reasons, first that applies: ``null_value`` (value NULL or empty), ``not_object`` (not
    one JSON object), ``malformed_field`` (a present field does not fit its type) and
    ``missing_required`` (id, vehicle_id or timestamp NULL after decoding).  Keeps the envelope
    position, the payload text for the quarantine, and the columns ``keep`` of ``log``.

    Each row is parsed only against its own topic's schema (the other topics' parsers sit
    behind a ``CASE`` on the topic and are never evaluated); the record lands in a struct
    column named after its feed kind, NULL for the other kinds.
    """
    rows = log.filter(F.col("topic").isin([f.topic for f in feeds]))
    own = {f.kind: F.col("topic") == f.topic for f in feeds}
    text = payload_text(F.col("value")).alias("payload")
    parsed = _parsed_once(rows, ["topic", "partition", "offset", text, *keep], {f.kind: f.schema for f in feeds}, only=own)
    at = {f.kind: F.col(f"_{f.kind}.record") for f in feeds}
    decoded = parsed.select(
        "topic", "partition", "offset", "payload", *keep,
        *[F.when(own[f.kind], F.struct(*typed_fields(at[f.kind], f.schema))).alias(f.kind) for f in feeds],
        F.coalesce(*[F.when(own[f.kind], is_malformed(F.col(f"_{f.kind}.damaged"), at[f.kind], f.schema)) for f in feeds]).alias("malformed"),
        F.coalesce(*[F.when(own[f.kind], at[f.kind].isNotNull()) for f in feeds]).alias("is_object"))
    missing = F.coalesce(*[F.when(own[f.kind], F.col(f"{f.kind}.id").isNull() | F.col(f"{f.kind}.vehicle_id").isNull()
                                  | F.col(f"{f.kind}.timestamp").isNull()) for f in feeds])
    reason = (F.when(F.col("payload").isNull() | (F.col("payload") == ""), F.lit("null_value"))
              .when(F.col("malformed") & ~F.col("is_object"), F.lit("not_object"))
              .when(F.col("malformed"), F.lit("malformed_field"))
              .when(missing, F.lit("missing_required")))
    return decoded.select("topic", "partition", "offset", "payload", *keep, *[f.kind for f in feeds], reason.alias("reason"))


def feed_relations(log: DataFrame, feeds: Sequence[Feed] = FEEDS) -> dict[str, DataFrame]:
    """Each feed's decoded rows as a relation aliased by its kind (``vehicle``, ``gps``,
    ...), so columns can be selected by qualified name (``vehicle.speed``); rows unchanged.
    Works on batch and streaming logs alike."""
    return {f.kind: decode_feed(log.filter(F.col("topic") == f.topic), f).alias(f.kind) for f in feeds}
