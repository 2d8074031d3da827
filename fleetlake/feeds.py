"""The five telemetry feeds: topic names, relation names and fixed record schemas.

Every feed record is a flat JSON object with an ``id``, a ``vehicle_id`` and a payload
``timestamp``.  The schemas are applied on read and never inferred; their column order is
the column order of the landed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_S, _TS, _D, _I = T.StringType(), T.TimestampType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    # Declared nullable: a permissive JSON decode yields NULL for missing or mistyped fields.
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class Feed:
    """One feed: the kind of record (``vehicle``), its topic and its record schema."""

    kind: str
    topic: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_text(self, name: str) -> Feed:
        """The feed with a further text field, placed last."""
        return Feed(self.kind, self.topic, T.StructType([*self.schema.fields, T.StructField(name, T.StringType())]))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


# Topic names and the fields of each record, in the producer's order.
VEHICLE = Feed("vehicle", "vehicle_data", _schema(
    ("id", _S), ("vehicle_id", _S), ("timestamp", _TS), ("location", _S), ("speed", _D),
    ("direction", _S), ("make", _S), ("model", _S), ("year", _I), ("fuel_type", _S)))
GPS = Feed("gps", "gps_data", _schema(
    ("id", _S), ("vehicle_id", _S), ("timestamp", _TS), ("speed", _D), ("direction", _S),
    ("vehicle_type", _S)))
TRAFFIC = Feed("traffic", "traffic_data", _schema(
    ("id", _S), ("vehicle_id", _S), ("camera_id", _S), ("location", _S), ("timestamp", _TS),
    ("snapshot", _S)))
WEATHER = Feed("weather", "weather_data", _schema(
    ("id", _S), ("vehicle_id", _S), ("location", _S), ("timestamp", _TS), ("temperature", _D),
    ("weather_condition", _S), ("precipitation", _D), ("wind_speed", _D), ("humidity", _I),
    ("air_quality_index", _D)))
EMERGENCY = Feed("emergency", "emergency_data", _schema(
    ("id", _S), ("vehicle_id", _S), ("location", _S), ("timestamp", _TS), ("incident_id", _S),
    ("type", _S), ("status", _S), ("description", _S)))

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
BY_TOPIC: dict[str, Feed] = {f.topic: f for f in FEEDS}
BY_KIND: dict[str, Feed] = {f.kind: f for f in FEEDS}
TOPICS: tuple[str, ...] = tuple(f.topic for f in FEEDS)

# Event-time watermark declared on every feed's payload timestamp.
WATERMARK_DELAY = "2 minutes"
WATERMARK_SECONDS = 120

# Route end points: origin and destination of the default journey, in degrees.
ORIGIN = (51.5074, -0.1278)
DESTINATION = (52.4862, -1.8904)
DEFAULT_ROUTE_STEPS = 100

# Value of the GPS vehicle type when a reading has none.
DEFAULT_VEHICLE_TYPE = "private"


def feed(name: str) -> Feed:
    """Look a feed up by topic (``vehicle_data``) or kind (``vehicle``)."""
    if name in BY_TOPIC:
        return BY_TOPIC[name]
    if name in BY_KIND:
        return BY_KIND[name]
    raise KeyError(f"unknown feed {name!r}; expected one of {', '.join(TOPICS)}")
