"""Ticks: the five feeds joined back into one wide row per vehicle and payload time.

Instead of four full outer joins, the five feeds are one union (they come from one decode
of the log) grouped once by (vehicle_id, timestamp); each feed's pick is a ``min`` over a
struct led by the record id, which the grouping combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER

# Tick columns taken from each feed's record: (feed, output column, feed column).
TICK_FIELDS = (
    (VEHICLE, "vehicle_speed", "speed"),
    (GPS, "gps_speed", "speed"),
    (TRAFFIC, "camera_id", "camera_id"),
    (WEATHER, "weather_condition", "weather_condition"),
    (WEATHER, "air_quality_index", "air_quality_index"),
    (EMERGENCY, "incident_type", "type"),
)
TICK_FEEDS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
SOURCE_FIELDS = ("id", "vehicle_id", "timestamp", "speed", "camera_id", "weather_condition",
                 "air_quality_index", "type")


def tick_picks(records: DataFrame, fields=TICK_FIELDS) -> DataFrame:
    """Per (vehicle_id, timestamp): one struct column per feed kind (NULL when absent),
    holding the record id and ``fields`` ((feed, output, source column) triples)."""
    r = records.filter(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    picks = []
    for feed in TICK_FEEDS:
        src = [F.col(s).alias(out) for f, out, s in fields if f is feed]
        picks.append(F.min(F.when(F.col("topic") == feed.topic,
                                  F.struct(F.col("id").alias("id"), *src))).alias(feed.kind))
    return r.groupBy("vehicle_id", "timestamp").agg(*picks)


def assemble_ticks(records: DataFrame) -> DataFrame:
    """One row per distinct (vehicle_id, timestamp) of deduplicated records of any feed.

    ``records`` holds ``topic`` and :data:`SOURCE_FIELDS`.  For each feed the record with
    the smallest id at that tick supplies its columns (NULL when the feed has none), and
    ``feeds`` counts the feeds present.
    """
    picks = tick_picks(records)
    present = sum(F.col(f.kind).isNotNull().cast("int") for f in TICK_FEEDS)
    return picks.select("vehicle_id", "timestamp",
                        *[F.col(f"{f.kind}.{out}").alias(out) for f, out, _ in TICK_FIELDS],
                        present.cast("int").alias("feeds"))


def incomplete_ticks(records: DataFrame) -> DataFrame:
    """Ticks present in one to four feeds, with the absent topics sorted by name."""
    picks = tick_picks(records)
    absent = F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f.kind).isNull(), F.lit(f.topic)) for f in TICK_FEEDS])))
    return (picks.select("vehicle_id", "timestamp", absent.alias("missing"))
            .filter(F.size("missing").between(1, len(TICK_FEEDS) - 1)))
