"""Jobs that stream, decode, land, register and query the five feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER, Feed
from fleetlake.functions.codec import payload_text as payload_text_of
from fleetlake.functions.geo import unpack_latitude, unpack_longitude
from fleetlake.functions.times import iso_text
from fleetlake.operators.decode import (classify_all, decode_feed, decode_feed_flagged,
                                        feed_relations)
from fleetlake.operators.messages import encode_feed, round_trip_mismatches
from fleetlake.plans.tables import feed_rows, log_batch, message_log, prepare
from fleetlake.session import run_folder, stage
from fleetlake.sources.lake import (Lake, catalog_columns, land, new_database, query, read_feed,
                                    read_landed, register, replace_table)
from fleetlake.sources.message_log import read_log
from fleetlake.streaming.ingest import catch_up, feed_stream, wait_all
from fleetlake.streaming.runs import drain

# ---------------------------------------------------------------------------------------
# Streaming ingest of one feed, or of all five


def ingest_feed(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Stream one topic from the earliest offset, decode it against the feed's schema with
    the 2-minute watermark, append it to ``data/<topic>`` with its own checkpoint, and
    return the landed table."""
    prepare(spark)
    lake = Lake(run_folder(spark, f"ingest-{feed.kind}"))
    catch_up(spark, message_log(tables_dir), lake, [feed])
    return read_feed(spark, lake, feed)


def ingest_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the vehicle feed: 10 columns of position, speed and vehicle attributes."""
    return ingest_feed(spark, tables_dir, VEHICLE)


def ingest_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the GPS feed: 6 columns; a missing vehicle type stays NULL."""
    return ingest_feed(spark, tables_dir, GPS)


def ingest_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the traffic camera feed: 6 columns, the snapshot text kept whole."""
    return ingest_feed(spark, tables_dir, TRAFFIC)


def ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the weather feed: 10 columns of conditions and air quality."""
    return ingest_feed(spark, tables_dir, WEATHER)


def ingest_emergency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the emergency feed: 8 columns; the type ``None`` stays text."""
    return ingest_feed(spark, tables_dir, EMERGENCY)


def land_all(spark: SparkSession, tables_dir: str, name: str) -> Lake:
    """Land all five feeds concurrently under a new storage root and return it."""
    prepare(spark)
    lake = Lake(run_folder(spark, name))
    catch_up(spark, message_log(tables_dir), lake, FEEDS)
    return lake


def landed_counts(spark: SparkSession, lake: Lake, label: str = "topic") -> DataFrame:
    """Rows per landed folder, one row per feed (0 for a feed with nothing landed)."""
    parts = [read_feed(spark, lake, f).groupBy().count()
             .select(F.lit(f.topic).alias(label), F.col("count").alias("landed_rows"))
             for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all five feeds concurrently, each with its own checkpoint; rows per feed."""
    return landed_counts(spark, land_all(spark, tables_dir, "ingest-all"))


def lake_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per data folder, relative to the storage root (``data/<topic>``)."""
    lake = land_all(spark, tables_dir, "lake-layout")
    parts = [read_feed(spark, lake, f).groupBy().count()
             .select(F.lit(f"data/{f.topic}").alias("folder"), F.col("count").alias("rows"))
             for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def lake_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the five landed folders as tables; one row per column with its position and
    Spark SQL type (40 rows)."""
    lake = land_all(spark, tables_dir, "lake-catalog")
    return catalog_columns(spark, register(spark, lake, database=new_database(spark)))


# SQL over the registered landed tables: vehicle records joined to the weather record of
# the same tick, pairs and top speed per weather condition.
VEHICLE_WEATHER_SQL = """
SELECT w.weather_condition, count(*) AS pairs, max(v.speed) AS top_speed
FROM vehicle_data v
JOIN weather_data w ON v.vehicle_id = w.vehicle_id AND v.timestamp = w.timestamp
GROUP BY w.weather_condition
"""


def lake_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feeds, register them and run :data:`VEHICLE_WEATHER_SQL` over the tables."""
    lake = land_all(spark, tables_dir, "lake-sql")
    return query(spark, lake, VEHICLE_WEATHER_SQL, [VEHICLE, WEATHER], new_database(spark))


# Per-vehicle activity over the registered landed vehicle table.
VEHICLE_ACTIVITY_SQL = """
SELECT vehicle_id, count(*) AS readings, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, max(speed) AS top_speed
FROM vehicle_data
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
"""


def vehicle_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the vehicle feed into the lake, register it and aggregate per vehicle in SQL:
    readings landed, first and last reading time, and top speed."""
    prepare(spark)
    lake = Lake(run_folder(spark, "vehicle-activity"))
    catch_up(spark, message_log(tables_dir), lake, [VEHICLE])
    return query(spark, lake, VEHICLE_ACTIVITY_SQL, [VEHICLE], new_database(spark))


# ---------------------------------------------------------------------------------------
# Reading the log


def topic_source(spark: SparkSession, tables_dir: str, topic: str = TRAFFIC.topic) -> DataFrame:
    """Stream one topic of the shared log from the earliest offset: key text, partition,
    offset and broker time of each of its messages."""
    prepare(spark)
    folder = run_folder(spark, f"topic-source-{topic}")
    stream = (read_log(spark, message_log(tables_dir), [topic])
              .select(F.col("key").cast("string").alias("key"), "partition", "offset",
                      "timestamp"))
    return drain(stream, f"{folder}/data", f"{folder}/checkpoint")


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's value as UTF-8 text (invalid bytes as U+FFFD), nothing else changed."""
    prepare(spark)
    return log_batch(spark, tables_dir).select(
        "topic", "partition", "offset", payload_text_of(F.col("value")).alias("payload"))


def flatten_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency messages decoded into one struct and lifted to eight columns in order."""
    prepare(spark)
    return feed_rows(spark, tables_dir, EMERGENCY)


def feed_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded feeds named ``vehicle``, ``gps``, ``traffic``, ``weather``, ``emergency``;
    selects vehicle columns by qualified name."""
    prepare(spark)
    rel = feed_relations(log_batch(spark, tables_dir))
    return rel["vehicle"].select("vehicle.id", "vehicle.vehicle_id", "vehicle.timestamp",
                                 "vehicle.speed")


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather messages decoded permissively, with a flag for payloads that did not fit."""
    prepare(spark)
    return decode_feed_flagged(log_batch(spark, tables_dir, [WEATHER.topic]), WEATHER,
                               meta=("partition", "offset"))


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle record times as zoneless ISO-8601 text with six fraction digits."""
    prepare(spark)
    return feed_rows(spark, tables_dir, VEHICLE).select(
        "id", "timestamp", iso_text(F.col("timestamp")).alias("iso_text"))


def location_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed location text unpacked into latitude and longitude."""
    prepare(spark)
    return feed_rows(spark, tables_dir, VEHICLE).select(
        "id", "location", unpack_latitude(F.col("location")).alias("latitude"),
        unpack_longitude(F.col("location")).alias("longitude"))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows encoded as messages: the record id as key and one JSON object as value."""
    prepare(spark)
    return encode_feed(feed_rows(spark, tables_dir, VEHICLE), VEHICLE)


def feed_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every decoded row of every feed and decode it again; per feed, the rows whose
    copy differs in any column (NULL equal to NULL, NaN to NaN, locations by their numbers).
    """
    prepare(spark)
    return round_trip_mismatches(log_batch(spark, tables_dir))



# ---------------------------------------------------------------------------------------
# Landing variants


QUARANTINE = "topic string, partition int, offset bigint, payload string, reason string"


def land_or_quarantine(spark: SparkSession, tables_dir: str) -> Lake:
    """Land only decodable records in the feed tables and divert the rest, with their raw
    payload and a reason, into ``quarantine`` under the new lake's root.

    The log is decoded once for all topics; the classified rows are written once and every
    output is made from them, so each message lands or is quarantined, never both.
    """
    prepare(spark)
    lake = Lake(run_folder(spark, "quarantine"))
    classified = stage(classify_all(log_batch(spark, tables_dir)), "classified")
    for feed in FEEDS:
        (classified.filter((F.col("topic") == feed.topic) & F.col("reason").isNull())
         .select(f"{feed.kind}.*").select(*feed.columns)
         .write.mode("append").parquet(lake.data(feed.topic)))
    (classified.filter(F.col("reason").isNotNull())
     .select("topic", "partition", "offset", "payload", "reason")
     .write.mode("append").parquet(f"{lake.base}/quarantine"))
    return lake


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land only decodable records and return the quarantine, which holds the others."""
    lake = land_or_quarantine(spark, tables_dir)
    return spark.read.schema(QUARANTINE).parquet(f"{lake.base}/quarantine")


def land_partitioned_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all five feeds into folders partitioned by the UTC date of the payload time
    (NULL dates in their own partition); rows per topic and date as read back."""
    prepare(spark)
    lake = Lake(run_folder(spark, "by-day"))
    log = message_log(tables_dir)
    queries = []
    for feed in FEEDS:
        stream = feed_stream(spark, log, feed).withColumn("event_date", F.to_date("timestamp"))
        queries.append(land(stream, lake.data(feed.topic), lake.checkpoint(feed.topic),
                            trigger={"availableNow": True}, partition_by=["event_date"]))
    wait_all(queries)
    parts = []
    for feed in FEEDS:
        schema = T.StructType([*feed.schema.fields, T.StructField("event_date", T.DateType())])
        parts.append(read_landed(spark, lake.data(feed.topic), schema)
                     .groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed.topic).alias("topic"), "event_date", "rows"))
    return reduce(DataFrame.unionByName, parts)


def batch_backfill_feeds(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild the five feed tables from the whole log in one batch run, with the rows a
    streaming ingest lands; each table is swapped to its new folder in one catalog step.
    The tables are in ``database``, by default a new one; running the job again replaces them.
    Returns the rows now in each table."""
    prepare(spark)
    database = database or new_database(spark)
    root = run_folder(spark, "backfill")
    log = log_batch(spark, tables_dir)
    parts = []
    for feed in FEEDS:
        rows = decode_feed(log.filter(F.col("topic") == feed.topic), feed)
        replace_table(rows, f"{database}.{feed.topic}", f"{root}/{feed.topic}")
        parts.append(spark.table(f"{database}.{feed.topic}").groupBy().count()
                     .select(F.lit(feed.topic).alias("topic"), F.col("count").alias("landed_rows")))
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "feed_alias", "feed_round_trip", "flatten_record", "ingest_all_feeds", "ingest_emergency",
    "ingest_gps", "ingest_traffic", "ingest_vehicle", "ingest_weather", "iso_timestamp",
    "json_decode", "json_encode", "decode_quarantine", "land_partitioned_by_day",
    "batch_backfill_feeds", "lake_catalog", "lake_layout", "lake_sql", "location_pair",
    "payload_text", "topic_source", "vehicle_activity",
]


# ---------------------------------------------------------------------------------------
# Check queries (DuckDB) over the decoded per-topic views described in
# :mod:`fleetlake.plans.feed_reports`.

def _feed_columns_sql(feed: Feed) -> str:
    return "SELECT " + ", ".join(f'"{c}"' for c in feed.columns) + f" FROM {feed.topic}"


# Landed rows of each feed: every decoded message, in schema order.
INGEST_VEHICLE_SQL = _feed_columns_sql(VEHICLE)
INGEST_GPS_SQL = _feed_columns_sql(GPS)
INGEST_TRAFFIC_SQL = _feed_columns_sql(TRAFFIC)
INGEST_WEATHER_SQL = _feed_columns_sql(WEATHER)
INGEST_EMERGENCY_SQL = _feed_columns_sql(EMERGENCY)
FLATTEN_RECORD_SQL = INGEST_EMERGENCY_SQL

# Rows landed per feed.
INGEST_ALL_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{f.topic}' AS topic, count(*) AS landed_rows FROM {f.topic}" for f in FEEDS)

# Qualified vehicle columns.
FEED_ALIAS_SQL = "SELECT vehicle.id, vehicle.vehicle_id, vehicle.timestamp, vehicle.speed FROM vehicle_data AS vehicle"

# Per-vehicle activity of the landed vehicle table.
VEHICLE_ACTIVITY_CHECK_SQL = VEHICLE_ACTIVITY_SQL

# Vehicle records joined to weather records of the same tick.
LAKE_SQL_CHECK_SQL = VEHICLE_WEATHER_SQL

# Timestamps as ISO text with six fraction digits.
ISO_TIMESTAMP_SQL = "SELECT id, timestamp, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS iso_text FROM vehicle_data"

# Location text unpacked into its two numbers.
LOCATION_PAIR_SQL = """
SELECT id, location, TRY_CAST(json_extract(location, '$[0]') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract(location, '$[1]') AS DOUBLE) AS longitude
FROM vehicle_data
"""

# Key text, position and broker time of every traffic message in the raw log.
TOPIC_SOURCE_SQL = """
SELECT CAST(key AS VARCHAR) AS key, partition, "offset", timestamp
FROM feed_messages WHERE topic = 'traffic_data'
"""
