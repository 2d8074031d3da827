"""Reports over the decoded feeds and the raw message log.

Inputs are decoded exactly as the streaming ingest lands them (``decode_feed`` /
``decode_any`` over the ``feed_messages`` log), so each report equals the same report over
the landed tables.  Where a report counts each record once, copies of a record (the same
``id`` on the same topic) collapse to the copy delivered first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, TRAFFIC, VEHICLE, WEATHER, Feed
from fleetlake.operators import activity, quality, sketches
from fleetlake.operators.records import DELIVERY_ORDER, dedup_records, no_nan
from fleetlake.operators.ticks import SOURCE_FIELDS, assemble_ticks, tick_picks
from fleetlake.operators.ticks import incomplete_ticks as incomplete
from fleetlake.plans.tables import all_feed_rows, feed_rows, log_batch, prepare, stage
from fleetlake.session import run_folder


def deduplicated(spark: SparkSession, tables_dir: str, feed: Feed,
                 fields: list[str] | None = None) -> DataFrame:
    """A feed's records (``id`` and ``fields``, default all), one per non-NULL id, keeping
    the copy delivered first."""
    fields = list(fields) if fields is not None else [c for c in feed.columns if c != "id"]
    rows = feed_rows(spark, tables_dir, feed, meta=DELIVERY_ORDER, fields=["id", *fields])
    return dedup_records(rows, keys=("id",), fields=fields)


# ---------------------------------------------------------------------------------------
# Deduplication and per-feed roll-ups


def dedup_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one deduplicated table per feed (one row per topic and id, the first-delivered
    copy) and return them: topic, id, vehicle_id, timestamp."""
    prepare(spark)
    rows = all_feed_rows(spark, tables_dir, ["id", "vehicle_id", "timestamp"],
                         meta=("topic", *DELIVERY_ORDER))
    out = run_folder(spark, "dedup")
    (dedup_records(rows, keys=("topic", "id"), fields=["vehicle_id", "timestamp"])
     .write.partitionBy("topic").parquet(out))
    return spark.read.parquet(out).select("topic", "id", "vehicle_id", "timestamp")


def incident_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency records per (type, status): records and distinct vehicles."""
    prepare(spark)
    return (deduplicated(spark, tables_dir, EMERGENCY, ["vehicle_id", "type", "status"])
            .groupBy("type", "status")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("vehicle_id").alias("vehicles")))


def daily_fleet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and fuel type: active vehicles, records and mean speed (NaN skipped)."""
    prepare(spark)
    v = (deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "timestamp", "speed", "fuel_type"])
         .filter(F.col("timestamp").isNotNull()))
    return (v.groupBy(F.to_date("timestamp").alias("day"), "fuel_type")
            .agg(F.countDistinct("vehicle_id").alias("vehicles"),
                 F.count(F.lit(1)).alias("records"), F.avg(no_nan("speed")).alias("mean_speed")))


def air_quality_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and weather condition: records, mean and top air quality index, mean
    temperature (NaN skipped)."""
    prepare(spark)
    w = (deduplicated(spark, tables_dir, WEATHER,
                      ["timestamp", "weather_condition", "air_quality_index", "temperature"])
         .filter(F.col("timestamp").isNotNull()))
    return (w.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "weather_condition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.avg(no_nan("air_quality_index")).alias("mean_aqi"),
                 F.max(no_nan("air_quality_index")).alias("max_aqi"),
                 F.avg(no_nan("temperature")).alias("mean_temperature")))


def camera_hourly_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and UTC hour: sightings and distinct vehicles."""
    prepare(spark)
    t = deduplicated(spark, tables_dir, TRAFFIC, ["vehicle_id", "camera_id", "timestamp"]).filter(
        F.col("camera_id").isNotNull() & F.col("timestamp").isNotNull())
    return (t.groupBy("camera_id", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sightings"), F.countDistinct("vehicle_id").alias("vehicles")))


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle records more than three deviations from their vehicle's mean speed."""
    prepare(spark)
    rows = stage(deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "speed"]), "speed-outliers")
    return activity.speed_outliers(rows)


def incident_grid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and distinct vehicles per 0.01-degree map cell."""
    prepare(spark)
    return activity.incident_cells(
        deduplicated(spark, tables_dir, EMERGENCY, ["vehicle_id", "location", "type"]))


def incident_resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each incident stayed open, from first Active to first later Resolved."""
    prepare(spark)
    rows = deduplicated(spark, tables_dir, EMERGENCY, ["incident_id", "timestamp", "status", "type"])
    return activity.resolution_times(stage(rows, "resolution"))


# ---------------------------------------------------------------------------------------
# Vehicles across feeds


def busiest_vehicles_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicle ids with the most records across all feeds, ranked."""
    prepare(spark)
    counts = (all_feed_rows(spark, tables_dir, ["vehicle_id"])
              .filter(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("records")))
    top = counts.orderBy(F.col("records").desc(), F.col("vehicle_id").asc()).limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("vehicle_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "vehicle_id", "records")


def vehicle_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids written in several ways that differ only in case or outer white space."""
    prepare(spark)
    return quality.id_variants(all_feed_rows(spark, tables_dir, ["vehicle_id"]))


def vehicle_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose records disagree about make, model, year or fuel type."""
    prepare(spark)
    return quality.attribute_conflicts(
        feed_rows(spark, tables_dir, VEHICLE, fields=["vehicle_id", "make", "model", "year", "fuel_type"]))


def tick_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: gaps between consecutive distinct readings and how many are off-rhythm."""
    prepare(spark)
    ticks = stage(feed_rows(spark, tables_dir, VEHICLE, fields=["vehicle_id", "timestamp"]), "gaps")
    return activity.tick_gaps(ticks)


def vehicle_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 10.0) -> DataFrame:
    """Each vehicle's reporting split into sessions at silences longer than the gap."""
    prepare(spark)
    ticks = stage(feed_rows(spark, tables_dir, VEHICLE, fields=["vehicle_id", "timestamp"]), "sessions")
    return activity.sessions(ticks, gap_seconds=gap_minutes * 60)


def vehicle_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle across all feeds: records, its newest payload and broker times, and the
    seconds of silence between its newest delivery and the newest delivery in the log, so
    trackers that stopped reporting stand out.

    Measured against the log's own end rather than the wall clock, so the report is the
    same whenever it runs.  The log's end is one scalar aggregate.
    """
    prepare(spark)
    rows = all_feed_rows(spark, tables_dir, ["vehicle_id", "timestamp"], meta=("topic", "log_time"))
    per = (rows.filter(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
           .agg(F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("last_payload_time"),
                F.max("log_time").alias("last_log_time")))
    per = stage(per, "freshness")
    end = per.agg(F.max("last_log_time").alias("t")).first()["t"]
    return per.withColumn("silent_s", quality.seconds_between(F.lit(end).cast("timestamp"),
                                                              F.col("last_log_time")))


# ---------------------------------------------------------------------------------------
# Estimates in bounded memory


def approx_distinct_vehicles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC day: records and an estimate of distinct vehicles (1% RSE)."""
    prepare(spark)
    rows = all_feed_rows(spark, tables_dir, ["vehicle_id", "timestamp"]).filter(
        F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    return (sketches.approx_distinct(rows, ["topic", F.to_date("timestamp").alias("day")], "vehicle_id")
            .withColumnRenamed("approx_distinct", "approx_vehicles"))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: readings and approximate median and 95th percentile of speed."""
    prepare(spark)
    v = feed_rows(spark, tables_dir, VEHICLE, fields=["vehicle_id", "speed"]).filter(
        F.col("vehicle_id").isNotNull() & ~F.isnan("speed"))
    return (sketches.approx_quantiles(v, ["vehicle_id"], F.col("speed"), [0.5, 0.95], ["p50", "p95"])
            .withColumnRenamed("n", "readings"))


def approx_lateness_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: dated rows and approximate median and 99th percentile of lateness."""
    prepare(spark)
    rows = all_feed_rows(spark, tables_dir, ["timestamp"], meta=("topic", "log_time"))
    late = quality.seconds_between(F.col("log_time"), F.col("timestamp"))
    return (sketches.approx_quantiles(rows, ["topic"], late, [0.5, 0.99], ["p50_s", "p99_s"])
            .withColumnRenamed("n", "dated_rows"))


def approx_heavy_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids carrying at least one percent of all records, with estimated counts."""
    prepare(spark)
    rows = all_feed_rows(spark, tables_dir, ["vehicle_id"])
    return sketches.heavy_hitters(rows, "vehicle_id", share=0.01, slack=0.001)


# ---------------------------------------------------------------------------------------
# The message log


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and feed column: landed rows and NULL rows (40 rows)."""
    prepare(spark)
    return quality.null_profile(all_feed_rows(spark, tables_dir, None))


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, undated rows, rows behind the 2-minute watermark, lateness stats."""
    prepare(spark)
    return quality.lateness(all_feed_rows(spark, tables_dir, ["timestamp"], meta=("topic", "log_time")))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, distinct keys, re-read log entries and re-sent messages."""
    prepare(spark)
    return quality.repeated_deliveries(log_batch(spark, tables_dir))


def unknown_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields outside each topic's schema, and how many messages carry them."""
    prepare(spark)
    return quality.unknown_fields(log_batch(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records arriving more than 2 minutes behind the newest payload time seen on their topic."""
    prepare(spark)
    rows = all_feed_rows(spark, tables_dir, ["timestamp"],
                         meta=("topic", "partition", "offset", "log_time"))
    return quality.late_arrivals(stage(rows, "late-records"))


def out_of_order_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records delivered after a later-timed record of the same vehicle."""
    prepare(spark)
    rows = all_feed_rows(spark, tables_dir, ["vehicle_id", "timestamp"],
                         meta=("topic", "partition", "offset", "log_time"))
    return quality.out_of_order(stage(rows, "out-of-order"))


# ---------------------------------------------------------------------------------------
# Ticks


def tick_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated records of all five feeds with the columns ticks are built from."""
    rows = all_feed_rows(spark, tables_dir, list(SOURCE_FIELDS), meta=("topic", *DELIVERY_ORDER))
    return dedup_records(rows, keys=("topic", "id"), fields=[c for c in SOURCE_FIELDS if c != "id"])


def tick_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per (vehicle, payload time) from all five feeds, partial ticks kept."""
    prepare(spark)
    return assemble_ticks(tick_records(spark, tables_dir))


def incomplete_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks missing from some feeds, with the names of the missing feeds."""
    prepare(spark)
    return incomplete(tick_records(spark, tables_dir))


def incidents_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather condition and incident type at the same tick: ticks that have both a
    weather and an emergency record, and their share of the condition's such ticks."""
    prepare(spark)
    picks = tick_picks(tick_records(spark, tables_dir)).filter(
        F.col("weather").isNotNull() & F.col("emergency").isNotNull())
    counts = (picks.groupBy(F.col("weather.weather_condition").alias("weather_condition"),
                            F.col("emergency.incident_type").alias("incident_type"))
              .agg(F.count(F.lit(1)).alias("ticks")))
    # One row per (condition, type) pair: a small result, so the share's window is cheap.
    per_condition = F.sum("ticks").over(Window.partitionBy("weather_condition"))
    return counts.select("weather_condition", "incident_type", "ticks",
                         (F.col("ticks") / per_condition).alias("share"))


def speed_discrepancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: ticks with both speeds, mean and largest absolute difference."""
    prepare(spark)
    t = assemble_ticks(tick_records(spark, tables_dir)).filter(
        F.col("vehicle_speed").isNotNull() & F.col("gps_speed").isNotNull()
        & ~F.isnan("vehicle_speed") & ~F.isnan("gps_speed"))
    diff = F.abs(F.col("vehicle_speed") - F.col("gps_speed"))
    return t.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("ticks"),
                                       F.avg(diff).alias("mean_abs_diff"),
                                       F.max(diff).alias("max_abs_diff"))


# ---------------------------------------------------------------------------------------
# Check queries (DuckDB) for the reports above.
#
# They read one view per topic, named after it (``vehicle_data``, ...), holding every
# decoded message of that topic with its envelope position: ``partition``, ``offset`` and
# ``log_time`` (broker time), then the feed's columns; and ``feed_messages``, the raw log.

_TOPICS = ("vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data")


def _first_delivered(topic: str, columns: str) -> str:
    """SQL for one row per non-NULL id of ``topic``: the copy delivered first."""
    return (f"(SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY id "
            f"ORDER BY log_time, partition, \"offset\") AS copy FROM {topic} WHERE id IS NOT NULL) "
            f"WHERE copy = 1)")


def _all_topics(columns: str, source=lambda t: t) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS topic, {columns} FROM {source(t)}" for t in _TOPICS)


# First-delivered copy of every (topic, id).
DEDUP_FEED_RECORDS_SQL = "SELECT topic, id, vehicle_id, timestamp FROM (" + _all_topics(
    "id, vehicle_id, timestamp", lambda t: _first_delivered(t, "id, vehicle_id, timestamp")) + ")"

# Emergency records per type and status.
INCIDENT_SUMMARY_SQL = f"""
SELECT type, status, count(*) AS records, count(DISTINCT vehicle_id) AS vehicles
FROM {_first_delivered('emergency_data', '*')} GROUP BY type, status
"""

# Fleet activity per UTC day and fuel type.
DAILY_FLEET_REPORT_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, fuel_type, count(DISTINCT vehicle_id) AS vehicles,
       count(*) AS records, avg(CASE WHEN NOT isnan(speed) THEN speed END) AS mean_speed
FROM {_first_delivered('vehicle_data', '*')} WHERE timestamp IS NOT NULL
GROUP BY ALL
"""

# Air quality and temperature per UTC hour and weather condition.
AIR_QUALITY_HOURLY_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour, weather_condition, count(*) AS records,
       avg(CASE WHEN NOT isnan(air_quality_index) THEN air_quality_index END) AS mean_aqi,
       max(CASE WHEN NOT isnan(air_quality_index) THEN air_quality_index END) AS max_aqi,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS mean_temperature
FROM {_first_delivered('weather_data', '*')} WHERE timestamp IS NOT NULL
GROUP BY ALL
"""

# Sightings and distinct vehicles per camera and UTC hour.
CAMERA_HOURLY_SIGHTINGS_SQL = f"""
SELECT camera_id, date_trunc('hour', timestamp) AS hour, count(*) AS sightings,
       count(DISTINCT vehicle_id) AS vehicles
FROM {_first_delivered('traffic_data', '*')}
WHERE camera_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
"""

# Vehicle records more than three population deviations from their vehicle's mean speed.
SPEED_OUTLIERS_SQL = f"""
WITH v AS (
  SELECT * FROM {_first_delivered('vehicle_data', '*')}
  WHERE vehicle_id IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed)
), s AS (SELECT vehicle_id, avg(speed) AS mu, stddev_pop(speed) AS sd FROM v GROUP BY vehicle_id)
SELECT id, vehicle_id, speed, (speed - mu) / sd AS z
FROM v JOIN s USING (vehicle_id)
WHERE sd > 0 AND abs(speed - mu) / sd > 3
"""

_LAT = "TRY_CAST(json_extract(location, '$[0]') AS DOUBLE)"
_LON = "TRY_CAST(json_extract(location, '$[1]') AS DOUBLE)"

# Incidents per 0.01-degree cell.
INCIDENT_GRID_HOTSPOTS_SQL = f"""
WITH e AS (
  SELECT vehicle_id, {_LAT} AS lat, {_LON} AS lon
  FROM {_first_delivered('emergency_data', '*')}
  WHERE type IS NOT NULL AND type <> 'None'
)
SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
       count(*) AS incidents, count(DISTINCT vehicle_id) AS vehicles
FROM e WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
"""

# Minutes from first Active report to first later Resolved report, per incident.
INCIDENT_RESOLUTION_TIME_SQL = f"""
WITH e AS (
  SELECT * FROM {_first_delivered('emergency_data', '*')}
  WHERE incident_id IS NOT NULL AND timestamp IS NOT NULL AND status IS NOT NULL
), o AS (
  SELECT incident_id, timestamp AS opened, type FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY timestamp, id) AS n
    FROM e WHERE status = 'Active') WHERE n = 1
), r AS (
  SELECT o.incident_id, min(e.timestamp) AS resolved
  FROM o JOIN e ON e.incident_id = o.incident_id AND e.status = 'Resolved' AND e.timestamp >= o.opened
  GROUP BY o.incident_id
)
SELECT incident_id, type, opened, resolved,
       (epoch_us(resolved) - epoch_us(opened)) / 60000000.0 AS minutes_open
FROM o JOIN r USING (incident_id)
"""

_ALL_VEHICLE_IDS = "(" + _all_topics("vehicle_id, timestamp") + ")"

# The ten vehicle ids with the most records.
BUSIEST_VEHICLES_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY records DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, records
FROM (SELECT vehicle_id, count(*) AS records FROM {_ALL_VEHICLE_IDS}
      WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
ORDER BY records DESC, vehicle_id LIMIT 10
"""

# Normal forms written in several ways.
VEHICLE_ID_VARIANTS_SQL = f"""
SELECT lower(regexp_replace(vehicle_id, '^\\s+|\\s+$', '', 'g')) AS normal_id,
       count(DISTINCT vehicle_id) AS spellings, count(*) AS records
FROM {_ALL_VEHICLE_IDS} WHERE vehicle_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT vehicle_id) >= 2
"""

# Vehicles with several (make, model, year, fuel_type) combinations.
VEHICLE_ATTRIBUTE_CONFLICTS_SQL = """
SELECT vehicle_id, count(*) AS variants, sum(n) AS records
FROM (SELECT vehicle_id, make, model, year, fuel_type, count(*) AS n FROM vehicle_data
      WHERE vehicle_id IS NOT NULL GROUP BY ALL)
GROUP BY vehicle_id HAVING count(*) >= 2
"""

_TICKS_OF_VEHICLES = """
WITH t AS (SELECT DISTINCT vehicle_id, timestamp FROM vehicle_data
           WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT vehicle_id, timestamp,
             (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp))) / 1e6 AS gap
      FROM t)
"""

# Gaps between consecutive distinct readings per vehicle.
TICK_GAPS_SQL = _TICKS_OF_VEHICLES + """
SELECT vehicle_id, count(*) AS ticks, min(gap) AS min_gap_s, max(gap) AS max_gap_s,
       count(*) FILTER (WHERE gap < 30 OR gap > 60) AS off_gaps
FROM g GROUP BY vehicle_id
"""

# Sessions split at silences longer than 10 minutes.
VEHICLE_SESSIONS_SQL = _TICKS_OF_VEHICLES + """,
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 600 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS session FROM g)
SELECT vehicle_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS readings
FROM s GROUP BY vehicle_id, session
"""


def _null_profile_sql() -> str:
    from fleetlake.feeds import FEEDS
    parts = [f"SELECT '{f.topic}' AS topic, '{c}' AS column_name, count(*) AS total_rows, "
             f"count(*) - count(\"{c}\") AS null_rows FROM {f.topic}"
             for f in FEEDS for c in f.columns]
    return "\nUNION ALL ".join(parts)


# NULL values per topic and feed column.
FEED_QUALITY_REPORT_SQL = _null_profile_sql()

_LATE = "(epoch_us(log_time) - epoch_us(timestamp)) / 1e6"

# Lateness of each topic's messages behind their payload time.
DELIVERY_LATENESS_SQL = f"""
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS undated,
       count(*) FILTER (WHERE {_LATE} > 120) AS late_rows, max({_LATE}) AS max_lateness_s,
       avg({_LATE}) AS mean_lateness_s
FROM ({_all_topics('log_time, timestamp')}) GROUP BY topic
"""

# Repeated deliveries per topic, from the raw log.
DUPLICATE_DELIVERIES_SQL = """
WITH e AS (SELECT topic, partition, "offset", count(*) AS copies, any_value(key) AS key,
                  any_value(value) AS value FROM feed_messages GROUP BY ALL),
kv AS (SELECT topic, key, value, count(*) AS positions FROM e GROUP BY ALL)
SELECT topic, sum(copies) AS messages, count(DISTINCT key) AS distinct_keys,
       sum(copies - 1) AS repeated_rows,
       (SELECT sum(positions - 1) FROM kv WHERE kv.topic = e.topic) AS resent
FROM e GROUP BY topic
"""

_ENTRIES = ("(SELECT DISTINCT * FROM (" + _all_topics('partition, "offset", log_time, vehicle_id, timestamp')
            + ") WHERE timestamp IS NOT NULL)")

# Records more than 2 minutes behind the newest payload time seen before them on the topic.
LATE_RECORDS_SQL = f"""
WITH r AS (
  SELECT topic, partition, "offset", timestamp,
         max(timestamp) OVER (PARTITION BY topic ORDER BY log_time, partition, "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT DISTINCT topic, partition, "offset", log_time, timestamp FROM {_ENTRIES})
)
SELECT topic, partition, "offset", timestamp, (epoch_us(newest) - epoch_us(timestamp)) / 1e6 AS behind_s
FROM r WHERE (epoch_us(newest) - epoch_us(timestamp)) / 1e6 > 120
"""

# Records delivered after a later-timed record of the same vehicle, per topic.
OUT_OF_ORDER_DELIVERY_SQL = f"""
WITH e AS (SELECT * FROM {_ENTRIES} WHERE vehicle_id IS NOT NULL)
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM e AS b WHERE b.topic = e.topic AND b.vehicle_id = e.vehicle_id
           AND b.log_time < e.log_time AND b.timestamp > e.timestamp)) AS out_of_order
FROM e GROUP BY topic
"""

_TICK_PICKS = """
WITH r AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS topic, id, vehicle_id, timestamp, "
    + ", ".join(f"{c} AS {c}" if c in cols else f"NULL AS {c}"
                for c in ("speed", "camera_id", "weather_condition", "air_quality_index", "type"))
    + " FROM " + _first_delivered(t, "*")
    for t, cols in (("vehicle_data", {"speed"}), ("gps_data", {"speed"}), ("traffic_data", {"camera_id"}),
                    ("weather_data", {"weather_condition", "air_quality_index"}),
                    ("emergency_data", {"type"}))) + """),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, timestamp, topic ORDER BY id) AS n
                     FROM r WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL) WHERE n = 1),
k AS (
  SELECT vehicle_id, timestamp,
    max(speed) FILTER (WHERE topic = 'vehicle_data') AS vehicle_speed,
    max(speed) FILTER (WHERE topic = 'gps_data') AS gps_speed,
    max(camera_id) FILTER (WHERE topic = 'traffic_data') AS camera_id,
    max(weather_condition) FILTER (WHERE topic = 'weather_data') AS weather_condition,
    max(air_quality_index) FILTER (WHERE topic = 'weather_data') AS air_quality_index,
    max(type) FILTER (WHERE topic = 'emergency_data') AS incident_type,
    CAST(count(*) AS INTEGER) AS feeds,
    bool_or(topic = 'vehicle_data') AS has_vehicle, bool_or(topic = 'gps_data') AS has_gps,
    bool_or(topic = 'traffic_data') AS has_traffic, bool_or(topic = 'weather_data') AS has_weather,
    bool_or(topic = 'emergency_data') AS has_emergency
  FROM p GROUP BY vehicle_id, timestamp)
"""

# One wide row per (vehicle, payload time).
TICK_ASSEMBLY_SQL = _TICK_PICKS + """
SELECT vehicle_id, timestamp, vehicle_speed, gps_speed, camera_id, weather_condition,
       air_quality_index, incident_type, feeds FROM k
"""

# Ticks missing from some feeds.
INCOMPLETE_TICKS_SQL = _TICK_PICKS + """
SELECT vehicle_id, timestamp, list_sort(list_filter([
  CASE WHEN NOT has_vehicle THEN 'vehicle_data' END, CASE WHEN NOT has_gps THEN 'gps_data' END,
  CASE WHEN NOT has_traffic THEN 'traffic_data' END, CASE WHEN NOT has_weather THEN 'weather_data' END,
  CASE WHEN NOT has_emergency THEN 'emergency_data' END], lambda x: x IS NOT NULL)) AS missing
FROM k WHERE feeds BETWEEN 1 AND 4
"""

# Incident types per weather condition at ticks with both records.
INCIDENTS_BY_WEATHER_SQL = _TICK_PICKS + """
SELECT weather_condition, incident_type, count(*) AS ticks,
       count(*) / sum(count(*)) OVER (PARTITION BY weather_condition) AS share
FROM k WHERE has_weather AND has_emergency GROUP BY weather_condition, incident_type
"""

# Vehicle against GPS speed at the same tick.
SPEED_DISCREPANCY_SQL = _TICK_PICKS + """
SELECT vehicle_id, count(*) AS ticks, avg(abs(vehicle_speed - gps_speed)) AS mean_abs_diff,
       max(abs(vehicle_speed - gps_speed)) AS max_abs_diff
FROM k WHERE vehicle_speed IS NOT NULL AND gps_speed IS NOT NULL
  AND NOT isnan(vehicle_speed) AND NOT isnan(gps_speed)
GROUP BY vehicle_id
"""

# Per vehicle: records, newest payload and broker times, silence before the log's end.
VEHICLE_FRESHNESS_SQL = f"""
WITH r AS (SELECT vehicle_id, timestamp, log_time FROM ({_all_topics('vehicle_id, timestamp, log_time')})
           WHERE vehicle_id IS NOT NULL),
p AS (SELECT vehicle_id, count(*) AS records, max(timestamp) AS last_payload_time,
             max(log_time) AS last_log_time FROM r GROUP BY vehicle_id)
SELECT *, (epoch_us((SELECT max(last_log_time) FROM p)) - epoch_us(last_log_time)) / 1e6 AS silent_s FROM p
"""
