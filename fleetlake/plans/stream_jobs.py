"""Streaming jobs: live views and keyed upserts over the feed streams.

Each job starts its queries on the ``feed_messages`` log with checkpoints under a new run
folder, lets them catch up (``availableNow``), and returns the result table they wrote.
Run against a live log with a processing-time trigger, the same queries keep the tables
current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, VEHICLE, WEATHER
from fleetlake.operators.adherence import journey_slots
from fleetlake.operators.sketches import daily_summaries, rolling_activity
from fleetlake.plans.tables import message_log, prepare, stage, table
from fleetlake.session import run_folder
from fleetlake.sources.message_log import read_log
from fleetlake.streaming import live
from fleetlake.streaming.ingest import feed_stream, wait_all
from fleetlake.streaming.runs import drain
from fleetlake.streaming.tables import KeyedTable, upsert_stream

CATCH_UP = {"availableNow": True}


def hourly_speed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC hour: readings, mean and top speed, kept current as records
    arrive (however late) in a keyed window table."""
    prepare(spark)
    folder = run_folder(spark, "hourly-speed")
    view = live.hourly_speed(feed_stream(spark, message_log(tables_dir), VEHICLE, watermark=None))
    table = KeyedTable(f"{folder}/table", ("vehicle_id", "window_start"), view.schema)
    wait_all([upsert_stream(view, table, f"{folder}/checkpoint", trigger=CATCH_UP)])
    return table.read(spark)


def feed_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per topic and minute of arrival at the log."""
    prepare(spark)
    folder = run_folder(spark, "feed-rate")
    view = live.feed_rate(read_log(spark, message_log(tables_dir)))
    table = KeyedTable(f"{folder}/table", ("topic", "minute"), view.schema)
    wait_all([upsert_stream(view, table, f"{folder}/checkpoint", trigger=CATCH_UP)])
    return table.read(spark)


def arrival_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of each vehicle in the destination region, from the live feed."""
    prepare(spark)
    folder = run_folder(spark, "arrivals")
    view = live.first_arrivals(feed_stream(spark, message_log(tables_dir), VEHICLE, watermark=None))
    table = KeyedTable(f"{folder}/table", ("vehicle_id",), view.schema)
    wait_all([upsert_stream(view, table, f"{folder}/checkpoint", trigger=CATCH_UP)])
    return table.read(spark)


def active_incident_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per active incident record, written to an alert table as it arrives, with its delay
    from event to log.  Redeliveries raise no second alert; an earlier delivery that is read later
    corrects the first."""
    prepare(spark)
    folder = run_folder(spark, "alerts")
    view = live.active_incidents(feed_stream(spark, message_log(tables_dir), EMERGENCY, watermark=None, meta=("log_time",)))
    return _caught_up(view, f"{folder}/alerts", ["id"])


def _caught_up(view: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Run ``view`` into a keyed table under ``folder`` until it has caught up, and return the table."""
    table = KeyedTable(f"{folder}/table", tuple(keys), view.schema)
    wait_all([upsert_stream(view, table, f"{folder}/checkpoint", trigger=CATCH_UP)])
    return table.read(view.sparkSession)


def tracker_silence_alarms_stream(spark: SparkSession, tables_dir: str, silence_s: int = 600) -> DataFrame:
    """An alarm for each time that a vehicle's tracker fell silent for more than ``silence_s`` seconds,
    with the time it was heard again."""
    prepare(spark)
    seen = live.presence(read_log(spark, message_log(tables_dir)), silence_s)
    return live.silences(stage(_caught_up(seen, run_folder(spark, "silence"), ["vehicle_id", "slot"]), "presence"), silence_s)


def journey_progress_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each planned journey has come, and how long it still needs at its pace so far."""
    prepare(spark)
    slots = stage(journey_slots(table(spark, tables_dir, "journeys")), "journey-slots")
    records = feed_stream(spark, message_log(tables_dir, "journey_messages"), VEHICLE, watermark=None)
    return _caught_up(live.journey_progress(records, slots), run_folder(spark, "journey-progress"), ["journey_id"])


def active_vehicles_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vehicles and their median speed over the 7 and 28 days that end with each day, from a table
    of daily summaries that the live feed keeps."""
    prepare(spark)
    days = daily_summaries(feed_stream(spark, message_log(tables_dir), VEHICLE, watermark=None))
    return rolling_activity(_caught_up(days, run_folder(spark, "daily-summaries"), ["day"]))


def vehicle_weather_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live join of vehicle and weather records of the same tick whose deliveries are at
    most 10 minutes apart; each pair of records written once."""
    prepare(spark)
    folder = run_folder(spark, "vehicle-weather")
    log = message_log(tables_dir)
    v = feed_stream(spark, log, VEHICLE, watermark=None, meta=("log_time",))
    w = feed_stream(spark, log, WEATHER, watermark=None, meta=("log_time",))
    return drain(live.vehicle_weather_pairs(v, w), f"{folder}/pairs", f"{folder}/checkpoint")


def tick_assembly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per (vehicle, payload time) from all five live feeds, upserted into a
    keyed tick table as records arrive; partial ticks are kept."""
    prepare(spark)
    folder = run_folder(spark, "ticks")
    view = live.ticks(read_log(spark, message_log(tables_dir)))
    table = KeyedTable(f"{folder}/table", ("vehicle_id", "timestamp"), view.schema)
    wait_all([upsert_stream(view, table, f"{folder}/checkpoint", trigger=CATCH_UP)])
    return table.read(spark)


def _latest_with_counts(spark: SparkSession, folder: str, stream_of, key: str,
                        latest: list[str]) -> tuple[DataFrame, DataFrame]:
    """Run the latest-record and distinct-id queries for ``key``; return both tables."""
    state = live.latest_by_key(stream_of(), key, latest)
    counts = live.distinct_ids(stream_of(), key)
    state_t = KeyedTable(f"{folder}/state", (key,), state.schema)
    count_t = KeyedTable(f"{folder}/ids", (key,), counts.schema)
    wait_all([upsert_stream(state, state_t, f"{folder}/checkpoints/state", trigger=CATCH_UP),
              upsert_stream(counts, count_t, f"{folder}/checkpoints/ids", trigger=CATCH_UP)])
    return state_t.read(spark), count_t.read(spark)


def vehicle_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current-state row per vehicle, upserted as vehicle records arrive: latest time,
    the id, location and speed of the record then, and distinct record ids seen."""
    prepare(spark)
    folder = run_folder(spark, "vehicle-state")
    log = message_log(tables_dir)
    state, counts = _latest_with_counts(
        spark, folder, lambda: feed_stream(spark, log, VEHICLE, watermark=None), "vehicle_id", ["location", "speed"])
    return (state.join(counts, "vehicle_id", "left")
            .select("vehicle_id", F.col("last_seen").alias("last_time"),
                    F.col("latest.id").alias("id"), F.col("latest.location").alias("location"),
                    F.col("latest.speed").alias("speed"),
                    F.coalesce("ids", F.lit(0)).cast("long").alias("updates")))


def incident_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reported incident, upserted as reports arrive: vehicle, type and status
    of its latest report, first and last report time, and distinct reports."""
    prepare(spark)
    folder = run_folder(spark, "incident-status")
    log = message_log(tables_dir)

    def reports():
        e = feed_stream(spark, log, EMERGENCY, watermark=None)
        return e.filter(F.col("type").isNotNull() & (F.col("type") != "None"))

    state, counts = _latest_with_counts(spark, folder, reports, "incident_id",
                                        ["vehicle_id", "type", "status"])
    return (state.join(counts, "incident_id", "left")
            .select("incident_id", F.col("latest.vehicle_id").alias("vehicle_id"),
                    F.col("latest.type").alias("type"), F.col("latest.status").alias("status"),
                    "first_seen", "last_seen",
                    F.coalesce("ids", F.lit(0)).cast("long").alias("reports")))


# ---------------------------------------------------------------------------------------
# Check queries (DuckDB) for the final tables above, over the decoded per-topic views
# described in :mod:`fleetlake.plans.feed_reports` and the raw ``feed_messages`` log.

# Readings and speeds per vehicle and UTC hour.
HOURLY_SPEED_STREAM_SQL = """
SELECT vehicle_id, date_trunc('hour', timestamp) AS window_start,
       date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS mean_speed, max(speed) AS max_speed
FROM vehicle_data WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
"""

# Messages and bytes per topic and minute of broker time.
FEED_RATE_PER_MINUTE_SQL = """
SELECT topic, date_trunc('minute', timestamp) AS minute, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS bytes
FROM feed_messages GROUP BY ALL
"""

# First arrival of each vehicle in the destination region.
ARRIVAL_EVENTS_STREAM_SQL = """
WITH v AS (
  SELECT vehicle_id, id, timestamp, TRY_CAST(json_extract(location, '$[0]') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(location, '$[1]') AS DOUBLE) AS longitude
  FROM vehicle_data WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT vehicle_id, id, timestamp AS arrived_at, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp, id) AS n
  FROM v WHERE latitude >= 52.4862 AND longitude <= -1.8904) WHERE n = 1
"""

# One alert per active incident record, from its first delivery.
ACTIVE_INCIDENT_ALERTS_STREAM_SQL = """
SELECT id, incident_id, vehicle_id, type, timestamp, log_time AS received_at,
       (epoch_us(log_time) - epoch_us(timestamp)) / 1e6 AS delay_s
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_time) AS n FROM emergency_data
      WHERE id IS NOT NULL AND timestamp IS NOT NULL AND status = 'Active'
        AND type IS NOT NULL AND type <> 'None')
WHERE n = 1
"""

# Vehicle and weather records of one tick delivered at most 10 minutes apart.
VEHICLE_WEATHER_JOIN_STREAM_SQL = """
SELECT DISTINCT v.vehicle_id, v.timestamp, v.id AS vehicle_record_id, w.id AS weather_record_id,
       v.speed, w.weather_condition
FROM vehicle_data v JOIN weather_data w
  ON v.vehicle_id = w.vehicle_id AND v.timestamp = w.timestamp
 AND abs(epoch_us(v.log_time) - epoch_us(w.log_time)) <= 600000000
WHERE v.id IS NOT NULL AND w.id IS NOT NULL
"""

# Current state per vehicle.
VEHICLE_LATEST_STATE_SQL = """
WITH v AS (SELECT * FROM vehicle_data WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC NULLS LAST, location DESC NULLS LAST,
        speed DESC NULLS LAST) AS n FROM v) WHERE n = 1),
c AS (SELECT vehicle_id, count(DISTINCT id) AS updates FROM v GROUP BY vehicle_id)
SELECT vehicle_id, timestamp AS last_time, id, location, speed, updates FROM l JOIN c USING (vehicle_id)
"""

# Current status per reported incident.
INCIDENT_STATUS_UPSERT_SQL = """
WITH e AS (SELECT * FROM emergency_data WHERE incident_id IS NOT NULL AND timestamp IS NOT NULL
           AND type IS NOT NULL AND type <> 'None'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY incident_id ORDER BY timestamp DESC, id DESC NULLS LAST, vehicle_id DESC NULLS LAST,
        type DESC NULLS LAST, status DESC NULLS LAST) AS n FROM e) WHERE n = 1),
c AS (SELECT incident_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
             count(DISTINCT id) AS reports FROM e GROUP BY incident_id)
SELECT incident_id, l.vehicle_id, l.type, l.status, first_seen, last_seen, reports
FROM l JOIN c USING (incident_id)
"""

# Silences of more than 10 minutes between a vehicle's messages, or up to the log's newest message.
TRACKER_SILENCE_ALARMS_STREAM_SQL = """
WITH m AS (SELECT vehicle_id, log_time FROM vehicle_data UNION ALL SELECT vehicle_id, log_time FROM gps_data
           UNION ALL SELECT vehicle_id, log_time FROM traffic_data UNION ALL SELECT vehicle_id, log_time FROM weather_data
           UNION ALL SELECT vehicle_id, log_time FROM emergency_data),
d AS (SELECT DISTINCT lower(trim(vehicle_id, E' \\t\\n\\r')) AS vehicle_id, log_time AS t FROM m WHERE vehicle_id IS NOT NULL),
n AS (SELECT vehicle_id, t, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS resumed_at FROM d)
SELECT vehicle_id, t AS silent_since, t + INTERVAL 10 MINUTE AS alarm_at, resumed_at FROM n
WHERE coalesce(resumed_at, (SELECT max(timestamp) FROM feed_messages)) > t + INTERVAL 10 MINUTE
"""
