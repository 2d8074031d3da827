"""Jobs over wide readings and planned journeys: splitting readings into feed messages,
arrival, the cut at arrival, and journey reconstruction.

Each job with a stated result has a check query beside it, written for DuckDB over the
same tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, VEHICLE
from fleetlake.functions.geo import unpack_latitude, unpack_longitude
from fleetlake.functions.ids import record_id
from fleetlake.operators import trips
from fleetlake.operators.adherence import adherence
from fleetlake.operators.decode import decode_feed
from fleetlake.operators.messages import ID_KINDS, reading_messages, split_feeds as split
from fleetlake.operators.records import DELIVERY_ORDER, dedup_records
from fleetlake.plans.tables import prepare, spread, table
from fleetlake.session import run_folder
from fleetlake.sources.message_log import FileLog, publish, read_log

# ---------------------------------------------------------------------------------------
# Arrival of wide readings

# Readings inside the default destination's arrival region (a quadrant, bounds inclusive).
ARRIVAL_FILTER_SQL = """
SELECT reading_id, vehicle_id, latitude, longitude
FROM readings
WHERE latitude >= 52.4862 AND longitude <= -1.8904
"""


def arrival_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings at or north of the destination latitude and at or west of its longitude."""
    prepare(spark)
    return trips.in_arrival_region(table(spark, tables_dir, "readings")).select(
        "reading_id", "vehicle_id", "latitude", "longitude")


# Distinct readings of each vehicle before its first arrival, in (seq, reading_id) order.
TRIP_UNTIL_ARRIVAL_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS copy FROM readings)
  WHERE copy = 1
), flagged AS (
  SELECT reading_id, vehicle_id, seq,
         bool_or(coalesce(latitude >= 52.4862 AND longitude <= -1.8904, false)) OVER (
           PARTITION BY vehicle_id ORDER BY seq, reading_id ROWS UNBOUNDED PRECEDING) AS reached
  FROM r
)
SELECT reading_id, vehicle_id, seq FROM flagged WHERE NOT reached
"""


def trip_until_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's readings strictly before its first reading in the arrival region."""
    prepare(spark)
    return trips.readings_until_arrival(table(spark, tables_dir, "readings")).select(
        "reading_id", "vehicle_id", "seq")


# ---------------------------------------------------------------------------------------
# Journeys

_STEPS_CTE = """
WITH s AS (SELECT DISTINCT * FROM journey_steps),
p AS (
  SELECT s.journey_id, s.seq,
         CAST(sum(coalesce(s.gap_s, 0)) OVER w AS BIGINT) AS elapsed_s,
         j.start_time + to_seconds(CAST(sum(coalesce(s.gap_s, 0)) OVER w AS BIGINT)) AS event_time,
         j.origin_lat + sum(coalesce(s.d_lat, 0)) OVER w AS latitude,
         j.origin_lon + sum(coalesce(s.d_lon, 0)) OVER w AS longitude,
         j.origin_lat, j.origin_lon, j.dest_lat, j.dest_lon
  FROM s JOIN journeys j USING (journey_id)
  WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS UNBOUNDED PRECEDING)
),
a AS (
  SELECT *, coalesce(
    (CASE WHEN dest_lat > origin_lat THEN latitude >= dest_lat
          WHEN dest_lat < origin_lat THEN latitude <= dest_lat ELSE true END) AND
    (CASE WHEN dest_lon > origin_lon THEN longitude >= dest_lon
          WHEN dest_lon < origin_lon THEN longitude <= dest_lon ELSE true END), false) AS arrived
  FROM p
),
f AS (SELECT journey_id, min(seq) AS arrival_seq FROM a WHERE arrived GROUP BY journey_id),
k AS (
  SELECT a.* FROM a LEFT JOIN f USING (journey_id)
  WHERE f.arrival_seq IS NULL OR a.seq < f.arrival_seq
)
"""

# Event time of every distinct step: start time plus the running total of gaps.
EVENT_TIMES_SQL = _STEPS_CTE + "SELECT journey_id, seq, event_time FROM p"

# Position of every distinct step: origin plus the running totals of the changes.
DEAD_RECKONING_SQL = _STEPS_CTE + "SELECT journey_id, seq, latitude, longitude FROM p"

# Steps strictly before each journey's first arrival.
TRIP_RECONSTRUCTION_SQL = _STEPS_CTE + \
    "SELECT journey_id, seq, event_time, latitude, longitude FROM k"

# One summary row per planned journey.
TRIP_SUMMARY_SQL = _STEPS_CTE + """,
l AS (
  SELECT journey_id, count(*) AS kept_steps, arg_max(elapsed_s, seq) AS duration_s,
         arg_max(latitude, seq) AS last_lat, arg_max(longitude, seq) AS last_lon
  FROM k GROUP BY journey_id
)
SELECT j.journey_id, coalesce(l.kept_steps, 0) AS kept_steps,
       f.arrival_seq IS NOT NULL AS arrived, f.arrival_seq, a.event_time AS arrival_time,
       coalesce(l.duration_s, 0) AS duration_s,
       coalesce(l.last_lat, j.origin_lat) AS last_lat, coalesce(l.last_lon, j.origin_lon) AS last_lon
FROM journeys j
LEFT JOIN f USING (journey_id)
LEFT JOIN l USING (journey_id)
LEFT JOIN a ON a.journey_id = j.journey_id AND a.seq = f.arrival_seq
"""

# Haversine length of origin -> kept steps, per planned journey.
TRIP_DISTANCE_SQL = _STEPS_CTE + """,
legs AS (
  SELECT journey_id, latitude, longitude,
         coalesce(lag(latitude) OVER w, origin_lat) AS plat,
         coalesce(lag(longitude) OVER w, origin_lon) AS plon
  FROM k WINDOW w AS (PARTITION BY journey_id ORDER BY seq)
),
d AS (
  SELECT journey_id, count(*) AS legs,
         sum(2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude))
             * pow(sin(radians(longitude - plon) / 2), 2))))) AS distance_km
  FROM legs GROUP BY journey_id
)
SELECT j.journey_id, coalesce(d.legs, 0) AS legs, coalesce(d.distance_km, 0.0) AS distance_km
FROM journeys j LEFT JOIN d USING (journey_id)
"""


def _journeys(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return table(spark, tables_dir, "journeys"), table(spark, tables_dir, "journey_steps")


def _reconstructed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Journeys, steps, and the reconstructed steps written once to the shared folder, for
    jobs that read the reconstruction more than once (first arrivals and the rows)."""
    from fleetlake.plans.tables import stage
    j, s = _journeys(spark, tables_dir)
    return j, s, stage(trips.reconstruct(j, s), "reconstructed")


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct journey step's event time (start time plus running total of gaps)."""
    j, s = _journeys(spark, tables_dir)
    return trips.reconstruct(j, s).select("journey_id", "seq", "event_time")


def dead_reckoning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct journey step's position (origin plus running totals of changes)."""
    j, s = _journeys(spark, tables_dir)
    return trips.reconstruct(j, s).select("journey_id", "seq", "latitude", "longitude")


def trip_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey steps with event times and positions, kept until first arrival."""
    j, s, rec = _reconstructed(spark, tables_dir)
    return trips.trips_until_arrival(j, s, rec).select("journey_id", "seq", "event_time",
                                                       "latitude", "longitude")


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned journey: kept steps, arrival, duration and last position."""
    j, s, rec = _reconstructed(spark, tables_dir)
    return trips.summarize(j, s, rec)


def trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned journey: great-circle length of the path before arrival."""
    j, s, rec = _reconstructed(spark, tables_dir)
    return trips.path_lengths(j, s, rec)


# Equal per-step change from origin to destination (NULL steps mean 100; <= 0 gives NULL).
ROUTE_STEP_SQL = """
SELECT journey_id,
       CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lat - origin_lat) / coalesce(steps, 100) END AS step_lat,
       CASE WHEN coalesce(steps, 100) > 0 THEN (dest_lon - origin_lon) / coalesce(steps, 100) END AS step_lon
FROM journeys
"""


def route_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned journey, the equal per-step change in latitude and longitude."""
    j, _ = _journeys(spark, tables_dir)
    return trips.route_steps(j)


# Journeys that cannot be stepped or never arrive, one row per problem.
JOURNEY_PLAN_VALIDATION_SQL = """
SELECT journey_id, 'missing_steps' AS problem FROM journeys WHERE steps IS NULL
UNION ALL SELECT journey_id, 'bad_steps' FROM journeys WHERE steps <= 0
UNION ALL SELECT journey_id, 'same_point' FROM journeys
  WHERE dest_lat = origin_lat AND dest_lon = origin_lon
UNION ALL SELECT journey_id, 'flat_axis' FROM journeys
  WHERE (dest_lat = origin_lat) <> (dest_lon = origin_lon)
"""


def journey_plan_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned journeys with missing or non-positive steps, or a destination on the origin."""
    j, _ = _journeys(spark, tables_dir)
    return trips.plan_problems(j)


# Per journey: repeated rows, missing step numbers and NULL values.
JOURNEY_STEP_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM journey_steps),
r AS (SELECT journey_id, count(*) AS rows FROM journey_steps GROUP BY journey_id),
a AS (
  SELECT journey_id, count(*) AS distinct_steps, max(seq) AS max_seq,
         count(*) FILTER (WHERE seq >= 1) AS in_span,
         sum(CAST(gap_s IS NULL AS INT) + CAST(d_lat IS NULL AS INT) + CAST(d_lon IS NULL AS INT)) AS null_values
  FROM d GROUP BY journey_id
)
SELECT journey_id, rows, distinct_steps, rows - distinct_steps AS repeated_rows, max_seq,
       greatest(max_seq, 0) - in_span AS missing_seqs, null_values
FROM r JOIN a USING (journey_id)
"""


def journey_step_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journey: rows, distinct steps, repeats, missing step numbers and NULL values."""
    _, s = _journeys(spark, tables_dir)
    return trips.step_audit(s)


# ---------------------------------------------------------------------------------------
# Readings to feed messages

_UUID_OF = ("substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            "|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


def _uuid_sql(kind: str, key: str) -> str:
    return _UUID_OF.format(h=f"md5({kind} || ':' || CAST({key} AS VARCHAR))")


# One deterministic id per distinct reading and kind of record made from it.
RECORD_IDS_SQL = f"""
SELECT r.reading_id, k.kind, {_uuid_sql('k.kind', 'r.reading_id')} AS record_id
FROM (SELECT DISTINCT reading_id FROM readings) r
CROSS JOIN (VALUES ('vehicle'), ('gps'), ('traffic'), ('weather'), ('emergency'), ('incident')) k(kind)
"""


def record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UUID-shaped ids, stable across runs, for every distinct reading and record kind."""
    prepare(spark)
    kinds = F.explode(F.array(*[F.lit(k) for k in ID_KINDS])).alias("kind")
    return (table(spark, tables_dir, "readings").select("reading_id").distinct()
            .select("reading_id", kinds)
            .select("reading_id", "kind", record_id(F.col("kind"), F.col("reading_id")).alias("record_id")))


# Five feed records per reading row, sharing vehicle and time.
SPLIT_FEEDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT reading_id, '{f.kind}' AS feed, {_uuid_sql(f"'{f.kind}'", 'reading_id')} AS id,
       vehicle_id, timestamp,
       {"CAST(NULL AS DOUBLE[])" if f.kind == "gps" else "[latitude, longitude]"} AS location,
       {"coalesce(vehicle_type, 'private')" if f.kind == "gps" else "CAST(NULL AS VARCHAR)"} AS vehicle_type
FROM readings""" for f in FEEDS)


def split_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading row split into its five feed records (ids, location, vehicle type)."""
    prepare(spark)
    return split(table(spark, tables_dir, "readings"))


# Messages and distinct keys routed to each topic.
ROUTE_TOPICS_SQL = """
SELECT t.topic, count(*) AS messages, count(DISTINCT r.reading_id) AS distinct_keys
FROM readings r
CROSS JOIN (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'), ('weather_data'), ('emergency_data')) t(topic)
GROUP BY t.topic
"""


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading encoded as five messages routed to their topics; counts per topic."""
    prepare(spark)
    msgs = reading_messages(table(spark, tables_dir, "readings"))
    return msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"),
                                     F.countDistinct("key").alias("distinct_keys"))


# Copies of each published (topic, key): one per readings row of that reading.
TOPIC_SINK_SQL = f"""
SELECT t.topic, {_uuid_sql('t.kind', 'r.reading_id')} AS key, count(*) AS copies
FROM readings r
CROSS JOIN (VALUES ('vehicle_data', 'vehicle'), ('gps_data', 'gps'), ('traffic_data', 'traffic'),
                   ('weather_data', 'weather'), ('emergency_data', 'emergency')) t(topic, kind)
GROUP BY ALL
"""


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every reading's five messages to a message log (all replicas acknowledge),
    read the log back, and count the copies of each topic and key."""
    prepare(spark)
    log = FileLog(run_folder(spark, "topic-sink"))
    publish(reading_messages(table(spark, tables_dir, "readings")), log)
    return (read_log(spark, log, stream=False)
            .groupBy("topic", F.col("key").cast("string").alias("key"))
            .agg(F.count(F.lit(1)).alias("copies")))


def journey_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned journey against what its vehicle reported: when it set off, whether it arrived and
    how far it strayed from the route."""
    prepare(spark)
    messages = table(spark, tables_dir, "journey_messages").filter(F.col("topic") == VEHICLE.topic)
    rows = decode_feed(spread(messages), VEHICLE, meta=DELIVERY_ORDER, fields=["id", "vehicle_id", "timestamp", "location"])
    records = dedup_records(rows, keys=("id",), fields=["vehicle_id", "timestamp", "location"])
    return adherence(table(spark, tables_dir, "journeys"), records.select(
        "id", "vehicle_id", "timestamp", unpack_latitude(F.col("location")).alias("lat"), unpack_longitude(F.col("location")).alias("lon")))


def publish_journey_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut each vehicle's readings at its first arrival, split each kept reading into five
    keyed JSON messages, and publish them to a message log.

    The messages are first written to an outbox table, which is both what gets published
    and what is returned, so a retried publish sends the very same bytes.
    """
    prepare(spark)
    folder = run_folder(spark, "journey-feeds")
    kept = trips.readings_until_arrival(table(spark, tables_dir, "readings"))
    reading_messages(kept).write.parquet(f"{folder}/outbox")
    outbox = spark.read.parquet(f"{folder}/outbox")
    publish(outbox, FileLog(f"{folder}/log"))
    return outbox


def journey_feed_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each landed vehicle record (first-delivered copy per id, with a position) to the
    latest reconstructed step of a journey of the same vehicle at most 60 s before it, with
    the distance between the reported and the dead-reckoned position."""
    from fleetlake.feeds import VEHICLE
    from fleetlake.functions.geo import unpack_latitude, unpack_longitude
    from fleetlake.plans.feed_reports import deduplicated
    from fleetlake.plans.tables import stage
    j, s, rec = _reconstructed(spark, tables_dir)
    steps = trips.trips_until_arrival(j, s, rec).join(j.select("journey_id", "vehicle_id"), "journey_id")
    records = (deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "timestamp", "location"])
               .select("vehicle_id", "id", "timestamp", unpack_latitude(F.col("location")).alias("lat"),
                       unpack_longitude(F.col("location")).alias("lon"))
               .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return trips.match_records_to_steps(stage(steps, "match-steps"), stage(records, "match-records"))


# Vehicle records matched to the latest kept journey step of their vehicle at most 60 s before.
JOURNEY_FEED_MATCH_SQL = _STEPS_CTE + """,
steps AS (SELECT k.*, jj.vehicle_id FROM k JOIN journeys jj USING (journey_id)),
rec AS (
  SELECT vehicle_id, id, timestamp, TRY_CAST(json_extract(location, '$[0]') AS DOUBLE) AS lat,
         TRY_CAST(json_extract(location, '$[1]') AS DOUBLE) AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_time, partition, "offset") AS c
        FROM vehicle_data WHERE id IS NOT NULL) WHERE c = 1
)
SELECT r.vehicle_id, r.id, r.timestamp, s.journey_id, s.seq, s.event_time,
       (epoch_us(r.timestamp) - epoch_us(s.event_time)) / 1e6 AS gap_s,
       2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.latitude - r.lat) / 2), 2)
         + cos(radians(r.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.lon) / 2), 2)))) AS distance_km
FROM rec r ASOF JOIN steps s ON r.vehicle_id = s.vehicle_id AND r.timestamp >= s.event_time
WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL AND r.timestamp IS NOT NULL
  AND (epoch_us(r.timestamp) - epoch_us(s.event_time)) / 1e6 <= 60
"""
