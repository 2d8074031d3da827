"""Reports on how vehicles move: routes between cameras and zones, congestion, impossible
movements, the history of each vehicle's attributes, and evidence near incidents.

Every record counts once, however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, TRAFFIC, VEHICLE
from fleetlake.functions.ids import normal_id
from fleetlake.operators import activity, incident_events, movements, tracks
from fleetlake.plans.feed_reports import _LAT, _LON, _first_delivered, deduplicated
from fleetlake.plans.tables import feed_rows, prepare, stage
from fleetlake.session import run_folder
from fleetlake.sources.lake import replace_table


def impossible_movements(spark: SparkSession, tables_dir: str, top_speed_kmh: float = 500.0) -> DataFrame:
    """Vehicle ids whose successive positions are too far apart to drive: shared or cloned ids,
    or wrong clocks."""
    prepare(spark)
    return movements.jumps(deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "timestamp", "location"]),
                           top_speed_kmh)


def camera_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long vehicles take from one roadside camera to the next, per pair of cameras."""
    prepare(spark)
    pair = ["from_camera", "to_camera"]
    passages = stage(movements.camera_passages(
        deduplicated(spark, tables_dir, TRAFFIC, ["vehicle_id", "camera_id", "timestamp"])), "passages")
    means = passages.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("passages"), F.countDistinct("vehicle_id").alias("vehicles"),
        (F.avg("micros") / 1e6).alias("mean_s"))
    medians = movements.exact_medians(passages, pair, "micros")
    return means.join(medians, pair).select(*pair, "passages", "vehicles", "mean_s",
                                            (F.col("median") / 1e6).alias("median_s"))


def vehicle_history(spark: SparkSession, tables_dir: str, table: str = "vehicle_history") -> DataFrame:
    """Write the vehicle dimension as catalog table ``table``: make, model, year and fuel type of
    each vehicle with the time span in which they held.  Running it again replaces the table's
    rows in one step."""
    prepare(spark)
    records = deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "timestamp", *movements.ATTRIBUTES])
    folder = run_folder(spark, "vehicle-history")
    replace_table(movements.attribute_versions(records), table, folder)
    return spark.read.parquet(folder)


def origin_destination_matrix(spark: SparkSession, tables_dir: str, gap_minutes: float = 10.0) -> DataFrame:
    """Trips between zones of a tenth of a degree, with their mean duration.  A trip is a session
    of reports without a longer silence than ``gap_minutes``."""
    prepare(spark)
    ticks = activity.session_ticks(feed_rows(spark, tables_dir, VEHICLE, fields=["vehicle_id", "timestamp"]),
                                   gap_minutes * 60)
    return movements.zone_trips(deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "timestamp", "location"]), ticks)


def congestion_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and at which hours of the day traffic is slower than is usual for the place."""
    prepare(spark)
    return movements.zone_speeds(deduplicated(spark, tables_dir, VEHICLE, ["timestamp", "location", "speed"]))


def merge_incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which incident reports, from one vehicle or several, describe the same event."""
    prepare(spark)
    reports = movements.located(deduplicated(spark, tables_dir, EMERGENCY, ["type", "incident_id", "timestamp", "location"])
                                .filter("type <> 'None' and timestamp is not null"))
    return incident_events.same_events(reports)


def incident_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera snapshots taken within 1 km and 5 minutes of each active incident.

    Pairs are found on light columns; the images are joined to the pairs afterwards.
    """
    prepare(spark)
    incidents = movements.located(
        deduplicated(spark, tables_dir, EMERGENCY, ["timestamp", "location", "type", "status"])
        .filter("status = 'Active' and type <> 'None' and timestamp is not null"))
    sightings = stage(movements.located(
        deduplicated(spark, tables_dir, TRAFFIC, ["timestamp", "location", "camera_id", "snapshot"])
        .filter("snapshot is not null and timestamp is not null")), "sightings")
    images = sightings.select(F.col("id").alias("sighting_id"), "camera_id", "snapshot")
    return (movements.sightings_near(incidents, sightings).join(images, "sighting_id")
            .select("incident_record_id", "sighting_id", "camera_id", "snapshot", "distance_km", "after_s"))


def nearest_vehicles_to_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vehicles closest to each active incident when it was reported, as helpers or witnesses."""
    prepare(spark)
    incidents = movements.located(
        deduplicated(spark, tables_dir, EMERGENCY, ["vehicle_id", "timestamp", "location", "type", "status"])
        .filter("status = 'Active' and type <> 'None' and timestamp is not null"))
    vehicles = movements.located(deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "timestamp", "location"])
                                 .filter("vehicle_id is not null and timestamp is not null"))
    one_spelling = {"vehicle_id": normal_id(F.col("vehicle_id"))}
    return movements.nearest_vehicles(incidents.withColumns(one_spelling), vehicles.withColumns(one_spelling))


def _trip_points(spark: SparkSession, tables_dir: str, fields: list[str], gap_minutes: float = 10.0) -> DataFrame:
    """Located vehicle records with the start of their session."""
    ticks = activity.session_ticks(feed_rows(spark, tables_dir, VEHICLE, fields=["vehicle_id", "timestamp"]), gap_minutes * 60)
    return stage(movements.trip_points(deduplicated(spark, tables_dir, VEHICLE, ["vehicle_id", "timestamp", "location", *fields]), ticks), "trip-points")


def simplify_tracks(spark: SparkSession, tables_dir: str, tolerance_km: float = 0.2) -> DataFrame:
    """The points needed to draw each trip on a map with none of the others farther than
    ``tolerance_km`` from the drawn line."""
    prepare(spark)
    return tracks.simplify(_trip_points(spark, tables_dir, []), tolerance_km)


def share_trips(spark: SparkSession, tables_dir: str, secret: str, radius_km: float = 1.0) -> DataFrame:
    """Write the fleet's trips as open data, without vehicles and without the surroundings of where trips
    begin and end, and return what was written."""
    prepare(spark)
    return stage(tracks.unlinked(_trip_points(spark, tables_dir, ["speed"]), secret, radius_km), "shared-trips")


# ---------------------------------------------------------------------------------------
# Check SQL over the decoded feeds


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(least(1, sin(radians({lat2} - {lat1}) / 2) ** 2 + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))")


def _points(topic: str) -> str:
    return (f"(SELECT * FROM (SELECT *, {_LAT} AS lat, {_LON} AS lon FROM {_first_delivered(topic, '*')}) "
            "WHERE lat IS NOT NULL AND lon IS NOT NULL AND timestamp IS NOT NULL)")


_BY_VEHICLE = "OVER (PARTITION BY vehicle_id ORDER BY timestamp, id)"

# Vehicles with records farther from the previous one than 500 km/h allows.
IMPOSSIBLE_MOVEMENTS_SQL = f"""
WITH p AS (SELECT *, lag(lat) {_BY_VEHICLE} AS lat0, lag(lon) {_BY_VEHICLE} AS lon0, lag(timestamp) {_BY_VEHICLE} AS t0
           FROM {_points('vehicle_data')} WHERE vehicle_id IS NOT NULL),
d AS (SELECT vehicle_id, {_km('lat0', 'lon0', 'lat', 'lon')} AS km, (epoch_us(timestamp) - epoch_us(t0)) / 3.6e9 AS h FROM p)
SELECT vehicle_id, count(*) AS records, count(*) FILTER (km > 500 * h) AS jumps, max(km) FILTER (km > 500 * h) AS max_jump_km
FROM d GROUP BY vehicle_id HAVING jumps > 0
"""

# Seconds between successive sightings of a vehicle at two cameras.
CAMERA_TRAVEL_TIMES_SQL = f"""
WITH p AS (SELECT *, lag(camera_id) {_BY_VEHICLE} AS from_camera, lag(timestamp) {_BY_VEHICLE} AS t0
           FROM {_first_delivered('traffic_data', '*')}
           WHERE vehicle_id IS NOT NULL AND camera_id IS NOT NULL AND timestamp IS NOT NULL),
d AS (SELECT *, (epoch_us(timestamp) - epoch_us(t0)) / 1e6 AS s FROM p)
SELECT from_camera, camera_id AS to_camera, count(*) AS passages, count(DISTINCT vehicle_id) AS vehicles,
       avg(s) AS mean_s, median(s) AS median_s
FROM d WHERE from_camera <> camera_id AND s <= 600 GROUP BY ALL
"""

# Versions of each vehicle's attributes, NULLs filled with the last known value.
VEHICLE_HISTORY_SQL = f"""
WITH f AS (SELECT vehicle_id, timestamp, id, {', '.join(
    f'last_value({a} IGNORE NULLS) {_BY_VEHICLE} AS {a}' for a in movements.ATTRIBUTES)}
           FROM {_first_delivered('vehicle_data', '*')} WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT *, row_number() {_BY_VEHICLE} = 1 OR {' OR '.join(
    f'{a} IS DISTINCT FROM lag({a}) {_BY_VEHICLE}' for a in movements.ATTRIBUTES)} AS new FROM f),
v AS (SELECT *, sum(new::INT) {_BY_VEHICLE} AS version FROM c),
g AS (SELECT vehicle_id, version::BIGINT AS version, make, model, year, fuel_type, min(timestamp) AS valid_from,
             count(*) AS records FROM v GROUP BY ALL)
SELECT * EXCLUDE (records), lead(valid_from) OVER (PARTITION BY vehicle_id ORDER BY version) AS valid_to, records FROM g
"""

# Trips between tenths of a degree.
ORIGIN_DESTINATION_MATRIX_SQL = f"""
WITH t AS (SELECT DISTINCT vehicle_id, timestamp FROM vehicle_data WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp)) AS gap FROM t),
s AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 6e8) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS session FROM g),
p AS (SELECT * FROM {_points('vehicle_data')} JOIN s USING (vehicle_id, timestamp)),
o AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id, session ORDER BY timestamp, id) AS a,
             row_number() OVER (PARTITION BY vehicle_id, session ORDER BY timestamp DESC, id) AS z FROM p)
SELECT floor(b.lat * 10)::BIGINT AS from_lat, floor(b.lon * 10)::BIGINT AS from_lon, floor(e.lat * 10)::BIGINT AS to_lat,
       floor(e.lon * 10)::BIGINT AS to_lon, count(*) AS trips, count(DISTINCT b.vehicle_id) AS vehicles,
       avg(epoch_us(e.timestamp) - epoch_us(b.timestamp)) / 6e7 AS mean_minutes
FROM o b JOIN o e ON b.vehicle_id = e.vehicle_id AND b.session = e.session AND b.a = 1 AND e.z = 1
WHERE e.timestamp > b.timestamp GROUP BY ALL
"""

# Mean speed per zone and hour of the day, against the zone's mean.
CONGESTION_BY_HOUR_SQL = f"""
WITH p AS (SELECT floor(lat * 10)::BIGINT AS zone_lat, floor(lon * 10)::BIGINT AS zone_lon,
                  hour(timestamp)::INT AS hour, speed
           FROM {_points('vehicle_data')} WHERE NOT isnan(speed)),
z AS (SELECT zone_lat, zone_lon, avg(speed) AS usual FROM p GROUP BY ALL)
SELECT zone_lat, zone_lon, hour, count(*) AS records, avg(speed) AS mean_speed,
       avg(speed) / nullif(any_value(usual), 0) AS relative_speed
FROM p JOIN z USING (zone_lat, zone_lon) GROUP BY zone_lat, zone_lon, hour
"""

# All pairs of active incidents and snapshots within 1 km and 5 minutes.
INCIDENT_SNAPSHOTS_SQL = f"""
WITH d AS (SELECT i.id AS incident_record_id, s.id AS sighting_id, s.camera_id, s.snapshot,
                  {_km('i.lat', 'i.lon', 's.lat', 's.lon')} AS distance_km,
                  (epoch_us(s.timestamp) - epoch_us(i.timestamp)) / 1e6 AS after_s
           FROM {_points('emergency_data')} i JOIN {_points('traffic_data')} s
             ON s.timestamp BETWEEN i.timestamp - INTERVAL 5 MINUTE AND i.timestamp + INTERVAL 5 MINUTE
           WHERE i.status = 'Active' AND i.type <> 'None' AND s.snapshot IS NOT NULL)
SELECT * FROM d WHERE distance_km <= 1
"""

# The five nearest vehicles by their latest record at most 10 minutes before each active incident.
NEAREST_VEHICLES_TO_INCIDENT_SQL = f"""
WITH v AS (SELECT lower(trim(vehicle_id, E' \\t\\n\\r')) AS v, timestamp AS t, id, lat, lon FROM {_points('vehicle_data')} WHERE vehicle_id IS NOT NULL),
i AS (SELECT *, lower(trim(vehicle_id, E' \\t\\n\\r')) AS own FROM {_points('emergency_data')} WHERE status = 'Active' AND type <> 'None'),
p AS (SELECT i.id AS incident_record_id, v.v AS vehicle_id, {_km('i.lat', 'i.lon', 'v.lat', 'v.lon')} AS distance_km,
             (epoch_us(i.timestamp) - epoch_us(v.t)) / 1e6 AS age_s
      FROM i JOIN v ON v.t BETWEEN i.timestamp - INTERVAL 10 MINUTE AND i.timestamp AND v.v IS DISTINCT FROM i.own
      QUALIFY row_number() OVER (PARTITION BY i.id, v.v ORDER BY v.t DESC, v.id DESC) = 1)
SELECT incident_record_id, (row_number() OVER (PARTITION BY incident_record_id ORDER BY distance_km, vehicle_id))::INT AS rank,
       vehicle_id, distance_km, age_s FROM p QUALIFY rank <= 5
"""
