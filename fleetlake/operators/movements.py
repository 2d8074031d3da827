"""What successive records of a vehicle say about its movements, and what was near an incident.

Inputs hold one row per record id.  Records of a vehicle are ordered by time, then id; looking
back at the previous one splits busy vehicles over tasks (see ``operators.ordered``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km, unpack_latitude, unpack_longitude
from fleetlake.operators.ordered import previous_row, running
from fleetlake.operators.quality import seconds_between
from fleetlake.session import stage

IN_ORDER = ("timestamp", "id")
ATTRIBUTES = ("make", "model", "year", "fuel_type")


def located(records: DataFrame) -> DataFrame:
    """Records with both coordinates, as ``lat`` and ``lon`` in place of ``location``."""
    return (records.withColumn("lat", unpack_latitude(F.col("location")))
            .withColumn("lon", unpack_longitude(F.col("location"))).drop("location")
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def zone(degrees: str | Column) -> Column:
    """The tenth of a degree that a coordinate lies in."""
    return F.floor((F.col(degrees) if isinstance(degrees, str) else degrees) * 10).cast("long")


def jumps(vehicles: DataFrame, top_speed_kmh: float = 500.0) -> DataFrame:
    """Vehicles with a record too far from the previous one to drive there in the time between.

    Returns the vehicle's records, how many of them are such jumps, and the longest jump.
    """
    points = located(vehicles.filter("vehicle_id is not null and timestamp is not null"))
    steps = previous_row(points, ["vehicle_id"], IN_ORDER, ["lat", "lon"])
    km = haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon"))
    hours = seconds_between(F.col("timestamp"), F.col("prev.timestamp")) / 3600
    jump = F.when(F.col("km") > top_speed_kmh * F.col("hours"), F.col("km"))
    return (steps.select("vehicle_id", km.alias("km"), hours.alias("hours")).groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count(jump).alias("jumps"), F.max(jump).alias("max_jump_km"))
            .filter("jumps > 0"))


def exact_medians(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, median``: the middle value per key, or the mean of the middle two.

    Equal values are counted first and the counts added up in order, so no task holds all
    values of a key.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    upto = running(counts, keys, [value], {"upto": ("sum", "n")})
    totals = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))

    def holds(rank: str) -> Column:
        return F.expr(f"upto - n < {rank} AND {rank} <= upto").cast("int")

    middle = holds("(total + 1) div 2") + holds("(total + 2) div 2")
    return (upto.join(totals, list(keys)).withColumn("weight", middle).filter("weight > 0")
            .groupBy(*keys).agg((F.sum(F.col(value) * F.col("weight")) / 2).alias("median")))


def camera_passages(sightings: DataFrame, within_s: float = 600.0) -> DataFrame:
    """``from_camera, to_camera, vehicle_id, micros``: a vehicle's successive sightings at two
    cameras, at most ``within_s`` seconds apart."""
    seen = sightings.filter("vehicle_id is not null and camera_id is not null and timestamp is not null")
    return (previous_row(seen, ["vehicle_id"], IN_ORDER, ["camera_id"])
            .select(F.col("prev.camera_id").alias("from_camera"), F.col("camera_id").alias("to_camera"), "vehicle_id",
                    (F.unix_micros("timestamp") - F.unix_micros("prev.timestamp")).alias("micros"))
            .filter((F.col("from_camera") != F.col("to_camera")) & (F.col("micros") <= within_s * 1e6)))


def attribute_versions(vehicles: DataFrame) -> DataFrame:
    """The spans of time in which a vehicle's make, model, year and fuel type stayed the same.

    A NULL attribute takes its last known value.  ``version`` counts from 1; ``valid_to`` is
    the start of the next version, NULL for the last.
    """
    records = (vehicles.filter("vehicle_id is not null and timestamp is not null")
               .select("vehicle_id", *IN_ORDER, *ATTRIBUTES))
    filled = running(records, ["vehicle_id"], IN_ORDER, {
        f"last_{a}": ("max", F.when(F.col(a).isNotNull(), F.struct(*IN_ORDER, a))) for a in ATTRIBUTES})
    known = filled.select("vehicle_id", *IN_ORDER, F.struct(*[F.col(f"last_{a}.{a}").alias(a) for a in ATTRIBUTES])
                          .alias("now"))
    changed = F.when(F.col("prev").isNull() | ~F.col("prev.now").eqNullSafe(F.col("now")), 1).otherwise(0)
    numbered = running(previous_row(known, ["vehicle_id"], IN_ORDER, ["now"]).withColumn("new", changed).drop("prev"),
                       ["vehicle_id"], IN_ORDER, {"version": ("sum", "new")})
    versions = numbered.groupBy("vehicle_id", "version").agg(
        F.min(F.struct("timestamp", "now")).alias("first"), F.count(F.lit(1)).alias("records"))
    following = versions.select("vehicle_id", (F.col("version") - 1).alias("version"),
                                F.col("first.timestamp").alias("valid_to"))
    return versions.join(following, ["vehicle_id", "version"], "left").select(
        "vehicle_id", "version", *[F.col(f"first.now.{a}").alias(a) for a in ATTRIBUTES],
        F.col("first.timestamp").alias("valid_from"), "valid_to", "records")


def trip_points(vehicles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Located records with the ``session_start`` that ``ticks`` gives for their vehicle and time."""
    return located(vehicles.filter("vehicle_id is not null and timestamp is not null")).join(ticks, ["vehicle_id", "timestamp"])


def trip_ends(points: DataFrame) -> DataFrame:
    """``start`` and ``end`` of each session's trip: ``timestamp``, ``id`` and place ``at`` of its first
    and last point.  A session without two points in time is no trip."""
    place = F.struct("lat", "lon")
    return (points.groupBy("vehicle_id", "session_start")
            .agg(F.min(F.struct("timestamp", "id", place.alias("at"))).alias("start"),
                  # The latest time, and of equals the smallest id.
                  F.min(F.struct((-F.unix_micros("timestamp")).alias("back"), "id", "timestamp", place.alias("at")))
                  .alias("end"))
             .filter("end.timestamp > start.timestamp"))


def zone_trips(vehicles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Trips between zones: per pair of start and end zone their number, vehicles and mean minutes."""
    return trip_ends(trip_points(vehicles, ticks)).groupBy(
        zone("start.at.lat").alias("from_lat"), zone("start.at.lon").alias("from_lon"),
        zone("end.at.lat").alias("to_lat"), zone("end.at.lon").alias("to_lon")).agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("vehicle_id").alias("vehicles"),
        (F.avg(seconds_between(F.col("end.timestamp"), F.col("start.timestamp"))) / 60).alias("mean_minutes"))


def zone_speeds(vehicles: DataFrame) -> DataFrame:
    """Per zone and UTC hour of the day: records, mean speed, and its ratio to the zone's mean."""
    hours = (located(vehicles.filter("timestamp is not null and speed is not null and not isnan(speed)"))
             .groupBy(zone("lat").alias("zone_lat"), zone("lon").alias("zone_lon"), F.hour("timestamp").alias("hour"))
             .agg(F.count(F.lit(1)).alias("records"), F.sum("speed").alias("total")))
    place = Window.partitionBy("zone_lat", "zone_lon")  # 24 rows at most
    mean = F.col("total") / F.col("records")
    usual = F.sum("total").over(place) / F.sum("records").over(place)
    return (hours.withColumn("mean_speed", mean).withColumn("usual", usual)
            .select("zone_lat", "zone_lon", "hour", "records", "mean_speed",
                    F.when(F.col("usual") != 0, F.try_divide("mean_speed", "usual")).alias("relative_speed")))


def sightings_near(incidents: DataFrame, sightings: DataFrame, km: float = 1.0, within_s: int = 300,
                   keep: Sequence[str] = ()) -> DataFrame:
    """``incident_record_id, sighting_id, distance_km, after_s`` of sightings near incidents.

    Both need ``id, timestamp, lat, lon``; ``keep`` names columns of sightings to add.  A sighting lies in one cell of latitude, longitude
    and time; an incident is copied to every cell within reach, so an equality join finds all
    pairs.  Cells of longitude go round the globe and are as many as the latitude demands.
    """
    reach = math.degrees(km / EARTH_RADIUS_KM) * 1.0001
    around = round(360 / (2 * reach))
    width = 360 / around

    def slot(c: Column, size: float) -> Column:
        return F.floor(c / size).cast("long")

    def slots(c: Column, by: Column | float, size: float) -> Column:
        return F.sequence(slot(c - by, size), slot(c + by, size))

    ratio = math.sin(math.radians(reach)) / F.cos(F.radians("lat"))
    sideways = F.when((F.abs("lat") + reach < 90) & (ratio < 1), F.degrees(F.asin(ratio)) * 1.0001).otherwise(180.0)
    seconds = F.unix_micros("timestamp") / 1e6
    asked = (incidents.select(F.col("id").alias("incident_record_id"), F.col("timestamp").alias("at"),
                              F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
                              slots(F.col("lat"), reach, width).alias("ys"), F.array_distinct(F.transform(
                                  slots(F.col("lon"), sideways, width), lambda x: F.pmod(x, F.lit(around)))).alias("xs"),
                              slots(seconds, within_s, within_s).alias("ts"))
             .withColumn("y", F.explode("ys")).withColumn("x", F.explode("xs")).withColumn("t", F.explode("ts"))
             .drop("ys", "xs", "ts"))
    seen = sightings.select(F.col("id").alias("sighting_id"), "timestamp", "lat", "lon", *keep,
                            slot(F.col("lat"), width).alias("y"),
                            F.pmod(slot(F.col("lon"), width), F.lit(around)).alias("x"),
                            slot(seconds, within_s).alias("t"))
    return (asked.join(seen, ["y", "x", "t"])
            .select("incident_record_id", "sighting_id",
                    haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon")).alias("distance_km"),
                    seconds_between(F.col("timestamp"), F.col("at")).alias("after_s"), *keep)
            .filter((F.col("distance_km") <= km) & (F.abs("after_s") <= within_s)))


# Radii in km that the search for near vehicles tries in turn; the last reaches round the globe.
REACHES = (2.0, 20.0, 200.0, math.pi * EARTH_RADIUS_KM)


def nearest_vehicles(incidents: DataFrame, vehicles: DataFrame, most: int = 5, within_s: int = 600) -> DataFrame:
    """``incident_record_id, rank, vehicle_id, distance_km, age_s``: the ``most`` vehicles nearest to each
    incident, by each vehicle's latest record at or before it, at most ``within_s`` old.

    Both hold ``id, vehicle_id, timestamp, lat, lon``.  A record is a vehicle's position until its next
    one, so an incident meets each vehicle at most once.  The search starts close by; only incidents
    with too few vehicles within one radius go on to the next.
    """
    latest = (vehicles.groupBy("vehicle_id", "timestamp").agg(F.max(F.struct("id", "lat", "lon")).alias("at"))
              .select("vehicle_id", "timestamp", "at.*", (-F.unix_micros("timestamp")).alias("back")))
    positions = stage(running(latest, ["vehicle_id"], ["back"], {"until": ("min", "timestamp")}, inclusive=False), "positions")
    left, found = stage(incidents, "incidents"), []
    for km in REACHES:
        near = sightings_near(left, positions, km, within_s, keep=("vehicle_id", "timestamp", "until"))
        own = left.select(F.col("id").alias("incident_record_id"), F.col("vehicle_id").alias("own"), F.col("timestamp").alias("at"))
        valid = (F.col("timestamp") <= F.col("at")) & (F.col("until").isNull() | (F.col("until") > F.col("at")))
        by_distance = Window.partitionBy("incident_record_id").orderBy("distance_km", "vehicle_id")
        ranked = stage(near.join(own, "incident_record_id").filter(valid & ~F.col("vehicle_id").eqNullSafe(F.col("own")))
                       .withColumn("rank", F.row_number().over(by_distance)).filter(F.col("rank") <= most)
                       .select("incident_record_id", "rank", "vehicle_id", "distance_km", (F.lit(0.0) - F.col("after_s")).alias("age_s")), "nearest")
        if km == REACHES[-1]:
            found.append(ranked)
            break
        settled = ranked.filter(F.col("rank") == most).select("incident_record_id")
        found.append(ranked.join(settled, "incident_record_id", "left_semi"))
        left = stage(left.join(settled, F.col("id") == F.col("incident_record_id"), "left_anti"), "incidents")
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)
