"""Planned journeys compared with what their vehicles reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import arrived_directional, haversine_km
from fleetlake.operators.ordered import running
from fleetlake.session import stage


def share_of_route(lat: Column, lon: Column, origin_lat: Column, origin_lon: Column, dest_lat: Column, dest_lon: Column) -> Column:
    """How far along the straight line from origin to destination its point nearest to a position lies,
    in plain degrees: 0 at the origin, 1 at the destination."""
    d_lat, d_lon = dest_lat - origin_lat, dest_lon - origin_lon
    along = F.try_divide((lat - origin_lat) * d_lat + (lon - origin_lon) * d_lon, d_lat * d_lat + d_lon * d_lon)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))


def km_from_route(lat: Column, lon: Column, origin_lat: Column, origin_lon: Column, dest_lat: Column, dest_lon: Column) -> Column:
    """Distance to the nearest point, in plain degrees, of the straight line from origin to destination."""
    share = share_of_route(lat, lon, origin_lat, origin_lon, dest_lat, dest_lon)
    return haversine_km(lat, lon, origin_lat + share * (dest_lat - origin_lat), origin_lon + share * (dest_lon - origin_lon))


def journeys_of(journeys: DataFrame, records: DataFrame, within_s: int) -> DataFrame:
    """``journey_id, timestamp, lat, lon`` of the records that belong to a journey: their vehicle's
    latest at or before them (of equal starts, the largest id), if at most ``within_s`` earlier.

    Starts and records are one series per vehicle, and the latest start so far is a running
    maximum, which splits a vehicle with very many records into ranges.
    """
    start = F.struct(F.col("start_time").alias("at"), "journey_id")
    none = F.lit(None)
    starts = journeys.select("vehicle_id", F.col("start_time").alias("timestamp"), F.lit(0).alias("kind"),
                             F.col("journey_id").cast("string").alias("id"), start.alias("start"),
                             none.cast("double").alias("lat"), none.cast("double").alias("lon"))
    reports = records.select("vehicle_id", "timestamp", F.lit(1).alias("kind"), "id",
                             none.cast(starts.schema["start"].dataType).alias("start"), "lat", "lon")
    series = starts.unionByName(reports).filter("vehicle_id is not null and timestamp is not null")
    latest = running(series, ["vehicle_id"], ["timestamp", "kind", "id"], {"latest": ("max", "start")})
    soon = F.unix_micros("timestamp") - F.unix_micros("latest.at") <= within_s * 1_000_000
    return latest.filter((F.col("kind") == 1) & soon).select("latest.journey_id", "timestamp", "lat", "lon")


def adherence(journeys: DataFrame, records: DataFrame, within_s: int = 6 * 3600) -> DataFrame:
    """One row per journey: its records, when it set off and arrived, and how far it strayed from its
    route before it arrived.

    ``records`` holds ``id, vehicle_id, timestamp, lat, lon``; a record that lacks a coordinate counts,
    but neither arrives nor strays.
    """
    plan = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    place = [F.col("lat"), F.col("lon"), *map(F.col, plan)]
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    own = stage(journeys_of(journeys, records, within_s).join(journeys.select("journey_id", *plan), "journey_id")
                .select("journey_id", "timestamp", (known & arrived_directional(*place)).alias("arrived"),
                        F.when(known, km_from_route(*place)).alias("km")), "adherence")
    totals = own.groupBy("journey_id").agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"),
                                           F.min(F.when(F.col("arrived"), F.col("timestamp"))).alias("arrived_at"))
    totals = stage(totals, "adherence")
    before = F.col("arrived_at").isNull() | (F.col("timestamp") < F.col("arrived_at"))
    strayed = own.join(totals.select("journey_id", "arrived_at"), "journey_id").filter(before).groupBy("journey_id").agg(F.max("km").alias("off_route_km"))
    return (journeys.select("journey_id").join(totals, "journey_id", "left").join(strayed, "journey_id", "left")
            .select("journey_id", F.coalesce("records", F.lit(0)).alias("records"), "first_time", "arrived_at", "off_route_km"))


def journey_slots(journeys: DataFrame, within_s: int = 6 * 3600) -> DataFrame:
    """``journeys`` with the time in which a record of their vehicle belongs to them, ``begins`` to
    ``ends`` (exclusive), one row per ``slot`` of ``within_s`` seconds that it touches.

    A record then finds its journey by vehicle and slot, which also works on a stream.  Of journeys
    that start together, only the one with the largest id has records.
    """
    later = journeys.filter("vehicle_id is not null and start_time is not null").groupBy("vehicle_id", "start_time").agg(
        F.max("journey_id").alias("journey_id"))
    reverse = later.withColumn("back", -F.unix_micros("start_time"))
    following = running(reverse, ["vehicle_id"], ["back"], {"following": ("min", "start_time")}, inclusive=False)
    limit = F.timestamp_micros(F.unix_micros("start_time") + within_s * 1_000_000 + 1)
    spans = following.select("journey_id", F.col("start_time").alias("begins"), F.least("following", limit).alias("ends"))
    return (journeys.join(spans, "journey_id")
            .withColumn("slot", F.explode(F.sequence(slot("begins", within_s), slot("ends", within_s)))))


def slot(time: str, seconds: int) -> Column:
    """The stretch of ``seconds`` that a time lies in, counted from 1970."""
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000)).cast("long")
