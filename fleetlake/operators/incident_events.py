"""Incident reports that describe the same event."""

from __future__ import annotations

from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetlake.operators.components import connected_components
from fleetlake.session import stage


def _cube(axis: str, side_km: float) -> Column:
    return F.floor(F.col(axis) / side_km).cast("long")


def _positions(reports: DataFrame, span_us: int) -> DataFrame:
    """Places as points in space, in kilometres, so that cubes work alike at every latitude."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return reports.select(
        "id", "type", "incident_id", "lat", "lon", F.unix_micros("timestamp").alias("t"),
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_KM).alias("z")).withColumn("span", F.floor(F.col("t") / span_us).cast("long"))


def same_events(reports: DataFrame, within_km: float = 2.0, within_s: int = 600) -> DataFrame:
    """``id, event_id, reports`` for every row of ``reports(id, type, incident_id, timestamp, lat, lon)``.

    Two reports are linked when they have the same non-NULL ``incident_id``, or the same type, times
    at most ``within_s`` apart and places at most ``within_km`` apart.  Reports joined by links are
    one event, named after its smallest id.  Ids are unique; no other column than ``incident_id`` is NULL.

    Reports in one cube of space and time that is small enough for all of them to be linked become
    one node without comparing pairs, so a crowded place costs no more than its reports.  Only
    different nodes are compared, with those in the cubes around them.
    """
    span = within_s * 1_000_000
    small = within_km / sqrt(3) * 0.999
    cube = [_cube(a, small).alias(f"small_{a}") for a in "xyz"]
    placed = _positions(reports, span).select("*", *cube)
    nodes = placed.groupBy("type", "span", "small_x", "small_y", "small_z").agg(F.min("id").alias("node"))
    placed = stage(placed.join(nodes, ["type", "span", "small_x", "small_y", "small_z"]), "reports")

    wide = within_km * 1.001
    points = placed.select("node", "type", "lat", "lon", "t", "span", "x", "y", "z").distinct()
    here = points.select("*", *[_cube(a, wide).alias(f"at_{a}") for a in "xyz"])
    around = points
    for axis in "xyz":  # the one or two neighbours that a point's surroundings reach into
        low, high = (F.floor((F.col(axis) + d * within_km) / wide).cast("long") for d in (-1, 1))
        around = around.withColumn(f"at_{axis}", F.explode(F.sequence(low, high)))
    around = around.withColumn("at_span", F.explode(F.array("span", F.col("span") + 1)))
    a, b = around.alias("a"), here.alias("b")
    same = reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("type", "at_x", "at_y", "at_z")])
    near = (a.join(b, same & (F.col("a.at_span") == F.col("b.span")) & (F.col("a.node") != F.col("b.node"))
                   & (F.abs(F.col("b.t") - F.col("a.t")) <= span)
                   & (haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) <= within_km))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())

    first = placed.filter("incident_id is not null").groupBy("incident_id").agg(F.min("node").alias("b"))
    again = placed.join(first, "incident_id").select(F.col("node").alias("a"), "b").distinct()
    found = connected_components(near.union(again)).withColumnRenamed("node", "member")
    named = placed.join(found, F.col("node") == F.col("member"), "left").select("id", F.coalesce("component", "node").alias("event_id"))
    named = stage(named, "events")
    return named.join(named.groupBy("event_id").agg(F.count(F.lit(1)).alias("reports")), "event_id").select("id", "event_id", "reports")
