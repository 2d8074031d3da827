"""Trips drawn with fewer points, and trips published without their vehicles."""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetlake.operators.adherence import km_from_route
from fleetlake.operators.movements import trip_ends
from fleetlake.operators.ordered import running
from fleetlake.session import stage

# Points between two kept ones that one task simplifies; longer stretches are split by Spark first.
STRETCH = 100_000


def _km_from_line(lat: np.ndarray, lon: np.ndarray, a: tuple[float, float], b: tuple[float, float]) -> np.ndarray:
    """Distance of points to the place nearest to them, in plain degrees, on the line from a to b."""
    d_lat, d_lon = b[0] - a[0], b[1] - a[1]
    length = d_lat * d_lat + d_lon * d_lon
    share = np.clip(((lat - a[0]) * d_lat + (lon - a[1]) * d_lon) / length, 0.0, 1.0) if length else np.zeros(len(lat))
    p1, p2 = np.radians(lat), np.radians(a[0] + share * d_lat)
    half = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(a[1] + share * d_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def needed_points(lat: np.ndarray, lon: np.ndarray, tolerance_km: float) -> np.ndarray:
    """Places of the points to keep, in order: both ends, and between neighbouring kept points the one
    farthest from their line while it is farther than the tolerance."""
    kept, open_lines = {0, len(lat) - 1}, [(0, len(lat) - 1)]
    while open_lines:
        first, last = open_lines.pop()
        if last - first < 2:
            continue
        km = _km_from_line(lat[first + 1:last], lon[first + 1:last], (lat[first], lon[first]), (lat[last], lon[last]))
        far = int(km.argmax())
        if km[far] > tolerance_km:
            middle = first + 1 + far
            kept.add(middle)
            open_lines += [(first, middle), (middle, last)]
    return np.array(sorted(kept))


def simplify(points: DataFrame, tolerance_km: float = 0.2, stretch: int = STRETCH) -> DataFrame:
    """The points needed to draw each trip so that no other point is farther than ``tolerance_km`` from
    the drawn line: ``vehicle_id, trip_start, id, timestamp, latitude, longitude``.

    ``points`` holds ``vehicle_id, session_start, id, timestamp, lat, lon``.  What lies between two
    kept points depends on nothing else.  So Spark splits stretches of more than ``stretch`` points
    at their farthest point, all at once, until each fits in one task.
    """
    trip, row = ["vehicle_id", "session_start"], ["id", "timestamp", "lat", "lon"]
    placed = stage(running(points.select(*trip, *row, F.lit(1).alias("one")), trip, ["timestamp", "id"], {"place": ("sum", "one")}).drop("one"), "tracks")
    here = F.struct("place", "timestamp", "lat", "lon")
    ends = (placed.groupBy(*trip).agg(F.min(here).alias("a"), F.max(here).alias("b"))
            .filter("b.timestamp > a.timestamp"))
    lined = placed.join(ends, trip)
    at_end = F.col("place").isin(F.col("a.place"), F.col("b.place"))
    kept, rest = [lined.filter(at_end).select(*trip, *row)], lined.filter(~at_end)
    tasks = []
    while True:
        rest = stage(rest.withColumn("from_place", F.col("a.place")), "tracks")
        long = F.col("b.place") - F.col("a.place") > stretch
        tasks.append(rest.filter(~long))
        rest = rest.filter(long)
        if rest.isEmpty():
            break
        km = km_from_route(*[F.col(c) for c in ("lat", "lon", "a.lat", "a.lon", "b.lat", "b.lon")])
        far = (rest.groupBy(*trip, "from_place").agg(F.max(F.struct(km.alias("km"), (-F.col("place")).alias("early"), here.alias("at"))).alias("far"))
               .filter(F.col("far.km") > tolerance_km).select(*trip, "from_place", F.col("far.at").alias("m")))
        split = stage(rest.join(far, [*trip, "from_place"]), "tracks")
        kept.append(split.filter("place = m.place").select(*trip, *row))
        before = F.col("place") < F.col("m.place")
        rest = split.filter("place <> m.place").select(
            *trip, *row, "place", F.when(before, F.col("a")).otherwise(F.col("m")).alias("a"), F.when(before, F.col("m")).otherwise(F.col("b")).alias("b"))

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        lat, lon = (np.concatenate([part[f"a_{c}"].iloc[:1], part[c], part[f"b_{c}"].iloc[:1]]) for c in ("lat", "lon"))
        return part.iloc[needed_points(lat, lon, tolerance_km)[1:-1] - 1][[*trip, *row]]
    inner = reduce(DataFrame.unionByName, tasks).select(*trip, *row, "place", "from_place", *[F.col(f"{e}.{c}").alias(f"{e}_{c}") for e in "ab" for c in ("lat", "lon")])
    kept.append(inner.groupBy(*trip, "from_place").applyInPandas(draw, kept[0].schema))
    return reduce(DataFrame.unionByName, kept).select("vehicle_id", F.col("session_start").alias("trip_start"), "id", "timestamp",
                                                      F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))


def unlinked(points: DataFrame, secret: str, radius_km: float = 1.0) -> DataFrame:
    """Trips without vehicles: ``trip, timestamp, latitude, longitude, speed`` of the points farther than
    ``radius_km`` from both ends of their trip.

    ``points`` holds ``vehicle_id, session_start, id, timestamp, lat, lon, speed``.  ``trip`` is a keyed
    digest of vehicle and start, which nobody without ``secret`` can compute.  It is made in Python,
    once per trip, because a secret inside a Spark expression shows in plans and event logs.  Rows
    are sorted by it.
    """
    if not secret or not secret.strip():
        raise ValueError("sharing trips needs a secret")
    key = secret.encode()

    @F.pandas_udf("string")
    def token(names: pd.Series) -> pd.Series:
        return names.map(lambda name: hmac.new(key, name.encode(), hashlib.sha256).hexdigest())
    name = F.concat_ws(" ", F.unix_micros("session_start").cast("string"), "vehicle_id")
    trips = stage(trip_ends(points).select("vehicle_id", "session_start", "start.at", F.col("end.at").alias("to"), token(name).alias("trip")), "trips")
    away = [haversine_km(F.col(f"{end}.lat"), F.col(f"{end}.lon"), F.col("lat"), F.col("lon")) > radius_km for end in ("at", "to")]
    return (points.join(trips, ["vehicle_id", "session_start"]).filter(away[0] & away[1])
            .select("trip", "timestamp", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "speed")
            .orderBy("trip", "timestamp", "latitude", "longitude", "speed"))
