"""Coordinates: location pairs, arrival regions and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def pack_location(lat: Column, lon: Column) -> Column:
    """``array(lat, lon)``: a location pair, latitude first; NULL elements are kept."""
    return F.array(lat.cast("double"), lon.cast("double"))


def location_json(lat: Column, lon: Column) -> Column:
    """The pair as JSON array text, as it lands in the ``location`` column."""
    return F.to_json(pack_location(lat, lon))


def unpack_location(location: Column) -> Column:
    """Landed location text back to ``array<double>``; NULL when it is no array of numbers."""
    return F.from_json(location, "array<double>")


def _coordinate(location: Column, place: int) -> Column:
    """An element of the landed pair that is a number, whatever the other elements are."""
    element = F.try_variant_get(F.try_parse_json(location), f"$[{place}]", "variant")
    number = F.when(F.schema_of_variant(element).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                    F.try_variant_get(element, "$", "double"))
    # Nearly all pairs hold numbers only and take the first, cheap way.
    return F.coalesce(F.get(unpack_location(location), place), number)


def unpack_latitude(location: Column) -> Column:
    """First element of the landed location pair, NULL when it is absent or no number."""
    return _coordinate(location, 0)


def unpack_longitude(location: Column) -> Column:
    """Second element of the landed location pair, NULL when it is absent or no number."""
    return _coordinate(location, 1)


def arrived_quadrant(lat: Column, lon: Column, dest_lat: float | Column,
                     dest_lon: float | Column) -> Column:
    """True at or north of the destination latitude and at or west of its longitude.

    It tests a quadrant, not a distance; both bounds are inclusive and a NULL coordinate
    never arrives.
    """
    return F.coalesce((lat >= dest_lat) & (lon <= dest_lon), F.lit(False))


def arrived_directional(lat: Column, lon: Column, origin_lat: Column, origin_lon: Column,
                        dest_lat: Column, dest_lon: Column) -> Column:
    """True when the position is at or past the destination in the direction of travel.

    Each axis where destination and origin differ must be reached (``>=`` when travelling
    towards larger values, ``<=`` otherwise); an axis where they are equal is ignored, so a
    route whose destination is its origin has arrived everywhere.  NULLs never arrive.
    """
    def axis(pos: Column, start: Column, end: Column) -> Column:
        return (F.when(end > start, pos >= end)
                .when(end < start, pos <= end)
                .when(end == start, F.lit(True)))

    return F.coalesce(axis(lat, origin_lat, dest_lat) & axis(lon, origin_lon, dest_lon),
                      F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    to_rad = math.pi / 180.0
    p1, p2 = lat1 * to_rad, lat2 * to_rad
    dp = (lat2 - lat1) * to_rad
    dl = (lon2 - lon1) * to_rad
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
