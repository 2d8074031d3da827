"""Journeys: event times, dead reckoning, arrival and the cut at arrival.

Journeys are planned in ``journeys`` (origin, destination, start time, step count) and
driven in ``journey_steps`` (per-step whole-second gaps and coordinate changes).  Running
totals use :mod:`fleetlake.operators.ordered`, so a very long journey (or one key holding a
large share of the steps) is spread over many tasks.  Cuts at arrival are a per-key
aggregate (the first arrived position) joined back, never a window over a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import DESTINATION
from fleetlake.functions.geo import arrived_directional, arrived_quadrant, haversine_km
from fleetlake.functions.routes import route_step
from fleetlake.operators.ordered import previous_row, running


# Changes of position in degrees, to 20 places.
DEGREES = "decimal(30,20)"


def distinct_steps(steps: DataFrame) -> DataFrame:
    """One row per (journey_id, seq): repeated step rows are copies and count once."""
    return steps.dropDuplicates(["journey_id", "seq"])


def _add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * F.lit(1_000_000))


def reconstruct(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Every distinct step of a known journey with its event time and position.

    ``event_time`` is the journey's start plus the running total of ``gap_s`` (current step
    included); ``latitude`` and ``longitude`` are the origin plus the running totals of
    ``d_lat`` and ``d_lon``.  NULL gaps and changes count as 0.  Changes are summed as decimals,
    so positions never depend on how the rows were spread over tasks.  Also returns ``elapsed_s``
    and the journey's plan columns, and ``arrived`` (at or past the destination in the
    direction of travel on every axis that moves).
    """
    plan = journeys.select("journey_id", "start_time", "origin_lat", "origin_lon",
                           "dest_lat", "dest_lon")
    s = (distinct_steps(steps)
         .join(plan.select("journey_id"), "journey_id", "left_semi")
         .select("journey_id", "seq",
                 F.coalesce("gap_s", F.lit(0)).cast("long").alias("gap_s"),
                 *[F.coalesce(F.col(c).try_cast(DEGREES), F.lit(0).cast(DEGREES)).alias(c) for c in ("d_lat", "d_lon")]))
    totals = running(s, ["journey_id"], ["seq"], {
        "elapsed_s": ("sum", "gap_s"), "sum_lat": ("sum", "d_lat"), "sum_lon": ("sum", "d_lon")})
    out = totals.join(plan, "journey_id", "inner")
    lat = (F.col("origin_lat") + F.col("sum_lat").cast("double")).alias("latitude")
    lon = (F.col("origin_lon") + F.col("sum_lon").cast("double")).alias("longitude")
    out = out.select("journey_id", "seq", "elapsed_s",
                     _add_seconds(F.col("start_time"), F.col("elapsed_s")).alias("event_time"),
                     lat, lon, "start_time", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    return out.withColumn("arrived", arrived_directional(
        F.col("latitude"), F.col("longitude"), F.col("origin_lat"), F.col("origin_lon"),
        F.col("dest_lat"), F.col("dest_lon")))


def first_arrivals(flagged: DataFrame, key: str, order: list[str], arrived: str = "arrived",
                   carry: list[str] | None = None) -> DataFrame:
    """Per key, the smallest ``order`` among rows where ``arrived`` holds (as ``first``, a
    struct of the order columns and ``carry``).  A map-side partial aggregate, so a hot key
    costs no more than any other."""
    fields = [*order, *(carry or [])]
    return (flagged.filter(F.col(arrived))
            .groupBy(key).agg(F.min(F.struct(*fields)).alias("first")))


def cut_at_arrival(flagged: DataFrame, key: str, order: list[str],
                   arrived: str = "arrived") -> DataFrame:
    """Rows strictly before their key's first arrived row, in the order of ``order``;
    keys that never arrive keep all rows, keys arriving on their first row keep none."""
    firsts = first_arrivals(flagged, key, order, arrived)
    joined = flagged.join(firsts, key, "left")
    before = F.struct(*order) < F.col("first")
    return joined.filter(F.col("first").isNull() | before).drop("first")


def trips_until_arrival(journeys: DataFrame, steps: DataFrame,
                        rec: DataFrame | None = None) -> DataFrame:
    """Reconstructed steps kept strictly before each journey's first arrival.

    ``rec`` may pass in :func:`reconstruct`'s result already computed (for example written
    once and re-read), since the cut reads it twice: for the first arrivals and for the rows.
    """
    rec = rec if rec is not None else reconstruct(journeys, steps)
    return cut_at_arrival(rec, "journey_id", ["seq"])


def summarize(journeys: DataFrame, steps: DataFrame, rec: DataFrame | None = None) -> DataFrame:
    """One row per journey: steps before arrival, whether and when it arrived, how long the
    kept part took and its last position (the origin when nothing is kept).  ``rec`` as in
    :func:`trips_until_arrival`."""
    rec = rec if rec is not None else reconstruct(journeys, steps)
    firsts = first_arrivals(rec, "journey_id", ["seq"], carry=["event_time"])
    kept = (rec.join(firsts, "journey_id", "left")
            .filter(F.col("first").isNull() | (F.col("seq") < F.col("first.seq"))))
    last = (kept.groupBy("journey_id")
            .agg(F.count(F.lit(1)).alias("kept_steps"),
                 F.max(F.struct("seq", "elapsed_s", "latitude", "longitude")).alias("last")))
    return (journeys.select("journey_id", "origin_lat", "origin_lon")
            .join(firsts, "journey_id", "left")
            .join(last, "journey_id", "left")
            .select("journey_id",
                    F.coalesce("kept_steps", F.lit(0)).cast("long").alias("kept_steps"),
                    F.col("first").isNotNull().alias("arrived"),
                    F.col("first.seq").alias("arrival_seq"),
                    F.col("first.event_time").alias("arrival_time"),
                    F.coalesce("last.elapsed_s", F.lit(0)).cast("long").alias("duration_s"),
                    F.coalesce("last.latitude", "origin_lat").alias("last_lat"),
                    F.coalesce("last.longitude", "origin_lon").alias("last_lon")))


def path_lengths(journeys: DataFrame, steps: DataFrame, rec: DataFrame | None = None) -> DataFrame:
    """Per journey, the great-circle length of the path origin -> kept steps in seq order.

    ``rec`` as in :func:`trips_until_arrival`.
    """
    kept = trips_until_arrival(journeys, steps, rec).select(
        "journey_id", "seq", "latitude", "longitude", "origin_lat", "origin_lon")
    legs = previous_row(kept, ["journey_id"], ["seq"], ["latitude", "longitude"]).select(
        "journey_id",
        haversine_km(F.coalesce("prev.latitude", "origin_lat"), F.coalesce("prev.longitude", "origin_lon"),
                     F.col("latitude"), F.col("longitude")).alias("km"))
    per = legs.groupBy("journey_id").agg(F.count(F.lit(1)).alias("legs"), F.sum("km").alias("km"))
    return (journeys.select("journey_id").join(per, "journey_id", "left")
            .select("journey_id", F.coalesce("legs", F.lit(0)).cast("long").alias("legs"),
                    F.coalesce("km", F.lit(0.0)).alias("distance_km")))


def route_steps(journeys: DataFrame) -> DataFrame:
    """Per journey, the equal per-step change from origin to destination."""
    return journeys.select(
        "journey_id",
        route_step(F.col("origin_lat"), F.col("dest_lat"), F.col("steps")).alias("step_lat"),
        route_step(F.col("origin_lon"), F.col("dest_lon"), F.col("steps")).alias("step_lon"))


def plan_problems(journeys: DataFrame) -> DataFrame:
    """One row per journey and problem: missing_steps, bad_steps, same_point, flat_axis."""
    same_lat = F.col("dest_lat") == F.col("origin_lat")
    same_lon = F.col("dest_lon") == F.col("origin_lon")
    problems = F.array(
        F.when(F.col("steps").isNull(), F.lit("missing_steps")),
        F.when(F.col("steps") <= 0, F.lit("bad_steps")),
        F.when(same_lat & same_lon, F.lit("same_point")),
        F.when(same_lat != same_lon, F.lit("flat_axis")))
    return (journeys.select("journey_id", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull()))


def step_audit(steps: DataFrame) -> DataFrame:
    """Per journey: rows, distinct steps, repeats, largest seq, missing step numbers from 1
    to the largest, and NULL values among the distinct steps' gap and coordinate changes.

    Two map-side-combined aggregations: per (journey, seq), then per journey.
    """
    per_step = (steps.groupBy("journey_id", "seq")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first("gap_s").alias("gap_s"), F.first("d_lat").alias("d_lat"),
                     F.first("d_lon").alias("d_lon")))
    nulls = (F.col("gap_s").isNull().cast("int") + F.col("d_lat").isNull().cast("int")
             + F.col("d_lon").isNull().cast("int"))
    per = (per_step.groupBy("journey_id")
           .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_steps"),
                F.max("seq").alias("max_seq"),
                F.count(F.when(F.col("seq") >= 1, 1)).alias("in_span"),
                F.sum(nulls).alias("null_values")))
    return per.select(
        "journey_id", F.col("rows").cast("long"), F.col("distinct_steps").cast("long"),
        (F.col("rows") - F.col("distinct_steps")).cast("long").alias("repeated_rows"),
        F.col("max_seq").cast("int"),
        (F.greatest(F.col("max_seq"), F.lit(0)) - F.col("in_span")).cast("long").alias("missing_seqs"),
        F.col("null_values").cast("long"))


# --- wide readings ----------------------------------------------------------------------

def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id: repeated reading rows are copies and count once."""
    return readings.dropDuplicates(["reading_id"])


def in_arrival_region(readings: DataFrame, dest_lat: float = DESTINATION[0],
                      dest_lon: float = DESTINATION[1]) -> DataFrame:
    """Readings at or north of the destination latitude and at or west of its longitude."""
    return readings.filter(arrived_quadrant(F.col("latitude"), F.col("longitude"),
                                            dest_lat, dest_lon))


def readings_until_arrival(readings: DataFrame, dest_lat: float = DESTINATION[0],
                           dest_lon: float = DESTINATION[1]) -> DataFrame:
    """Distinct readings of each vehicle strictly before its first reading in the arrival
    region, in the order of (seq, reading_id)."""
    flagged = distinct_readings(readings).withColumn(
        "_arrived", arrived_quadrant(F.col("latitude"), F.col("longitude"), dest_lat, dest_lon))
    return cut_at_arrival(flagged, "vehicle_id", ["seq", "reading_id"], "_arrived").drop("_arrived")


def match_records_to_steps(steps: DataFrame, records: DataFrame, within_s: float = 60.0) -> DataFrame:
    """As-of join: each vehicle record to its vehicle's latest journey step at or before it.

    ``steps`` holds ``vehicle_id``, ``journey_id``, ``seq``, ``event_time``, ``latitude``,
    ``longitude``; ``records`` holds ``vehicle_id``, ``id``, ``timestamp``, ``lat``, ``lon``.
    Steps and records are one union ordered by time per vehicle (steps first at equal
    times); the latest step so far is a running maximum, which splits a hot vehicle into
    time ranges.  A record is kept when its step lies at most ``within_s`` seconds before it;
    the output gives the gap and the great-circle distance between the reported and the
    reconstructed position.
    """
    step_rows = steps.select("vehicle_id", F.col("event_time").alias("t"), F.lit(0).alias("kind"),
                             F.concat_ws(":", "journey_id", "seq").alias("uid"),
                             F.struct("event_time", "journey_id", "seq").alias("step"),
                             F.lit(None).cast("string").alias("id"))
    rec_rows = records.select("vehicle_id", F.col("timestamp").alias("t"), F.lit(1).alias("kind"),
                              F.col("id").alias("uid"), F.lit(None).alias("step"), "id")
    rec_rows = rec_rows.withColumn("step", F.col("step").cast(step_rows.schema["step"].dataType))
    both = step_rows.unionByName(rec_rows).filter(F.col("vehicle_id").isNotNull() & F.col("t").isNotNull())
    latest = running(both, ["vehicle_id"], ["t", "kind", "uid"], {"last": ("max", "step")})
    matched = (latest.filter((F.col("kind") == 1) & F.col("last").isNotNull())
               .select("vehicle_id", "id", F.col("t").alias("timestamp"),
                       F.col("last.journey_id").alias("journey_id"), F.col("last.seq").alias("seq"),
                       F.col("last.event_time").alias("event_time"))
               .withColumn("gap_s", (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6)
               .filter(F.col("gap_s") <= within_s))
    positions = steps.select("journey_id", "seq", "latitude", "longitude")
    reported = records.select("id", "lat", "lon")
    return (matched.join(positions, ["journey_id", "seq"]).join(reported, "id")
            .select("vehicle_id", "id", "timestamp", "journey_id", "seq", "event_time", "gap_s",
                    haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
                    .alias("distance_km")))
