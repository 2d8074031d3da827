"""Per-vehicle reporting rhythm, sessions and speed checks; incident roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import unpack_latitude, unpack_longitude
from fleetlake.operators.ordered import running
from fleetlake.operators.quality import seconds_between


def distinct_ticks(vehicles: DataFrame) -> DataFrame:
    """Distinct (vehicle_id, timestamp) of vehicle records, both non-NULL."""
    return (vehicles.filter(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("vehicle_id", "timestamp").distinct())


def with_previous_tick(ticks: DataFrame) -> DataFrame:
    """Add ``prev``: the vehicle's previous distinct timestamp (NULL on its first)."""
    return running(ticks, ["vehicle_id"], ["timestamp"], {"prev": ("max", "timestamp")},
                   inclusive=False, ties="range")


def tick_gaps(vehicles: DataFrame, low_s: float = 30.0, high_s: float = 60.0) -> DataFrame:
    """Per vehicle: distinct ticks, smallest and largest gap between consecutive ticks, and
    gaps outside [low_s, high_s] seconds."""
    gaps = with_previous_tick(distinct_ticks(vehicles)).withColumn(
        "gap", seconds_between(F.col("timestamp"), F.col("prev")))
    return gaps.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("gap").alias("min_gap_s"), F.max("gap").alias("max_gap_s"),
        F.count(F.when((F.col("gap") < low_s) | (F.col("gap") > high_s), 1)).alias("off_gaps"))


def session_ticks(vehicles: DataFrame, gap_seconds: float = 600.0) -> DataFrame:
    """Each vehicle's distinct ticks with ``session_start``: a session ends at a silence longer
    than ``gap_seconds``.

    A tick starts a session when it is the vehicle's first or follows a silence; each tick's
    session start is the running maximum of start times.
    """
    starts = with_previous_tick(distinct_ticks(vehicles)).withColumn("start", F.when(
        F.col("prev").isNull()
        | (seconds_between(F.col("timestamp"), F.col("prev")) > gap_seconds), F.col("timestamp")))
    return (running(starts, ["vehicle_id"], ["timestamp"], {"session_start": ("max", "start")}, ties="range")
            .select("vehicle_id", "timestamp", "session_start"))


def sessions(vehicles: DataFrame, gap_seconds: float = 600.0) -> DataFrame:
    """Each vehicle's sessions (see :func:`session_ticks`): start, end and number of ticks."""
    return (session_ticks(vehicles, gap_seconds).groupBy("vehicle_id", "session_start")
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("readings"))
            .select("vehicle_id", "session_start", "session_end", "readings"))


def speed_outliers(vehicles: DataFrame, limit: float = 3.0) -> DataFrame:
    """Records whose speed is more than ``limit`` population deviations from their vehicle's
    mean speed, with the signed z-score.  Per-vehicle statistics are a partial aggregate
    joined back on vehicle_id (adaptive execution broadcasts or splits as sizes demand)."""
    v = vehicles.filter(F.col("vehicle_id").isNotNull() & F.col("speed").isNotNull()
                        & ~F.isnan("speed"))
    stats = v.groupBy("vehicle_id").agg(F.avg("speed").alias("mu"), F.stddev_pop("speed").alias("sd"))
    z = (F.col("speed") - F.col("mu")) / F.col("sd")
    return (v.join(stats, "vehicle_id").filter((F.col("sd") > 0) & (F.abs(z) > limit))
            .select("id", "vehicle_id", "speed", z.alias("z")))


def incident_cells(emergencies: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Incidents (type other than NULL and ``None``) per map cell of 1/cells_per_degree
    degrees: records and distinct vehicles."""
    lat, lon = unpack_latitude(F.col("location")), unpack_longitude(F.col("location"))
    e = (emergencies.filter(F.col("type").isNotNull() & (F.col("type") != "None"))
         .select("vehicle_id", lat.alias("lat"), lon.alias("lon"))
         .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return (e.groupBy(F.floor(F.col("lat") * cells_per_degree).cast("long").alias("cell_lat"),
                      F.floor(F.col("lon") * cells_per_degree).cast("long").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.countDistinct("vehicle_id").alias("vehicles")))


def resolution_times(emergencies: DataFrame) -> DataFrame:
    """Incidents reported Active and later Resolved: opened (earliest Active), resolved
    (earliest Resolved at or after it), the type of the opening record and minutes open."""
    e = emergencies.filter(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull()
                           & F.col("status").isNotNull())
    opened = (e.filter(F.col("status") == "Active").groupBy("incident_id")
              .agg(F.min(F.struct("timestamp", "id", "type")).alias("o")))
    resolved = (e.filter(F.col("status") == "Resolved").select("incident_id", "timestamp")
                .join(opened, "incident_id")
                .filter(F.col("timestamp") >= F.col("o.timestamp"))
                .groupBy("incident_id").agg(F.min("timestamp").alias("resolved"),
                                            F.first("o").alias("o")))
    return resolved.select(
        "incident_id", F.col("o.type").alias("type"), F.col("o.timestamp").alias("opened"),
        "resolved", (seconds_between(F.col("resolved"), F.col("o.timestamp")) / 60.0).alias("minutes_open"))
