"""Live views over the feed streams: windowed aggregates, first events, alerts and joins.

Each function takes decoded streaming DataFrames and returns a streaming DataFrame; the
stateful steps keep their per-key state in Spark's state store (checkpointed, partitioned
by key), so a hot key costs one state row, not one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import DESTINATION
from fleetlake.functions.geo import arrived_directional, arrived_quadrant, unpack_latitude, unpack_longitude
from fleetlake.functions.ids import normal_id
from fleetlake.operators.adherence import share_of_route, slot
from fleetlake.operators.decode import decode_any
from fleetlake.operators.movements import located
from fleetlake.operators.ordered import previous_row
from fleetlake.operators.records import no_nan
from fleetlake.operators.ticks import SOURCE_FIELDS, TICK_FEEDS, TICK_FIELDS, tick_picks


def _dated(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())


def hourly_speed(vehicles: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Per vehicle and UTC hour of payload time: readings, mean speed (NaN skipped) and top
    speed (NaN highest), updated as records arrive.

    Without ``allowed_lateness`` every record counts however late and window state is kept;
    with it, a watermark of that delay lets Spark drop a window's state once records that
    late can no longer arrive (and ignores records later than that).
    """
    v = _dated(vehicles)
    if allowed_lateness:
        v = v.withWatermark("timestamp", allowed_lateness)
    return (v.groupBy("vehicle_id", F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(no_nan("speed")).alias("mean_speed"),
                 F.max("speed").alias("max_speed"))
            .select("vehicle_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "mean_speed", "max_speed"))


def feed_rate(log: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Messages and payload bytes per topic and minute of arrival at the log (broker time).

    Broker time only grows within a log partition, and partitions catch up unevenly, so by
    default every message counts and a minute keeps its small state.  ``allowed_lateness``
    drops that state, and any message that comes later than it.
    """
    if allowed_lateness:
        log = log.withWatermark("timestamp", allowed_lateness)
    return (log.groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"))
            .select("topic", F.col("w.start").alias("minute"), "messages", "bytes"))


def first_arrivals(vehicles: DataFrame, dest_lat: float = DESTINATION[0],
                   dest_lon: float = DESTINATION[1]) -> DataFrame:
    """Per vehicle, its earliest record inside the destination's arrival region (ties by
    smallest id), updated as records arrive."""
    lat, lon = unpack_latitude(F.col("location")), unpack_longitude(F.col("location"))
    v = (_dated(vehicles).select("vehicle_id", "id", "timestamp", lat.alias("latitude"),
                                 lon.alias("longitude"))
         .filter(arrived_quadrant(F.col("latitude"), F.col("longitude"), dest_lat, dest_lon)))
    first = F.min(F.struct("timestamp", "id", "latitude", "longitude")).alias("f")
    return v.groupBy("vehicle_id").agg(first).select(
        "vehicle_id", F.col("f.id").alias("id"), F.col("f.timestamp").alias("arrived_at"),
        F.col("f.latitude").alias("latitude"), F.col("f.longitude").alias("longitude"))


def active_incidents(emergencies: DataFrame) -> DataFrame:
    """Per record id of an active incident (type other than NULL and ``None``): its first
    delivery to the log and the delay from event to log, in seconds.

    ``emergencies`` carries the broker time as ``log_time``.
    """
    e = emergencies.filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull()
                           & (F.col("status") == "Active") & F.col("type").isNotNull()
                           & (F.col("type") != "None"))
    first = F.min(F.struct("log_time", "incident_id", "vehicle_id", "type", "timestamp")).alias("f")
    delay = (F.unix_micros("f.log_time") - F.unix_micros("f.timestamp")) / F.lit(1_000_000.0)
    return e.groupBy("id").agg(first).select(
        "id", F.col("f.incident_id").alias("incident_id"), F.col("f.vehicle_id").alias("vehicle_id"),
        F.col("f.type").alias("type"), F.col("f.timestamp").alias("timestamp"),
        F.col("f.log_time").alias("received_at"), delay.alias("delay_s"))


def vehicle_weather_pairs(vehicles: DataFrame, weather: DataFrame,
                          within: str = "10 minutes") -> DataFrame:
    """Vehicle and weather records of the same vehicle and payload time whose deliveries
    reach the log at most ``within`` apart; each pair of record ids once.

    Both sides carry ``log_time`` with a watermark of ``within``, so the join keeps state
    only for deliveries that a future delivery could still match.
    """
    def side(df: DataFrame) -> DataFrame:
        return (df.filter(F.col("id").isNotNull() & F.col("vehicle_id").isNotNull()
                          & F.col("timestamp").isNotNull())
                .withWatermark("log_time", within))

    v, w = side(vehicles).alias("v"), side(weather).alias("w")
    cond = F.expr(f"v.vehicle_id = w.vehicle_id AND v.timestamp = w.timestamp AND "
                  f"w.log_time BETWEEN v.log_time - INTERVAL {within} AND v.log_time + INTERVAL {within}")
    pairs = v.join(w, cond).select(
        F.col("v.vehicle_id").alias("vehicle_id"), F.col("v.timestamp").alias("timestamp"),
        F.col("v.id").alias("vehicle_record_id"), F.col("w.id").alias("weather_record_id"),
        F.col("v.speed").alias("speed"), F.col("w.weather_condition").alias("weather_condition"))
    return pairs.dropDuplicates(["vehicle_record_id", "weather_record_id"])


def latest_by_key(stream: DataFrame, key: str, latest: list[str]) -> DataFrame:
    """Per ``key``: the row with the largest (timestamp, id) as struct ``latest`` (a late
    record never replaces a newer one), and the first and last timestamps."""
    s = stream.filter(F.col(key).isNotNull() & F.col("timestamp").isNotNull())
    return s.groupBy(key).agg(F.max(F.struct("timestamp", "id", *latest)).alias("latest"),
                              F.min("timestamp").alias("first_seen"),
                              F.max("timestamp").alias("last_seen"))


def distinct_ids(stream: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the number of distinct non-NULL record ids seen so far."""
    s = stream.filter(F.col(key).isNotNull() & F.col("timestamp").isNotNull()
                      & F.col("id").isNotNull())
    return s.select(key, "id").dropDuplicates([key, "id"]).groupBy(key).agg(
        F.count(F.lit(1)).alias("ids"))


def ticks(log: DataFrame) -> DataFrame:
    """The tick assembly kept current from the live log: per (vehicle_id, payload time), the
    smallest-id record of each feed, updated as records arrive.

    One decode of the five topics and one streaming aggregation keyed by tick, instead of a
    five-way stream-stream join; redelivered copies of a record carry the same id and
    payload, so they change nothing.
    """
    records = decode_any(log, list(SOURCE_FIELDS)).filter(F.col("id").isNotNull())
    picks = tick_picks(records)
    present = sum(F.col(f.kind).isNotNull().cast("int") for f in TICK_FEEDS)
    return picks.select("vehicle_id", "timestamp",
                        *[F.col(f"{f.kind}.{out}").alias(out) for f, out, _ in TICK_FIELDS],
                        present.cast("int").alias("feeds"))


def presence(log: DataFrame, silence_s: int = 600) -> DataFrame:
    """First and last arrival at the log per vehicle and stretch of ``silence_s`` seconds.

    No silence longer than that fits between two messages of one stretch, so these rows tell all
    silences, in whatever order messages are read.  ``vehicle_id`` is in normal form; messages that
    name no vehicle share one row per stretch, since they too show how late it is.
    """
    seen = decode_any(log, ["vehicle_id"], meta=("topic", "log_time"))
    return (seen.groupBy(normal_id(F.col("vehicle_id")).alias("vehicle_id"), slot("log_time", silence_s).alias("slot"))
            .agg(F.min("log_time").alias("first"), F.max("log_time").alias("last")))


def silences(present: DataFrame, silence_s: int = 600) -> DataFrame:
    """Alarms for vehicles that sent nothing for more than ``silence_s`` seconds, from the table that
    :func:`presence` keeps: open ones, with no ``resumed_at``, and closed ones.

    A message read later changes the table, and with it closes or withdraws the alarm.
    """
    now = present.agg(F.max("last").alias("now")).first()["now"]
    known = present.filter("vehicle_id is not null")
    pauses = previous_row(known, ["vehicle_id"], ["slot"], ["last"]).select(
        "vehicle_id", F.col("prev.last").alias("silent_since"), F.col("first").alias("resumed_at"))
    still = known.groupBy("vehicle_id").agg(F.max("last").alias("silent_since")).withColumn("resumed_at", F.lit(None).cast("timestamp"))
    alarm = F.timestamp_micros(F.unix_micros("silent_since") + silence_s * 1_000_000)
    return (pauses.unionByName(still).withColumn("alarm_at", alarm)
            .filter(F.coalesce("resumed_at", F.lit(now).cast("timestamp")) > F.col("alarm_at"))
            .select("vehicle_id", "silent_since", "alarm_at", "resumed_at"))


def journey_progress(vehicles: DataFrame, slots: DataFrame, within_s: int = 6 * 3600) -> DataFrame:
    """How far each journey has come, updated as its vehicle's records arrive.

    ``slots`` come from :func:`fleetlake.operators.adherence.journey_slots`.  The current record is the
    earliest that has arrived, else the latest, so a late record never sets a journey back.
    """
    plan = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    records = (located(_dated(vehicles).filter("id is not null").select("id", "vehicle_id", "timestamp", "location"))
               .withColumn("slot", slot("timestamp", within_s)))
    own = (records.join(slots.select("vehicle_id", "slot", "journey_id", "start_time", "begins", "ends", *plan), ["vehicle_id", "slot"])
           .filter("timestamp >= begins and timestamp < ends"))
    record, there = F.struct("timestamp", "id", "lat", "lon"), arrived_directional(*map(F.col, ["lat", "lon", *plan]))
    current = own.groupBy("journey_id", "start_time", *plan).agg(F.min(F.when(there, record)).alias("there"), F.max(record).alias("latest")).select(
        "journey_id", "start_time", *plan, F.col("there").isNotNull().alias("arrived"), F.coalesce("there", "latest").alias("now"))
    share = F.when(F.col("arrived"), 1.0).otherwise(share_of_route(F.col("now.lat"), F.col("now.lon"), *map(F.col, plan)))
    taken = (F.unix_micros("now.timestamp") - F.unix_micros("start_time")) / 1e6
    return current.withColumn("progress", share).select(
        "journey_id", "now.id", F.col("now.timestamp").alias("seen_at"), F.col("now.lat").alias("latitude"), F.col("now.lon").alias("longitude"),
        "arrived", "progress", F.when(F.col("progress") > 0, taken * (1 - F.col("progress")) / F.col("progress")).alias("remaining_s"))
