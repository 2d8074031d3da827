"""Data-quality checks on the message log and the landed feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, WATERMARK_SECONDS, Feed
from fleetlake.functions.codec import object_keys, payload_text
from fleetlake.functions.ids import normal_id
from fleetlake.operators.ordered import running


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def null_profile(rows: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Per topic and feed column: landed rows and rows where the column is NULL.

    One grouped pass over rows decoded with every feed's columns (``decode_any``); the
    counts are then unpivoted to one row per topic and column, only for the topic's own
    columns.  NaN and empty text are values, not NULL.
    """
    names = sorted({c for f in feeds for c in f.columns})
    agg = rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in names])
    entries = []
    for c in names:
        owners = [f.topic for f in feeds if c in f.columns]
        entries.append(F.when(F.col("topic").isin(owners),
                              F.struct(F.lit(c).alias("column_name"),
                                       F.col(f"n_{c}").alias("null_rows"))))
    return (agg.select("topic", "total_rows", F.explode(F.array_compact(F.array(*entries))).alias("e"))
            .select("topic", F.col("e.column_name").alias("column_name"), "total_rows",
                    F.col("e.null_rows").alias("null_rows")))


def lateness(rows: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Per topic: log rows, rows without payload time, rows later than ``delay_seconds``,
    and the largest and mean lateness (broker time minus payload time) of dated rows."""
    late = seconds_between(F.col("log_time"), F.col("timestamp"))
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("undated"),
        F.count(F.when(late > delay_seconds, 1)).alias("late_rows"),
        F.max(late).alias("max_lateness_s"),
        F.avg(late).alias("mean_lateness_s"))


def repeated_deliveries(log: DataFrame) -> DataFrame:
    """Per topic: log rows, distinct keys, re-reads of one log entry (same partition and
    offset) and re-sends (same key and value at another position).

    Two map-side-combined aggregations: by log entry, then by (topic, key, value); values
    compare as bytes and NULL values as equal.
    """
    entries = (log.groupBy("topic", "partition", "offset")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("key").alias("key"),
                    F.first("value").alias("value")))
    per_topic = entries.groupBy("topic").agg(
        F.sum("copies").alias("messages"),
        F.countDistinct("key").alias("distinct_keys"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"))
    resent = (entries.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("positions"))
              .groupBy("topic").agg(F.sum(F.col("positions") - 1).alias("resent")))
    return (per_topic.join(resent, "topic", "left")
            .select("topic", F.col("messages").cast("long"), F.col("distinct_keys").cast("long"),
                    F.col("repeated_rows").cast("long"),
                    F.coalesce("resent", F.lit(0)).cast("long").alias("resent")))


def unknown_fields(log: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Per topic and top-level payload field that the topic's schema lacks: messages with it.

    Field names compare case-sensitively; payloads that are not one JSON object are skipped.
    """
    keys = object_keys(payload_text(F.col("value")))
    known = F.coalesce(*[F.when(F.col("topic") == f.topic,
                                F.array(*[F.lit(c) for c in f.columns])) for f in feeds])
    fields = F.array_except(F.array_distinct(keys), known)
    return (log.filter(F.col("topic").isin([f.topic for f in feeds]))
            .select("topic", F.explode(fields).alias("field"))
            .groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages")))


def late_arrivals(rows: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Rows whose payload time trails the newest payload time already seen on their topic
    (in broker time, partition, offset order) by more than ``delay_seconds``.

    The newest-so-far time is an exclusive running maximum per topic, computed in ranges of
    broker time so that each topic, however large, spreads over many tasks.
    """
    entries = (rows.filter(F.col("timestamp").isNotNull())
               .dropDuplicates(["topic", "partition", "offset"]))
    seen = running(entries, ["topic"], ["log_time", "partition", "offset"],
                   {"newest": ("max", "timestamp")}, inclusive=False)
    behind = seconds_between(F.col("newest"), F.col("timestamp"))
    return (seen.filter(behind > delay_seconds)
            .select("topic", "partition", "offset", "timestamp", behind.alias("behind_s")))


def out_of_order(rows: DataFrame) -> DataFrame:
    """Per topic: records considered, and records delivered after a record of the same
    vehicle with an earlier broker time and a later payload time."""
    entries = (rows.filter(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
               .dropDuplicates(["topic", "partition", "offset"]))
    seen = running(entries, ["topic", "vehicle_id"], ["log_time"],
                   {"newest": ("max", "timestamp")}, inclusive=False, ties="range")
    return seen.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("newest") > F.col("timestamp"), 1)).alias("out_of_order"))


def id_variants(rows: DataFrame) -> DataFrame:
    """Normal forms (trimmed of surrounding white space, lower case) written in more than
    one way: number of raw spellings and rows carrying any of them."""
    per_raw = (rows.filter(F.col("vehicle_id").isNotNull())
               .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("records")))
    return (per_raw.groupBy(normal_id(F.col("vehicle_id")).alias("normal_id"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("records").alias("records"))
            .filter(F.col("spellings") >= 2)
            .select("normal_id", "spellings", F.col("records").cast("long")))


def attribute_conflicts(vehicles: DataFrame) -> DataFrame:
    """Vehicles whose records disagree on (make, model, year, fuel_type), NULL a value."""
    variant = F.struct("make", "model", "year", "fuel_type")
    per_variant = (vehicles.filter(F.col("vehicle_id").isNotNull())
                   .groupBy("vehicle_id", variant.alias("v")).agg(F.count(F.lit(1)).alias("n")))
    return (per_variant.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"))
            .filter(F.col("variants") >= 2)
            .select("vehicle_id", "variants", F.col("records").cast("long")))


def behind_newest(rows: DataFrame, newest) -> DataFrame:
    """Add ``lateness_s``: seconds from each row's ``timestamp`` to ``newest`` (a scalar,
    such as the largest payload time of the whole feed); NULL where the time is NULL."""
    return rows.withColumn("lateness_s", seconds_between(F.lit(newest).cast("timestamp"),
                                                         F.col("timestamp")))
