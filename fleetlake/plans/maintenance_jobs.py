"""Jobs that keep a landed lake going: live ingest into lasting tables, publishing readings, erasure,
and repair of quarantined messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import FEEDS, Feed
from fleetlake.functions.ids import normal_id
from fleetlake.operators.decode import classify_all
from fleetlake.operators.messages import reading_messages
from fleetlake.operators.repair import repaired_payload
from fleetlake.operators.trips import readings_until_arrival
from fleetlake.plans.lake_jobs import QUARANTINE, land_all, land_or_quarantine
from fleetlake.plans.tables import message_log, prepare, table
from fleetlake.session import run_folder
from fleetlake.sources.lake import Lake, new_database, read_feed, register, remove_replaced, rewrite
from fleetlake.sources.message_log import FileLog, MessageLog, publish
from fleetlake.streaming.ingest import ingest
from fleetlake.streaming.runs import drain


def live_ingest(spark: SparkSession, log: MessageLog, root: str, kinds: Sequence[str] = tuple(f.kind for f in FEEDS),
                trigger: dict | None = None, database: str | None = None) -> list[str]:
    """Land the feeds named by ``kinds`` under ``root`` and register them in the session's catalog.

    Blocks until the feeds end.  Calling it again resumes where it stopped.  An unknown feed or an
    empty root fails before anything lands.  Returns the names of the tables.
    """
    by_kind = {f.kind: f for f in FEEDS}
    unknown = sorted(set(kinds) - by_kind.keys())
    if unknown:
        raise ValueError(f"unknown feeds {unknown}; choose from {sorted(by_kind)}")
    lake, feeds = Lake(root), [by_kind[k] for k in kinds]
    register(spark, lake, feeds, database)  # readers find the tables while the feeds run
    ingest(spark, log, lake, feeds, trigger=trigger)
    return register(spark, lake, feeds, database)


def live_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run live ingest until it has caught up; rows and newest time of each table, as a session that
    shares only storage and catalog reads them by name."""
    prepare(spark)
    names = live_ingest(spark, message_log(tables_dir), run_folder(spark, "live-lake"), trigger={"availableNow": True},
                        database=new_database(spark))
    later = spark.newSession()
    prepare(later)
    parts = [later.table(n).agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("last_time"))
             .select(F.lit(n.split(".")[-1]).alias("table_name"), "rows", "last_time") for n in names]
    return reduce(DataFrame.unionByName, parts)


def publish_readings(readings: DataFrame, log: MessageLog) -> None:
    """Publish five messages for each distinct reading before its vehicle's first arrival.  A failed
    delivery fails the call.  Publishing again repeats the same record ids."""
    publish(reading_messages(readings_until_arrival(readings)), log)


def readings_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the readings to a message log and land them: distinct records per vehicle and topic,
    with their first and last time.  Repeated deliveries change nothing."""
    prepare(spark)
    folder = run_folder(spark, "readings-to-lake")
    log = FileLog(f"{folder}/log")
    publish_readings(table(spark, tables_dir, "readings"), log)
    names = live_ingest(spark, log, f"{folder}/lake", trigger={"availableNow": True}, database=new_database(spark))
    rows = reduce(DataFrame.unionByName, [spark.table(n).select("vehicle_id", F.lit(n.split(".")[-1]).alias("topic"), "id", "timestamp") for n in names])
    return (rows.groupBy("vehicle_id", "topic", "id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            .groupBy("vehicle_id", "topic").agg(F.count("id").alias("records"), F.min("first").alias("first_time"), F.max("last").alias("last_time")))


def erase(spark: SparkSession, lake: Lake, vehicles: Sequence[str], feeds: Sequence[Feed] = FEEDS,
          database: str | None = None) -> list[str]:
    """Erase every landed row of ``vehicles`` from the feeds, whatever the letter case and outer white
    space of their ids, and show it to readers of each table in one step.

    Files with erased rows are removed if this process landed them; the others are returned for
    their owner to remove.  The feeds may go on landing, and never read erased messages again.
    """
    gone = reduce(Column.__or__, [normal_id(F.col("vehicle_id")) == normal_id(F.lit(v)) for v in vehicles], F.lit(False))
    left = []
    for feed in feeds:
        rewrite(spark, lake, feed, keep=~F.coalesce(gone, F.lit(False)))
        register(spark, lake, [feed], database)
        left += remove_replaced(spark, lake, feed)
    return left


def erase_vehicles(spark: SparkSession, tables_dir: str, vehicles: Sequence[str] = ("vh-default",)) -> DataFrame:
    """Land all feeds, erase the vehicles from them, and count the rows erased and kept per topic."""
    lake, database = land_all(spark, tables_dir, "erase-vehicles"), new_database(spark)
    register(spark, lake, database=database)
    before = [read_feed(spark, lake, f).count() for f in FEEDS]
    left = erase(spark, lake, vehicles, database=database)
    if left:
        raise RuntimeError(f"files with erased rows are left: {left[:3]}")
    parts = [spark.table(f"{database}.{f.topic}").agg(F.count(F.lit(1)).alias("kept_rows"))
             .select(F.lit(f.topic).alias("topic"), (F.lit(n) - F.col("kept_rows")).alias("erased_rows"), "kept_rows")
             for f, n in zip(FEEDS, before)]
    return reduce(DataFrame.unionByName, parts)


def repair_quarantine(spark: SparkSession, lake: Lake, database: str) -> DataFrame:
    """Examine the quarantined messages that no earlier run has, and land those that can be repaired.

    A stream reads the quarantine and appends each message with its verdict and, where it was
    repaired, its record to ``repairs``, once however often this runs.  In ``database``, each feed's
    table holds what landed at first and the repaired records, and ``quarantine`` what is left.
    Returns all verdicts.
    """
    held = spark.readStream.schema(QUARANTINE).parquet(f"{lake.base}/quarantine")
    again = classify_all(held.withColumns({"value": repaired_payload(F.col("payload")).cast("binary"), "held_payload": F.col("payload"),
                                           "held_reason": F.col("reason")}), keep=("held_payload", "held_reason"))
    verdicts = drain(again, f"{lake.base}/repairs", f"{lake.base}/checkpoints/repairs")
    repairs = _table(spark, f"{database}.repairs", f"{lake.base}/repairs", verdicts.schema)
    for feed in FEEDS:
        landed = _table(spark, f"{database}.{feed.topic}_landed", lake.data(feed.topic), feed.schema)
        columns = ", ".join(feed.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{feed.topic} AS SELECT {columns} FROM {landed} UNION ALL "
                  f"SELECT {', '.join(f'{feed.kind}.{c}' for c in feed.columns)} FROM {repairs} WHERE topic = '{feed.topic}' AND reason IS NULL")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.quarantine AS SELECT topic, partition, offset, held_payload AS payload, held_reason AS reason "
              f"FROM {repairs} WHERE reason IS NOT NULL")
    return verdicts


def _table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> str:
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    spark.catalog.refreshTable(name)
    return name


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair what can be recovered of the quarantined messages, land it and leave the others there;
    one row per quarantined message with its first reason, whether it was repaired, and its id."""
    lake = land_or_quarantine(spark, tables_dir)
    verdicts = repair_quarantine(spark, lake, new_database(spark))
    repaired = F.col("reason").isNull()
    return verdicts.select("topic", "partition", "offset", F.col("held_reason").alias("reason"), repaired.alias("repaired"),
                           F.when(repaired, F.coalesce(*[F.col(f"{f.kind}.id") for f in FEEDS])).alias("id"))
