"""Tables of a landed lake: registration, rewriting while a feed goes on, and the file log's offsets."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import VEHICLE
from fleetlake.plans import lake_jobs
from fleetlake.plans.tables import message_log
from fleetlake.sources import message_log as logs
from fleetlake.sources.lake import Lake, new_database, read_feed, register, remove_replaced, replace_table, rewrite
from fleetlake.sources.message_log import FileLog, publish, read_log
from fleetlake.streaming.ingest import catch_up


def halves(spark, tables, folder: str):
    """A log that holds half of the odd rows, and a function that adds the rest."""
    log = read_log(spark, message_log(tables["odd"]), [VEHICLE.topic], stream=False)
    first = F.pmod(F.col("offset"), F.lit(2)) == 0
    log.filter(first).repartition(5).write.parquet(folder)
    return FileLog(folder), lambda: log.filter(~first).write.mode("append").parquet(folder)


def test_feed_goes_on_after_a_rewrite(spark, tables, scratch):
    log, add_rest = halves(spark, tables, f"{scratch}/log")
    lake, database = Lake(f"{scratch}/lake"), new_database(spark)
    rewrite(spark, lake, VEHICLE)  # nothing has landed yet
    catch_up(spark, log, lake, [VEHICLE], max_per_trigger=1)
    table, = register(spark, lake, [VEHICLE], database)

    def rows():
        found = sorted(map(str, read_feed(spark, lake, VEHICLE).collect()))
        register(spark, lake, [VEHICLE], database)
        assert sorted(map(str, spark.table(table).collect())) == found
        return found
    before = rows()
    assert len(glob.glob(f"{lake.data(VEHICLE.topic)}/*.parquet")) > 1
    rewrite(spark, lake, VEHICLE)
    assert rows() == before and len(glob.glob(f"{scratch}/lake/rewritten/vehicle_data/1-*/*.parquet")) == 1
    assert remove_replaced(spark, lake, VEHICLE) == [] and not glob.glob(f"{lake.data(VEHICLE.topic)}/*.parquet")
    assert rows() == before

    add_rest()
    catch_up(spark, log, lake, [VEHICLE])
    catch_up(spark, log, lake, [VEHICLE])
    messages = read_log(spark, message_log(tables["odd"]), [VEHICLE.topic], stream=False).count()
    everything = rows()
    assert len(everything) == messages
    rewrite(spark, lake, VEHICLE, F.col("vehicle_id").isNull())
    assert rows() == [r for r in everything if "vehicle_id=None" in r]
    assert remove_replaced(spark, lake, VEHICLE) == []
    assert len(rows()) == sum(spark.read.parquet(f).count() for f in glob.glob(f"{scratch}/lake/*/**/*.parquet", recursive=True))


def test_files_of_others_are_listed_not_removed(spark, tables, scratch, monkeypatch):
    log, _ = halves(spark, tables, f"{scratch}/log")
    lake = Lake(f"{scratch}/lake")
    catch_up(spark, log, lake, [VEHICLE])
    monkeypatch.setattr("fleetlake.sources.lake._begun", set())  # as in a later process
    rewrite(spark, lake, VEHICLE)
    files = glob.glob(f"{lake.data(VEHICLE.topic)}/*.parquet")
    assert {f.removeprefix("file:") for f in remove_replaced(spark, lake, VEHICLE)} == set(files) == set(glob.glob(f"{lake.data(VEHICLE.topic)}/*.parquet"))


def test_tables_of_others_stay_as_they_are(spark, scratch):
    database = new_database(spark)
    spark.range(3).write.parquet(f"{scratch}/own")
    spark.sql(f"CREATE TABLE {database}.vehicle_data USING parquet LOCATION '{scratch}/own'")
    spark.sql(f"CREATE TABLE {database}.managed AS SELECT 1 AS a")
    with pytest.raises(ValueError, match="no table of the lake"):
        register(spark, Lake(f"{scratch}/lake"), [VEHICLE], database)
    for table in ("vehicle_data", "managed"):
        with pytest.raises(ValueError, match="not written by this library"):
            replace_table(spark.range(1), f"{database}.{table}", f"{scratch}/new-{table}")
    assert spark.table(f"{database}.vehicle_data").count() == 3
    register(spark, Lake(f"{scratch}/a"), [VEHICLE], other := new_database(spark))
    with pytest.raises(ValueError, match="no table of the lake"):
        register(spark, Lake(f"{scratch}/b"), [VEHICLE], other)


def test_second_backfill_replaces_the_first(spark, tables):
    database = new_database(spark)
    first = lake_jobs.batch_backfill_feeds(spark, tables["odd"], database).collect()
    second = lake_jobs.batch_backfill_feeds(spark, tables["sf0.001"], database).collect()
    assert {r.topic for r in first} == {r.topic for r in second} and first != second
    assert {r.topic: spark.table(f"{database}.{r.topic}").count() for r in second} == {r.topic: r.landed_rows for r in second}


def test_offsets_go_on_without_reading_the_log(spark, scratch, monkeypatch):
    log = FileLog(f"{scratch}/log")
    rows = spark.range(10).select(F.col("id").cast("string").alias("key"), F.lit("x").alias("value"), F.lit("t").alias("topic"))
    publish(rows, log)
    with monkeypatch.context() as patch:
        patch.setattr(logs, "read_log", None)  # reading would fail
        publish(rows, log)
        publish(rows.limit(0), log)
        publish(rows, log)
    rows.transform(lambda df: logs.to_envelope(df, 10 ** 15)).write.mode("append").parquet(log.folder)  # someone else's file
    publish(rows, log)
    found = read_log(spark, log, stream=False)
    assert found.count() == found.select("offset").distinct().count() == 50
    assert found.filter(F.col("offset") >= 10 ** 15).count() == 20
