"""Streaming guarantees: exactly-once restarts, refused fresh checkpoints, failing feeds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, VEHICLE, WEATHER
from fleetlake.sources.lake import (FreshCheckpointError, Lake, committed_batches, land,
                                    read_feed, refresh, register)
from fleetlake.sources.message_log import ENVELOPE, FileLog
from fleetlake.streaming.ingest import (catch_up, feed_stream, final_watermark, start_feeds,
                                       wait_all)


def _message(rid: str, ts: str | None, topic: str = "vehicle_data", offset: int = 0,
             broker: dt.datetime = dt.datetime(2026, 5, 4, 12, 0)):
    # Made-up vehicle record; the broker time differs from the payload time on purpose.
    value = None if ts is None else json.dumps(
        {"id": rid, "vehicle_id": "vh-1", "timestamp": ts, "location": [52.0, -1.0], "speed": 20.5,
         "direction": "North", "make": "m", "model": "x", "year": 2020, "fuel_type": "Hybrid"}).encode()
    return (rid.encode(), value, topic, 0, offset, broker, 0)


def _append(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_restart_lands_each_message_once(spark, scratch):
    log, lake = FileLog(f"{scratch}/log"), Lake(f"{scratch}/lake")
    _append(spark, log.folder, [_message("a", "2026-05-04T10:00:00", offset=0)])
    catch_up(spark, log, lake, [VEHICLE])
    _append(spark, log.folder, [_message("b", "2026-05-04T10:10:00", offset=1)])
    catch_up(spark, log, lake, [VEHICLE])
    tables = register(spark, lake, [VEHICLE])
    assert spark.table(tables[0]).count() == 2
    # A late record, a junk payload and a redelivery of b: all land, nothing is dropped.
    _append(spark, log.folder, [_message("late", "2026-05-04T09:00:00", offset=2),
                                (b"j", b"junk", "vehicle_data", 0, 3, dt.datetime(2026, 5, 4, 12), 0),
                                _message("b", "2026-05-04T10:10:00", offset=4)])
    catch_up(spark, log, lake, [VEHICLE])
    catch_up(spark, log, lake, [VEHICLE])
    refresh(spark, tables)
    rows = read_feed(spark, lake, VEHICLE)
    assert rows.count() == 5 and spark.table(tables[0]).count() == 5
    assert sorted(r.id or "" for r in rows.collect()) == ["", "a", "b", "b", "late"]
    assert committed_batches(spark, lake.data(VEHICLE.topic)) >= 3


def test_fresh_checkpoint_over_landed_output_is_refused(spark, scratch):
    log, lake = FileLog(f"{scratch}/log"), Lake(f"{scratch}/lake")
    _append(spark, log.folder, [_message("a", "2026-05-04T10:00:00")])
    catch_up(spark, log, lake, [VEHICLE])
    elsewhere = Lake(f"{scratch}/other")
    with pytest.raises(FreshCheckpointError):
        land(feed_stream(spark, log, VEHICLE), lake.data(VEHICLE.topic),
             elsewhere.checkpoint(VEHICLE.topic), trigger={"availableNow": True})
    assert read_feed(spark, lake, VEHICLE).count() == 1


def test_empty_root_is_refused():
    for root in ("", "   "):
        with pytest.raises(ValueError):
            Lake(root)


def test_watermark_declared_and_late_rows_kept(spark, scratch):
    log, lake = FileLog(f"{scratch}/log"), Lake(f"{scratch}/lake")
    _append(spark, log.folder, [_message("new", "2026-05-04T12:00:00", offset=0)])
    _append(spark, log.folder, [_message("old", "2026-05-04T08:00:00", offset=1)])
    queries = start_feeds(spark, log, lake, [VEHICLE], trigger={"availableNow": True}, max_per_trigger=1)
    wait_all(queries)
    assert read_feed(spark, lake, VEHICLE).count() == 2
    assert final_watermark(queries[0]) == dt.datetime(2026, 5, 4, 11, 58)


def test_a_failing_feed_stops_the_others(spark, scratch):
    log, lake = FileLog(f"{scratch}/log"), Lake(f"{scratch}/lake")
    _append(spark, log.folder, [_message("a", "2026-05-04T10:00:00")])
    healthy = start_feeds(spark, log, lake, [VEHICLE], trigger={"processingTime": "1 second"})
    broken = (spark.readStream.format("rate").load()
              .select(F.expr("raise_error('broken feed')").alias("x"))
              .writeStream.format("noop").start())
    with pytest.raises(Exception):
        wait_all([*healthy, broken])
    assert not any(q.isActive for q in healthy)


def test_all_feeds_land_concurrently(spark, tables, scratch):
    lake = Lake(f"{scratch}/lake")
    catch_up(spark, FileLog(tables["odd"], "feed_messages.parquet"), lake, FEEDS)
    log = spark.read.parquet(f"{tables['odd']}/feed_messages.parquet")
    for feed in FEEDS:
        assert read_feed(spark, lake, feed).count() == log.filter(F.col("topic") == feed.topic).count()
    assert read_feed(spark, lake, WEATHER).columns == WEATHER.columns


def test_latest_state_ignores_order_late_records_and_replays(spark, scratch):
    from fleetlake.streaming import live
    from fleetlake.streaming.tables import KeyedTable, upsert_stream

    log = FileLog(f"{scratch}/log")
    newer = [_message("n1", "2026-05-04T12:00:00", offset=0), _message("n2", "2026-05-04T12:05:00", offset=1)]
    older = [_message("o1", "2026-05-04T09:00:00", offset=2)]
    # Newest records first, then a late one, then the first wave again as a replay.
    for wave in (newer, older, newer):
        _append(spark, log.folder, wave)
    state = live.latest_by_key(feed_stream(spark, log, VEHICLE, watermark=None, max_per_trigger=1),
                               "vehicle_id", ["location", "speed"])
    ids = live.distinct_ids(feed_stream(spark, log, VEHICLE, watermark=None, max_per_trigger=1), "vehicle_id")
    st = KeyedTable(f"{scratch}/state", ("vehicle_id",), state.schema)
    it = KeyedTable(f"{scratch}/ids", ("vehicle_id",), ids.schema)
    wait_all([upsert_stream(state, st, f"{scratch}/c1", trigger={"availableNow": True}),
              upsert_stream(ids, it, f"{scratch}/c2", trigger={"availableNow": True})])
    row = st.read(spark).first()
    assert row["latest"]["id"] == "n2" and row["last_seen"] == dt.datetime(2026, 5, 4, 12, 5)
    assert row["first_seen"] == dt.datetime(2026, 5, 4, 9, 0)
    assert it.read(spark).first()["ids"] == 3
    # Re-applying the newest version's rows as another batch changes nothing.
    before = st.read(spark).collect()
    st.apply(st.read(spark), 99)
    assert st.read(spark).collect() == before


def test_keyed_table_appends_changes_and_folds_them(spark, scratch):
    import os

    from fleetlake.streaming.tables import KeyedTable

    schema = spark.createDataFrame([], "k string, a int, b string").schema
    table = KeyedTable(f"{scratch}/table", ("k",), schema, fold_every=3)
    assert table.read(spark).count() == 0
    want: dict = {}
    # Made-up changes; batch 4 is applied twice, as after a failure.
    for batch in (0, 1, 2, 3, 4, 4, 5, 6):
        changed = {None if batch == 3 else f"k{batch % 4}": (batch, None), "all": (None, str(batch))}
        table.apply(spark.createDataFrame([(k, *v) for k, v in changed.items()], schema), batch)
        want |= changed
        assert {r["k"]: (r["a"], r["b"]) for r in table.read(spark).collect()} == want
    kept = set(os.listdir(table.root)) - {f.rsplit("/", 1)[1] for f in table.superseded(spark)}
    assert {f.split("-")[0] for f in kept if "=" in f} >= {"base=5", "batch=6"}
    assert not {f.split("-")[0] for f in kept} & {"base=2", "batch=0", "batch=5"}


def test_reads_go_through_the_sink_log(spark, scratch):
    import glob
    import shutil

    log, lake = FileLog(f"{scratch}/log"), Lake(f"{scratch}/lake")
    _append(spark, log.folder, [_message("a", "2026-05-04T10:00:00")])
    catch_up(spark, log, lake, [VEHICLE])
    # A stray copy of a landed file, as an outside tool might leave behind.
    landed = glob.glob(f"{lake.data(VEHICLE.topic)}/part-*.parquet")[0]
    shutil.copy(landed, f"{lake.data(VEHICLE.topic)}/stray-copy.parquet")
    assert read_feed(spark, lake, VEHICLE).count() == 1
    assert spark.read.parquet(f"{lake.data(VEHICLE.topic)}/*.parquet").count() == 2


def test_readings_published_continuously(spark, tables, scratch):
    from fleetlake.operators.messages import reading_messages
    from fleetlake.sources.message_log import publish_stream, read_log

    readings_dir = tables["odd"]
    schema = spark.read.parquet(f"{readings_dir}/readings.parquet").schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", "readings.parquet")
              .parquet(readings_dir))
    log = FileLog(f"{scratch}/log")
    wait_all([publish_stream(reading_messages(stream), log, f"{scratch}/checkpoint",
                             trigger={"availableNow": True})])
    published = read_log(spark, log, stream=False)
    n = spark.read.parquet(f"{readings_dir}/readings.parquet").count()
    assert published.count() == 5 * n
    assert {r.topic for r in published.select("topic").distinct().collect()} == {f.topic for f in FEEDS}
    assert published.filter(F.col("key").isNull() | F.col("value").isNull()).count() == 0


def test_repeated_publishes_keep_log_positions_unique(spark, tables, scratch):
    from fleetlake.operators.messages import reading_messages
    from fleetlake.sources.message_log import publish, read_log

    log = FileLog(f"{scratch}/log")
    messages = reading_messages(spark.read.parquet(f"{tables['odd']}/readings.parquet"))
    publish(messages, log)
    publish(messages, log)
    rows = read_log(spark, log, stream=False)
    assert rows.count() == 2 * messages.count()
    assert rows.select("topic", "partition", "offset").distinct().count() == rows.count()
