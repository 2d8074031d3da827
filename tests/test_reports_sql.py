"""Feed reports, streaming jobs and lake jobs against check SQL in DuckDB.

The check queries read the decoded messages of each topic (Spark's decode, which
``test_codec`` checks against an independent decoder) and the raw log.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS
from fleetlake.operators.decode import decode_feed
from fleetlake.plans import feed_reports as fr
from fleetlake.plans import lake_jobs as lj
from fleetlake.plans import movement_reports as mr
from fleetlake.plans import stream_jobs as sj
from fleetlake.plans import trip_jobs as tj
from tests.compare import assert_same, duck_views

CASES = [
    (fr.dedup_feed_records, fr.DEDUP_FEED_RECORDS_SQL),
    (fr.incident_summary, fr.INCIDENT_SUMMARY_SQL),
    (fr.daily_fleet_report, fr.DAILY_FLEET_REPORT_SQL),
    (fr.air_quality_hourly, fr.AIR_QUALITY_HOURLY_SQL),
    (fr.camera_hourly_sightings, fr.CAMERA_HOURLY_SIGHTINGS_SQL),
    (fr.speed_outliers, fr.SPEED_OUTLIERS_SQL),
    (fr.incident_grid_hotspots, fr.INCIDENT_GRID_HOTSPOTS_SQL),
    (fr.incident_resolution_time, fr.INCIDENT_RESOLUTION_TIME_SQL),
    (fr.busiest_vehicles_top10, fr.BUSIEST_VEHICLES_TOP10_SQL),
    (fr.vehicle_id_variants, fr.VEHICLE_ID_VARIANTS_SQL),
    (fr.vehicle_attribute_conflicts, fr.VEHICLE_ATTRIBUTE_CONFLICTS_SQL),
    (fr.tick_gaps, fr.TICK_GAPS_SQL),
    (fr.vehicle_sessions, fr.VEHICLE_SESSIONS_SQL),
    (fr.feed_quality_report, fr.FEED_QUALITY_REPORT_SQL),
    (fr.delivery_lateness, fr.DELIVERY_LATENESS_SQL),
    (fr.duplicate_deliveries, fr.DUPLICATE_DELIVERIES_SQL),
    (fr.late_records, fr.LATE_RECORDS_SQL),
    (fr.out_of_order_delivery, fr.OUT_OF_ORDER_DELIVERY_SQL),
    (fr.tick_assembly, fr.TICK_ASSEMBLY_SQL),
    (fr.incomplete_ticks, fr.INCOMPLETE_TICKS_SQL),
    (fr.incidents_by_weather, fr.INCIDENTS_BY_WEATHER_SQL),
    (fr.speed_discrepancy, fr.SPEED_DISCREPANCY_SQL),
    (fr.vehicle_freshness, fr.VEHICLE_FRESHNESS_SQL),
    (mr.impossible_movements, mr.IMPOSSIBLE_MOVEMENTS_SQL),
    (mr.camera_travel_times, mr.CAMERA_TRAVEL_TIMES_SQL),
    (mr.vehicle_history, mr.VEHICLE_HISTORY_SQL),
    (mr.origin_destination_matrix, mr.ORIGIN_DESTINATION_MATRIX_SQL),
    (mr.congestion_by_hour, mr.CONGESTION_BY_HOUR_SQL),
    (mr.incident_snapshots, mr.INCIDENT_SNAPSHOTS_SQL),
    (mr.nearest_vehicles_to_incident, mr.NEAREST_VEHICLES_TO_INCIDENT_SQL),
    (tj.journey_feed_match, tj.JOURNEY_FEED_MATCH_SQL),
    (sj.hourly_speed_stream, sj.HOURLY_SPEED_STREAM_SQL),
    (sj.tick_assembly_stream, fr.TICK_ASSEMBLY_SQL),
    (sj.feed_rate_per_minute, sj.FEED_RATE_PER_MINUTE_SQL),
    (sj.arrival_events_stream, sj.ARRIVAL_EVENTS_STREAM_SQL),
    (sj.active_incident_alerts_stream, sj.ACTIVE_INCIDENT_ALERTS_STREAM_SQL),
    (sj.tracker_silence_alarms_stream, sj.TRACKER_SILENCE_ALARMS_STREAM_SQL),
    (sj.vehicle_weather_join_stream, sj.VEHICLE_WEATHER_JOIN_STREAM_SQL),
    (sj.vehicle_latest_state, sj.VEHICLE_LATEST_STATE_SQL),
    (sj.incident_status_upsert, sj.INCIDENT_STATUS_UPSERT_SQL),
    (lj.ingest_vehicle, lj.INGEST_VEHICLE_SQL),
    (lj.ingest_gps, lj.INGEST_GPS_SQL),
    (lj.ingest_traffic, lj.INGEST_TRAFFIC_SQL),
    (lj.ingest_weather, lj.INGEST_WEATHER_SQL),
    (lj.ingest_emergency, lj.INGEST_EMERGENCY_SQL),
    (lj.flatten_record, lj.FLATTEN_RECORD_SQL),
    (lj.ingest_all_feeds, lj.INGEST_ALL_FEEDS_SQL),
    (lj.feed_alias, lj.FEED_ALIAS_SQL),
    (lj.vehicle_activity, lj.VEHICLE_ACTIVITY_CHECK_SQL),
    (lj.lake_sql, lj.LAKE_SQL_CHECK_SQL),
    (lj.iso_timestamp, lj.ISO_TIMESTAMP_SQL),
    (lj.location_pair, lj.LOCATION_PAIR_SQL),
    (lj.batch_backfill_feeds, lj.INGEST_ALL_FEEDS_SQL),
    (lj.topic_source, lj.TOPIC_SOURCE_SQL),
]

_VIEWS: dict[str, dict[str, str]] = {}


@pytest.fixture()
def views(spark, tables, scratch):
    def build(scale: str) -> dict[str, str]:
        if scale not in _VIEWS:
            log_path = f"{tables[scale]}/feed_messages.parquet"
            log = spark.read.parquet(log_path)
            out = {"feed_messages": log_path,
                   "journeys": f"{tables[scale]}/journeys.parquet",
                   "journey_steps": f"{tables[scale]}/journey_steps.parquet"}
            for feed in FEEDS:
                path = f"{scratch}/{scale}/{feed.topic}"
                (decode_feed(log.filter(F.col("topic") == feed.topic), feed,
                             meta=("partition", "offset", "log_time"))
                 .write.parquet(path))
                out[feed.topic] = path
            _VIEWS[scale] = out
        return _VIEWS[scale]
    return build


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, tables, views, scale, job, sql):
    assert_same(job(spark, tables[scale]), duck_views(sql, views(scale)), rel=1e-9)


RANGED = [(fr.tick_gaps, fr.TICK_GAPS_SQL), (fr.vehicle_sessions, fr.VEHICLE_SESSIONS_SQL),
          (fr.late_records, fr.LATE_RECORDS_SQL), (fr.out_of_order_delivery, fr.OUT_OF_ORDER_DELIVERY_SQL),
          (mr.vehicle_history, mr.VEHICLE_HISTORY_SQL), (mr.camera_travel_times, mr.CAMERA_TRAVEL_TIMES_SQL)]


@pytest.mark.parametrize("job,sql", RANGED, ids=[c[0].__name__ for c in RANGED])
def test_hot_key_path_matches_check_sql(spark, tables, views, monkeypatch, job, sql):
    from fleetlake.operators import ordered
    # Many ranges split every busy vehicle and topic, so that totals are carried between them.
    monkeypatch.setattr(ordered, "DEFAULT_RANGES", 100)
    assert_same(job(spark, tables["sf0.01"]), duck_views(sql, views("sf0.01")), rel=1e-9)
