"""Plan shape: JVM-side expressions only, pruned scans, no shuffle while landing a feed."""

from __future__ import annotations

import pytest

from fleetlake.feeds import VEHICLE
from fleetlake.plans import feed_reports as fr
from fleetlake.plans import lake_jobs as lj
from fleetlake.plans import trip_jobs as tj
from fleetlake.sources.lake import Lake, land
from fleetlake.sources.message_log import FileLog
from fleetlake.streaming.ingest import feed_stream, wait_all

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

BATCH_JOBS = [tj.trip_reconstruction, tj.trip_until_arrival, tj.split_feeds, tj.record_ids,
              tj.route_topics, fr.tick_assembly, fr.late_records, fr.out_of_order_delivery,
              fr.vehicle_sessions, fr.feed_quality_report, fr.approx_heavy_vehicles,
              lj.json_decode, lj.location_pair, lj.feed_round_trip]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plans(spark, tables, job):
    plan = plan_of(job(spark, tables["odd"]))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_log_scan_is_pruned_and_filtered(spark, tables):
    plan = plan_of(lj.json_decode(spark, tables["odd"]))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,weather_data)]" in plan \
        or "EqualTo(topic,weather_data)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "timestampType" not in scan and "key" not in scan.split("ReadSchema")[-1]


def test_each_payload_parsed_once(spark, tables):
    plan = plan_of(fr.delivery_lateness(spark, tables["odd"]))
    assert plan.count("from_json") == 1, plan


def test_landing_a_feed_does_not_shuffle(spark, tables, scratch):
    lake = Lake(scratch)
    query = land(feed_stream(spark, FileLog(tables["odd"], "feed_messages.parquet"), VEHICLE),
                 lake.data(VEHICLE.topic), lake.checkpoint(VEHICLE.topic), trigger={"availableNow": True})
    wait_all([query])
    plan = query._jsq.explainInternal(False)
    assert "Exchange" not in plan and "EventTimeWatermark" in plan
