"""The command-line runners write a job's result, publish readings and land feeds."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

from fleetlake.feeds import GPS, VEHICLE, WEATHER
from fleetlake.operators.trips import readings_until_arrival
from fleetlake.sources.lake import Lake, read_feed


def test_cli_writes_a_job_result(tables, scratch):
    out = f"{scratch}/route_step"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "fleetlake", "route_step", tables["odd"], "--out", out,
                    "--master", "local[2]"], cwd=repo, check=True, capture_output=True, timeout=600)
    written = pq.read_table(out)
    assert written.column_names == ["journey_id", "step_lat", "step_lon"]
    assert written.num_rows == pq.read_metadata(f"{tables['odd']}/journeys.parquet").num_rows


def test_readings_are_published_and_landed_by_command(spark, tables, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def run(*args):
        subprocess.run([sys.executable, "-m", "fleetlake.run_feeds", *args, "--log-folder", f"{scratch}/log",
                        "--master", "local[2]"], cwd=repo, check=True, capture_output=True, timeout=600)

    readings = f"{tables['odd']}/readings.parquet"
    run("publish", "--readings", readings)
    for _ in range(2):  # the second run finds nothing new
        run("ingest", "--root", f"{scratch}/lake", "--feeds", "vehicle", "gps", "--once")
    lake, rows = Lake(f"{scratch}/lake"), readings_until_arrival(spark.read.parquet(readings)).count()
    assert [read_feed(spark, lake, f).count() for f in (VEHICLE, GPS, WEATHER)] == [rows, rows, 0]
