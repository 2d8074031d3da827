"""A message log may be one file or a folder of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import VEHICLE
from fleetlake.plans import feed_reports, lake_jobs, stream_jobs
from fleetlake.plans.tables import table
from fleetlake.sources.lake import FreshCheckpointError, guard_checkpoint


@pytest.fixture()
def parts(spark, tables, scratch):
    """The tables folder of the smallest scale with its log dealt over part files."""
    log = table(spark, tables["sf0.001"], "feed_messages")
    log.repartitionByRange(4, F.pmod(F.col("offset"), F.lit(4))).write.parquet(f"{scratch}/feed_messages.parquet")
    return scratch


@pytest.mark.parametrize("job", [feed_reports.delivery_lateness, lake_jobs.ingest_vehicle,
                                 stream_jobs.feed_rate_per_minute, stream_jobs.hourly_speed_stream])
def test_one_file_and_parts_agree(spark, tables, parts, job):
    def rows(folder: str) -> list[str]:  # means may differ in the last digit
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in job(spark, folder).collect())

    one, many = rows(tables["sf0.001"]), rows(parts)
    assert one and one == many


def test_missing_log_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        feed_reports.delivery_lateness(spark, scratch)


def test_guard_compares_newest_batches(spark, scratch):
    """Folders as a stream leaves them: the sink has batch 2, the checkpoint planned 0 to ``last``."""
    for last, fine in ((2, True), (1, False), (None, False)):
        sink, checkpoint = f"{scratch}/{last}/sink", f"{scratch}/{last}/checkpoint"
        os.makedirs(f"{sink}/_spark_metadata")
        os.makedirs(f"{checkpoint}/offsets")
        open(f"{sink}/_spark_metadata/2", "w").close()
        for batch in range(0 if last is None else last + 1):
            open(f"{checkpoint}/offsets/{batch}", "w").close()
        if fine:
            guard_checkpoint(spark, sink, checkpoint)
        else:
            with pytest.raises(FreshCheckpointError):
                guard_checkpoint(spark, sink, checkpoint)


def test_number_fields_are_written_bare(spark):
    from fleetlake.operators.messages import encode_feed
    row = spark.sql("SELECT 'a' AS id, double('NaN') AS speed, '\"speed\":\"NaN\"' AS make")
    full = row.select(*[F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in VEHICLE.schema.fields])
    value = encode_feed(full, VEHICLE).first()["value"]
    assert '"speed":NaN,' in value and r'\"speed\":\"NaN\"' in value
