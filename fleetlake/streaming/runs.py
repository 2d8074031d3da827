"""Run a stream until it has caught up with its source, then read what it wrote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlake.sources.lake import land, read_landed
from fleetlake.streaming.ingest import wait_all


def drain(stream: DataFrame, output: str, checkpoint: str,
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Append everything the source holds now to ``output`` (``availableNow``), then return
    the landed folder as a batch DataFrame, read through its sink log."""
    schema = stream.schema
    query = land(stream, output, checkpoint, trigger={"availableNow": True},
                 partition_by=partition_by)
    wait_all([query])
    return read_landed(stream.sparkSession, output, schema)
