"""Access to the input tables of a tables folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import Feed
from fleetlake.operators.decode import decode_any, decode_feed
from fleetlake.session import stage, use_utc
from fleetlake.sources import fs
from fleetlake.sources.message_log import FileLog, read_log

LOG_TABLE = "feed_messages"
__all__ = ["LOG_TABLE", "all_feed_rows", "feed_rows", "log_batch", "message_log", "prepare", "spread", "stage", "table"]


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on."""
    use_utc(spark)


def message_log(tables_dir: str, log_table: str = LOG_TABLE) -> FileLog:
    """The table ``log_table`` of a tables folder, one file or a folder of part files, as a
    message log.  A missing table is an error, never an empty log."""
    spark = SparkSession.getActiveSession()
    folder, name = tables_dir.rstrip("/"), f"{log_table}.parquet"
    if not fs.exists(spark, f"{folder}/{name}"):
        raise FileNotFoundError(f"no message log at {folder}/{name}")
    return FileLog(f"{folder}/{name}") if fs.is_folder(spark, f"{folder}/{name}") else FileLog(folder, name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer splits.

    JSON decoding is CPU-bound per row; a log of a few large row groups would otherwise be
    decoded by a few tasks.  A log already split at least that finely (any large one) is
    left as it is, so no shuffle is added where the scan is already parallel.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def log_batch(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    """The log's messages (of ``topics`` when given) as one batch, spread for decoding."""
    return spread(read_log(spark, message_log(tables_dir), topics, stream=False))


def feed_rows(spark: SparkSession, tables_dir: str, feed: Feed, meta: Sequence[str] = (),
              fields: Sequence[str] | None = None) -> DataFrame:
    """The rows a streaming ingest of ``feed`` lands (or their ``fields``), decoded here in
    one batch."""
    return decode_feed(log_batch(spark, tables_dir, [feed.topic]), feed, meta=meta, fields=fields)


def all_feed_rows(spark: SparkSession, tables_dir: str, fields: Sequence[str] | None,
                  meta: Sequence[str] = ("topic",)) -> DataFrame:
    """Chosen fields of all five feeds' landed rows, decoded in one pass over the log."""
    return decode_any(log_batch(spark, tables_dir), fields, meta=meta)
