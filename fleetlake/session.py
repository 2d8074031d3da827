"""Session settings and run folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; each is applied only where the session has no value yet.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions sized by measured bytes rather than a fixed count, and scan splits
    # of the same order, so a task's input fits comfortably in executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (per-key latest records, seen ids, join buffers) kept in RocksDB on
    # local disk and checkpointed incrementally, instead of in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Payload timestamps are zoneless text; reading and writing them as UTC makes the stored
    instant independent of the host.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(app_name: str = "fleetlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's settings, for command-line use."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, landed scratch tables and lineage cuts go here, so they survive the
    loss of any executor.  A machine-local folder is never chosen silently.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder "
                         "(for example an HDFS or object-store path)")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_folder(spark)}/fleetlake/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and read it
    back.

    Used where a job's decoded input feeds several branches of its plan (per-key statistics,
    ranged windows, carried totals): the payloads are parsed once, each branch re-reads
    compact columns, and the job's lineage starts at the written table, so a lost executor
    never forces a re-parse of the log.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
