"""The message log the feeds travel through.

Two transports share one envelope, the columns of Spark's Kafka source::

    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
    timestamp TIMESTAMP, timestampType INT

``KafkaLog`` reads and writes a Kafka cluster (it needs the ``spark-sql-kafka-0-10``
package on the classpath).  ``FileLog`` keeps the same envelope as Parquet files in one
folder, for replay, backfill and tests.  Everything after ``load()`` is the same code for
both, so a job written against one runs against the other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.sources import fs

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka cluster; ``options`` are extra ``kafka.*`` settings (security and so on)."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    # Number of Spark partitions to read a topic with; None follows topic partitions.
    min_partitions: int | None = None


@dataclass(frozen=True)
class FileLog:
    """A message log kept as Parquet files with the envelope columns, in one folder.

    ``file_glob`` selects the log's files inside the folder (a streaming file source reads a
    folder, not a single file).
    """

    folder: str
    file_glob: str = "*.parquet"


MessageLog = KafkaLog | FileLog


def _kafka_reader(reader, log: KafkaLog, topics: Iterable[str]):
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", log.bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    for key, value in log.options.items():
        reader = reader.option(key, value)
    if log.min_partitions:
        reader = reader.option("minPartitions", str(log.min_partitions))
    return reader


def _kafka_writer(writer, log: KafkaLog):
    """A batch or streaming writer set up for Kafka: every in-sync replica acknowledges."""
    writer = (writer.format("kafka")
              .option("kafka.bootstrap.servers", log.bootstrap_servers)
              .option("kafka.acks", "all"))
    for key, value in log.options.items():
        writer = writer.option(key, value)
    return writer


def _topic_filter(topics: Iterable[str] | None) -> Column | None:
    if topics is None:
        return None
    return F.col("topic").isin(list(topics))


def read_log(spark: SparkSession, log: MessageLog, topics: Iterable[str] | None = None,
             max_per_trigger: int | None = None, stream: bool = True) -> DataFrame:
    """The log's messages, from the earliest offset, as a stream (default) or a batch.

    Only ``topics`` are read when given.  Kafka subscribes to them; the file transport pushes
    the topic filter into the Parquet scan.  ``max_per_trigger`` caps one micro-batch
    (offsets for Kafka, files for the file transport).
    """
    topics = list(topics) if topics is not None else None
    if isinstance(log, KafkaLog):
        from fleetlake.feeds import TOPICS
        reader = spark.readStream if stream else spark.read
        reader = _kafka_reader(reader, log, topics or TOPICS)
        if stream and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    if stream:
        reader = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", log.file_glob)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        df = reader.parquet(log.folder)
    else:
        df = (spark.read.schema(ENVELOPE).option("pathGlobFilter", log.file_glob)
              .parquet(log.folder))
    cond = _topic_filter(topics)
    return df if cond is None else df.filter(cond)


def to_envelope(df: DataFrame, first_offset: int = 0) -> DataFrame:
    """Give a DataFrame of ``key``, ``value`` and ``topic`` the full envelope columns.

    The file transport's partition is the key's hash modulo six, like Kafka's default
    partitioner; offsets start at ``first_offset`` and are unique within the call and
    increasing within each writing task; the timestamp is the append time.
    """
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(6)).cast("int").alias("partition"),
        (F.lit(first_offset) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(df: DataFrame, log: MessageLog) -> None:
    """Publish messages (``key``, ``value``, ``topic``) to the log in one batch job.

    Kafka writes ask every in-sync replica to acknowledge (``acks=all``); a delivery that
    fails for good fails the job, as does any failed write of the file transport.
    """
    messages = df.select(F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"),
                         F.col("topic").cast("string").alias("topic"))
    if isinstance(log, KafkaLog):
        _kafka_writer(messages.write, log).save()
        return
    spark = df.sparkSession
    # One writer at a time: each publish continues after the log's largest offset.
    first, seen = _next_offset(spark, log), Observation()
    to_envelope(messages, first).observe(seen, F.max("offset").alias("last")).write.mode("append").parquet(log.folder)
    last = seen.get["last"]
    fs.create_empty(spark, f"{log.folder}/{_OFFSETS}/{first if last is None else last + 1}-{_files(spark, log)}-{uuid.uuid4().hex}")


# Each publish leaves an empty file here, named after the next free offset and the log's number of files.
_OFFSETS = "_offsets"


def _files(spark: SparkSession, log: FileLog) -> int:
    return sum(n.endswith(".parquet") for n in fs.list_names(spark, log.folder))


def _next_offset(spark: SparkSession, log: FileLog) -> int:
    """The next free offset, from what the last publish noted.

    Where files were added or lost since then, or nothing was noted, the offsets are read."""
    notes = [tuple(map(int, n.split("-")[:2])) for n in fs.list_names(spark, f"{log.folder}/{_OFFSETS}")]
    files = _files(spark, log)
    if notes and max(notes)[1] == files:
        return max(notes)[0]
    if not files:
        return 0
    last = read_log(spark, log, stream=False).agg(F.max("offset").alias("last")).first()["last"]
    return 0 if last is None else last + 1


def publish_stream(df: DataFrame, log: MessageLog, checkpoint: str, trigger: dict | None = None):
    """Continuously publish a stream of messages (``key``, ``value``, ``topic``); returns the
    running query.

    Kafka gets the stream directly (``acks=all``).  The file transport publishes each
    micro-batch with :func:`publish`.  Both are at-least-once: a micro-batch replayed after a
    failure may be published again, and consumers deduplicate by key.
    """
    messages = df.select(F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"),
                         F.col("topic").cast("string").alias("topic"))
    if isinstance(log, KafkaLog):
        writer = _kafka_writer(messages.writeStream, log)
    else:
        writer = messages.writeStream.foreachBatch(lambda batch, _: publish(batch, log))
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
