"""The landed lake: one Parquet folder per feed under a storage root, and its catalog.

Layout under ``root`` (any Hadoop file-system URI)::

    data/<topic>          landed rows, written by a streaming file sink
    checkpoints/<topic>   the feed's streaming progress

    rewritten/<topic>/     rows that were compacted or had some erased, by number and time

A rewrite takes the place of the files that had landed by its time.  The feed goes on landing into
the same folder meanwhile, and readers add the files that came later.

Landed folders are always read by folder, so Spark's file-sink log (``_spark_metadata``)
decides which files are committed; a ``*.parquet`` glob would also pick up uncommitted or
stray files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import FEEDS, Feed
from fleetlake.sources import fs


class FreshCheckpointError(RuntimeError):
    """A sink folder holds later batches than its checkpoint has planned.

    Starting anyway would make the sink skip the batch ids it has already logged and lose
    the new rows silently, so the job refuses to start.
    """


@dataclass(frozen=True)
class Lake:
    """A storage root holding ``data/<topic>`` and ``checkpoints/<topic>``."""

    root: str

    def __post_init__(self) -> None:
        if not isinstance(self.root, str) or not self.root.strip():
            raise ValueError("the storage root is empty; give a folder or file-system URI")

    @property
    def base(self) -> str:
        return self.root.rstrip("/")

    def data(self, topic: str) -> str:
        return f"{self.base}/data/{topic}"

    def checkpoint(self, topic: str) -> str:
        return f"{self.base}/checkpoints/{topic}"


_BATCH_FILE = re.compile(r"^\d+(\.compact)?$")
# Folders that this process began to write: only their files may be removed.
_begun: set[str] = set()


def _landed_ids(spark: SparkSession, output: str) -> list[int]:
    """Ids of the batches in a file sink's log."""
    return [int(n.split(".")[0]) for n in fs.list_names(spark, f"{output}/_spark_metadata") if _BATCH_FILE.match(n)]


def committed_batches(spark: SparkSession, output: str) -> int:
    """Number of batch entries in a file sink's log (0 when the folder has none)."""
    return len(_landed_ids(spark, output))


def _newest_rewrite(spark: SparkSession, lake: Lake, topic: str) -> tuple[int, int, str] | None:
    """Number of a feed's newest complete rewrite, its time in epoch milliseconds, and its folder."""
    root = f"{lake.base}/rewritten/{topic}"
    done = [(*map(int, n.split("-")), f"{root}/{n}") for n in fs.list_names(spark, root) if fs.exists(spark, f"{root}/{n}/_SUCCESS")]
    return max(done, default=None)


def guard_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a checkpoint that is behind the sink folder it would continue.

    A batch's offsets are written before the sink commits it, and its checkpoint entry only
    afterwards.  So after a crash between the two the offsets still reach the sink's newest
    batch, and the restart is fine; a fresh or older checkpoint falls short of it.
    """
    landed = _landed_ids(spark, output)
    planned = [int(n) for n in fs.list_names(spark, f"{checkpoint}/offsets") if n.isdigit()]
    if landed and max(planned, default=-1) < max(landed):
        raise FreshCheckpointError(
            f"{output} holds batches up to {max(landed)} but checkpoint {checkpoint} only reaches "
            f"{max(planned, default='none')}; resume with the latest checkpoint or land into a new folder")


def land(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
         partition_by: Sequence[str] = (), query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with its own checkpoint; returns the running query.

    The file sink commits each micro-batch exactly once, so after a stop and a restart on
    the same checkpoint every source row has landed once.  ``trigger`` takes the keyword
    arguments of ``DataStreamWriter.trigger`` (``{"processingTime": "1 minute"}``,
    ``{"availableNow": True}``); the default trigger writes files for every non-empty
    micro-batch, so long-running feeds should set an interval.
    """
    spark = stream.sparkSession
    guard_checkpoint(spark, output, checkpoint)
    if not fs.exists(spark, output):
        _begun.add(output)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_landed(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """A landed folder as a batch DataFrame, through its sink log; empty if nothing landed."""
    if not fs.exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)


LANDED_AT = "_metadata.file_modification_time"


def read_feed(spark: SparkSession, lake: Lake, feed: Feed) -> DataFrame:
    """A feed's landed rows: its newest rewrite and what landed later."""
    landed, rewritten = read_landed(spark, lake.data(feed.topic), feed.schema), _newest_rewrite(spark, lake, feed.topic)
    if rewritten is None:
        return landed
    _, cut, folder = rewritten
    later = landed.filter(F.col(LANDED_AT) > F.timestamp_millis(F.lit(cut)))
    return spark.read.schema(feed.schema).parquet(folder).unionByName(later)


def _external(spark: SparkSession, name: str, path: str, feed: Feed, has_data: bool) -> str:
    """Create the external table ``name`` over ``path`` where it is missing, with all columns of the feed."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name.replace("`", ""), path=path, source="parquet", **({} if has_data else {"schema": feed.schema}))
    missing = set(feed.columns) - {c.name for c in spark.catalog.listColumns(name)}
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in feed.schema if f.name in missing)})")
    spark.catalog.refreshTable(name)
    return name


_LAKE = "fleetlake.lake"


def register(spark: SparkSession, lake: Lake, feeds: Sequence[Feed] = FEEDS,
             database: str | None = None) -> list[str]:
    """Register each landed feed under its topic's name.

    The name is a view over the external table ``<topic>_landed`` and, once the feed was rewritten,
    over the table of its newest rewrite.  Columns are read from the landed files; a folder with no
    data yet gets the feed's own.  Registering again replaces the view in one step and never
    touches data.  A table or view of that name that is not this lake's is an error and stays as it
    is.  Returns the qualified names.
    """
    names = []
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    owner = fs.qualified(spark, lake.base)
    for feed in feeds:
        prefix = f"`{database}`." if database else ""
        name, path = f"{prefix}`{feed.topic}`", lake.data(feed.topic)
        exists = spark.catalog.tableExists(name)
        if exists and {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(_LAKE) != owner:
            raise ValueError(f"{name} exists and is no table of the lake at {lake.base}; register under another database")
        landed = _external(spark, f"{prefix}`{feed.topic}_landed`", path, feed, committed_batches(spark, path) > 0)
        columns, rewritten = ", ".join(f"`{c.name}`" for c in spark.catalog.listColumns(landed)), _newest_rewrite(spark, lake, feed.topic)
        rows = f"SELECT {columns} FROM {landed}"
        if rewritten:
            number, cut, folder = rewritten
            kept = _external(spark, f"{prefix}`{feed.topic}_rewritten_{number}`", folder, feed, False)
            rows = f"SELECT {columns} FROM {kept} UNION ALL {rows} WHERE {LANDED_AT} > timestamp_millis({cut})"
        spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_LAKE}' = '{owner}') AS {rows}")
        names.append(name.replace("`", ""))
    return names


def new_database(spark: SparkSession) -> str:
    """A database of its own for the tables of one run."""
    name = f"run_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def refresh(spark: SparkSession, tables: Sequence[str]) -> None:
    """Make registered feeds see batches that landed after they were registered."""
    for t in tables:
        spark.catalog.refreshTable(f"{t}_landed")
        spark.catalog.refreshTable(t)


def catalog_columns(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """table_name, column_name, 1-based position and Spark SQL type of registered tables.

    Built from catalog metadata (one row per column), never from table rows.
    """
    rows = []
    for t in tables:
        short = t.split(".")[-1]
        for pos, col in enumerate(spark.catalog.listColumns(t), start=1):
            rows.append((short, col.name, pos, col.dataType))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")


_REPLACEABLE = "fleetlake.replaceable"


def replace_table(df: DataFrame, table: str, folder: str) -> None:
    """Write ``df`` to a new ``folder`` and point catalog table ``table`` at it.

    The repointing is one catalog operation, so readers of the table see the old rows or
    the new ones, never a mix; the old folder is left for its owner to retire.  A table that
    this function did not create is an error and stays as it is.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists and _REPLACEABLE not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}:
        raise ValueError(f"{table} exists and was not written by this library; choose another name or database")
    df.write.parquet(folder)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}' TBLPROPERTIES ('{_REPLACEABLE}' = 'true')")


DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def rewrite(spark: SparkSession, lake: Lake, feed: Feed, keep: Column | None = None,
            target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> None:
    """Rewrite a feed's landed rows into files of about ``target_bytes``, with only the rows where
    ``keep`` holds (all by default).

    The feed may go on landing: what it commits later is read beside the rewritten rows.  Readers
    see the old files until the rewrite is complete, then the new ones, never a mix; ``register``
    shows it to readers of the table in one step.  The merge needs no shuffle (``coalesce``).
    """
    landed, before = read_landed(spark, lake.data(feed.topic), feed.schema), _newest_rewrite(spark, lake, feed.topic)
    if committed_batches(spark, lake.data(feed.topic)) == 0:
        return
    number, cut, rows, size = 1, 0, landed, fs.total_bytes(spark, lake.data(feed.topic))
    if before:
        number, cut, folder = before[0] + 1, *before[1:]
        landed = landed.filter(F.col(LANDED_AT) > F.timestamp_millis(F.lit(cut)))
        rows = spark.read.schema(feed.schema).parquet(folder).unionByName(landed)
        size += fs.total_bytes(spark, folder)
    # The files of a batch are written after the batch before it was committed, so their time parts them.
    cut = landed.agg(F.unix_millis(F.max(LANDED_AT)).alias("cut")).first()["cut"] or cut
    rows = rows if keep is None else rows.filter(keep)
    rows.coalesce(max(1, -(-size // target_bytes))).write.parquet(f"{lake.base}/rewritten/{feed.topic}/{number}-{cut}")
    _begun.add(f"{lake.base}/rewritten/{feed.topic}/{number}-{cut}")


def replaced_files(spark: SparkSession, lake: Lake, feed: Feed) -> list[str]:
    """Data files whose rows the feed's newest rewrite has taken over."""
    newest = _newest_rewrite(spark, lake, feed.topic)
    if newest is None:
        return []
    number, cut, folder = newest
    root = f"{lake.base}/rewritten/{feed.topic}"
    older = [f"{root}/{n}" for n in fs.list_names(spark, root) if int(n.split("-")[0]) < number]
    return fs.data_files(spark, lake.data(feed.topic), cut) + [f for path in older for f in fs.data_files(spark, path)]


def remove_replaced(spark: SparkSession, lake: Lake, feed: Feed) -> list[str]:
    """Remove replaced files that this process landed or rewrote itself, and return the others.

    Those are their owner's to remove, once readers that began before the rewrite have finished.
    """
    left = []
    for path in replaced_files(spark, lake, feed):
        if any(path.startswith(f"{fs.qualified(spark, folder)}/") for folder in _begun):
            fs.remove_file(spark, path)
        else:
            left.append(path)
    return left


def query(spark: SparkSession, lake: Lake, sql: str, feeds: Sequence[Feed] = FEEDS,
          database: str | None = None) -> DataFrame:
    """Run ``sql`` over the lake's landed feeds, registered in ``database`` as tables named after
    their topics, so the query sees every batch committed so far."""
    register(spark, lake, feeds, database)
    before = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)
