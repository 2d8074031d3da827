"""Keyed result tables that streaming queries upsert into.

Plain Parquet has no MERGE, so a keyed table is a folder of changes: each micro-batch appends
the rows that it changed, and a reader takes the newest row of each key.  Every
``fold_every`` batches the table is written out whole as a base, so that a reader needs one
base and few batches, and a micro-batch costs what changed and not what exists.

A folder is named after its micro-batch and attempt: a replayed batch writes the same rows
again from the same input, so the table is exactly-once under ``foreachBatch`` and nothing is
ever overwritten or deleted.  An attempt counts once its ``_SUCCESS`` marker exists, so
readers never see a half-written one.  With a table format such as Delta Lake or Iceberg
the same ``apply`` becomes one ``MERGE INTO``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.sources import fs

_BATCH = "_batch"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``keys``; an incoming row replaces the stored row of its key."""

    root: str
    keys: tuple[str, ...]
    schema: T.StructType
    fold_every: int = 20

    def _folders(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Folders that make up the table now, and those that a newer base has replaced."""
        bases, batches = (committed_attempts(spark, self.root, kind) for kind in ("base", "batch"))
        newest = max(bases, default=-1)
        live = [f for n, f in bases.items() if n == newest] + [f for n, f in batches.items() if n > newest]
        old = [f for n, f in bases.items() if n < newest] + [f for n, f in batches.items() if n <= newest]
        return [f"{self.root}/{f}" for f in live], [f"{self.root}/{f}" for f in old]

    def _newest_rows(self, spark: SparkSession) -> DataFrame:
        folders, _ = self._folders(spark)
        schema = T.StructType([*self.schema.fields, T.StructField(_BATCH, T.LongType())])
        if not folders:
            return spark.createDataFrame([], schema)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        newest = F.max_by(F.struct(*values, _BATCH), F.col(_BATCH)).alias("newest")
        return (spark.read.schema(schema).parquet(*folders).groupBy(*self.keys).agg(newest)
                .select(*self.keys, "newest.*").select(*schema.names))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the newest committed micro-batch; empty if there is none."""
        return self._newest_rows(spark).drop(_BATCH)

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that new readers no longer need.  Their owner may delete them once readers
        that began before the newest base have finished."""
        return self._folders(spark)[1]

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, one per key, as micro-batch ``batch_id``."""
        spark = rows.sparkSession
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                     F.lit(batch_id).cast("long").alias(_BATCH))
         .write.parquet(f"{self.root}/batch={batch_id}-{uuid.uuid4().hex}"))
        if (batch_id + 1) % self.fold_every == 0:
            self._newest_rows(spark).write.parquet(f"{self.root}/base={batch_id}-{uuid.uuid4().hex}")


def committed_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Per batch id, one committed attempt folder named ``<prefix>=<id>-<attempt>``."""
    found: dict[int, str] = {}
    for name in sorted(fs.list_names(spark, root)):
        head, _, rest = name.partition("=")
        batch = rest.split("-", 1)[0]
        if head == prefix and batch.isdigit() and int(batch) not in found \
                and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            found[int(batch)] = name
    return found


def upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str,
                  output_mode: str = "update", trigger: dict | None = None):
    """Start a query that upserts each micro-batch's output rows into ``table``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .foreachBatch(lambda df, batch_id: table.apply(df, batch_id))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

