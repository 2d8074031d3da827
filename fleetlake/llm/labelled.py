"""Labelled training rows and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of all ids, by the CRC-32 of the id as text."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, y`` of labelled documents that are not held out, ``most`` of them at most.

    Above that bound the rows are an even sample, chosen by a hash of the id.  The bounded
    list of ids is what is sent to every task, never the texts.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(most))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "y"))
