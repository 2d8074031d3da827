"""From raw documents to clean, distinct, encoded training text.

Every stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept.
All but the last return the columns of ``documents``; the last returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import decontamination, pieces, quality, simhash, toxicity
from fleetlake.llm.jobs import PIECE_MODEL, tokenizer_file
from fleetlake.plans.tables import stage, table


def _keep(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose id is (``left_semi``) or is not (``left_anti``) in ``ids(doc_id)``.

    The ids are written first, so Spark knows their size when it chooses the join.
    """
    listed = stage(ids.withColumnRenamed("doc_id", "listed_id"), "ids")
    matches: Column = docs["doc_id"].cast("long") == listed["listed_id"]
    return docs.join(listed, matches, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects.  Rows with a NULL id stay."""
    scores = toxicity.toxicity_scores(docs, toxicity.fit(docs, table(spark, tables_dir, "labels")))
    return _keep(docs, scores.filter("predicted = 1").select("doc_id"), "left_anti")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Rows with a NULL id stay."""
    scores = quality.quality_scores(docs, quality.fit(docs, table(spark, tables_dir, "labels")))
    return _keep(docs, scores.filter("predicted = 0").select("doc_id"), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id are copies too: one of them stays.  Rows with a NULL id stay.
    """
    copies = simhash.near_copies(docs).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows")).filter("doc_id is not null")
    copies = stage(copies, "copies")
    kept = _keep(docs, copies.filter("component_id <> doc_id or rows > 1").select("doc_id"), "left_anti")
    repeated = copies.filter("component_id = doc_id and rows > 1").select("doc_id")
    return kept.unionByName(_keep(docs, repeated, "left_semi").dropDuplicates(["doc_id"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.  Rows with a NULL id stay."""
    found = decontamination.leaks(docs, table(spark, tables_dir, "benchmark"))
    return _keep(docs, found.select("doc_id").distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left as piece ids."""
    return pieces.encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
