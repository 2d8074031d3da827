"""Small made-up tables for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, score string, fingerprint string, component_id string, listed_id string"


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], DOCUMENT)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: NULL and empty texts, repeated rows, a NULL id, long and strange texts."""
    words = random.Random(5).choices("ein río of the naïve 数据 data 12 km, Anna's ok! <|endoftext|> don't".split(), k=30_000)
    return [(1, None), (2, ""), (3, "one two three"), (3, "one two three"), (None, "no id"), (4, " \n\t "),
            (5, " ".join(words)), (6, "a  b   c \n\n  d  e  x \r\n end  "), (7, "x" * 5_000),
            (8, "'s'S don't é İ ﬁ \x00 \U0001f600"), (9, "One two THREE")]
