"""Document quality from boosted trees over statistics of the text.

The statistics describe the whole text: how words, punctuation, case and repetition are
distributed, and how they vary between its lines.  They are computed on byte arrays in the
tasks that read the documents; only the statistics of a bounded sample of labelled
documents reach the machine that fits the trees.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import boosting
from fleetlake.llm.labelled import held_out, training_texts
from fleetlake.llm.texts import flat_text, map_texts, sums

# Rows that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3

SPACE, UPPER, LOWER, DIGIT, STOP, SHOUT, BAR, SYMBOL, OTHER, LETTER = range(10)
CLASSES = 10


def _byte_classes() -> np.ndarray:
    table = np.full(256, LETTER, dtype=np.uint8)  # bytes of letters outside ASCII
    table[:128] = SYMBOL
    for chars, kind in ((b" \t\n\r\x0b\x0c", SPACE), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
                        (b"abcdefghijklmnopqrstuvwxyz", LOWER), (b"0123456789", DIGIT), (b".,;:", STOP),
                        (b"!?", SHOUT), (b"|", BAR), (b"'\"()-/", OTHER)):
        table[list(chars)] = kind
    return table


BYTE_CLASS = _byte_classes()


def statistics(texts: pa.StringArray) -> np.ndarray:
    """One row of statistics per text; all zero for texts without words."""
    raw, bounds = flat_text(texts)
    size = np.diff(bounds)
    kind = BYTE_CLASS[raw]
    counts = np.stack([sums(kind == k, bounds) for k in range(CLASSES)], axis=1).astype(float)
    solid = kind != SPACE
    edge = np.zeros(len(raw), dtype=bool)
    edge[bounds[:-1][size > 0]] = True
    begins = np.flatnonzero(solid & (edge | np.concatenate(([True], ~solid[:-1]))[:len(raw)]))
    if not len(begins):
        return np.zeros((len(texts), CLASSES + 13))
    # The hash of a word is a difference of running sums, weighted by the place in the word.
    word = np.cumsum(np.bincount(begins, minlength=len(raw))) - 1
    place = np.arange(len(raw)) - begins[np.maximum(word, 0)]
    weight = (place * 2 + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (raw.astype(np.uint64) + np.uint64(1)) * (weight ^ (weight >> np.uint64(29)))
    code = np.add.reduceat(np.where(solid, mixed ^ (mixed >> np.uint64(31)), np.uint64(0)), begins)
    length = np.add.reduceat(solid.astype(np.int64), begins)
    has = {k: np.add.reduceat((kind == k).astype(np.int64), begins) for k in (UPPER, LOWER, SHOUT, BAR, SYMBOL)}
    of = np.searchsorted(bounds, begins, side="right") - 1
    rank = np.searchsorted(begins, bounds)
    words = np.diff(rank).astype(float)
    again = np.concatenate(([False], (code[1:] == code[:-1]) & (of[1:] == of[:-1])))
    order = np.lexsort((code, of))
    fresh = np.ones(len(code), dtype=bool)
    fresh[1:] = (code[order][1:] != code[order][:-1]) | (of[order][1:] != of[order][:-1])
    runs = np.diff(np.concatenate((np.flatnonzero(fresh), [len(code)])))
    top = np.zeros(len(texts))
    np.maximum.at(top, of[order][fresh], runs)
    lines = sums(raw == 10, bounds) + 1.0
    n, chars = np.maximum(words, 1), np.maximum(size - counts[:, SPACE], 1)

    def share(flags: np.ndarray) -> np.ndarray:
        return sums(flags, rank) / n

    columns = [
        np.log1p(words), chars / n, np.sqrt(np.maximum(sums(length ** 2, rank) / n - (chars / n) ** 2, 0)),
        share(again), np.bincount(of[order][fresh], minlength=len(texts)) / n, top / n,
        share((has[UPPER] > 1) & (has[LOWER] == 0)), share(has[SHOUT] > 0), share(has[BAR] > 0),
        share(has[SYMBOL] > 1), np.log1p(words / lines), share(length == 1), share(length > 12)]
    return np.column_stack([counts / chars[:, None], *columns]) * (words > 0)[:, None]


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> boosting.Forest:
    """Trees fitted on labelled documents that are not held out."""
    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = pa.array(list(statistics(part.column("text"))), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([rows, part.column("y")], ["x", "y"])

    sample = training_texts(docs, labels, "quality", most)
    table = map_texts(sample, describe, "x array<double>, y int", "y").toArrow()
    x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    y = table.column("y").to_numpy().astype(float)
    x = x.reshape(len(y), -1) if len(y) else np.zeros((0, CLASSES + 13))
    order = np.lexsort((*x.T, y))  # sums, and so splits, must not depend on arrival order
    return boosting.fit(x[order], y[order])


def quality_scores(docs: DataFrame, forest: boosting.Forest, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability of good quality.  NULL texts count as empty, and empty texts
    get the score of a text without words.  Repeated rows and NULL ids are kept; other
    columns are ignored.
    """
    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(forest.predict(statistics(part.column("text"))))], ["doc_id", "score"])

    scored = map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), score,
                       "doc_id long, score double", "doc_id")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
