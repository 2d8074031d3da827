"""Helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text worked on at once: small where each byte gets numbers of its own, larger
# where distinct words are looked up once per slice.
SLICE_BYTES = 1 << 20
WORD_SLICE_BYTES = 8 << 20
SOURCE = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def map_batches(df: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` whose workers also look for this package where the session found it."""
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if SOURCE not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), SOURCE])
    return df.mapInArrow(work, schema)


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of ``text``, or one row.

    NULL texts become empty ones.
    """
    for batch in batches:
        text = pc.fill_null(batch.column("text"), "")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              *columns: str, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to slices of ``text`` and the named ``columns`` of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size):
            yield work(part)
    return map_batches(docs.select(*columns, F.col("text").cast("string").alias("text")), run, schema)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Start of each list among the flattened values, and the end of the last."""
    offsets = lists.offsets.to_numpy()
    return offsets.astype(np.int64) - int(offsets[0])


def flat_text(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each text starts and ends."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    raw = b"".join(texts.cast(pa.binary()).to_pylist())
    return np.frombuffer(raw, dtype=np.uint8), bounds


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``; 0 for empty stretches."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def gather(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[bounds[p]:bounds[p + 1]]`` of all ``picks``.

    Also returns where each pick's run starts and ends in the result.
    """
    lengths = (bounds[1:] - bounds[:-1])[picks]
    ends = np.cumsum(lengths, dtype=np.int64)
    shift = np.repeat(bounds[picks] - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))], np.concatenate(([0], ends))
