"""Vectors as short codes: each part of a vector is replaced by its nearest codebook entry.

Vectors become integers and are cut into equal parts, and each part position has its own codebook.
The codebooks start as the parts of the vectors with the smallest ids.  Each round assigns every
part to its nearest entry and moves each entry to the mean of its parts.

The nearest entry is found by sums.  Entries are sorted by the sum of their components, and the
search expands outward from the part's own sum.  By the Cauchy-Schwarz inequality, the squared gap
between two sums is at most the squared distance times the number of components, so the search
ends once the gap says that no entry further out can be as near as the best one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import map_batches
from fleetlake.session import stage

# Integer components stay below this, so that squared distances fit a long.
LARGEST = 1 << 24


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``book`` for each of ``points``, and its squared distance.

    Of entries that are equally near, the one with the lower index wins.
    """
    width = max(points.shape[1], 1)
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums = book.sum(axis=1)[order]
    walls = np.concatenate(([-LARGEST * 4 * width], sums, [LARGEST * 4 * width]))  # never the nearer side
    own = points.sum(axis=1)
    high = np.searchsorted(sums, own) + 1
    low = high - 1
    best = np.full(len(points), np.iinfo(np.int64).max // width)
    index = np.full(len(points), len(book))
    open_ = np.arange(len(points))
    for _ in range(len(book)):
        below, above = own[open_] - walls[low[open_]], walls[high[open_]] - own[open_]
        gap = np.minimum(below, above)
        going = gap * gap <= best[open_] * width
        open_, down = open_[going], (below <= above)[going]
        if not len(open_):
            break
        entry = order[np.where(down, low[open_], high[open_]) - 1]
        low[open_[down]] -= 1
        high[open_[~down]] += 1
        apart = points[open_] - book[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        nearer = (distance < best[open_]) | ((distance == best[open_]) & (entry < index[open_]))
        best[open_[nearer]], index[open_[nearer]] = distance[nearer], entry[nearer]
    return index, best


def _integers(column: pa.ListArray, scale: int, parts: int) -> np.ndarray:
    """Vectors of equal length as integers, by vector, part and place."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a component is too large: times {scale}, it must stay below {LARGEST}")
    return values.astype(np.int64).reshape(len(column), parts, len(values) // max(len(column) * parts, 1))


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor holds a NULL, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks by part, entry and place for ``vectors(vec_id, embedding)``.

    The vector with the smallest id sets the length; vectors of another length, and those that are
    not ``usable``, take no part.  There are fewer entries where there are fewer vectors.  Only the
    codebooks, whose size is fixed, pass through the driver.
    """
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(usable(F.col("embedding")))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    length = len(first[0]["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = kept.filter(F.size("embedding") == length).select("embedding")
    start = pa.array([r["embedding"] for r in first if len(r["embedding"]) == length], pa.list_(pa.float64()))
    books = _integers(start, scale, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for part, entry, place, total, uses in _sums(kept, books, scale).collect():
            books[part, entry, place] = int(total) // int(uses)
    return books


def _sums(kept: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """Sum and number of the parts assigned to each entry, place by place."""
    parts = len(books)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, uses = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            points = _integers(batch.column(0), scale, parts)
            for part in range(parts):
                index, _ = nearest(points[:, part], books[part])
                np.add.at(totals[part], index, points[:, part])
                uses[part] += np.bincount(index, minlength=books.shape[1])
        part, entry = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(list(totals[part, entry]), pa.list_(pa.int64())),
             pa.array(uses[part, entry])], ["part", "entry", "totals", "uses"])
    sums = map_batches(kept, work, "part int, entry int, totals array<long>, uses long")
    return (sums.select("part", "entry", F.posexplode("totals").alias("place", "total"), "uses")
            .groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("uses")))


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """``vec_id, label, code, error`` of each usable row of ``vectors(vec_id, label, embedding)``.

    ``code`` holds one byte per part, the index of its entry; ``error`` is the squared distance
    between the vector and what its code stands for.  Both are NULL for vectors of another length
    than the codebooks'.  Repeated rows and rows with a NULL id or label are kept.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("codes of one byte per part need at most 256 entries")
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).filter(usable(F.col("embedding")))
    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"
    fits = (F.size("embedding") == parts * width) & F.lit(entries > 0)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _integers(batch.column("embedding"), scale, parts)
            found = [nearest(points[:, part], books[part]) for part in range(parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found), pa.int64())], ["vec_id", "label", "code", "error"])
    others = rows.filter(~fits).select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return map_batches(rows.filter(fits), work, schema).union(others)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows with the same label; NULL labels are one."""
    codes = stage(codes, "codes")
    totals = stage(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
