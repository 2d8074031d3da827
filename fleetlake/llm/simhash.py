"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

1. Every document gets a 64-bit fingerprint: the majority vote of the hashes of its word
   shingles, bit by bit.  Documents with equal fingerprints are one class from here on.
2. The 64 bits are cut into five bands.  Two fingerprints that differ in at most three bits
   agree in at least two whole bands, so they share one of the ten keys made of two bands.
3. The classes that share a key are compared bit-sliced: bit ``b`` of all fingerprints is
   stored as one packed plane, a shifted plane is compared with itself, and carry-save
   counters add up the differences of 64 comparisons per machine word.  A block is abandoned
   once every comparison in it exceeds the radius.
4. Links only join classes that are not yet connected within their key, so a large group of
   near copies yields about as many links as it has classes, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import map_batches, map_texts
from fleetlake.operators.components import connected_components
from fleetlake.plans.tables import stage

# First bit and width of the five bands of a fingerprint.
BANDS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
RADIUS = len(BANDS) - 2
BLOCK_WORDS = 512


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text: A-Z lower-cased, words split at ASCII white space."""
    from xxhash import xxh64_intdigest
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    last = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)),
                         dtype="<u8", count=len(last))
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every document."""
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], dtype="<u8")
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])
    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), work,
                     "doc_id long, fingerprint long", "doc_id")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row ``b`` holds bit ``b`` of all fingerprints, 64 of them to a word, and a spare word."""
    padded = np.zeros(-(-len(prints) // 64) * 64 + 64, dtype="<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes in which fingerprint ``i + by`` stands at place ``i``."""
    words, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    width = planes.shape[-1] - words
    if width > 0:
        out[..., :width] = planes[..., words:] >> np.uint64(bits)
        if bits:
            out[..., :width - 1] |= planes[..., words + 1:] << np.uint64(64 - bits)
    return out


def within_radius(planes: np.ndarray, by: int, wanted: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Which fingerprints ``i`` marked in ``wanted`` (a packed plane) differ from fingerprint
    ``i + by`` in at most ``radius`` (0 to 3) bits, as a packed plane."""
    other = shifted(planes, by)
    near = np.zeros_like(wanted)
    for start in range(0, len(wanted), BLOCK_WORDS):
        part = slice(start, start + BLOCK_WORDS)
        beyond = ~wanted[part]
        ones, twos = np.zeros_like(beyond), np.zeros_like(beyond)
        for bit in range(64):
            differ = planes[bit, part] ^ other[bit, part]
            carry = ones & differ
            ones ^= differ
            beyond |= twos & carry
            twos ^= carry
            if radius < 3:
                beyond |= (twos & ones) if radius == 2 else twos if radius == 1 else (ones | twos)
            if bit % 8 == 7 and (beyond == ~np.uint64(0)).all():
                break
        near[part] = ~beyond
    return near


def _marks(plane: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(plane.view(np.uint8), bitorder="little")[:count].astype(bool)


def near_links(keys: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal ``keys``, all fingerprints reachable by
    steps of at most ``radius`` bits.  At most one link less than fingerprints per run."""
    count = len(keys)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if count else np.zeros(0, int)
    sizes = np.diff(np.concatenate((starts, [count])))
    root = np.arange(count)
    apart = sizes - 1  # unions still possible in each run
    left, right = [], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = int(root[i])
        return i

    rows = run = planes = None
    by = 1
    while True:
        live = (sizes > by) & (apart > 0)
        if not live.any():
            break
        if rows is None or live.sum() and sizes[live].sum() < 0.7 * len(rows):
            picked = np.flatnonzero(live)
            rows, _ = _runs(starts[picked], sizes[picked])
            run = np.repeat(picked, sizes[picked])
            planes = bit_planes(prints[rows])
        same = np.zeros(planes.shape[1] * 64, dtype=bool)
        same[:len(rows) - by] = (run[by:] == run[:-by]) & (apart[run[:-by]] > 0)
        hits = np.flatnonzero(_marks(within_radius(planes, by, np.packbits(same, bitorder="little").view("<u8"),
                                                   radius), len(rows)))
        first, second = rows[hits], rows[hits + by]
        open_ = root[first] != root[second]
        for a, b, group in zip(first[open_].tolist(), second[open_].tolist(), run[hits][open_].tolist()):
            x, y = find(a), find(b)
            if x != y:
                root[max(x, y)] = min(x, y)
                apart[group] -= 1
                left.append(a)
                right.append(b)
        by += 1
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0), ends


def _link_runs(radius: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            key, bits, node = (np.concatenate([p.column(i).to_numpy() for p in parts]) for i in range(3))
            a, b = near_links(key, bits.view("<u8"), radius)
            return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last run may go on in the next batch
            if cut or (held and held[-1].column(0)[-1].as_py() != key[0]):
                yield close([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield close(held)
    return work


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lowercase hex digits.  Documents are linked when their fingerprints
    differ in at most ``radius`` (0 to 3) bits; ``component_id`` is the smallest ``doc_id``
    that links reach, the document's own included.  NULL texts count as empty; texts without
    words have fingerprint zero and are linked like any other.  Repeated rows are kept.  Rows
    with a NULL id keep it and belong to the component of their fingerprint.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"radius must be 0 to {RADIUS}")
    prints = stage(fingerprints(docs, shingle), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node is not null")

    def band(number: int):
        first, width = BANDS[number]
        return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))

    keys = F.array(*[F.lit(place << 32) + F.shiftleft(band(i), 13) + band(j)
                     for place, (i, j) in enumerate(combinations(range(len(BANDS)), 2))])
    keyed = classes.select(F.explode(keys).alias("key"), "fingerprint", "node")
    links = map_batches(keyed.repartition("key").sortWithinPartitions("key", "fingerprint"),
                        _link_runs(radius), "a long, b long")
    found = connected_components(links)
    labelled = (classes.join(found, "node", "left")
                .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(labelled, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
