"""Documents that share most of their word shingles, by a prefix-filtered similarity join.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a percentage.

1. All shingles are counted in a table of fixed size.  A shingle's place in the common order is
   the count of its cell, then its hash: rare shingles come first.
2. Documents with equal sets are one class from here on.
3. Two sets can only be similar if the first few shingles of both, their prefixes, have one in
   common.  Classes are joined on the shingles of their prefixes.  Filters rule out most pairs: by the
   sizes of both sets (length), by how much stands behind the shared shingle (position), and by a
   sketch of each set, whose differing bits are a lower bound of their difference (suffix).
   Long texts nearly all share some shingle of their prefixes, so they are matched by parts instead:
   their shingles are dealt to more parts than two similar sets have differences, so one part is equal.
4. Each class is first verified with one likely partner among those that share a shingle.  What
   these links connect needs no further comparison, so a large group of near copies costs about one
   pair for each copy.  Where many classes share a shingle, this is repeated between the groups found so
   far, as they fall apart otherwise.  Then all pairs that are still apart are joined, so no link is lost.
5. Each pair is verified once, by the shingles of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.texts import map_batches, text_slices
from fleetlake.operators.components import connected_components
from fleetlake.session import stage

# Cells of the table of counts, and how many of them travel in one row.
CELLS = 1 << 20
BLOCK = 1 << 10
# Partners that are compared with one copy of a text in one group.
PARTNERS = 256
# Rows of one shingle that are searched for likely partners together.
ROWS = 2048
# Shingles of more classes than this are searched for likely partners again, and how often in all.
CROWD, ROUNDS = 8, 3
# Sets of so many shingles are matched by parts, from this similarity in percent on: below it, parts would often be empty.
LONG, ALIKE = 400, 85
# Words of 64 bits in a sketch.
SKETCH = 8
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str, width: int = 4) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles: A-Z lower-cased, words split at ASCII white space.

    A text with fewer words than ``width`` is one shingle; one without words has none.
    """
    from xxhash import xxh3_64_intdigest
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(width, len(words))
    value = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        value = value * _FACTOR + hashes[place:place + len(value)]
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return np.unique(value ^ (value >> np.uint64(32)))


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit per stretch of hashes: whether a set holds an odd number of them.

    Each hash that only one of two sets holds changes one bit, so no more bits differ than hashes.
    """
    odd = np.bincount((hashes & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<u8")


def _measured(docs: DataFrame, width: int) -> DataFrame:
    """One row per document with the size and digest of its set, and each task's counts in blocks."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest
        counts = np.zeros(CELLS, dtype="<i8")
        names = ["doc_id", "text_hash", "n_shingles", "digest", "sketch", "block", "counts"]
        longs = pa.list_(pa.int64())
        for part in text_slices(batches):
            sizes, digests, sketches = [], [], []
            for text in part.column("text").to_pylist():
                found = shingles(text, width)
                np.add.at(counts, _cells(found), 1)
                sizes.append(len(found))
                digests.append(xxh3_128_digest(found.tobytes()))
                sketches.append(sketch(found).view(np.int64))
            none = pa.nulls(part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, longs), none.cast(pa.int32()), none.cast(pa.binary())], names)
        if counts.any():
            blocks = counts.reshape(-1, BLOCK)
            used = np.flatnonzero(blocks.any(axis=1))
            none = pa.nulls(len(used))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.int64())] * 3 + [none.cast(pa.binary()), none.cast(longs), pa.array(used, pa.int32()),
                                               pa.array([blocks[b].tobytes() for b in used], pa.binary())], names)
    return map_batches(docs, work, "doc_id long, text_hash long, n_shingles long, digest binary, "
                                   "sketch array<long>, block int, counts binary")


def _cell_counts(measured: DataFrame) -> np.ndarray:
    """The counts of all tasks added up: ``CELLS`` numbers, whatever the size of the corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, dtype="<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["block", "counts"])
    blocks = measured.filter("block is not null").select("block", "counts").repartition("block")
    total = np.zeros((CELLS // BLOCK, BLOCK), dtype=np.int64)
    for block, counts in map_batches(blocks, add, "block int, counts binary").collect():
        total[block] = np.frombuffer(counts, dtype="<i8")
    return total.ravel()


def part_keys(found: np.ndarray, percent: int) -> tuple[list[np.ndarray], bool]:
    """One key per part of a long set, and whether they meet every similar long set.

    Sizes fall into classes, and a pair is matched in the class of its smaller set.  A set with more
    filled parts than a similar pair has differences shares a whole part with each similar set.
    """
    keys, enough, low = [], True, LONG
    while low <= len(found):
        high = low * 3 // 2
        if 100 * (high - 1) >= percent * len(found):
            differ = (high - 1) * (100 - percent) // percent
            parts = differ + differ // 20 + 5
            part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # rises with the sorted hashes
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            value = (np.add.reduceat(found, starts) ^ np.uint64(low)) * _FACTOR
            keys.append(value ^ (value >> np.uint64(32)))
            enough &= len(starts) > differ
        low = high
    return keys, enough


def match_keys(found: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of which two similar sets have one in common, and how many of them are a prefix.

    The prefix holds the rarest shingles, as many as a similar set must meet one of; the other keys
    stand for parts.  Sets that only an equal set can match have none.
    """
    size = len(found)
    if percent * (size + 1) > 100 * size:
        return found[:0], 0
    parts, enough = part_keys(found, percent) if percent >= ALIKE else ([], False)
    length = 0
    if not enough or percent * size <= 100 * (LONG - 1):
        length = size + 1 + (-percent * size) // 100
    order = np.argsort(counts[_cells(found)], kind="stable")[:length] if length else slice(0)
    return np.concatenate([found[order], *parts]), length


def _keys(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """The keys of each document, those of its prefix first."""
    table = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 0xFFFFFFFF).astype(np.uint32))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, lengths = [], []
            for text in part.column("text").to_pylist():
                keys, length = match_keys(shingles(text, width), table.value, percent)
                grams.append(keys.view(np.int64))
                lengths.append(length)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), pa.array(grams, pa.list_(pa.int64())),
                                              pa.array(lengths, pa.int32())], ["doc_id", "text_hash", "grams", "prefix"])
    return map_batches(docs, work, "doc_id long, text_hash long, grams array<long>, prefix int")


def _may_match(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix filter for two sets that share the shingle at their ``place``.

    The first shingle that two similar sets share has all others that they share behind it.
    """
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{c}") for c in ("size", "place") for x in (a, b))
    most = F.least(size_a - at_a, size_b - at_b)
    differ = sum((F.bit_count(F.get(f"{a}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(k)))) for k in range(SKETCH)), F.lit(0))
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (most * (100 + percent) >= (size_a + size_b) * percent)
            & (differ * (100 + percent) <= (size_a + size_b) * (100 - percent)))


def needed(size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles the prefixes of two similar sets must share.

    What only stands behind the prefix that ends first can add no more than that set's rest.
    """
    rest = -(-percent * np.maximum(size_a, size_b) // 100) - 1
    return -(-percent * (size_a + size_b) // (100 + percent)) - rest


def likely_partners(keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int,
                    parts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with equal ``keys``, which are sorted, that may be similar by their sketches.

    Each row gets the row before it and the first of its key.  In longer runs it gets the first row
    that may be similar and the one whose sketch is nearest.  Rows of equal ``parts`` are no pair.
    """
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    ends = np.append(starts[1:], len(keys))
    rows = np.arange(len(keys))
    parts = rows if parts is None else parts
    one, other = [rows, rows], [np.repeat(starts, ends - starts), np.maximum(rows - 1, np.repeat(starts, ends - starts))]
    for start, end in zip(starts[ends - starts > CROWD].tolist(), ends[ends - starts > CROWD].tolist()):
        if (parts[start:end] == parts[start]).all():
            continue
        for low in range(start, end, 256):
            part = slice(low, min(low + 256, end))
            apart = np.bitwise_count(sketches[part, None] ^ sketches[None, start:end]).sum(axis=2, dtype=np.int64)
            apart[parts[part, None] == parts[None, start:end]] = 1 << 40
            near = apart * (100 + percent) <= (sizes[part, None] + sizes[None, start:end]) * (100 - percent)
            one += [rows[part], rows[part]]
            other += [start + near.argmax(axis=1), start + apart.argmin(axis=1)]
    a, b = np.concatenate(one), np.concatenate(other)
    apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
    alike = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    kept = (parts[a] != parts[b]) & alike & (apart * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent))
    return a[kept], b[kept]


def _likely_pairs(shared: DataFrame, percent: int, tried: DataFrame | None = None) -> DataFrame:
    """``a, b``: each class with the likely partner that shares most of its prefix, the first of equals.

    Partners are of another ``part``.  Pairs that were ``tried`` before are left out.
    """
    block = F.pmod(F.xxhash64("one.node"), (F.col("uses") / ROWS + 1).cast("int"))
    rows = (shared.select(F.xxhash64("gram", block).alias("key"), "one.node", "one.size", "one.sketch", "part")
            .repartition("key").sortWithinPartitions("key", "node"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            key, node, size = (np.concatenate([p.column(k).to_numpy() for p in parts]) for k in range(3))
            bits = np.concatenate([p.column(3).flatten().to_numpy() for p in parts]).view(np.uint64).reshape(-1, SKETCH)
            group = np.concatenate([p.column(4).to_numpy() for p in parts])
            a, b = likely_partners(key, size.astype(np.int64), bits, percent, group)
            turned = node[a] > node[b]
            found = np.stack([np.where(turned, node[b], node[a]), np.where(turned, node[a], node[b])])
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(needed(size[a].astype(np.int64), size[b], percent))],
                                              ["a", "b", "needed"])
        for batch in filter(len, batches):
            key = batch.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last run may go on in the next batch
            if cut or (held and held[-1].column(0)[-1].as_py() != key[0]):
                yield pairs([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield pairs(held)
    pairs = map_batches(rows, work, "a long, b long, needed long").groupBy("a", "b", "needed").agg(F.count(F.lit(1)).alias("shared"))
    # Not every shared shingle proposes a pair, and fewer do so once most of a group is connected.
    pairs = pairs.filter(2 * F.col("shared") >= F.col("needed")) if tried is None else pairs.join(tried, ["a", "b"], "left_anti")
    return (pairs.groupBy("b")
            .agg(F.min(F.struct((-F.col("shared")).alias("rank"), "a")).alias("best")).select("best.a", "b"))


def reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` / 100."""
    return (100 + percent) * len(np.intersect1d(a, b, assume_unique=True)) >= percent * (len(a) + len(b))


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` of classes that are similar.

    The text of ``a`` meets those of its partners in groups of about ``PARTNERS``.
    """
    shares = pairs.groupBy("a").agg((F.count(F.lit(1)) / PARTNERS + 1).cast("int").alias("shares"))
    roles = (pairs.join(shares, "a").select(F.col("b").alias("node"), F.col("a").alias("host"),
                                            F.pmod(F.xxhash64("b"), "shares").cast("int").alias("share"), F.lit(1).alias("guest"))
             .union(shares.select("a", "a", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)), F.lit(0))))
    wanted = stage(roles.join(classes.select("node", "text_of"), "node"), "pairs")
    texts = (docs.join(wanted, docs["doc_id"].eqNullSafe(F.col("text_of.doc_id")) & (docs["text_hash"] == F.col("text_of.text_hash")))
             .select("host", "share", "guest", "node", "text")
             .repartition("host", "share").sortWithinPartitions("host", "share", "guest"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, own = None, None
        for part in text_slices(batches):
            a, b = [], []
            for of, guest, node, text in zip(*(part.column(c).to_pylist() for c in ("host", "guest", "node", "text"))):
                if guest:
                    if reaches(own, shingles(text, width), percent):
                        a.append(of)
                        b.append(node)
                elif of != host:
                    host, own = of, shingles(text, width)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return map_batches(texts, work, "a long, b long")


def _links(grams: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` of the classes that similar pairs connect.

    ``grams(gram, node, place)`` are their keys, with the place in the prefix or -1 for a part.
    """
    used = grams.withColumn("uses", F.count(F.lit(1)).over(Window.partitionBy("gram"))).filter("uses > 1")
    shared = stage(used.join(classes.select("node", "size", "sketch"), "node")
                   .select("gram", "uses", F.struct("size", "node", F.greatest("place", F.lit(0)).alias("place"), "sketch").alias("one")), "grams")

    def with_parts(rows: DataFrame) -> DataFrame:
        return (rows.join(found, F.col("one.node") == F.col("node"), "left")
                .select("gram", "uses", "one", F.coalesce("component", "one.node").alias("part")))

    tried = stage(_likely_pairs(shared.withColumn("part", F.col("one.node")), percent), "pairs")
    found = connected_components(_verified(tried, classes, docs, width, percent))
    for _ in range(ROUNDS - 1):
        pairs = stage(_likely_pairs(with_parts(shared.filter(F.col("uses") > CROWD)), percent, tried), "pairs")
        if pairs.isEmpty():
            break
        tried = tried.union(pairs)
        links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_verified(pairs, classes, docs, width, percent))
        found = connected_components(links)

    placed = stage(with_parts(shared.withColumn("one", F.col("one").dropFields("sketch"))).drop("uses"), "grams")
    homes = (placed.groupBy("gram", "part").agg(F.count(F.lit(1)).alias("rows")).groupBy("gram")
             .agg(F.max(F.struct("rows", "part")).alias("most"), F.count(F.lit(1)).alias("parts")).filter("parts > 1"))
    split = stage(placed.join(homes.select("gram", F.col("most.part").alias("home")), "gram")
                  .join(classes.select("node", "sketch"), F.col("one.node") == F.col("node"))
                  .select("gram", F.col("one").withField("sketch", F.col("sketch")).alias("one"), "part", "home"), "grams")
    away = split.filter("part <> home").select("gram", F.col("one").alias("other"), F.col("part").alias("other_part"))
    second = (split.join(away, "gram")
              .filter((F.col("part") != F.col("other_part")) & _may_match("one", "other", percent)
                      & ((F.col("part") == F.col("home")) | (F.col("one.node") < F.col("other.node"))))
              .select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct())
    more = _verified(stage(second.join(tried, ["a", "b"], "left_anti"), "pairs"), classes, docs, width, percent)
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100.  ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  NULL texts count as empty; a text without words is linked with
    nothing.  Repeated rows are kept.  Rows with a NULL id take part, but name no component; where
    all rows of a component lack an id, ``component_id`` is NULL.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be 1 to 100")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    measured = stage(_measured(docs, width), "shingle-sets")
    sets = measured.filter("block is null").select("doc_id", "text_hash", "n_shingles", "digest", "sketch")
    classes = stage(sets.filter("n_shingles > 0").groupBy("digest")
                    .agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").cast("int").alias("size"), F.first("sketch").alias("sketch"),
                         F.min(F.struct("doc_id", "text_hash")).alias("text_of"))
                    .withColumn("node", F.monotonically_increasing_id()), "classes")
    keys = _keys(docs, _cell_counts(measured), width, percent).filter(F.size("grams") > 0)
    grams = (keys.join(classes, keys["doc_id"].eqNullSafe(F.col("text_of.doc_id")) & (keys["text_hash"] == F.col("text_of.text_hash")))
             .select("node", "prefix", F.posexplode("grams").alias("at", "gram"))
             .select("node", "gram", F.when(F.col("at") < F.col("prefix"), F.col("at")).otherwise(-1).alias("place")))
    found = _links(stage(grams, "grams"), classes, docs, width, percent)
    labelled = classes.join(found, "node", "left").select("digest", "first_id", F.coalesce("component", "node").alias("component"))
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stage(labelled.join(ids, "component").select("digest", "component_id"), "classes")
    return (sets.join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
