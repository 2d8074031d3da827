"""Token ids of a corpus in compressed files that many readers can decode in parallel.

A written corpus is a folder of Parquet files.  A row is a block of whole documents: their ids
and lengths, the coded token ids, checkpoints inside the block, a checksum, and the frequency
table.  The blocks of a file share one static table, which Parquet stores once.  Blocks are
in ascending order of ``doc_id``, over ``part`` and ``block``.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm import rans
from fleetlake.llm.texts import WORD_SLICE_BYTES, gather, list_bounds, map_batches, text_slices
from fleetlake.llm.token_counts import tokenizer

# A block is closed once it has this many token ids.
BLOCK_TOKENS = 1 << 20
# Ids that share a frequency table, at least; a task holds about as many at once.
TABLE_TOKENS = 1 << 24
ROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                 ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("states", pa.binary()),
                 ("places", pa.list_(pa.int64())), ("checksum", pa.int64()), ("frequencies", pa.binary())])
BLOCKS = ("part int, block int, doc_ids array<long>, lengths array<long>, words binary, states binary, "
          "places array<long>, checksum long, frequencies binary")
# White space in which a cut before a space changes how the tokenizer groups it.
UNEVEN_SPACES = r"[\s\x0b\x{85}\p{Z}] (?:[\s\x0b\x{85}\p{Z}]|$)"


# A word with the space before it and no other white space.
plain = re.compile(r" \S+").fullmatch
# Words that a worker remembers with their ids, at most.
KNOWN_WORDS = 400_000


class WordIds:
    """Token ids of words, encoded once each while the worker remembers them."""

    def __init__(self, path: str) -> None:
        self.tokenizer = tokenizer(path)
        self.mark = next(t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special)
        # Ids that begin with a space: in text of plain words, each of them begins a word.
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.starts[[number for token, number in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.bounds = array("I"), array("q", [0])

    def add(self, ids: list[int]) -> None:
        self.ids.extend(ids)
        self.bounds.append(len(self.ids))

    def encode(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(
            e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)), dtype=np.uint32)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The place of each word's ids among all remembered runs."""
        if len(self.places) > KNOWN_WORDS:
            self.clear()
        new = [w for w in words if w not in self.places]
        alone, parted, rest = [], [], []
        for word in new:
            (rest if self.mark in word else alone if plain(word) else parted).append(word)
        for first in range(0, len(alone), 1 << 14):
            part = alone[first:first + (1 << 14)]
            found = self.encode(["".join(part[k:k + 64]) for k in range(0, len(part), 64)])
            starts = np.flatnonzero(self.starts[found])
            if len(starts) != len(part):  # not a tokenizer that keeps words apart
                raise ValueError("the tokenizer does not begin each word with a token that holds its space")
            self.bounds.extend((np.append(starts[1:], len(found)) + len(self.ids)).tolist())
            self.ids.frombytes(found.tobytes())
        # A special token parts texts completely, so other words can share a call with it between them.
        stop = self.tokenizer.token_to_id(self.mark)
        for first in range(0, len(parted), 1 << 14):
            part = parted[first:first + (1 << 14)]
            found = self.encode([self.mark.join([*part[k:k + 64], ""]) for k in range(0, len(part), 64)])
            stops = np.flatnonzero(found == stop)
            self.bounds.extend((stops - np.arange(len(stops)) + len(self.ids)).tolist())
            self.ids.frombytes(found[found != stop].tobytes())
        for word in rest:
            self.add(self.tokenizer.encode(word, add_special_tokens=False).ids)
        start = len(self.places)
        self.places.update(zip(chain(alone, parted, rest), range(start, start + len(new))))
        return np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self.ids, dtype=np.uint32), np.array(self.bounds, dtype=np.int64)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def encode_texts(texts: pa.StringArray, path: str, end: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after another, and where each text starts and ends.

    For byte-level tokenizers that group text into words with the one space before them: a
    cut before each space then changes nothing, so each distinct word is encoded once.  Texts
    with longer white space, where a cut could matter, are encoded whole.
    """
    known = word_ids(path)
    whole = pc.match_substring_regex(texts, UNEVEN_SPACES)
    words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = list_bounds(words)
    firsts = np.unique(codes[bounds[:-1]]) if len(codes) else codes  # words without a space before them
    asked = pa.concat_arrays([pc.binary_join_element_wise("", distinct, " "), distinct.take(pa.array(firsts))])
    places = known.look_up(asked.to_numpy(zero_copy_only=False).tolist())
    picks = places[codes]
    picks[bounds[:-1]] = places[len(distinct) + np.searchsorted(firsts, codes[bounds[:-1]])]
    ids, runs = known.runs()
    own = [known.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.filter(whole).to_pylist()]
    if end is not None:
        own.append([end])
    lengths = np.fromiter(map(len, own), dtype=np.int64, count=len(own))
    ids = np.concatenate((ids, np.fromiter(chain.from_iterable(own), dtype=np.uint32, count=int(lengths.sum()))))
    before, runs = len(runs) - 1, np.concatenate((runs, runs[-1] + np.cumsum(lengths)))
    singles = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    picks[bounds[singles]] = before + np.arange(len(singles))
    if end is not None:
        picks = np.insert(picks, bounds[1:], len(runs) - 2)
        bounds = bounds + np.arange(len(bounds))
    flat, at = gather(ids, runs, picks)
    return flat, at[bounds]


def _blocks(part: int, number: int, texts: list[tuple[int | None, np.ndarray]], vocabulary: int) -> pa.RecordBatch:
    """Code texts in blocks of about ``BLOCK_TOKENS`` ids with one frequency table."""
    counts = np.bincount(np.concatenate([ids for _, ids in texts]), minlength=vocabulary)
    table = rans.shared_table(counts)
    sizes = np.cumsum([len(ids) for _, ids in texts])
    cuts = np.flatnonzero(np.diff(sizes // BLOCK_TOKENS)) + 1
    rows = []
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        flat = np.concatenate([ids for _, ids in texts[first:last]])
        coded = rans.encode(flat, table)
        rows.append({
            "part": part, "block": number + len(rows), "doc_ids": [i for i, _ in texts[first:last]],
            "lengths": [len(ids) for _, ids in texts[first:last]], "words": coded.words.astype("<u4").tobytes(),
            "states": coded.states.astype("<u8").tobytes(), "places": coded.places.tolist(),
            "checksum": crc32(flat.astype("<u4").tobytes()), "frequencies": table.frequency.astype("<u4").tobytes()})
    return pa.RecordBatch.from_pylist(rows, schema=ROW)


def write_tokens(docs: DataFrame, folder: str, path: str, end: int | None = None) -> None:
    """Encode ``docs(doc_id, text)`` and write the token ids to the new folder ``folder``.

    ``path`` names the tokenizer file; ``end`` is appended to every document.  NULL texts
    count as empty.  Rows with a NULL id come first; rows that share an id are neighbours in
    the order of their texts.  An empty table gives a folder without blocks.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        vocabulary = tokenizer(path).get_vocab_size()
        held: list[tuple[int | None, np.ndarray]] = []
        for piece in text_slices(batches, WORD_SLICE_BYTES):
            flat, bounds = encode_texts(piece.column("text"), path, end)
            flat = flat.astype(np.uint16 if vocabulary <= 1 << 16 else np.uint32)
            held += zip(piece.column("doc_id").to_pylist(), np.split(flat, bounds[1:-1]))
            size += len(flat)
            if size >= TABLE_TOKENS:
                done = _blocks(part, number, held, vocabulary)
                yield done
                number, size, held = number + done.num_rows, 0, []
        if held:
            yield _blocks(part, number, held, vocabulary)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, write, BLOCKS).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files at ``folder``.

    ``start`` counts the ids of all documents before it.  A block whose ids do not match its
    checksum fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = rans.table_of(np.frombuffer(row["frequencies"], "<u4"))
                lengths = np.array(row["lengths"], dtype=np.int64)
                block = rans.Block(int(lengths.sum()), np.frombuffer(row["words"], "<u4"),
                                   np.frombuffer(row["states"], "<u8").reshape(-1, rans.LANES),
                                   np.array(row["places"], dtype=np.int64))
                raw = rans.decode(block, table).astype("<u4").tobytes()
                if crc32(raw) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.cumsum(lengths)
                sums = [crc32(raw[4 * (b - n):4 * b]) for n, b in zip(lengths.tolist(), ends.tolist())]
                many = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * many, pa.int32()), pa.array([row["block"]] * many, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(folder)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # Running sums over the files, then over the blocks of each file.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    files = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("file_start"))
    starts = (sizes.select("part", "block", (F.sum("n").over(Window.partitionBy("part").orderBy("block"))
                                             - F.col("n")).alias("block_start"))
              .join(files, "part").select("part", "block", (F.col("file_start") + F.col("block_start")).alias("first")))
    found = map_batches(blocks, read, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "block"])
            .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
