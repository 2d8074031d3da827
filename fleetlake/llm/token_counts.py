"""Token counts of documents without building their token ids.

A tokenizer that drops white space never joins text across it, so a text has as many tokens
as its white-space-separated pieces together.  Each distinct piece of a stretch of documents
is tokenized once; the counts are then joined to every document's piece frequencies and
summed.  The join happens inside the task that read the documents, so nothing is shuffled
and memory is bounded by the stretch, however common or rare the pieces are.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import WORD_SLICE_BYTES, list_bounds, map_texts

# Encoded words are large objects; only their lengths are kept from one group to the next.
WORDS_AT_ONCE = 1 << 14


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer of a ``.json`` file, loaded once per Python worker, without truncation,
    padding or threads of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def count_tokens(texts: pa.StringArray, tokenizer_path: str) -> np.ndarray:
    """Tokens of each text."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct, known = coded.dictionary.to_pylist(), tokenizer(tokenizer_path)
    pieces = np.array([len(e) for first in range(0, len(distinct), WORDS_AT_ONCE) for e in known.encode_batch(
        distinct[first:first + WORDS_AT_ONCE], add_special_tokens=False)], dtype=np.int64)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = list_bounds(words)
    # One row per (document, distinct word) with its frequency, joined to the counts by code.
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pair, frequency = np.unique(doc * max(1, len(pieces)) + codes, return_counts=True)
    doc, code = np.divmod(pair, max(1, len(pieces)))
    return np.bincount(doc, weights=pieces[code] * frequency, minlength=len(texts)).astype(np.int64)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    Counts are those of the tokenizer's own ``encode`` without added special tokens; strings
    of special tokens inside a text count as it reads them.  The tokenizer must drop white
    space.  NULL and empty texts have 0 bytes and 0 tokens; repeated rows and NULL ids are
    kept as they are; other columns are ignored.
    """
    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        text = part.column("text")
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pc.binary_length(text).cast(pa.int64()),
             pa.array(count_tokens(text, tokenizer_path), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), count,
                        "doc_id long, n_bytes long, n_tokens long", "doc_id", size=WORD_SLICE_BYTES)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
