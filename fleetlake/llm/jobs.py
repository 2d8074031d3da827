"""The operators run over a folder of tables, with the settings used in production.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over all rows of its tables.
Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (decontamination, page_text, pieces, quality, shingle_join, simhash, token_counts,
                           token_files, toxicity, vector_codes)
from fleetlake.plans.tables import table
from fleetlake.session import run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("set TOKENIZER_DIR to the folder with the tokenizer files")
    return os.path.join(folder, name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    return quality.quality_scores(docs, quality.fit(docs, table(spark, tables_dir, "labels")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity.fit(docs, table(spark, tables_dir, "labels")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values."""
    return decontamination.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_copies(table(spark, tables_dir, "documents"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and list what the files hold."""
    folder = run_folder(spark, "tokens")
    token_files.write_tokens(table(spark, tables_dir, "documents"), folder, tokenizer_file(BYTE_TOKENIZER),
                             END_OF_DOCUMENT)
    return token_files.read_tokens(spark, folder)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages")
    return page_text.page_texts(pages, page_text.learn_scores(pages))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with its closest other segmentations."""
    return pieces.encode_documents(table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))


def documents_sharing_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of four-word shingles and its group of documents that share 85 % of them."""
    return shingle_join.similar_documents(table(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, its error, and a digest of the codebooks behind it."""
    vectors = table(spark, tables_dir, "embeddings")
    books = vector_codes.fit(vectors)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = vector_codes.with_label_errors(vector_codes.encode(vectors, books))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
