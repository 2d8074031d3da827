"""Token counts, token files and pieces against the tokenizers' own results."""

from __future__ import annotations

import os
import tracemalloc
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import pieces, rans, token_files
from fleetlake.llm.token_counts import token_counts
from fleetlake.plans.tables import table
from tests.llm.made_up import documents, odd_texts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def own_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer
    known = own_ids.__dict__.setdefault(name, Tokenizer.from_file(tokenizer_file(name)))
    return known.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(spark, tables):
    real = [tuple(r) for r in table(spark, tables["odd"], "documents").select("doc_id", "text").limit(150).collect()]
    rows = odd_texts() + real
    got = token_counts(documents(spark, rows), tokenizer_file("word_bpe_49k.json"), limit=100).collect()
    want = [(i, len((t or "").encode()), len(own_ids("word_bpe_49k.json", t))) for i, t in rows]
    assert sorted(map(str, [tuple(r) for r in got])) == sorted(str((*w, w[2] > 100)) for w in want)


def test_files_restore_every_id_in_order(spark, tables, scratch):
    real = [tuple(r) for r in table(spark, tables["odd"], "documents").select("doc_id", "text").limit(150).collect()]
    rows = odd_texts() + [(i + 100, t) for i, t in real]
    token_files.write_tokens(documents(spark, rows), f"{scratch}/ids", tokenizer_file("byte_bpe_50k.json"), 2)
    got = token_files.read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*own_ids("byte_bpe_50k.json", text), 2], dtype="<u4")
        want.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_each_new_word_is_judged_once(monkeypatch):
    """Words with other white space, without a space and with a special token keep their own ids."""
    path, seen, judge = tokenizer_file("byte_bpe_50k.json"), [], token_files.plain
    monkeypatch.setattr(token_files, "plain", lambda word: seen.append(word) or judge(word))
    words = [" river", " two\nlines", "first", " a<|endoftext|>b", " ", ""]
    known = token_files.WordIds(path)
    for _ in range(2):
        places = known.look_up(words)
        ids, bounds = known.runs()
        assert [ids[bounds[k]:bounds[k + 1]].tolist() for k in places] == [own_ids("byte_bpe_50k.json", w) for w in words]
    assert len(seen) == len(set(seen)) and set(seen) <= set(words)


def test_files_of_an_empty_table(spark, scratch):
    token_files.write_tokens(documents(spark, []), f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("count", [0, 1, 5_000, rans.LANES * rans.SPAN + 3, 600_000])
def test_coding_round_trip(count):
    random = np.random.default_rng(count)
    symbols = np.minimum(random.zipf(1.3, count), 50_000) - 1
    table_ = rans.shared_table(np.bincount(symbols, minlength=50_257))
    block = rans.encode(symbols, table_)
    assert np.array_equal(rans.decode(block, table_), symbols)
    if len(block.states) > 1:  # a span alone, from its checkpoint
        first = rans.LANES * rans.SPAN
        assert np.array_equal(rans.decode_span(block, table_, 1), symbols[first:2 * first])


def test_damaged_block_is_found(spark, scratch):
    from pyspark.sql import functions as F
    token_files.write_tokens(documents(spark, [(1, "some text")]), f"{scratch}/a", tokenizer_file("byte_bpe_50k.json"))
    # The checksum is spoilt on purpose.
    (spark.read.parquet(f"{scratch}/a").withColumn("checksum", F.col("checksum") + 1)
     .write.parquet(f"{scratch}/b"))
    with pytest.raises(Exception, match="damaged"):
        token_files.read_tokens(spark, f"{scratch}/b").collect()


def all_segmentations(model: pieces.Pieces, word: str, at: int = 0) -> list[tuple[float, tuple[int, ...]]]:
    if at == len(word):
        return [(0.0, ())]
    return [(score + rest, ids + more) for end, score, ids in model.edges(word, at)
            for rest, more in all_segmentations(model, word, end)]


@pytest.mark.parametrize("word", ["▁the", "▁thereafter", "▁naïve", "▁x数y", "▁"])
def test_search_finds_the_best_segmentations(word):
    model = pieces.load(tokenizer_file("piece_bpe_32k.model"))
    every = sorted((-score for score, _ in all_segmentations(model, word)))
    found = model.search(word, 10)
    assert np.allclose([-score for score, _ in found], every[:10])
    assert len({ids for _, ids in found}) == len(found)
    assert pieces.best_ids(model, word)[0] == found[0][1]


def test_alternatives_of_a_text_are_its_next_best(spark):
    model = pieces.load(tokenizer_file("piece_bpe_32k.model"))
    row = pieces.encode_documents(documents(spark, [(1, "there after oaks")]), tokenizer_file("piece_bpe_32k.model"),
                                  5).first()
    words = [all_segmentations(model, w) for w in ("▁there", "▁after", "▁oaks")]
    every = sorted((-(a + b + c), x + y + z) for a, x in words[0] for b, y in words[1] for c, z in words[2])
    assert np.isclose(row["score"], -every[0][0])
    assert np.allclose([a["score"] for a in row["alternatives"]], [-s for s, _ in every[1:5]])
    for other in row["alternatives"]:
        ids = list(row["ids"])
        for change in sorted(other["changes"], key=lambda c: -c["first"]):
            ids[change["first"]:change["first"] + change["count"]] = change["ids"]
        assert tuple(ids) in {i for s, i in every if np.isclose(-s, other["score"])}


def test_runs_of_spaces_are_searched_whole(spark):
    model = pieces.load(tokenizer_file("piece_bpe_32k.model"))
    texts = ["if so:\n    go  on", "   a", "a    ", " ", "     ", "one two", "x" + " " * 40 + "y", ""]
    got = pieces.encode_documents(documents(spark, list(enumerate(texts))), tokenizer_file("piece_bpe_32k.model")).collect()
    for row in got:
        whole = "▁" + texts[row["doc_id"]].replace(" ", "▁")
        assert row["restored"]
        if len(whole) > 1:
            ranked = model.search(whole, 4)
            assert np.isclose(row["score"], ranked[0][0])
            assert np.allclose([a["score"] for a in row["alternatives"]], [score for score, _ in ranked[1:]])
    assert {row["doc_id"]: row["n_tokens"] for row in got}[4] == 1 + ("▁" * 6 not in model.known_parts)


def test_pieces_restore_texts(spark):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = [*odd_texts(), (20, "a ▁ b")]
    got = pieces.encode_documents(documents(spark, rows), tokenizer_file("piece_bpe_32k.model")).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for row in got:
        assert row["restored"] == (row["doc_id"] != 20)
        assert row["n_tokens"] == len(row["ids"])
        if row["restored"] and row["doc_id"]:
            assert library.decode(row["ids"]) == (texts[row["doc_id"]] or "")


def test_decoding_takes_memory_for_the_bytes_alone():
    """A long run of ids takes a few times its text, not a number for each byte."""
    words = [b" lighthouse", b" keeper"]
    model = SimpleNamespace(values=np.frombuffer(b"".join(words), dtype=np.uint8), bounds=np.array([0, 11, 18]))
    ids = np.arange(600_000, dtype=np.int32) % 2
    tracemalloc.start()
    texts = pieces.decode(model, ids, np.array([0, 3, 3, len(ids)]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts[:2] == [b"lighthouse keeper lighthouse", b""] and texts[2] == b"keeper" + b" lighthouse keeper" * 299_998
    assert most < 8 * 9 * len(ids)


def test_words_cut_together_equal_words_cut_alone(monkeypatch):
    model = pieces.load(tokenizer_file("piece_bpe_32k.model"))
    monkeypatch.setattr(pieces, "CHARACTERS", 400)
    words = ["", "the", "  of", "unbelievably", "naïveté", "日本語のテキスト", "\U0001F9EC͸x", "▁", "a▁b", "\x00", "x" * 90, "   ", "Zusammenhang", *(f"w{k}ord" for k in range(60))]
    ids, ends, scores, losses = pieces.cut_words(model, pa.array(words))
    for k, word in enumerate(words):
        alone = pieces.best_ids(model, pieces.SPACE + word.replace(" ", pieces.SPACE))
        assert (tuple(ids[ends[k]:ends[k + 1]].tolist()), scores[k], losses[k]) == alone
    assert [len(x) for x in pieces.cut_words(model, pa.array([], pa.string()))] == [0, 1, 0, 0]
