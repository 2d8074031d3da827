"""Vector codes against a plain search through every codebook entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string, part int"


def brute(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors with lists and loops."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[list(cut[i][p]) for i in list(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)]
                for i, v in cut.items()}
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = assign()
    return books, {i: bytes(k for _, k in f) for i, f in found.items()}, {i: sum(d for d, _ in f) for i, f in found.items()}


@pytest.mark.parametrize("count,spread", [(300, 1.0), (5, 1.0), (200, 0.01)])
def test_codes_equal_brute_force(spark, count, spread):
    chance = random.Random(count)
    vectors = {i: [float(np.float32(chance.gauss(0, spread))) for _ in range(12)] for i in chance.sample(range(10 ** 6), count)}
    labels = {i: chance.choice([None, 1, 2]) for i in vectors}
    bad = [(None, 1), ([1.0, None] * 6, 1), ([math.nan] * 12, 2), ([math.inf] + [0.0] * 11, None), ([-math.inf] * 12, 1)]
    rows = [(i, v, labels[i], "x", "x", 1) for i, v in vectors.items()] + [(-k, v, label, "x", "x", 1) for k, (v, label) in enumerate(bad)]
    df = spark.createDataFrame(rows, VECTORS)
    books, codes, errors = brute(vectors, 3, 16, 2)
    fitted = vector_codes.fit(df, parts=3, entries=16)
    assert fitted.tolist() == books
    got = vector_codes.with_label_errors(vector_codes.encode(df, fitted)).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in got} == {i: (codes[i], errors[i]) for i in vectors}
    for r in got:
        assert r["label_error"] == sum(e for i, e in errors.items() if labels[i] == r["label"])


def test_search_by_sums_finds_the_nearest_entry():
    chance = np.random.default_rng(1)
    for width in (1, 4, 9):
        book, points = (chance.integers(-6, 6, (n, width)) for n in (40, 2000))
        apart = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        index, distance = vector_codes.nearest(points, book)
        assert (index == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_odd_vectors(spark):
    """Another length gives no code; repeated rows and missing ids are kept; large components are refused."""
    rows = [(1, [0.5, 1.0], 1), (1, [0.5, 1.0], 1), (None, [0.25, 0.0], None), (2, [1.0], 3), (3, [], 3)]
    df = spark.createDataFrame([(*r, "x", "x", 1) for r in rows], VECTORS)
    got = vector_codes.encode(df, vector_codes.fit(df, parts=2)).collect()
    assert len(got) == 5 and sorted(r["vec_id"] for r in got if r["code"] is None) == [2, 3]
    empty = df.limit(0)
    assert vector_codes.with_label_errors(vector_codes.encode(empty, vector_codes.fit(empty))).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit(df, parts=3)
    with pytest.raises(ValueError, match="too large"):
        vector_codes._integers(pa.array([[1e30, 0.0]]), 256, 2)
