"""SimHash groups against a brute-force comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlake.llm import simhash
from tests.llm.made_up import documents, odd_texts


def brute_fingerprint(text: str | None) -> int:
    """Word by word and bit by bit, with the hash function of the xxhash package."""
    import re

    from xxhash import xxh64
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if least[j] < least[i] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    least[i], changed = least[j], True
    return least


def test_groups_equal_brute_force(spark):
    chance = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    rows = odd_texts()
    for base in range(12):
        text = chance.choices(words, k=chance.choice([4, 60, 300]))
        for copy in range(6):
            rows.append((100 + 10 * base + copy, " ".join(text)))
            text = text.copy()
            text[chance.randrange(len(text))] = chance.choice(words)
    got = simhash.near_copies(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = {i: brute_fingerprint(t) for i, t in rows if i is not None}
    least = brute_components(prints, 3)
    for row in got:
        if row["doc_id"] is not None:
            assert int(row["fingerprint"], 16) == prints[row["doc_id"]]
            assert row["component_id"] == least[row["doc_id"]]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_what_is_near(radius):
    chance = np.random.default_rng(radius)
    centres = chance.integers(0, 2 ** 63, 40, dtype=np.uint64)
    prints = np.repeat(centres, 30)
    for _ in range(4):
        flip = chance.random(len(prints)) < 0.6
        prints = np.where(flip, prints ^ (np.uint64(1) << chance.integers(0, 64, len(prints)).astype(np.uint64)), prints)
    keys = np.repeat(np.arange(8), 150)
    a, b = simhash.near_links(keys, prints, radius)
    assert (keys[a] == keys[b]).all()
    assert all((int(x) ^ int(y)).bit_count() <= radius for x, y in zip(prints[a], prints[b]))
    for key in range(8):
        own = np.flatnonzero(keys == key)
        want = brute_components({int(i): int(prints[i]) for i in own}, radius)
        links = int((keys[a] == key).sum())
        assert links == len(own) - len(set(want.values()))


def test_empty_table(spark):
    assert simhash.near_copies(documents(spark, [])).count() == 0
