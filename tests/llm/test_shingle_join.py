"""Documents that share shingles, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fleetlake.llm import shingle_join
from tests.llm.made_up import documents, odd_texts


def brute_set(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def brute_components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    least = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while any(least[i] != least[j] for i, j in links):
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    return least


def made_up_copies(seed: int) -> list[tuple[int, str]]:
    """Groups of texts that drift apart word by word, some around a passage that many share."""
    chance = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    passage, rows = chance.choices(words, k=60), []
    for group in range(14):
        text = chance.choices(words, k=chance.choice([3, 7, 12, 40, 150]))
        if group % 3 == 0:
            text[5:5] = passage
        for copy in range(9):
            rows.append((1000 + 20 * group + copy, " ".join(text)))
            text = text.copy()
            text[chance.randrange(len(text))] = chance.choice(words)
            if chance.random() < 0.3:
                text.append(chance.choice(words))
    chance.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent,width", [(85, 4), (60, 2)])
def test_groups_equal_brute_force(spark, percent, width):
    rows = odd_texts() + made_up_copies(percent)
    got = shingle_join.similar_documents(documents(spark, rows), width, percent).collect()
    assert len(got) == len(rows)
    sets = {i: brute_set(t, width) for i, t in rows if i is not None}
    least = brute_components(sets, percent)
    assert len(set(least.values())) < len(least) - 40
    for row in got:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), least[row["doc_id"]])


def test_repeated_ids_and_missing_ids(spark):
    """Rows that repeat an id keep their own texts; rows without an id link others."""
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()
    rows = [(5, " ".join(text)), (5, "something else"), (None, " ".join(text)), (9, "something  Else"), (None, "alone"), (7, None), (8, "")]
    got = sorted(map(tuple, shingle_join.similar_documents(documents(spark, rows)).collect()), key=str)
    assert got == sorted([(5, 11, 5), (5, 1, 5), (None, 11, 5), (9, 1, 5), (None, 1, None), (7, 0, 7), (8, 0, 8)], key=str)


def test_sketches_never_rule_out_a_similar_pair():
    chance = np.random.default_rng(4)
    for _ in range(300):
        a = np.unique(chance.integers(0, 2 ** 64, chance.integers(1, 2000), dtype=np.uint64))
        b = np.unique(np.concatenate((a[chance.random(len(a)) < 0.9], chance.integers(0, 2 ** 64, chance.integers(0, 20), dtype=np.uint64))))
        both, either = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        assert shingle_join.reaches(a, b, 85) == (100 * both >= 85 * either)
        assert np.bitwise_count(shingle_join.sketch(a) ^ shingle_join.sketch(b)).sum() <= either - both


def test_similar_sets_have_a_key_in_common_and_other_long_sets_do_not():
    chance = np.random.default_rng(6)
    counts = np.zeros(shingle_join.CELLS, dtype=np.uint32)
    common = chance.integers(0, 2 ** 64, 40, dtype=np.uint64)  # shingles that all of these long sets hold
    others = [np.unique(np.concatenate((common, chance.integers(0, 2 ** 64, 3000, dtype=np.uint64)))) for _ in range(20)]
    keys = np.concatenate([np.unique(shingle_join.match_keys(one, counts, 85)[0]) for one in others])
    assert len(keys) - len(np.unique(keys)) < 10  # a part seldom holds nothing but common shingles
    alike = 0
    for _ in range(1500):
        a = np.unique(chance.integers(0, 2 ** 64, int(np.exp(chance.uniform(2, 8))), dtype=np.uint64))
        b = np.unique(np.concatenate((a[chance.random(len(a)) < chance.uniform(0.85, 1)], chance.integers(0, 2 ** 64, chance.integers(0, 1 + len(a) // 12), dtype=np.uint64))))
        if len(a) != len(np.intersect1d(a, b)) and shingle_join.reaches(a, b, 85):
            alike += 1
            assert len(np.intersect1d(shingle_join.match_keys(a, counts, 85)[0], shingle_join.match_keys(b, counts, 85)[0]))
    assert alike > 500


def test_likely_partners_stay_within_their_key():
    chance = np.random.default_rng(5)
    keys = np.repeat(np.arange(6), [1, 2, 9, 40, 600, 3])
    sketches = np.repeat(chance.integers(0, 2 ** 63, (1, 8), dtype=np.uint64), len(keys), axis=0)
    a, b = shingle_join.likely_partners(keys, np.full(len(keys), 50), sketches, 85)
    assert (keys[a] == keys[b]).all() and (a != b).all() and set(a) | set(b) == set(range(1, len(keys)))


def test_likely_partners_connect_different_groups_only():
    """A nearer row of the own group does not hide the row that could connect it to another one."""
    sketches = np.zeros((30, 8), dtype=np.uint64)
    sketches[20:] = 1
    groups = np.repeat([7, 8], [20, 10])
    a, b = shingle_join.likely_partners(np.zeros(30, dtype=np.int64), np.full(30, 50), sketches, 85, groups)
    assert (groups[a] != groups[b]).all() and set(a) == set(range(30))


def test_empty_table(spark):
    assert shingle_join.similar_documents(documents(spark, [])).count() == 0
