"""Repaired conversations against a search through all edits, on made-up turns."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from fleetlake.llm import turn_repair

TURNS = "conv_id long, turn int, role string, text string, edit string, fault string, copy int"
WHITE = " \t\n\v\f\r"


def brute(rows: list[tuple]) -> tuple:
    """All ways to keep, rerole, delete and insert, the cheapest and then the ASCII-least of them."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    gaps = [(0, "", []), *[(2, "I", [(r, "")]) for r in ("user", "assistant")],
            (4, "II", [("user", ""), ("assistant", "")]), (4, "II", [("assistant", ""), ("user", "")])]
    choices = [gaps]
    for (_, role, text), fault in zip(rows, faults):
        own = [(3, "D", [])]
        if fault in (None, "truncated"):
            extra = fault == "truncated"
            own += [(extra, "K", [(role, text)]), (2 + extra, "R", [("user", text)]), (2 + extra, "R", [("assistant", text)])]
        choices += [own, gaps]
    best = None
    for picks in product(*choices):
        cost = sum(p[0] for p in picks)
        if cost > 3 * len(rows) or best and cost > best[0]:
            continue
        turns = [t for p in picks for t in p[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
            found = (cost, "".join(p[1] for p in picks), "\n".join(f"{r}:{t}" for r, t in turns))
            best = min(best or found, found)
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), best[0], best[1], sha256(best[2].encode()).hexdigest())


def made_up(seed: int, conversations: int) -> dict[int, list[tuple]]:
    chance = random.Random(seed)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    texts = ["Yes.", "No! ", "cut off", "", " \t", None, "So?\n", "well. then"]
    return {conv: [(chance.choice([None, 0, 1, 2, 3, 7]), chance.choice(roles), chance.choice(texts)) for _ in range(chance.randint(1, 3))]
            for conv in range(conversations)}


def table(spark, turns: dict[int, list[tuple]]):
    return spark.createDataFrame([(conv, *row, "x", "x", 1) for conv, rows in turns.items() for row in rows], TURNS)


def test_cheapest_edits_equal_brute_force(spark):
    turns = made_up(1, 120)
    got = {r[0]: tuple(r)[1:] for r in turn_repair.summaries(turn_repair.repairs(table(spark, turns))).collect()}
    assert got == {conv: brute(rows) for conv, rows in turns.items()}


def test_blocks_give_what_one_table_of_costs_gives():
    """Edits of long conversations, worked out in blocks, cost what the costs from the start say."""
    chance = random.Random(7)
    for size in (1, 2, 3, 50, 1000, 20_001):
        turns = bytes(chance.choice([0, 1, 1, 2, 2, 3]) + 4 * chance.choice([0, 0, 0, 1, 2, 3]) for _ in range(size))
        costs = turn_repair._with_inserts(list(turn_repair.AT_END))
        for turn in reversed(turns):
            costs = turn_repair._before(turn, costs)
        edits = [e for e, _ in turn_repair.cheapest_edits(turns)]
        used = iter(turns)
        spent = sum(2 if e == "I" else {"K": 0, "R": 2, "D": 3}[e] + (next(used) >> 2 == 1 and e != "D") for e in edits)
        assert spent == costs[0] and next(used, None) is None


def test_edits_carry_the_turns(spark):
    rows = [(0, "user", "Hello."), (1, "user", "Are you there?"), (2, "assistant", "Yes.")]
    got = [tuple(r)[1:] for r in turn_repair.repairs(table(spark, {4: rows})).collect()]
    assert got == [("K", None, 0, "user", "Hello.", "user"), ("I", None, None, None, None, "assistant"),
                   ("K", None, 1, "user", "Are you there?", "user"), ("K", None, 2, "assistant", "Yes.", "assistant")]


def test_long_and_empty_tables(spark):
    assert turn_repair.summaries(turn_repair.repairs(table(spark, {}))).count() == 0
    long = [(k, "user" if k % 2 == 0 else "assistant", f"{k} {'word ' * 50}.") for k in range(30_000)]
    row = turn_repair.summaries(turn_repair.repairs(table(spark, {1: long, 2: long[:1]}))).filter("conv_id = 1").first()
    assert (row["cost"], row["audit"], row["gaps"]) == (0, "K" * 30_000, 0)
    assert row["repaired_sha256"] == sha256("\n".join(f"{r}:{t}" for _, r, t in long).encode()).hexdigest()
