"""Conversations repaired to ``system? (user assistant)+`` by their cheapest edits.

Each turn is kept, given another role or deleted, and empty turns may be inserted anywhere.  What a
turn costs depends only on the role before it, so the cheapest edits follow from the costs of
finishing a conversation from each of four states, worked out from its end backwards.

These costs are stored only at about every square root of the number of turns.  On the way forward,
which picks the edits, each block's costs are worked out again from the next stored ones.  Spark
sends each conversation through one task, first as one byte per turn and then turn by turn, so no
task holds the texts of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.texts import map_batches, text_slices

WHITE = r"\x20\x09-\x0D"
FAULTS = (None, "truncated", "duplicate", "blank")
DELETE, INSERT, ROLE, TRUNCATED = 3, 2, 2, 1
NEVER = 1 << 60
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEEDS = ("user", "user", "assistant", "user")
AFTER = (2, 2, 3, 2)
AT_END = (0, NEVER, NEVER, 0)
Costs = tuple[int, int, int, int]


def _keeps(state: int, initial: str) -> int | None:
    """The state after keeping a turn, or None where its role may not follow."""
    if initial == NEEDS[state][0]:
        return AFTER[state]
    return 1 if state == 0 and initial == "s" else None


def _with_inserts(costs: list[int]) -> Costs:
    none, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(none, INSERT + user), min(system, INSERT + user), user, assistant


def _edits(state: int, turn: int, later: Costs) -> list[tuple[int, str, int]]:
    """Cost to the end, initial and next state of each edit that uses up a turn."""
    initial, fault = "sua?"[turn & 3], FAULTS[turn >> 2]
    found = [(DELETE + later[state], "D", state)]
    if fault in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        kept = _keeps(state, initial)
        if kept is not None:
            found.append((extra + later[kept], "K", kept))
        found.append((extra + ROLE + later[AFTER[state]], "R", AFTER[state]))
    return found


def _before(turn: int, later: Costs) -> Costs:
    return _with_inserts([min(_edits(state, turn, later))[0] for state in range(4)])


def cheapest_edits(turns: bytes) -> Iterator[tuple[str, str | None]]:
    """Initial of each edit in order, ASCII-least among equally cheap ones, and the role it gives.

    Each byte tells a turn's role (0 system, 1 user, 2 assistant, 3 other) and, times 4, its fault.
    """
    block = isqrt(len(turns)) + 1
    costs = _with_inserts(list(AT_END))
    stored = {len(turns): costs}
    for place in range(len(turns) - 1, -1, -1):
        costs = _before(turns[place], costs)
        if place % block == 0:
            stored[place] = costs
    state = 0
    for start in range(0, len(turns), block):
        part = turns[start:start + block]
        later = [stored[start + len(part)]]
        for turn in reversed(part):
            later.append(_before(turn, later[-1]))
        for turn in part:
            now, edit = later.pop(), "I"
            while edit == "I":
                options = [(name, after) for cost, name, after in _edits(state, turn, later[-1]) if cost == now[state]]
                if now[state] == INSERT + now[AFTER[state]]:
                    options.append(("I", AFTER[state]))
                edit, after = min(options)
                yield edit, NEEDS[state] if edit in "IR" else None
                state = after
    while AT_END[state]:
        yield "I", NEEDS[state]
        state = AFTER[state]


def _ordered(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, twice: first their codes alone, then their texts."""
    key = f"conv_id {dict(turns.dtypes)['conv_id']}"
    turns = (turns.select(F.col("conv_id").cast(key.split(" ", 1)[1]), F.col("turn").cast("long").alias("turn"),
                          F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                          F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text")).repartition("conv_id"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), 3).when(F.col("copy") > 1, 2)
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), 1).otherwise(0))
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    return (turns.withColumn("copy", F.row_number().over(same)).withColumn("place", F.row_number().over(order))
            .select("conv_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("round"), "place", "turn", "role", "text", (role + fault * 4).alias("code"))
            .withColumn("text", F.when(F.col("round") == 1, F.col("text")))
            .sortWithinPartitions("conv_id", "round", "place"))


def repairs(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns(conv_id, turn, role, text)``, in order.

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert an empty turn).  ``turn``,
    ``role``, ``text`` and ``fault`` (blank, duplicate or truncated) are the given turn's and NULL for
    inserted ones; ``new_role`` is NULL for deleted ones.  Turns are ordered by ``turn``, NULLs first,
    then role and text.  A NULL role or text counts as one space, and rows with a NULL ``conv_id`` are
    one conversation.  The edits of a conversation follow one another in one partition.
    """
    names = ["conv_id", "edit", "fault", "turn", "role", "text", "new_role"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, edits, left = bytearray(), None, 0
        for part in text_slices(batches):
            out: list[tuple] = []
            for conv, second, turn, role, text, code in zip(*(part.column(c).to_pylist() for c in ("conv_id", "round", "turn", "role", "text", "code"))):
                if not second:
                    codes.append(code)
                    continue
                if edits is None:
                    edits, left = cheapest_edits(bytes(codes)), len(codes)
                for edit, new_role in edits:
                    if edit != "I":
                        out.append((conv, edit, FAULTS[code >> 2], turn, role, text, None if edit == "D" else new_role or role))
                        break
                    out.append((conv, edit, None, None, None, None, new_role))
                left -= 1
                if not left:
                    out.extend((conv, edit, None, None, None, None, new_role) for edit, new_role in edits)
                    codes, edits = bytearray(), None
            columns = zip(*out) if out else [[]] * len(names)
            types = [part.schema.field("conv_id").type, pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return map_batches(_ordered(turns), work, f"conv_id {dict(turns.dtypes)['conv_id']}, edit string, fault string, turn long, "
                                              "role string, text string, new_role string")


class _Summary:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self) -> None:
        self.turns = self.distinct = 0
        self.first = self.last = self.before = None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = 0
        self.audit, self.digest, self.any = bytearray(), sha256(), False

    def add(self, edit: str, fault: str | None, turn: int | None, role: str | None, text: str | None, new_role: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {"K": 0, "R": ROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
        if edit != "D":
            self.digest.update(("\n" * self.any + f"{new_role}:{text or ''}").encode())
            self.any = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal, self.cost,
                self.audit.decode(), self.digest.hexdigest())


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which come straight from ``repairs``, in its order.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not follow
    one another, ``blank``, ``duplicate`` and ``truncated`` the faults found.  ``cost`` is what the edits
    cost, ``audit`` their initials, and ``repaired_sha256`` the digest of the repaired turns, each as
    ``role:text``, joined by line ends.
    """
    fields = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, now, kind = None, None, None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * 9
            types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *fields, "audit", "repaired_sha256"])
        for part in batches:
            kind, out = part.schema.field("conv_id").type, []
            for conv, *edit in zip(*(c.to_pylist() for c in part.columns)):
                if now is None or conv != of:
                    if now is not None:
                        out.append((of, *now.row()))
                    of, now = conv, _Summary()
                now.add(*edit)
            yield batch(out)
        if now is not None:
            yield batch([(of, *now.row())])
    schema = f"conv_id {dict(edits.dtypes)['conv_id']}, {', '.join(f'{f} long' for f in fields)}, audit string, repaired_sha256 string"
    return map_batches(edits, work, schema)
