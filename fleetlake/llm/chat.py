r"""Chat formatting: conversations of any known layout become training text.

**Layouts.**  Datasets keep conversations as rows by turn, as prompt and response, as
instruction, input and output, or as a list of messages.  The nested field paths of a
DataFrame are hashed into a schema fingerprint, which selects a declarative mapping: SQL
expressions that give the conversation's id and its turns.

**Template.**  Every turn is written as ``<|turn|>role<|text|>text<|end|>``; for turns that a
model should learn, ``<|text|>`` is ``<|loss|>``, so the loss mask is part of the text.  In
roles and texts a backslash goes between ``<`` (with any backslashes after it) and ``|``,
which no marker has, so texts can't pose as markers and are restored exactly.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, LOSS, END = "<|turn|>", "<|text|>", "<|loss|>", "<|end|>"
TRAINED_ROLES = ("assistant",)


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its conversations.

    ``paths`` are the field paths that mark it.  ``turns`` is SQL for an array of
    ``(role, text)``; ``order`` is set for rows by turn, which are gathered by ``id``.
    """

    paths: tuple[str, ...]
    id: str
    turns: str
    order: str | None = None


def _pairs(*turns: tuple[str, str]) -> str:
    return "array(" + ", ".join(f"struct({role} AS role, {text} AS text)" for role, text in turns) + ")"


def _messages(field: str, role: str, text: str) -> str:
    return f"transform({field}, m -> struct(m.{role} AS role, m.{text} AS text))"


LAYOUTS = (
    Layout(("conv_id", "role", "text", "turn"), "conv_id", _pairs(("role", "text")), "turn"),
    Layout(("id", "messages.content", "messages.role"), "id", _messages("messages", "role", "content")),
    Layout(("conversations.from", "conversations.value", "id"), "id",
           "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' "
           "THEN 'assistant' ELSE m.from END AS role, m.value AS text))"),
    Layout(("id", "input", "instruction", "output"), "id",
           _pairs(("'user'", r"concat_ws('\n', instruction, nullif(input, ''))"), ("'assistant'", "output"))),
    Layout(("id", "instruction", "output"), "id", _pairs(("'user'", "instruction"), ("'assistant'", "output"))),
    Layout(("id", "prompt", "response"), "id", _pairs(("'user'", "prompt"), ("'assistant'", "response"))),
)


def field_paths(kind: T.DataType, prefix: str = "") -> Iterator[str]:
    """Dotted paths of all leaf fields; arrays add no step of their own."""
    if isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, prefix)
    elif isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)
    else:
        yield prefix


def schema_fingerprint(paths: Sequence[str]) -> str:
    """A hash of a set of field paths, whatever their order."""
    from hashlib import sha256
    return sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


MAPPINGS = {schema_fingerprint(layout.paths): layout for layout in LAYOUTS}


def find_layout(schema: T.StructType) -> Layout:
    """The layout of a DataFrame with this schema.

    The fingerprint of all its paths decides.  With extra columns no such mapping exists;
    then the layout with most paths that are all present is taken, and the first of equals.
    """
    paths = set(field_paths(schema))
    exact = MAPPINGS.get(schema_fingerprint(list(paths)))
    fitting = [layout for layout in LAYOUTS if set(layout.paths) <= paths]
    if exact is None and not fitting:
        raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")
    return exact or max(fitting, key=lambda layout: len(layout.paths))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id, turns`` with ``turns`` an array of ``(role, text)`` in order.

    NULL roles and texts become empty.  Rows by turn are ordered by turn number, NULL first;
    rows with the same number by role and text.  Repeated rows are turns of their own.  Rows
    with a NULL id form one conversation in the layout by turn.  A missing list of messages
    is a conversation without turns.  Other columns are ignored.
    """
    layout = find_layout(records.schema)
    turns = F.transform(F.coalesce(F.expr(layout.turns), F.array().cast("array<struct<role:string,text:string>>")),
                        lambda t: F.struct(F.coalesce(t["role"].cast("string"), F.lit("")).alias("role"),
                                           F.coalesce(t["text"].cast("string"), F.lit("")).alias("text")))
    if not layout.order:
        return records.select(F.col(layout.id).alias("conv_id"), turns.alias("turns"))
    rows = records.select(F.col(layout.id).alias("conv_id"), F.struct(
        F.col(layout.order).alias("place"), turns[0]["role"].alias("role"), turns[0]["text"].alias("text")).alias("t"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("turns")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: str | Column, trained: Sequence[str] = TRAINED_ROLES) -> Column:
    """Training text of an array of ``(role, text)``."""
    def write(turn: Column) -> Column:
        opening = F.when(turn["role"].isin(list(trained)), LOSS).otherwise(TEXT)
        return F.concat(F.lit(TURN), escape(turn["role"]), opening, escape(turn["text"]), F.lit(END))
    return F.array_join(F.transform(turns, write), "")


def read_turns(formatted: str | Column) -> Column:
    """Read training text back: an array of ``(role, text, loss)``."""
    def read(turn: Column) -> Column:
        halves = F.split(turn, r"<\|(?:text|loss)\|>", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"),
                        turn.contains(LOSS).alias("loss"))
    pieces = F.split(formatted, r"<\|end\|>(?:<\|turn\|>)?|^<\|turn\|>")
    return F.transform(F.filter(pieces, lambda p: p.contains(TEXT) | p.contains(LOSS)), read)


def format_conversations(records: DataFrame, trained: Sequence[str] = TRAINED_ROLES) -> DataFrame:
    """``conv_id, formatted`` for every conversation of ``records`` in any known layout.

    See :func:`canonical_turns` for odd rows.
    """
    return canonical_turns(records).select("conv_id", format_turns("turns", trained).alias("formatted"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the training text gets back, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and
    ``loss_sha256`` cover all text under the loss mask, with nothing between.
    """
    read = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"))
    texts = read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
        .alias("all_turns"),
        F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return texts.select("conv_id", "n_turns", F.sha2("all_turns", 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
