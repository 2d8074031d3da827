"""Document fingerprints that show whether and where two texts differ.

A text is a tree: sections (parted by empty lines) of paragraphs (lines) of short stretches
of words.  Every node's hash covers the hashes below it, so equal roots mean equal texts,
and a comparison only has to descend where two branches differ.  The fingerprint is a
string that carries the tree::

    root:section/section/...      section = hash,paragraph,paragraph,...
                                  paragraph = hash+stretch+stretch+...

The root has 32 hex digits, all other nodes have 8.
All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stretch is this many characters and the rest of the last word in them.
STRETCH = 32


def _text(column: str | Column) -> Column:
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit(""))


def _short(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def fingerprint(column: str | Column) -> Column:
    """The tree fingerprint of a text column; NULL counts as the empty text.

    Equal texts have equal fingerprints, and different texts different roots.  Hashes of
    64 bits are carried upwards; the string shows their last 32.
    """
    def hashes(line: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(rf"(?s).{{1,{STRETCH}}}\S*"), F.lit(0)),
                           lambda s: F.xxhash64(s))

    def paragraph(stretches: Column) -> Column:
        return F.struct(F.xxhash64(stretches).alias("hash"), F.array_join(F.transform(stretches, _short), "+").alias("s"))

    def section(paragraphs: Column) -> Column:
        return F.struct(
            F.xxhash64(F.transform(paragraphs, lambda p: p["hash"])).alias("hash"),
            F.array_join(F.transform(paragraphs, lambda p: F.concat(_short(p["hash"]), F.lit("+"), p["s"])), ",")
            .alias("s"))

    def top(sections: Column) -> Column:
        everything = F.array_join(F.transform(sections, lambda x: F.hex(x["hash"])), " ")
        return F.concat(F.substring(F.sha2(everything, 256), 1, 32), F.lit(":"), F.array_join(
            F.transform(sections, lambda x: F.concat(_short(x["hash"]), F.lit(","), x["s"])), "/"))

    # Each level is one pass over the level below, so nothing is hashed twice.
    tree = F.transform(F.split(_text(column), "\n\n"), lambda part: F.transform(F.split(part, "\n"), hashes))
    tree = F.transform(F.transform(tree, lambda part: F.transform(part, paragraph)), section)
    return F.transform(F.array(tree), top)[0]


def root(fingerprint_column: str | Column) -> Column:
    """The root hash: equal roots, equal texts."""
    return F.substring_index(fingerprint_column, ":", 1)


def leaves(fingerprint_column: str | Column) -> Column:
    """The hashes of all stretches, in text order."""
    return F.regexp_extract_all(fingerprint_column, F.lit(r"\+([0-9a-f]{8})"), F.lit(1))


def likeness(one: str | Column, other: str | Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 (nothing shared) to 1 (equal).

    Twice the distinct stretches they share over the distinct stretches of both.  Two equal
    roots give 1, also for texts without any stretch.
    """
    a, b = F.array_distinct(leaves(one)), F.array_distinct(leaves(other))
    both = F.size(a) + F.size(b)
    return (F.when(root(one) == root(other), 1.0)
            .when(both == 0, 0.0)
            .otherwise(2.0 * F.size(F.array_intersect(a, b)) / both))


def changed_paragraphs(one: str | Column, other: str | Column) -> Column:
    """Hashes of the paragraphs of ``one`` that ``other`` does not have, in text order.

    Only sections whose hashes differ are opened.
    """
    def parts(value: str | Column) -> Column:
        return F.split(F.substring_index(value, ":", -1), "/")

    def paragraphs(sections: Column) -> Column:
        return F.flatten(F.transform(sections, lambda s: F.regexp_extract_all(
            s, F.lit(r",([0-9a-f]{8})\+"), F.lit(1))))

    ours, theirs = parts(one), parts(other)
    return F.array_except(paragraphs(F.array_except(ours, theirs)), paragraphs(F.array_except(theirs, ours)))
