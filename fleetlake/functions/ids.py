"""Deterministic, UUID-shaped record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_id(kind: Column | str, key: Column | str) -> Column:
    """A 36-character id in 8-4-4-4-12 lower-case hex groups, a pure function of (kind, key).

    It is the MD5 digest of the text ``kind:key``; kinds are plain words, so the text is
    unambiguous.  A replayed batch keeps its keys in every partitioning, and different pairs
    get different ids.  A NULL key gives NULL.
    """
    kind_c = F.lit(kind) if isinstance(kind, str) else kind
    key_c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(kind_c, F.lit(":"), key_c.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )


def normal_id(value: Column) -> Column:
    """An id without surrounding white space and in lower case, so that its spellings agree."""
    return F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))
