"""Repairs of payloads that were refused although their content can be recovered."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import FEEDS

NUMERIC = sorted({f.name for feed in FEEDS for f in feed.schema if isinstance(f.dataType, (T.DoubleType, T.IntegerType))})
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def repaired_payload(payload: Column) -> Column:
    """The payload with both repairs made where they apply.

    What stands between the brackets of a JSON array takes its place; it is one object exactly if the
    array held one.  Text in a number field that is one JSON number loses its quotes.  Whether the
    result can land is left to the decoder.
    """
    content = F.regexp_replace(payload, r"(?s)^\s*\[(.*)\]\s*$", "$1")
    # Quotes inside a text value are escaped, so this can only match a field.
    return F.regexp_replace(content, rf'"({"|".join(NUMERIC)})"(\s*:\s*)"({NUMBER})"', '"$1"$2$3')
