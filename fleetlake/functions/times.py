"""Timestamp text in the producer's format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoneless ISO-8601 with exactly six fraction digits, as payload timestamps are written.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso_text(ts: Column) -> Column:
    """Zoneless ISO-8601 text of ``ts`` to the microsecond, always six fraction digits.

    The text is the wall-clock time in the session time zone, which the library pins to UTC
    (see :func:`fleetlake.session.use_utc`); NULL stays NULL.  The JSON decoder reads the
    text back to the same instant.
    """
    return F.date_format(ts, ISO_MICROS)
