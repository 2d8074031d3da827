"""Record-level operators over decoded feeds: deduplication and per-record picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order in which copies of one record are preferred: first delivered, then log position.
DELIVERY_ORDER = ("log_time", "partition", "offset")


def dedup_records(rows: DataFrame, keys: Sequence[str] = ("topic", "id"),
                  fields: Sequence[str] | None = None,
                  prefer: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per ``keys`` (NULL keys left out), keeping the copy that sorts first by
    ``prefer`` (earliest broker time, then smallest partition and offset).

    A grouped ``min`` over a struct whose leading fields are the preference order: partial
    aggregation keeps one candidate per key in each task before the shuffle, so repeated
    deliveries cost no more than distinct ones.  Returns ``keys`` then ``fields``.
    """
    fields = [c for c in (fields or rows.columns) if c not in keys and c not in prefer]
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    pick = F.min(F.struct(*[F.col(c) for c in prefer], *[F.col(c) for c in fields])).alias("_pick")
    return (rows.filter(not_null).groupBy(*keys).agg(pick)
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in fields]))


def no_nan(c: str) -> F.Column:
    """The column, or NULL where it is NaN (so averages and maxima skip NaN)."""
    return F.when(~F.isnan(F.col(c)), F.col(c))
