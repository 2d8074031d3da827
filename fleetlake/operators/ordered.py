"""Running aggregates per key that stay balanced when one key holds a large share of rows.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a hot
key (an unprovisioned tracker id shared by many devices, a topic, a long journey) becomes
one huge task.  Here the rows are first cut into contiguous *ranges* of (key, order columns)
at quantiles that Spark samples, so every range holds about as many rows, wherever they lie
on the order column.  The running aggregate is computed inside each range with an ordinary
window, and totals are carried into the few ranges that begin in the middle of a key.

There is one plan for all sizes.  Only associative aggregates qualify: ``sum``, ``max`` and
``min``.  Sums of doubles depend on the order of addition; sum decimals where equal input has
to give identical totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import stage

RANGE = "_range"
# Number of ranges; None leaves it to Spark's shuffle partitions.
DEFAULT_RANGES: int | None = None

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, carried: Column, local: Column) -> Column:
    if how == "sum":
        return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(carried + local)
    if how == "max":
        return F.greatest(carried, local)
    return F.least(carried, local)


def _order_number(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp"))
    if dtype == "date":
        return F.unix_date(c)
    return c.cast("long")


def split_ranges(df: DataFrame, by: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Write ``df`` cut into contiguous ranges of the columns ``by``, numbered by ``_range``.

    Rows that are equal in ``by`` share a range.  The cut is written once to the shared
    checkpoint folder, since the boundaries are sampled anew by every run of the plan.
    """
    ranges = ranges or DEFAULT_RANGES
    cut = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    return stage(cut.withColumn(RANGE, F.spark_partition_id()), "ranges")


def running(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
            aggs: Mapping[str, tuple[str, Column | str]], inclusive: bool = True,
            ties: str = "rows", ranges: int | None = None) -> DataFrame:
    """Add running aggregates per key in the order of ``order_cols``.

    ``aggs`` maps an output column to ``(how, column)`` with ``how`` one of sum, max, min.
    ``inclusive`` includes the current row.  ``ties="rows"`` orders rows by all of
    ``order_cols`` (make them unique within a key); ``ties="range"`` treats rows with the
    same leading order value as simultaneous, so an exclusive aggregate then covers only
    rows with a strictly smaller value.  NULL inputs are skipped, as by the aggregates.
    Keys must be non-NULL.
    """
    hows = {out: how for out, (how, _) in aggs.items()}
    inputs = [(F.col(c) if isinstance(c, str) else c).alias(f"_in_{out}") for out, (_, c) in aggs.items()]
    by = order_cols if ties == "rows" else order_cols[:1]
    ranged = split_ranges(df.select("*", *inputs), [*keys, *by], ranges)

    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys, RANGE)
    if ties == "rows":
        inside = inside.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    else:
        lead = _order_number(F.col(order_cols[0]), dict(df.dtypes)[order_cols[0]])
        inside = inside.orderBy(lead).rangeBetween(Window.unboundedPreceding, end)
    local = ranged.select("*", *[_AGG[how](f"_in_{out}").over(inside).alias(f"_loc_{out}")
                                 for out, how in hows.items()])

    by_range = Window.partitionBy(*keys).orderBy(RANGE)
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(*keys, RANGE)
               .agg(*[_AGG[how](f"_in_{out}").alias(f"_tot_{out}") for out, how in hows.items()])
               .select(*keys, RANGE, F.row_number().over(by_range).alias("_place"),
                       *[_AGG[how](f"_tot_{out}").over(earlier).alias(f"_car_{out}") for out, how in hows.items()])
               .filter("_place > 1").drop("_place"))
    # A range begins in the middle of one key at most, so there are fewer rows than ranges.
    joined = local.join(F.broadcast(carried), [*keys, RANGE], "left")
    return joined.select(*df.columns, *[_combine(how, F.col(f"_car_{out}"), F.col(f"_loc_{out}")).alias(out)
                                        for out, how in hows.items()])


def previous_row(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], fields: Sequence[str],
                 out: str = "prev", ranges: int | None = None) -> DataFrame:
    """Add ``out``: a struct of the order columns and ``fields`` of the key's previous row, NULL
    on its first.  ``order_cols`` must be unique within a key."""
    return running(df, keys, order_cols, {out: ("max", F.struct(*order_cols, *fields))}, inclusive=False,
                   ranges=ranges)
