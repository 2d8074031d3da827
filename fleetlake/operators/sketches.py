"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

All are Spark aggregates whose partial states are fixed-size sketches (HyperLogLog++,
Greenwald-Khanna quantile summaries, frequent-items counters), merged after the shuffle, so
a group of any size costs the same memory per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error within 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, groups: Sequence[Column | str], value: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: exact row count and an estimate of the distinct non-NULL ``value``."""
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"))


def approx_quantiles(df: DataFrame, groups: Sequence[Column | str], value: Column,
                     probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: the number of non-NULL values and approximate quantiles of them.

    Each quantile is a value of the group whose rank is within ``n / accuracy`` of the
    requested rank.
    """
    qs = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.filter(value.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    keys = [g if isinstance(g, str) else None for g in groups]
    keep = [k for k in keys if k]
    return out.select(*keep, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, value: str, share: float = 0.01, slack: float = 0.001,
                  tracked: int = 16_384) -> DataFrame:
    """Values carrying at least ``share`` of all rows, with estimated counts.

    A frequent-items sketch tracking ``tracked`` counters estimates every count within a
    few ``N / tracked`` of the truth (far below ``slack * N``).  Values are reported when the
    estimate reaches ``share - slack / 2`` of N, so every value at ``share`` is found and none
    below ``share - slack`` is.  One global aggregate: each task keeps one sketch.
    """
    candidates = max(int(1 / max(share - slack, 1e-9)) + 1, 1)
    top = F.expr(f"approx_top_k({value}, {candidates}, {tracked})")
    summary = df.filter(F.col(value).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return (summary.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias(value), F.col("t.count").cast("long").alias("approx_records"),
                    "n")
            .filter(F.col("approx_records") >= (share - slack / 2) * F.col("n"))
            .drop("n"))


# Size parameters of the stored sketches: relative error of distinct counts about 0.8%, rank error of
# quantiles about 0.1% of the values.
DISTINCT_LOG2 = 14
QUANTILE_SIZE = 2_000


def daily_summaries(vehicles: DataFrame) -> DataFrame:
    """One small row per UTC day: records, and mergeable sketches of their vehicles and speeds.

    Works on a batch and on a stream, where a record changes the summary of its own day only.
    """
    dated = vehicles.filter("vehicle_id is not null and timestamp is not null")
    speed = F.when(~F.isnan("speed"), F.col("speed"))
    return dated.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        # The sketch skips empty text, so it gets hashes.
        F.hll_sketch_agg(F.xxhash64("vehicle_id"), DISTINCT_LOG2).alias("vehicles"),
        F.kll_sketch_agg_double(speed, QUANTILE_SIZE).alias("speeds"))


def rolling_activity(summaries: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Per span of days and day with a summary: records, vehicles and median speed of the days that end
    with it, from the summaries alone."""
    covering = F.explode(F.array(*[F.lit(s) for s in spans])).alias("span_days")
    ends = F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1)))
    merged = (summaries.select(covering, "*").withColumn("day", ends).join(summaries.select("day"), "day", "left_semi")
              .groupBy("span_days", "day")
              .agg(F.sum("records").alias("records"), F.hll_union_agg("vehicles").alias("vehicles"),
                   F.kll_merge_agg_double("speeds", QUANTILE_SIZE).alias("speeds")))
    median = F.when(F.kll_sketch_get_n_double("speeds") > 0, F.kll_sketch_get_quantile_double("speeds", F.lit(0.5)))
    return merged.select("span_days", "day", "records", F.hll_sketch_estimate("vehicles").cast("double").alias("approx_vehicles"),
                         median.alias("median_speed"))
