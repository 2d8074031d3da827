"""Continuous ingest: message log -> decode -> watermark -> Parquet, one query per feed.

Each feed is its own streaming query with its own checkpoint, so feeds commit
independently.  The 2-minute watermark on the payload time is declared for downstream
stateful consumers; no stateful step follows it here, so late rows still land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import FEEDS, WATERMARK_DELAY, Feed
from fleetlake.operators.decode import decode_feed
from fleetlake.sources.lake import Lake, land
from fleetlake.sources.message_log import MessageLog, read_log


def feed_stream(spark: SparkSession, log: MessageLog, feed: Feed,
                max_per_trigger: int | None = None, watermark: str | None = WATERMARK_DELAY,
                meta: Sequence[str] = ()) -> DataFrame:
    """The decoded stream of one feed, with the event-time watermark on ``timestamp``."""
    messages = read_log(spark, log, [feed.topic], max_per_trigger=max_per_trigger)
    decoded = decode_feed(messages, feed, meta=meta)
    return decoded.withWatermark("timestamp", watermark) if watermark else decoded


def start_feed(spark: SparkSession, log: MessageLog, lake: Lake, feed: Feed,
               trigger: dict | None = None, max_per_trigger: int | None = None,
               partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start landing one feed into ``lake.data(topic)`` with ``lake.checkpoint(topic)``."""
    stream = feed_stream(spark, log, feed, max_per_trigger=max_per_trigger)
    return land(stream, lake.data(feed.topic), lake.checkpoint(feed.topic), trigger=trigger,
                partition_by=partition_by)


def start_feeds(spark: SparkSession, log: MessageLog, lake: Lake,
                feeds: Sequence[Feed] = FEEDS, trigger: dict | None = None,
                max_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start all feeds concurrently in one session.

    Checkpoints are checked for every feed before any query starts, so a refused feed
    never leaves the others running.  If a later start fails, the started ones are stopped.
    """
    from fleetlake.sources.lake import guard_checkpoint
    for feed in feeds:
        guard_checkpoint(spark, lake.data(feed.topic), lake.checkpoint(feed.topic))
    started: list[StreamingQuery] = []
    try:
        for feed in feeds:
            started.append(start_feed(spark, log, lake, feed, trigger=trigger,
                                      max_per_trigger=max_per_trigger))
    except Exception:
        stop_all(started)
        raise
    return started


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        try:
            q.stop()
        except Exception:
            pass


def wait_all(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Block until every query has ended; if any fails, stop the others and raise its error.

    ``awaitAnyTermination`` also returns when a query finishes normally (an ``availableNow``
    run) and remembers earlier terminations, so each handle is watched instead.
    """
    pending = list(queries)
    try:
        while pending:
            still = []
            for q in pending:
                q.awaitTermination(poll_seconds)
                err = q.exception()
                if err is not None:
                    raise err
                if q.isActive:
                    still.append(q)
            pending = still
    except BaseException:
        stop_all(queries)
        raise


def ingest(spark: SparkSession, log: MessageLog, lake: Lake, feeds: Sequence[Feed] = FEEDS,
           trigger: dict | None = None, max_per_trigger: int | None = None) -> None:
    """Run the feed queries and block until they end (or until one fails)."""
    wait_all(start_feeds(spark, log, lake, feeds, trigger=trigger,
                         max_per_trigger=max_per_trigger))


def catch_up(spark: SparkSession, log: MessageLog, lake: Lake, feeds: Sequence[Feed] = FEEDS,
             max_per_trigger: int | None = None) -> None:
    """Land everything the log holds now, then stop (``availableNow`` trigger)."""
    ingest(spark, log, lake, feeds, trigger={"availableNow": True},
           max_per_trigger=max_per_trigger)


def final_watermark(query: StreamingQuery):
    """The event-time watermark a finished query reached (a UTC datetime), or None."""
    import datetime as dt
    for progress in reversed(query.recentProgress or []):
        mark = (progress.get("eventTime") or {}).get("watermark")
        if mark:
            return dt.datetime.strptime(mark, "%Y-%m-%dT%H:%M:%S.%fZ")
    return None
