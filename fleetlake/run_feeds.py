"""Run the live feeds from the command line.

    python -m fleetlake.run_feeds ingest --brokers HOST:PORT,... --root s3a://telemetry-lake
    python -m fleetlake.run_feeds publish --brokers HOST:PORT,... --readings /data/readings.parquet

``ingest`` lands the feeds until it is stopped, or with ``--once`` until it has caught up.
``publish`` splits each vehicle's readings up to its arrival into feed messages and sends them.
``--log-folder`` takes a message log kept as Parquet files in place of Kafka.  The landed feeds are
registered in the session's catalog; with ``--metastore`` they are tables that outlive the run.
"""

from __future__ import annotations

import argparse

from fleetlake.feeds import FEEDS
from fleetlake.plans.maintenance_jobs import live_ingest, publish_readings
from fleetlake.session import build_session, use_utc
from fleetlake.sources.message_log import FileLog, KafkaLog


def _parser() -> argparse.ArgumentParser:
    log = argparse.ArgumentParser(add_help=False)
    place = log.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="Kafka brokers, as host:port,host:port")
    place.add_argument("--log-folder", help="folder of a message log kept as Parquet files")
    log.add_argument("--master", help="Spark master, where spark-submit does not name one")

    parser = argparse.ArgumentParser(prog="fleetlake.run_feeds", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    land = commands.add_parser("ingest", parents=[log], help="land feeds as Parquet")
    land.add_argument("--root", required=True, help="storage root of the landed lake")
    land.add_argument("--feeds", nargs="+", choices=[f.kind for f in FEEDS], default=[f.kind for f in FEEDS])
    pace = land.add_mutually_exclusive_group()
    pace.add_argument("--every", default="1 minute", help="time between micro-batches")
    pace.add_argument("--once", action="store_true", help="stop when everything in the log has landed")
    land.add_argument("--metastore", help="Hive metastore, as thrift://host:port")
    land.add_argument("--database", help="database of the registered tables")
    send = commands.add_parser("publish", parents=[log], help="send readings as feed messages")
    send.add_argument("--readings", required=True, help="Parquet table of readings")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    hive = {"spark.sql.catalogImplementation": "hive", "spark.hadoop.hive.metastore.uris": args.metastore} \
        if getattr(args, "metastore", None) else {}
    spark = build_session("fleetlake-feeds", master=args.master, extra=hive)
    use_utc(spark)
    log = KafkaLog(args.brokers) if args.brokers else FileLog(args.log_folder)
    if args.command == "publish":
        publish_readings(spark.read.parquet(args.readings), log)
        return
    live_ingest(spark, log, args.root, args.feeds, {"availableNow": True} if args.once else {"processingTime": args.every}, args.database)


if __name__ == "__main__":
    main()
