"""Run the ingest stream from a topic into a keyed table, until it is stopped.

    python -m tillfeed.streaming broker:9092 retail.price_records /data/prices \\
        /tables/prices /checkpoints/prices --partitions 8

Spark's Kafka connector must be among the session's packages (``spark.jars.packages``).
Every second, at most 500 messages per partition and second are decoded and
written as change batches of the table, with rejects and commits beside them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillfeed.operators.decode import LENIENT, STRICT
from tillfeed.sources.messages import DEFAULT_RATE, OFFSET_RESET, read_messages
from tillfeed.sources.tables import read_layout
from tillfeed.streaming.ingest import ARRIVAL, STAMP, IngestSettings, start_ingest


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tillfeed.streaming", description=__doc__.split("\n")[0])
    p.add_argument("brokers", help="host:port of one or more brokers, separated by commas")
    p.add_argument("topic")
    p.add_argument("folder", help="feed folder holding the record_layout table")
    p.add_argument("table", help="table folder to write changes, rejects and commits to")
    p.add_argument("checkpoint", help="checkpoint folder; a restart with the same one resumes the stream")
    p.add_argument("--partitions", type=int, required=True, help="number of partitions of the topic")
    p.add_argument("--group", default="price-ingest", help="prefix of the consumer group's name")
    p.add_argument("--offsets", default="earliest", choices=sorted(OFFSET_RESET), help="where a first run starts")
    p.add_argument("--rate", type=int, default=DEFAULT_RATE, help="messages per partition and second; 0: no cap")
    p.add_argument("--interval", type=float, default=1.0, help="seconds between micro-batches")
    p.add_argument("--mode", default=LENIENT, choices=[LENIENT, STRICT])
    p.add_argument("--order", default=ARRIVAL, choices=[ARRIVAL, STAMP], help="which message of a key wins")
    return p


def source_arguments(args: argparse.Namespace) -> dict:
    """The arguments of ``read_messages`` that a command line asks for."""
    return {"brokers": args.brokers, "topic": args.topic, "starting_offsets": args.offsets,
            "group_prefix": args.group, "rate_per_partition": args.rate, "partitions": args.partitions,
            "interval_s": args.interval}


def trigger(args: argparse.Namespace) -> dict[str, str]:
    return {"processingTime": f"{round(args.interval * 1000)} milliseconds"}


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tillfeed {args.topic}").getOrCreate()
    settings = IngestSettings(layout=read_layout(spark, args.folder, args.mode), table=args.table,
                              checkpoint=args.checkpoint, mode=args.mode, order=args.order, trigger=trigger(args))
    start_ingest(read_messages(spark, **source_arguments(args)), settings).awaitTermination()


if __name__ == "__main__":
    main()
