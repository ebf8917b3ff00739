"""Run one job over a feed folder and write its result.

    python -m tillfeed feed.current_price_snapshot /data/prices /out/snapshot
    python -m tillfeed catalog.store_item_counts /data/prices /out/counts --format csv

The job is named as ``<module>.<function>`` of :mod:`tillfeed.plans`.  The
session is the one ``spark-submit`` provides, or a local one; jobs that write
tables do so under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("catalog", "decoding", "dumps", "feed", "streams")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function:
        raise SystemExit(f"job must be <module>.<function> with module one of {', '.join(MODULES)}")
    job = getattr(importlib.import_module(f"tillfeed.plans.{module}"), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillfeed", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. feed.current_price_snapshot")
    parser.add_argument("folder", help="feed folder holding the Parquet tables")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = (SparkSession.builder.appName(f"tillfeed {args.job}")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .getOrCreate())
    writer = job(spark, args.folder).write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("sep", ";").csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
