"""Command line: build, refresh and check the star schema on a cluster.

    python -m clickstar build   --export s3://bucket/export --warehouse s3://bucket/stars
    python -m clickstar refresh --export ... --delivery s3://bucket/next --warehouse ...
    python -m clickstar erase   --requests s3://bucket/requests --warehouse ...
    python -m clickstar report  --warehouse ...

(or ``spark-submit clickstar/__main__.py build ...`` with the package on the
Python path). The session comes from the environment's Spark configuration.

``erase`` works on the event table that deliveries are appended to
(``clickstar.plans.event_table``). ``--export`` and ``--delivery`` name Parquet shards of the nested export (a file
or a folder; ``--pattern`` selects shard files). Tables are stored as versioned
folders under ``--warehouse``, which every executor must reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from clickstar.plans import build, erasure
from clickstar.sources import TableStore, read_deliveries, read_events


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--export", required=True, help="daily export shards")
        p.add_argument("--pattern", default=None, help="shard file glob, e.g. events_*")
        p.add_argument("--warehouse", required=True, help="shared folder for stored tables")
        if name == "refresh":
            p.add_argument("--delivery", required=True, action="append", help="newly delivered shards")
    era = sub.add_parser("erase")
    era.add_argument("--requests", required=True, help="Parquet with a column user_id: who asked to be erased")
    era.add_argument("--warehouse", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickstar-{args.command}").getOrCreate()
    store = TableStore(spark, args.warehouse)
    if args.command == "build":
        build.full_build(read_events(spark, args.export, pattern=args.pattern), store).show(truncate=False)
    elif args.command == "refresh":
        everything = read_deliveries(spark, [args.export, *args.delivery], pattern=args.pattern)
        build.daily_refresh(everything, store, as_of=dt.datetime.now(dt.timezone.utc)).show(truncate=False)
    elif args.command == "erase":
        erasure.erase_users(store, spark.read.parquet(args.requests)).orderBy("event_date").show(1000, truncate=False)
        for path in erasure.left_behind(store):
            print("written by an earlier run, to be deleted from storage:", path)
    store.read("quality_report").where("NOT passed").show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
