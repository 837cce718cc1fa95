"""Run the archive from the command line (for example through spark-submit).

    python -m keepsake (--views <folder of <feed>.parquet> | --schema <catalog schema>)
                       --archive <archive folder> [--feeds query_history,login_history]
                       [--layers staging,mart] [--check]

Stages every chosen feed from the source views, promotes the staging tables
into their marts, prints rows appended per feed and layer, and with
``--check`` prints the not-null report over the whole archive. The exit code
is 1 if a feed failed or a check did not pass.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keepsake.plans.archive_run import archive_null_report, run_archive
from keepsake.sources.archive import Archive
from keepsake.sources.feeds import FEEDS
from keepsake.sources.scan import catalog_sources, read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keepsake", description=__doc__.splitlines()[0])
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument("--views", help="folder holding one <feed>.parquet per source view")
    origin.add_argument("--schema", help="catalog schema holding a table or view per feed")
    parser.add_argument("--archive", required=True, help="archive folder on a shared file system")
    parser.add_argument("--feeds", default=",".join(FEEDS), help="comma-separated feed names")
    parser.add_argument("--layers", default="staging,mart", help="layers to run: staging, mart or both")
    parser.add_argument("--parallelism", type=int, default=4, help="feeds loaded at the same time")
    parser.add_argument("--check", action="store_true", help="run the not-null checks afterwards")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("keepsake-archive").getOrCreate()
    feeds = [FEEDS[name] for name in args.feeds.split(",") if name]
    if args.schema:
        sources = catalog_sources(spark, args.schema, [f.name for f in feeds])
    else:
        sources = {f.name: read_table(spark, args.views, f.name) for f in feeds}
    archive = Archive(spark, args.archive)
    report = run_archive(spark, archive, sources, feeds=feeds, parallelism=args.parallelism,
                         layers=tuple(args.layers.split(",")))
    rows = report.collect()
    for r in rows:
        print(f"{r.feed:28s} {r.layer:8s} {f'FAILED ({r.reason})' if r.rows_appended is None else r.rows_appended}")
    ok = all(r.rows_appended is not None for r in rows)
    if args.check:
        for r in archive_null_report(spark, archive, feeds).collect():
            print(f"{r.table_name:34s} {r.column_name:20s} {r.null_rows:10d} {'ok' if r.passed else 'FAILED'}")
            ok = ok and r.passed
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())
