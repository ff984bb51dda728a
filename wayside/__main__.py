"""Command line: run one job over a folder of tables.

    python -m wayside list
    python -m wayside run death_timeline /data/heritage --show 20
    python -m wayside run duplicate_report /data/heritage --out /data/reports/duplicates

``--out`` writes the result as Parquet (a fresh folder); ``--show`` prints
the first rows. The session comes from ``spark-submit`` or the local
defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wayside import jobs


def available_jobs() -> dict[str, object]:
    """Every public job function of ``wayside.jobs`` taking ``(spark, tables_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) in (["spark", "tables_dir"], ["spark", "tables_dir", "store"]):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wayside", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--store", help="folder where a load keeps its tables and continues from them in its next run")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known:
        print(f"unknown job {args.job!r}; see `python -m wayside list`", file=sys.stderr)
        return 2
    options = {"store": args.store} if args.store else {}
    if options and "store" not in inspect.signature(known[args.job]).parameters:
        print(f"{args.job} keeps no tables, so --store has no use", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"wayside-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
