"""Command line: list the reports, or run one over a feed store and save it.

    python -m feedwright list
    python -m feedwright run colour_summary --store /data/feeds --out /reports/colours [--format csv]
    python -m feedwright show mapping_coverage --store /data/feeds [--rows 20]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedwright.plans import queries
from feedwright.streaming import reports as streaming_reports


def reports() -> dict:
    """Report name -> function of (spark, store), batch and streaming."""
    found = {}
    for module in (queries, streaming_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "root"] and fn.__doc__:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedwright", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report and write it")
    show = sub.add_parser("show", help="run a report and print its first rows")
    for p in (run, show):
        p.add_argument("report")
        p.add_argument("--store", required=True, help="folder of the landed Parquet tables")
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:34s} {fn.__doc__.strip().splitlines()[0]}")
        return 0
    if args.report not in available:
        print(f"unknown report: {args.report}", file=sys.stderr)
        return 2

    from feedwright.session import build_session

    spark = build_session(args.master, f"feedwright-{args.report}")
    df = available[args.report](spark, args.store)
    if args.command == "show":
        df.show(args.rows, truncate=False)
    elif args.format == "csv":
        from feedwright.sources.files import write_csv

        write_csv(df, args.out)
    else:
        df.write.mode("error").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
