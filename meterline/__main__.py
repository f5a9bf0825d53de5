"""Command line: run one report or job over a folder of tables.

    python -m meterline list
    python -m meterline run quota_violations --tables /data/usage --out /data/out/violations
    python -m meterline run hourly_usage_job --tables /data/usage --hour 2026-03-04T20 --show 20

Output goes to Parquet at `--out` (replaced), or is printed with `--show N`.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from meterline import reports
from meterline.plans import jobs
from meterline.streaming import jobs as live


def _runnables() -> dict:
    found = {}
    for module in (reports, jobs, live):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--hour", help="UTC hour for hourly jobs, e.g. 2026-03-04T20")
    args = parser.parse_args(argv)

    runnables = _runnables()
    if args.command == "list":
        for name, fn in sorted(runnables.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    fn = runnables[args.name]
    spark = SparkSession.builder.appName(f"meterline-{args.name}").getOrCreate()
    kwargs = {}
    if args.hour and "hour" in inspect.signature(fn).parameters:
        kwargs["hour"] = datetime.strptime(args.hour, "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
    df = fn(spark, args.tables, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
