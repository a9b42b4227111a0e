"""Command line: list the jobs, or run one over a folder of tables and save its result.

    python -m planmetrics list
    python -m planmetrics run all_operator_report --tables /data/tables --out /data/report --format csv

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session takes its settings, ``spark.checkpoint.dir`` included, from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from planmetrics.jobs import history, models, network, quality, registry, reports, roster, streams
from planmetrics.sources import write_csv, write_table

JOB_MODULES = (reports, registry, quality, network, roster, streams, models, history)


def available_jobs() -> dict[str, Callable]:
    """Every public job function ``(spark, tables)`` of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="planmetrics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding beneficiaries, plan_providers, operator_list")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"planmetrics {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        write_table(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
