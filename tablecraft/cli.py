"""Run an analysis from the command line (works under ``spark-submit``).

    python -m tablecraft.cli list
    python -m tablecraft.cli run daily_cumulative_visits /data/tables --out /data/results/daily

``run`` reads the raw tables under the given folder, runs the named analysis and writes its
result as Parquet to ``--out``, which must not exist yet (or shows the first rows when no
output is given).  The job
names are the ``run_*`` functions of the plan modules without their prefix.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans import backup, bank, profile, staff, textjobs, upkeep, usage, videos, visits, warehouse

MODULES = (visits, videos, usage, bank, staff, textjobs, warehouse, upkeep, profile, backup)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every analysis that can run from a table folder, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def describe(name: str, fn: Callable) -> str:
    """First docstring line of the analysis behind a job (or of the job itself)."""
    analysis = getattr(inspect.getmodule(fn), name, None)
    doc = inspect.getdoc(analysis) if callable(analysis) else None
    doc = doc or inspect.getdoc(fn) or ""
    return doc.splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablecraft", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (a new folder)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:32s} {describe(name, fn)}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tablecraft-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
