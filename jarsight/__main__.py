"""Run one audit job from the command line and store its result.

    python -m jarsight scan_summary /data/audit /data/reports/scan_summary
    python -m jarsight --list

The job reads the tables under the data folder and its result is written as
Parquet to the output folder, which must not exist yet. The Spark session
comes from the environment (``PYSPARK_SUBMIT_ARGS``, ``spark-defaults.conf``
or an already running session); jobs
that keep intermediate tables need ``spark.checkpoint.dir`` to name a folder
every executor can reach.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (
    attribution,
    consent,
    cookie_reports,
    discovery,
    error_reports,
    inventory,
    jar_changes,
    network,
    reconciliation,
    storage,
)

PLAN_MODULES = [
    cookie_reports,
    error_reports,
    consent,
    jar_changes,
    network,
    inventory,
    reconciliation,
    attribution,
    discovery,
    storage,
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jarsight", description="Run one cookie-consent or tag audit job.")
    parser.add_argument("job", nargs="?", help="job name, for example scan_summary")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="new folder for the job's result, written as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required unless --list is given")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"jarsight-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
