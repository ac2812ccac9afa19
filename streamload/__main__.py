"""Run one job over a folder of tables and write its result as Parquet.

    python -m streamload JOB FOLDER OUTPUT [--list]

JOB is a job name such as ``users_backfill`` or ``late_records``; FOLDER holds
the input tables; OUTPUT is a new folder for the result.  Spark settings come
from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from streamload.plans import api, loading, payloads, streams, topic, users

MODULES = (topic, payloads, loading, users, api, streams)
# Helpers with a job-like signature that return a stream rather than a result.
NOT_JOBS = {"topic_stream"}


def jobs() -> dict:
    """Every job function (session, folder) -> DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (name.startswith("_") or name in NOT_JOBS or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "folder"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name.removesuffix("_job")] = fn
    return found


def main(argv=None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m streamload", description="Run one streamload job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.folder or not args.output:
        parser.error(f"give a known job, an input folder and an output folder (see --list); got {args.job!r}")
    session = spark or SparkSession.builder.appName(f"streamload-{args.job}").getOrCreate()
    registry[args.job](session, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
