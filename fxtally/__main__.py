"""Run one job over a folder of loaded tables and write its result as Parquet.

Usage, with the package shipped to the cluster (for example as a zip in
``--py-files``)::

    spark-submit --py-files fxtally.zip fxtally/__main__.py \\
        daily_project_volume /data/warehouse /data/reports/daily_volume

``python -m fxtally --list`` names the jobs.  ``fetch-rates`` and
``fill-result`` run the rates job and the warehouse job over landed files (see
:mod:`fxtally.commands`).  The session's settings
(master, shuffle partitions, ``spark.checkpoint.dir``) come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fxtally import jobs
from fxtally.commands import COMMANDS


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        return COMMANDS[argv[0]](argv[1:])
    parser = argparse.ArgumentParser(prog="fxtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of loaded Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            print(f"{name:32s} {(getattr(jobs, name).__doc__ or '').strip()}")
        for name, command in COMMANDS.items():
            print(f"{name:32s} {command.__doc__}  ({name} --help)")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"fxtally {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
