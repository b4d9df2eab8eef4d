"""Run one job over a corpus folder and save its result.

    python -m speechframe JOB ROOT OUT [--format parquet|csv|json] [--set NAME=VALUE ...]
    python -m speechframe --list

``--set`` gives a job's own parameters, such as ``tier``, ``overwrite``, ``state`` and
``sidecars`` of the annotation jobs.  A run that names the ``state`` of a stopped one
continues it.

On a cluster, submit the same module with ``spark-submit``; the active
session's settings (including ``spark.checkpoint.dir``) are used as they are.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from speechframe.plans.catalog import JOBS


def job_options(job: Callable, settings: list[str]) -> dict[str, object]:
    """The job's parameters from ``name=value`` texts, each converted to the type of its default."""
    known = {n: p.default for n, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    out = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in known:
            raise ValueError(f"unknown parameter {name!r}; the job has {', '.join(known) or 'none'}")
        default = known[name]
        if isinstance(default, bool):
            if text not in ("true", "false"):
                raise ValueError(f"{name} must be true or false")
            out[name] = text == "true"
        elif isinstance(default, tuple):
            out[name] = tuple(type(default[0])(part) for part in text.split(","))
        else:
            out[name] = text if default is None else type(default)(text)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="speechframe", description="Run a speechframe job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the corpus tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.root and args.out):
        parser.error("JOB, ROOT and OUT are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        options = job_options(JOBS[args.job], args.set)
    except ValueError as e:
        parser.error(str(e))
    spark = (SparkSession.builder.appName(f"speechframe-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = JOBS[args.job](spark, args.root, **options)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
