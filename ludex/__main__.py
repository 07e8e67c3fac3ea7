"""Run one job from the command line.

    python -m ludex <job> <tables_dir> [--set NAME=VALUE ...] [--show N]

Runs ``ludex.jobs.<job>(spark, tables_dir)`` in a Spark session built from
the environment (``spark-submit`` settings or a local default) and prints the
first rows of its result.  ``--set`` gives the job's own parameters, such as
``max_price`` of ``search_games``.  ``python -m ludex --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable


def _job_names() -> list[str]:
    from ludex import jobs

    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        # Shared building blocks (``*_plan``, ``all_cleaned_rows``) are not jobs.
        if params[:2] == ["spark", "tables_dir"] and not name.endswith("_plan") and name != "all_cleaned_rows":
            names.append(name)
    return sorted(names)


def _job_parameters(job: Callable, settings: list[str]) -> dict[str, object]:
    """Values of ``NAME=VALUE`` settings, read as the types that ``job`` declares."""
    hints = typing.get_type_hints(job)
    known = list(inspect.signature(job).parameters)[2:]
    values = {}
    for setting in settings:
        name, given, text = setting.partition("=")
        if not given or name not in known:
            raise ValueError(f"{setting!r} does not set one of: {', '.join(known) or 'no parameters'}")
        kind = next((t for t in typing.get_args(hints[name]) if t is not type(None)), hints[name])
        if kind is bool and text not in ("true", "false"):
            raise ValueError(f"{name} is true or false, not {text!r}")
        values[name] = text == "true" if kind is bool else kind(text)
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ludex", description="Run a ludex job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding feed_files, listing_rows and feed_lines")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="parameter of the job; may repeat")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(_job_names()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job and a tables folder, or --list")
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from ludex import jobs

    job = getattr(jobs, args.job)
    try:
        parameters = _job_parameters(job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = SparkSession.builder.appName(f"ludex {args.job}").getOrCreate()
    job(spark, args.tables_dir, **parameters).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
