"""Command line: run one job over a folder of raw tables.

    python -m yuholake list
    python -m yuholake run high_growth_companies /data/raw --show 20
    python -m yuholake run growth_mart_build /data/raw --out /data/marts/growth

``--out`` writes the job's result as Parquet into a new folder;
``--show`` prints its first rows. The session comes from the environment
(``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from yuholake.jobs import files, growth, ingest, landing, quality

# Helper names in the job modules that are not jobs.
_NOT_JOBS = {"mart", "run_daily_ingest", "download_run", "checked_load", "transcode",
             "failed_archives", "land_fact_files", "export_mart"}


def available_jobs() -> dict[str, Callable]:
    """Every public job function, by name (``*_job`` functions under their short name)."""
    found = {}
    for module in (growth, quality, ingest, files, landing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _NOT_JOBS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="yuholake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--mart", help="folder of a built mart that screens and reports read")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m yuholake list'")
    from yuholake.session import build_session

    spark = build_session(f"yuholake-{args.job}")
    built = {"built": spark.read.parquet(args.mart)} if args.mart else {}
    result = jobs[args.job](spark, args.data_dir, **built)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
