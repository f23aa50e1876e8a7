"""Command line: run one job over a root of raw tables.

    python -m fraudlens JOB ROOT [--out PATH] [--master URL] [--show N]

With ``--out`` the result is written there as Parquet; otherwise the first
``--show`` rows are printed. ``python -m fraudlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fraudlens import jobs
from fraudlens.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fraudlens", description="Run a fraudlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL, for local runs")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
