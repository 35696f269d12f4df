"""Run one job from the command line.

    python -m courtside JOB TABLES_DIR [--show N] [--output PATH] [--master URL]
                             [--checkpoint-dir DIR]

Shows the first rows of the result, or writes it as Parquet to ``--output``.  ``python -m
courtside --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from courtside import jobs
from courtside.operators.rows import preview
from courtside.session import build_session
from courtside.sources.tables import scan_table


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside", description="Run one courtside job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir", help="folder shared by all executors, for jobs that keep "
                        "intermediate tables")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--table", help="show the first rows of this catalog table instead of running a job")
    parser.add_argument("--order", nargs="+", default=[], help="columns that order the rows of --table")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.table:
        spark = build_session("courtside-table", master=args.master, checkpoint_dir=args.checkpoint_dir)
        rows = scan_table(spark, args.table)
        preview(rows, args.order or rows.columns[:1], args.show).show(args.show, truncate=False)
        return 0
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error("give a job from --list and the folder of raw tables")
    spark = build_session(f"courtside-{args.job}", master=args.master,
                          checkpoint_dir=args.checkpoint_dir)
    result = table[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
