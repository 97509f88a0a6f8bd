"""Run one job from the command line.

    python -m sparkdim list
    python -m sparkdim <job> <source_dir> [--warehouse DIR] [--output PATH] [--show N]

The job reads the raw tables under ``source_dir``, stores its tables under
``--warehouse`` (default: a new folder under the session's checkpoint
folder) and writes the rows it returns to ``--output`` as Parquet, or shows
the first ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sparkdim.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkdim", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--warehouse", help="folder for the job's stored tables")
    parser.add_argument("--output", help="write the returned rows here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    fn = jobs[args.job]
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(fn).parameters:
        kwargs["warehouse"] = args.warehouse
    spark = SparkSession.builder.appName(f"sparkdim-{args.job}").getOrCreate()
    df = fn(spark, args.source_dir, **kwargs)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
