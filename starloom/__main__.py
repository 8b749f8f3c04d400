"""Run one job from the command line.

    python -m starloom sales_by_month /data/raw --output /data/reports/sales_by_month

The Spark session comes from the environment (``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``). ``--output`` must name a new location; without it the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starloom import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description="Run one starloom job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the raw source snapshots")
    parser.add_argument("--output", help="write the result to this new location instead of printing")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starloom {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
