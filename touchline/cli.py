"""Run one job from the command line, e.g. under spark-submit.

    spark-submit --py-files touchline.zip touchline/cli.py daily_refresh /data/league --output /data/out/report
    python -m touchline form_table /data/league --show 20

The job's DataFrame is written as Parquet to ``--output`` when given, otherwise shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from touchline import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "busiest_pair"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline", description="Run a touchline job over a table folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for the feeds and raw tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"touchline-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
