"""Command-line entry point: run one job and store or show its result.

    python -m cabflow.run business_performance /data/taxi --out /warehouse/gold/business_performance
    spark-submit --py-files cabflow.zip cabflow/run.py build_all_models /data/taxi
    python -m cabflow.run --list

Without ``--out`` the first rows are printed. With ``--out`` the result is
written as Parquet (replacing what is there), optionally partitioned.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cabflow import jobs


def job_names() -> list[str]:
    """Public functions of ``cabflow.jobs`` that take ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a cabflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--partition-by", nargs="*", default=[], help="partition columns of the written result")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"give a job name and an input folder; jobs: {', '.join(job_names())}")
    session = spark or SparkSession.builder.appName(f"cabflow-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(session, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.partition_by:
            writer = writer.partitionBy(*args.partition_by)
        writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
