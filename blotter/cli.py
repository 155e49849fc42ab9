"""Command line for running a job with spark-submit.

    spark-submit --py-files blotter.zip blotter/__main__.py report_run \\
        --tables /data/tables --as-of-year 2020 --database incident_reports

Any job of ``blotter.plans`` taking ``(spark, tables_dir, ...)`` can be named; extra
``--key value`` pairs are passed as keyword arguments (integers and true/false are
converted).  The
job's result is written to ``--output`` as Parquet when given, else its first rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import SparkSession

JOB_MODULES = (
    "blotter.plans.report_jobs", "blotter.plans.publish_jobs", "blotter.plans.ingest_jobs",
    "blotter.plans.record_jobs", "blotter.plans.analysis_jobs", "blotter.plans.stream_jobs",
    "blotter.plans.model_jobs", "blotter.plans.refresh_jobs",
    "blotter.plans.trend_jobs",
)


def find_job(name: str) -> Callable:
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def _value(text: str):
    """Option text as an int, a bool (true/false) or left as text."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description="Run a blotter job.")
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    args, rest = parser.parse_known_args(argv)
    if len(rest) % 2:
        raise SystemExit("job options come in --key value pairs")
    options = {rest[i].lstrip("-").replace("-", "_"): _value(rest[i + 1]) for i in range(0, len(rest), 2)}
    spark = SparkSession.builder.appName(f"blotter {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
