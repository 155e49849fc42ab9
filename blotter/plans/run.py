"""The report run: enrich once, compute the five reports, stage them, then publish tables.

Steps of ``run_reports``:

1. Enrich the raw records and aggregate them once into a summary (counts per year, month,
   location, type, arrest flag and night-band flag).  The summary is written to the
   staging folder and read back, so the input is scanned once and the five reports
   neither rescan it nor depend on a long lineage (a lost executor recomputes from the
   staged summary, not from the input).
2. Write each report to ``<staging>/<table name>`` with ``mode("overwrite")``.  If any
   report fails, the run raises before any table is touched.
3. Only after all five folders are complete, replace each catalog table from its staged
   folder, and count its rows back.

Rerunning after a stop at any point gives the same folders and tables as one clean run:
folders are overwritten (never appended) and tables are replaced whole.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from blotter.operators.enrich import enrich
from blotter.plans import reports as R
from blotter.sinks.folders import job_folder, write_parquet
from blotter.sinks.tables import ensure_database, load_staged_table, table_row_count

MANIFEST_SCHEMA = (
    "table_name string, column_names array<string>, column_types array<string>, "
    "n_rows bigint, status string"
)

SUMMARY_FOLDER = "_summary"

log = logging.getLogger(__name__)


class ReportRunError(RuntimeError):
    """A report of the run failed; no catalog table was changed."""


def stage_summary(raw: DataFrame, staging_dir: str, hour_mode: str = "compat",
                  band: tuple[int, int] = R.NIGHT_BAND, bad_dates: str = "null") -> DataFrame:
    """Enrich and summarise the raw records once, stage the summary and read it back.

    ``bad_dates="raise"`` fails the run on unparseable event times instead of counting
    them in the NULL year.
    """
    spark = raw.sparkSession
    summary_dir = f"{staging_dir.rstrip('/')}/{SUMMARY_FOLDER}"
    enriched = enrich(raw, hour_mode=hour_mode, bad_dates=bad_dates)
    write_parquet(R.summarize(enriched, band), summary_dir)
    return spark.read.parquet(summary_dir)


def stage_reports(
    raw: DataFrame,
    as_of_year: int,
    staging_dir: str,
    hour_mode: str = "compat",
    band: tuple[int, int] = R.NIGHT_BAND,
    names: tuple[str, ...] | None = None,
    build_reports: Callable[[DataFrame, int, str | None], dict[str, DataFrame]] = R.report_set,
    bad_dates: str = "null",
) -> list[str]:
    """Write each report to ``<staging_dir>/<table name>``; raise if any report fails.

    ``names`` restricts the run to some of the published names.  Folders are replaced
    whole, so a rerun leaves no part file of an earlier write.
    """
    staging_dir = staging_dir.rstrip("/")
    try:
        summary = stage_summary(raw, staging_dir, hour_mode, band, bad_dates)
        reports = build_reports(summary, as_of_year, "n")
    except Exception as exc:
        raise ReportRunError("the summary failed; no table was changed") from exc
    unknown = set(names or ()) - set(reports)
    if unknown:
        raise ValueError(f"unknown report names {sorted(unknown)}")
    chosen = [n for n in reports if names is None or n in names]
    # The reports are small jobs over the staged summary; running them side by side
    # hides each job's start-up time.  The threads keep the caller's job group and pool.
    # All are awaited before any error is raised.
    failures = {}
    with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
        write = inheritable_thread_target(raw.sparkSession)(write_parquet)
        futures = {n: pool.submit(write, reports[n], f"{staging_dir}/{n}") for n in chosen}
        for n, future in futures.items():
            try:
                future.result()
            except Exception as exc:
                failures[n] = exc
    if failures:
        first = next(iter(failures))
        raise ReportRunError(
            f"report {first} failed; no table was changed"
        ) from failures[first]
    return chosen


def publish_tables(spark: SparkSession, staging_dir: str, names: list[str], database: str,
                   tables_base: str | None = None) -> DataFrame:
    """Replace each table from its complete staged folder; return the run manifest."""
    ensure_database(spark, database)

    def load(name: str) -> tuple:
        full_name = load_staged_table(spark, staging_dir, database, name, tables_base)
        schema = spark.table(full_name).schema
        n_rows = table_row_count(spark, full_name)
        log.info("loaded %s: %d rows", full_name, n_rows)
        return (
            name,
            [f.name for f in schema.fields],
            [f.dataType.simpleString() for f in schema.fields],
            n_rows,
            "SUCCESS",
        )

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        manifest = list(pool.map(inheritable_thread_target(spark)(load), names))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def run_reports(
    raw: DataFrame,
    as_of_year: int,
    staging_dir: str,
    database: str,
    tables_base: str | None = None,
    hour_mode: str = "compat",
    band: tuple[int, int] = R.NIGHT_BAND,
    build_reports: Callable[[DataFrame, int, str | None], dict[str, DataFrame]] = R.report_set,
    bad_dates: str = "null",
) -> DataFrame:
    """Run the report set over raw incident records and return the run manifest.

    ``raw`` holds records with ``id``, ``occurred_raw``, ``primary_type``,
    ``location_description`` and ``arrest``.  The manifest has one row per report: its
    table name, column names and simple type names, the loaded table's row count and
    ``SUCCESS``.  Tables are replaced only after every report folder is complete.
    """
    names = stage_reports(raw, as_of_year, staging_dir, hour_mode, band,
                          build_reports=build_reports, bad_dates=bad_dates)
    return publish_tables(raw.sparkSession, staging_dir.rstrip("/"), names, database, tables_base)


def default_locations(spark: SparkSession, job_name: str) -> tuple[str, str]:
    """Staging folder and table folder of a job below the shared folder."""
    return job_folder(spark, job_name, "staged"), job_folder(spark, job_name, "tables")
