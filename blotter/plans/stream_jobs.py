"""Streaming and incremental jobs over the incident tables.

Each job reads a table as a stream of landed Parquet files, runs until everything
available is processed (``availableNow``), and returns the published result.  The
checkpoint, state and output folders live below
``<shared folder>/blotter/<job>/<input key>``, where the input key is derived from the
tables folder, so rerunning a job over the same input resumes from its saved progress and
a job over another input starts fresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.params import resolve_as_of_year
from blotter.sinks.folders import job_folder
from blotter.sources.tables import (
    CHANGE_RECORD_COLUMNS,
    read_delivered_files,
    read_incidents,
    table_path,
)
from blotter.streaming import changes as C
from blotter.streaming import counts as S
from blotter.streaming import file_ingest as FI
from blotter.streaming.sources import parquet_stream, run_to_end


def work_folder(spark: SparkSession, job: str, tables_dir: str, work_dir: str | None = None) -> str:
    """Folder of a job's checkpoint, state and output for one input."""
    if work_dir:
        return work_dir.rstrip("/")
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return job_folder(spark, job, key)


def streaming_yearly_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Incidents per shifted year, kept current as incident files land."""
    work = work_folder(spark, "streaming_yearly_counts", tables_dir, work_dir)
    stream = parquet_stream(spark, table_path(tables_dir, "incidents"), max_files_per_trigger)
    query = S.yearly_counts_stream(stream, f"{work}/output", f"{work}/checkpoint")
    return S.run_and_read(query, spark, f"{work}/output")


def streaming_top_theft_locations(spark: SparkSession, tables_dir: str,
                                  as_of_year: int | None = None, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Theft locations ranked ten or better, kept current as incident files land."""
    y = resolve_as_of_year(spark, as_of_year)
    work = work_folder(spark, f"streaming_top_theft_locations_{y}", tables_dir, work_dir)
    stream = parquet_stream(spark, table_path(tables_dir, "incidents"), max_files_per_trigger)
    query = S.top_theft_locations_stream(stream, y, f"{work}/output", f"{work}/checkpoint")
    return S.run_and_read(query, spark, f"{work}/output")


def streaming_daily_counts_watermark(spark: SparkSession, tables_dir: str, delay: str = "30 days",
                                     work_dir: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Incidents per type and shifted day; records later than the watermark are dropped."""
    work = work_folder(spark, "streaming_daily_counts_watermark", tables_dir, work_dir)
    stream = parquet_stream(spark, table_path(tables_dir, "incidents"), max_files_per_trigger)
    run_to_end(S.daily_counts_watermark_stream(stream, f"{work}/output", f"{work}/checkpoint", delay))
    return S.daily_counts(spark, f"{work}/output")


def streaming_change_dedup(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The correction feed with repeated deliveries removed, as a stream."""
    work = work_folder(spark, "streaming_change_dedup", tables_dir, work_dir)
    stream = parquet_stream(spark, table_path(tables_dir, "incident_changes"), max_files_per_trigger)
    run_to_end(C.change_dedup_stream(stream, f"{work}/output", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/output")


def streaming_change_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The correction feed merged as a stream into the latest incident versions."""
    work = work_folder(spark, "streaming_change_upsert", tables_dir, work_dir)
    base = read_incidents(spark, tables_dir, CHANGE_RECORD_COLUMNS)
    stream = parquet_stream(spark, table_path(tables_dir, "incident_changes"), max_files_per_trigger)
    run_to_end(C.change_upsert_stream(stream, base, f"{work}/state", f"{work}/checkpoint"))
    return C.current_table(spark, f"{work}/state", base)


def incremental_file_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            batch_bytes: int = FI.BATCH_BYTES) -> DataFrame:
    """Delivered files ingested in arrival batches, resumable after a stop."""
    work = work_folder(spark, "incremental_file_ingest", tables_dir, work_dir)
    FI.ingest_in_batches(read_delivered_files(spark, tables_dir), work, batch_bytes=batch_bytes)
    return FI.ingested_rows(spark, work)


def streaming_file_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered files ingested as a stream of landed receipt files."""
    work = work_folder(spark, "streaming_file_ingest", tables_dir, work_dir)
    stream = parquet_stream(spark, table_path(tables_dir, "incident_files"), max_files_per_trigger)
    run_to_end(FI.file_ingest_stream(stream, f"{work}/target", f"{work}/checkpoint"))
    return FI.ingested_rows(spark, f"{work}/target")
