"""Jobs over the delivered export files: ingest, rejects, file checks and the file run.

Each job reads the receipts table ``incident_files`` from ``tables_dir``.  The parsed
rows are staged below the shared folder (see ``blotter.sinks.folders.job_folder``)
unless a staging folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.joins import broadcast_if_small
from blotter.plans.params import resolve_as_of_year
from blotter.plans.report_jobs import ENRICH_INPUT
from blotter.plans.run import default_locations, run_reports
from blotter.sinks.folders import job_folder, scratch_beside, write_parquet
from blotter.sinks.tables import new_version, table_on_folder
from blotter.sources.delivered import (
    INGEST_COLUMNS,
    REJECT_COLUMNS,
    REPORT_REQUIRED,
    STANDARD_HEADER,
    chosen_receipts,
    file_facts,
    infer_column_types,
    ingest,
    select_receipts,
)
from blotter.sources.stored_exports import parse_stored
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_NUMBERS, read_delivered_files


def _staging(spark: SparkSession, job: str, staging_dir: str | None) -> str:
    return staging_dir or job_folder(spark, job)


def csv_incident_ingest(spark: SparkSession, tables_dir: str,
                        staging_dir: str | None = None) -> DataFrame:
    """Rows of the plain CSV files (latest receipt per path), bound by header name.

    Rejected lines and files are kept in ``<staging>/parsed`` (``record = 'reject'``).
    """
    files = read_delivered_files(spark, tables_dir)
    rows, _ = ingest(files, _staging(spark, "csv_incident_ingest", staging_dir), plain_only=True)
    return rows.select(*INGEST_COLUMNS)


def zip_incident_ingest(spark: SparkSession, tables_dir: str,
                        staging_dir: str | None = None) -> DataFrame:
    """Rows of the export as delivered: the plain file if present, else its archive's member."""
    files = read_delivered_files(spark, tables_dir)
    rows, _ = ingest(files, _staging(spark, "zip_incident_ingest", staging_dir))
    return rows.select(*INGEST_COLUMNS)


def ingest_rejects(spark: SparkSession, tables_dir: str,
                   staging_dir: str | None = None) -> DataFrame:
    """Rejected lines and files of the delivered export, with path and reason."""
    files = read_delivered_files(spark, tables_dir)
    _, rejected = ingest(files, _staging(spark, "ingest_rejects", staging_dir))
    return rejected


def file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt: readable, required columns missing, columns out of standard order, lines."""
    facts = file_facts(read_delivered_files(spark, tables_dir))
    header = F.col("header")
    required = F.array(*[F.lit(c) for c in REPORT_REQUIRED])
    standard = F.array(*[F.lit(c) for c in STANDARD_HEADER])
    readable = F.col("readable")
    return facts.select(
        "path", "received_at", "readable",
        F.when(readable, F.filter(required, lambda c: ~F.array_contains(header, c))).alias("missing"),
        F.when(readable, header != standard).alias("reordered"),
        F.when(readable, F.col("n_data_lines")).alias("n_data_lines"),
    )


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt: kind, whether the ingest reads it, and its non-blank data lines."""
    files = read_delivered_files(spark, tables_dir)
    used = chosen_receipts(files).select("path", "received_at", F.lit(True).alias("chosen"))
    facts = file_facts(files)
    return (
        facts.join(broadcast_if_small(used), ["path", "received_at"], "left")
        .select(
            "path", "received_at",
            F.when(F.col("path").endswith(".zip"), F.lit("zip")).otherwise(F.lit("csv")).alias("kind"),
            (F.coalesce("chosen", F.lit(False)) & F.col("readable")).alias("used"),
            F.when(F.col("readable"), F.col("n_data_lines")).alias("n_lines"),
        )
    )


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Spark type every header name's values fit, over the files the ingest reads."""
    files = read_delivered_files(spark, tables_dir)
    return infer_column_types(select_receipts(files, chosen_receipts(files)))


def file_report_run(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                    staging_dir: str | None = None, database: str = "incident_file_reports",
                    tables_base: str | None = None) -> DataFrame:
    """The report job over the delivered files: ingest, enrich, stage five reports, publish.

    Rejected lines and files are written to ``<staging>/_rejected`` and do not stop the run.
    """
    default_staged, default_tables = default_locations(spark, "file_report_run")
    staged = (staging_dir or default_staged).rstrip("/")
    files = read_delivered_files(spark, tables_dir)
    rows, rejected = ingest(files, f"{staged}/_ingest")
    write_parquet(rejected, f"{staged}/_rejected")
    y = resolve_as_of_year(spark, as_of_year)
    return run_reports(rows, y, staged, database, tables_base or default_tables)


def report_run_from_path(spark: SparkSession, path: str, as_of_year: int | None = None,
                         staging_dir: str | None = None, database: str = "incident_path_reports",
                         tables_base: str | None = None) -> DataFrame:
    """The report job over the export at ``path``, plain or as the archive ``<path>.zip``.

    ``path`` may also be a folder of exports.  If nothing is there, or a file lacks a column
    the reports need, the run fails before any table changes.  Rejected lines stay in
    ``<staging>/_ingest`` (``record = 'reject'``) and do not stop the run.
    """
    default_staged, default_tables = default_locations(spark, "report_run_from_path")
    staged = (staging_dir or default_staged).rstrip("/")
    folder = f"{staged}/_ingest"
    with scratch_beside(spark, folder) as scratch:
        parsed = parse_stored(spark, path, REPORT_REQUIRED, scratch=scratch)
        write_parquet(parsed.select("record", *REJECT_COLUMNS, *ENRICH_INPUT), folder)
    parsed = spark.read.parquet(folder)
    unread = parsed.where("record = 'reject' AND line IS NULL").first()
    if unread:
        raise ValueError(f"{unread.path}: {unread.reason}")
    y = resolve_as_of_year(spark, as_of_year)
    return run_reports(parsed.where("record = 'row'").select(*ENRICH_INPUT), y, staged, database, tables_base or default_tables)


def load_stored_exports(spark: SparkSession, path: str, database: str = "incident_exports", name: str = "incidents",
                        tables_base: str | None = None, with_file: bool = True) -> DataFrame:
    """Replace a typed incident table with all rows of the exports at ``path``, a folder or one file.

    Of a plain file and its archive only the plain one is read; columns bind by header name.
    With ``with_file`` the first column names each row's file, without folder and ``.zip``.
    Rejected lines and files lie beside the table's rows, in ``record=reject``.  A number that
    does not parse or a missing column stops the job and leaves the table as it was.
    """
    file = F.element_at(F.split("path", "/"), -1).alias("file")
    folder = new_version(tables_base or job_folder(spark, "load_stored_exports", "tables"), name)
    with scratch_beside(spark, folder) as scratch:
        typed = parse_stored(spark, path, STANDARD_HEADER, scratch=scratch).select("record", *REJECT_COLUMNS, file, *[
            F.col(c).cast(INCIDENT_NUMBERS.get(c, "string")) for c in INCIDENT_COLUMNS])
        write_parquet(typed, folder, partition_by=("record",))
    # Written in one go: the table is put on the rows' part of the folder.
    unread = spark.read.schema(typed.schema).parquet(folder).where("record = 'reject' AND line IS NULL").first()
    if unread:
        raise ValueError(f"{unread.path}: {unread.reason}")
    columns = (("file",) if with_file else ()) + INCIDENT_COLUMNS
    return spark.table(table_on_folder(
        spark, f"{folder}/record=row", database, name, StructType([typed.schema[c] for c in columns])))


def export_csv_to_table(spark: SparkSession, path: str, database: str = "incident_exports",
                        name: str = "incidents", tables_base: str | None = None) -> DataFrame:
    """Replace a typed incident table with the rows of one export file, bound by header name."""
    return load_stored_exports(spark, path, database, name, tables_base, with_file=False)
