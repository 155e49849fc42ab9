"""Catalog tables: create or replace a table from a staged folder, and count it back.

Tables are written with an explicit location (an external table), so a table can be
replaced from a new session even when the catalog forgot it but its folder remains.
``mode("overwrite")`` drops and recreates the table, which replaces both rows and schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sinks.folders import staged_scan


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def replace_table(df: DataFrame, database: str, name: str, location: str | None = None,
                  create_database: bool = True) -> str:
    """Create or replace ``database.name`` with exactly the rows and schema of ``df``."""
    spark = df.sparkSession
    if create_database:
        ensure_database(spark, database)
    full_name = f"`{database}`.`{name}`"
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(full_name)
    return full_name


def swap_table_rows(df: DataFrame, database: str, name: str, tables_base: str) -> str:
    """Give an existing table the rows of ``df``, which may be computed from the table itself.

    The rows go to a new folder below ``tables_base`` and the table is pointed at it once
    they are complete, so a failed write leaves the table as it was.  The earlier folder
    stays for readers that have already planned their scan.
    """
    spark = df.sparkSession
    full_name = f"`{database}`.`{name}`"
    folder = new_version(tables_base, name)
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(full_name)
    return full_name


def table_on_folder(spark: SparkSession, folder: str, database: str, name: str,
                    schema: StructType | None = None) -> str:
    """Create or replace an external table on a finished Parquet folder, without copying it.

    With ``schema`` the table has only those columns, and the folder may lack files.
    """
    ensure_database(spark, database)
    full_name = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    spark.catalog.createTable(full_name, path=folder, source="parquet", schema=schema)
    return full_name


def new_version(tables_base: str, name: str) -> str:
    """A folder no earlier version of the table has used."""
    return f"{tables_base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def load_staged_table(spark: SparkSession, staged_base: str, database: str, name: str,
                      tables_base: str | None = None) -> str:
    """Replace table ``database.name`` from the complete staged folder ``staged_base/name``.

    The database must exist (see ``ensure_database``).
    """
    rows = staged_scan(spark, staged_base, name)
    location = f"{tables_base.rstrip('/')}/{name}" if tables_base else None
    return replace_table(rows, database, name, location, create_database=False)


def table_row_count(spark: SparkSession, full_name: str) -> int:
    """Row count of a loaded table, read back from the catalog."""
    return spark.table(full_name).count()
