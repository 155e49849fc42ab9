"""Readers for the incident tables stored as Parquet, one file or folder per table.

Every reader selects columns by name, so a table with extra or reordered columns binds the
same way, and Catalyst prunes the scan to the columns a job really uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 22 columns of an exported incident record, in export order.
INCIDENT_COLUMNS = (
    "id", "case_number", "occurred_raw", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year", "updated_on",
    "latitude", "longitude", "location",
)

# Their types where they are not text.
INCIDENT_NUMBERS = {
    "id": "bigint", "ward": "int", "community_area": "int", "x_coordinate": "double",
    "y_coordinate": "double", "year": "int", "latitude": "double", "longitude": "double",
}

# The record columns a correction carries (no coordinates in feet and no location text).
CHANGE_RECORD_COLUMNS = (
    "id", "case_number", "occurred_raw", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "year", "updated_on", "latitude", "longitude",
)

CHANGE_COLUMNS = ("change_id", "id", "op", "received_at") + tuple(
    c for c in CHANGE_RECORD_COLUMNS if c != "id"
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_incidents(spark: SparkSession, tables_dir: str, columns=INCIDENT_COLUMNS) -> DataFrame:
    """Raw incident records, every row as exported (repeats and old versions included)."""
    return read_table(spark, tables_dir, "incidents", columns)


def read_changes(spark: SparkSession, tables_dir: str, columns=CHANGE_COLUMNS) -> DataFrame:
    """The correction feed, every delivery (repeated deliveries included)."""
    return read_table(spark, tables_dir, "incident_changes", columns)


def read_iucr_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offence code list (small and fixed)."""
    return read_table(
        spark, tables_dir, "iucr_codes",
        ("iucr", "primary_type", "description", "index_code", "active"),
    )


def read_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered export files as a table: path, received_at, size_bytes, content."""
    return read_table(
        spark, tables_dir, "incident_files", ("path", "received_at", "size_bytes", "content")
    )


def read_landed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Delivered export files straight from storage, in the same shape as the file table.

    ``pattern`` is a path or glob of ``*.csv`` and ``*.csv.zip`` files; the modification
    time stands for the receipt time.
    """
    from pyspark.sql import functions as F

    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(
            "path",
            F.col("modificationTime").alias("received_at"),
            F.col("length").alias("size_bytes"),
            "content",
        )
    )
