"""Streaming sources and sink helpers shared by the streaming jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing at ``path``.

    ``path`` is a folder that receives files, or a single Parquet file (then its folder is
    watched for files of that name).  The schema is taken from the files present.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, then raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       pattern: str = "*.csv*") -> DataFrame:
    """A stream of export files landing in ``folder`` (and below), one row per file.

    Rows have the shape of the receipts table: path, received_at (the file's modification
    time), size_bytes and content.  The source records the files it has taken in the
    query's checkpoint, so each landed file is read once.
    """
    from pyspark.sql import functions as F

    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile").schema(schema)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "path",
        F.col("modificationTime").alias("received_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )
