"""Parquet and CSV result folders, the shared work folder, and complete-folder scans.

Folders are written with ``mode("overwrite")``: Spark replaces the folder's contents, so
no part file of an earlier write survives, and its output committer writes the
``_SUCCESS`` marker only after every part file is in place.  A staged scan refuses a
folder without that marker.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for staged data, from ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext.  Jobs keep their staged
    folders and tables below ``<shared folder>/blotter``.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder for staged data: set spark.checkpoint.dir to a folder all "
            "executors can reach, or pass explicit output folders"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    return "/".join((shared_folder(spark), "blotter") + parts)


def _fs_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """URI and size of the file at ``path``, or of the files directly in that folder; none if it does not exist.

    Names that begin with ``_`` or ``.`` are left out, as in every read by Spark.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    found = [(f.getPath(), f.getLen()) for f in fs.listStatus(p) if f.isFile()]
    return [(f.toUri().toASCIIString(), size) for f, size in found if not f.getName().startswith(("_", "."))]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder the calling job wrote itself earlier in the same run."""
    fs, p = _fs_path(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)


def new_folder(spark: SparkSession, folder: str) -> str:
    """Make ``folder`` and return its URI."""
    fs, p = _fs_path(spark, folder)
    fs.mkdirs(p)
    return fs.makeQualified(p).toUri().toASCIIString()


@contextmanager
def scratch_beside(spark: SparkSession, folder: str) -> Iterator[str]:
    """URI of a new folder beside ``folder``, which is deleted when the ``with`` block ends."""
    scratch = f"{folder.rstrip('/')}-{uuid.uuid4().hex}"
    try:
        yield new_folder(spark, scratch)
    finally:
        remove_own_folder(spark, scratch)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists and holds the success marker of a finished write."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def write_parquet(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``folder`` with the rows of ``df`` as Parquet (plus the success marker)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def staged(df: DataFrame, *job: str) -> DataFrame:
    """The rows of ``df``, written to a new folder of the job and read back; this cuts the lineage."""
    folder = job_folder(df.sparkSession, *job, uuid.uuid4().hex)
    write_parquet(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_csv(df: DataFrame, folder: str, single_file: bool = True, partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``folder`` with CSV text: a header line, then one line per row.

    NULL is an empty field and an empty string is ``""``; fields holding the delimiter,
    quotes or line breaks are quoted, with inner quotes doubled; white space is kept.
    ``single_file`` merges the rows into one part file, meant for report-sized results.
    Spark's CSV writer drops a row whose only field is NULL, so a one-column frame is
    written as text lines built with column functions instead.
    """
    out = df.coalesce(1) if single_file else df
    if len(df.columns) == 1:
        _write_one_column_csv(df, folder, single_file)
        return
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*partition_by)
        .csv(folder)
    )


def csv_field(c) -> "Column":
    """CSV text of one value: empty for NULL, quoted when needed, inner quotes doubled."""
    from pyspark.sql import functions as F

    text = c.cast("string")
    needs_quotes = (text == "") | text.rlike(r'[,"\r\n]|^\s|\s$')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def _write_one_column_csv(df: DataFrame, folder: str, single_file: bool) -> None:
    from pyspark.sql import functions as F

    spark = df.sparkSession
    name = df.columns[0]
    header = spark.createDataFrame([(name,)], "value string").select(csv_field(F.col("value")).alias("value"))
    lines = df.select(csv_field(F.col(name)).alias("value"))
    # The header frame's single partition comes first in the union, and coalescing to one
    # partition concatenates partitions in order, so the header is the first line.
    out = header.unionAll(lines)
    out = out.coalesce(1) if single_file else out
    out.write.mode("overwrite").option("lineSep", "\n").text(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the given column types.

    An unquoted empty field reads as NULL and a quoted empty field as empty text; no text
    value is taken for NULL (the NUL character stands for "never").  Spark's CSV reader
    skips blank lines, which in a one-column file are NULL rows, so such files are read
    with Arrow's CSV reader inside the tasks instead.
    """
    if len(schema.fields) == 1:
        return _read_one_column_csv(spark, folder, schema)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(folder)
    )


def staged_scan(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Every row of the complete staged folder ``base/name``.

    The folder must be exactly ``base/name`` and hold the success marker, otherwise the
    scan fails naming the folder.  All part files are read.
    """
    folder = f"{base.rstrip('/')}/{name}"
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"staged folder {folder} does not exist")
    if not is_complete(spark, folder):
        raise RuntimeError(f"staged folder {folder} is incomplete: no {SUCCESS_MARKER} marker")
    return spark.read.parquet(folder)


def _one_column_lines(batches):
    import io

    import pyarrow as pa
    import pyarrow.csv as pacsv

    for batch in batches:
        for content in batch.column("content").to_pylist():
            rest = content[len(io.BytesIO(content).readline()):]
            if not rest:
                continue
            table = pacsv.read_csv(
                io.BytesIO(rest),
                read_options=pacsv.ReadOptions(column_names=["value"]),
                parse_options=pacsv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
                convert_options=pacsv.ConvertOptions(
                    column_types={"value": pa.string()}, strings_can_be_null=True,
                    quoted_strings_can_be_null=False, null_values=[""]),
            )
            yield from table.to_batches()


def _read_one_column_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    from pyspark.sql import functions as F

    field = schema.fields[0]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    lines = files.select("content").mapInArrow(_one_column_lines, "value string")
    return lines.select(F.col("value").cast(field.dataType).alias(field.name))
