"""Spark's own CSV reader for export files on storage that share one header.

When every file under a path carries the same header (the usual case for one export),
Spark's CSV source reads them directly: splittable when ``multi_line`` is off, with column
pruning, and with optional type inference.  Columns bind by header name and are renamed to
the canonical record names; ``enforceSchema`` is off, so a file whose header differs from
the first file's fails the read instead of being misread by position.  Mixed headers,
archives and per-line rejects are handled by ``blotter.sources.delivered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.delivered import CANONICAL_NAME

CORRUPT = "_corrupt_record"


def read_export_csv(spark: SparkSession, path: str, infer_schema: bool = False,
                    multi_line: bool = True) -> DataFrame:
    """Export rows under ``path`` with canonical column names.

    Without inference every column is text, as exported (leading zeros kept); with it,
    Spark infers types in an extra pass over the files.  ``multi_line`` allows line
    breaks inside quoted fields at the cost of one task per file.  An empty field is NULL,
    a quoted empty one is empty text.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", infer_schema)
    )
    df = reader.csv(path)
    return df.select(*[F.col(f"`{name}`").alias(CANONICAL_NAME[name])
                       for name in df.columns if name in CANONICAL_NAME])
