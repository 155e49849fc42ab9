"""Incidents stored along a space-filling curve, so that a lookup by area and period reads few files.

Latitude, longitude and day are each cut into steps, and the bits of the three numbers are
interleaved.  Rows sorted by the result lie near each other in the files if they are near in
place and time.  A small table holds the bounds of every file; a lookup opens only the files
whose bounds meet its own.  That table is also what a new store replaces, in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sinks.folders import write_parquet
from blotter.sinks.tables import new_version, replace_table, swap_table_rows

FILES_TABLE = "place_files"
PLACE = ("latitude", "longitude", "event_time")
_STEP_BITS = 10
_ROWS_PER_FILE = 1_000_000
_LEAST_FILES = 64


def _numbers() -> list[Column]:
    return [F.col("latitude"), F.col("longitude"), F.datediff(F.to_date("event_time"), F.lit("1970-01-01").cast("date")).cast("double")]


def curve_place(bounds: list[tuple[float, float]]) -> Column:
    """Place on the curve, 0 without a place or time; what lies outside the bounds counts as on them."""
    top = (1 << _STEP_BITS) - 1
    parts = []
    for axis, (number, (low, high)) in enumerate(zip(_numbers(), bounds)):
        step = F.least(F.greatest((number - low) / max(high - low, 1e-9) * top, F.lit(0.0)), F.lit(float(top))).cast("long")
        parts += [F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), 3 * bit + axis) for bit in range(_STEP_BITS)]
    return F.coalesce(reduce(Column.__add__, parts), F.lit(0))


def store_places(rows: DataFrame, database: str, tables_base: str) -> None:
    """Store rows with ``latitude``, ``longitude`` and ``event_time``, replacing those stored before."""
    spark = rows.sparkSession
    folder = new_version(tables_base, "places")
    # The middle 98% of each number is cut into even steps; outliers share the outer ones.
    spans = [F.percentile_approx(number, [0.01, 0.99]).alias(name) for name, number in zip(PLACE, _numbers())]
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *spans).first()
    bounds = [tuple(found[name] or (0.0, 0.0)) for name in PLACE]
    files = max(_LEAST_FILES, found["rows"] // _ROWS_PER_FILE)
    placed = rows.withColumn("_curve", curve_place(bounds)).repartitionByRange(files, "_curve", *PLACE)
    write_parquet(placed.sortWithinPartitions("_curve").drop("_curve"), folder)

    limits = [f(name).alias(f"{prefix}_{name}") for name in PLACE for prefix, f in (("least", F.min), ("most", F.max))]
    index = spark.read.parquet(folder).groupBy(F.col("_metadata.file_path").alias("file")).agg(*limits)
    if spark.catalog.tableExists(f"`{database}`.`{FILES_TABLE}`"):
        swap_table_rows(index.coalesce(1), database, FILES_TABLE, tables_base)
    else:
        replace_table(index.coalesce(1), database, FILES_TABLE, new_version(tables_base, FILES_TABLE))


def files_within(spark: SparkSession, database: str, limits: dict[str, tuple]) -> list[str]:
    """The stored files that can hold rows within the limits (both included) of each of ``PLACE``."""
    meets = reduce(Column.__and__, [(F.col(f"most_{name}") >= low) & (F.col(f"least_{name}") <= high)
                                    for name, (low, high) in limits.items()])
    return [r.file for r in spark.table(f"`{database}`.`{FILES_TABLE}`").where(meets).select("file").collect()]


def places_within(spark: SparkSession, database: str, limits: dict[str, tuple]) -> DataFrame:
    """The stored rows within the limits of each of ``PLACE``; only files that can hold some are opened."""
    files = files_within(spark, database, limits)
    if not files:
        # Any file gives the columns.
        files = [spark.table(f"`{database}`.`{FILES_TABLE}`").first().file]
    return spark.read.parquet(*files).where(reduce(Column.__and__, [F.col(name).between(*pair) for name, pair in limits.items()]))
