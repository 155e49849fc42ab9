"""Data-quality operators over raw incident records.

Each check is a projection or an aggregation keyed by the value it inspects; lookups
against the offence code list use a broadcast join only after checking the list's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.flags import parse_flag, trim_space
from blotter.functions.timeparse import parse_export_time
from blotter.operators.joins import broadcast_if_small

# Reason codes of incident_validation, in the order they are reported.
VALIDATION_REASONS = ("bad_date", "bad_arrest", "no_location", "unknown_iucr", "bad_coordinates")


def canonical_text(c: str | Column) -> Column:
    """Text with outer white space removed, inner runs made one space, letters upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    squeezed = F.regexp_replace(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.upper(squeezed)


def case_number_conflicts(records: DataFrame) -> DataFrame:
    """Case numbers carried by two or more distinct ids, with the ids and the row count.

    Conflicts are found by the smallest and largest id of each case number; only their ids
    are then gathered.
    """
    shared = (
        records.where(F.col("case_number").isNotNull()).groupBy("case_number")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("n_rows"))
        .where("first_id < last_id").select("case_number", "n_rows")
    )
    return (
        records.select("case_number", "id").join(shared, "case_number")
        .groupBy("case_number", "n_rows").agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .select("case_number", "ids", "n_rows")
    )


def location_text_variants(records: DataFrame) -> DataFrame:
    """Canonical location forms spelled in two or more ways, with the spellings and rows."""
    raw = (
        records.where(F.col("location_description").isNotNull())
        .groupBy("location_description").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("canonical", canonical_text("location_description"))
    )
    return (
        raw.groupBy("canonical")
        .agg(F.array_sort(F.collect_list("location_description")).alias("variants"),
             F.sum("n").cast("bigint").alias("n"))
        .where(F.size("variants") >= 2)
    )


def source_year_mismatch(records: DataFrame) -> DataFrame:
    """Rows whose exported year differs from the calendar year of their own event text."""
    parsed = records.select("id", "occurred_raw", "year",
                            F.year(parse_export_time("occurred_raw")).alias("parsed_year"))
    return parsed.where(F.col("parsed_year").isNotNull()
                        & ~F.col("year").eqNullSafe(F.col("parsed_year")))


def unknown_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """(iucr, primary_type, n) of rows whose offence code is not in the code list."""
    known = broadcast_if_small(codes.select("iucr").distinct())
    missing = records.join(known, "iucr", "left_anti")
    return missing.groupBy("iucr", "primary_type").agg(F.count(F.lit(1)).alias("n"))


def type_code_mismatch(records: DataFrame, codes: DataFrame) -> DataFrame:
    """(iucr, primary_type, listed_type, n) of rows whose type differs from the code's."""
    listed = broadcast_if_small(codes.select("iucr", F.col("primary_type").alias("listed_type")))
    joined = records.join(listed, "iucr", "inner")
    return (
        joined.where(~F.col("primary_type").eqNullSafe(F.col("listed_type")))
        .groupBy("iucr", "primary_type", "listed_type").agg(F.count(F.lit(1)).alias("n"))
    )


def with_validation(records: DataFrame, codes: DataFrame) -> DataFrame:
    """The records with ``reasons`` (failed checks, in order) and ``valid``."""
    known = broadcast_if_small(codes.select("iucr").distinct().withColumn("_known", F.lit(True)))
    joined = records.join(known, "iucr", "left")
    location = F.col("location_description")
    lat, lon = F.col("latitude"), F.col("longitude")
    failed = {
        "bad_date": parse_export_time("occurred_raw").isNull(),
        "bad_arrest": parse_flag("arrest").isNull(),
        "no_location": location.isNull() | (trim_space(location) == ""),
        "unknown_iucr": F.col("_known").isNull(),
        "bad_coordinates": lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0),
    }
    reasons = F.filter(
        F.array(*[F.when(failed[r], F.lit(r)) for r in VALIDATION_REASONS]),
        lambda x: x.isNotNull(),
    )
    return (
        joined.withColumn("reasons", reasons)
        .withColumn("valid", F.size("reasons") == 0)
        .select(*records.columns, "reasons", "valid")
    )
