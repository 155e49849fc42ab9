"""The five published reports, as functions over enriched rows.

Each report takes enriched rows (see ``blotter.operators.enrich``) or a summary of them
(see ``summarize``), where each summary row carries its count in column ``n``.  Reports
over the summary give exactly the same rows as over the enriched rows, and let a run scan
the input once for all five reports.

Published names (folder and catalog table) are those of ``REPORT_TABLES``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import count_by, groups_with_count, ranked, top_by_limit
from blotter.operators.filters import in_hour_band, in_trailing_years, in_year_range

# Report -> the folder and table name it is published under.
REPORT_TABLES = {
    "monthly_counts_trailing": "total_crimes_during_the_past_5_years_per_month",
    "top_theft_locations": "top_10_theft_crimes_location_past_3y",
    "yearly_counts": "total_crimes_per_year",
    "single_incident_locations": "safest_locations_4pm_to_10pm",
    "most_arrested_types": "types_of_crimes_most_arrested_from_2016_to_2019",
}

NIGHT_BAND = (22, 4)


def monthly_counts_trailing(rows: DataFrame, as_of_year: int, span: int = 5,
                            weight: str | None = None) -> DataFrame:
    """Incidents per month of year over years ``as_of_year - span`` to ``as_of_year``, pooled."""
    kept = rows.where(in_trailing_years(as_of_year, span))
    return count_by(kept, "month", weight=weight).orderBy("month")


def ranked_locations(rows: DataFrame, as_of_year: int, primary_type: str = "THEFT",
                     span: int = 3, k: int = 10, weight: str | None = None) -> DataFrame:
    """Locations ranked by incidents of one type over a trailing window; ranks <= k, ties kept."""
    kept = rows.where(in_trailing_years(as_of_year, span) & (F.col("primary_type") == primary_type))
    return ranked(count_by(kept, "location", weight=weight), k).select("location", "n", "rank")


def top_theft_locations(rows: DataFrame, as_of_year: int, weight: str | None = None) -> DataFrame:
    """Theft locations ranked ten or better over ``as_of_year - 3`` to ``as_of_year``."""
    return ranked_locations(rows, as_of_year, "THEFT", 3, 10, weight=weight)


def yearly_counts(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Incidents per shifted year, a NULL year for undated rows, sorted with NULL first."""
    return count_by(rows, "year", weight=weight).orderBy(F.col("year").asc_nulls_first())


def exact_count_locations(rows: DataFrame, c: int = 1, in_band: Column | None = None,
                          weight: str | None = None) -> DataFrame:
    """Locations with exactly ``c`` rows among dated rows (or among rows in a band)."""
    kept = rows.where(F.col("year").isNotNull() if in_band is None else in_band)
    return groups_with_count(kept, "location", c, weight=weight)


def single_incident_locations(rows: DataFrame, band: tuple[int, int] = NIGHT_BAND,
                              in_band: Column | None = None,
                              weight: str | None = None) -> DataFrame:
    """Locations with exactly one row whose hour lies in the night band.

    With the compatible hour (always 0 for dated rows) every dated row is in the band.
    ``in_band`` replaces the hour test with a precomputed flag (used on summaries).
    """
    pred = in_hour_band(*band) if in_band is None else in_band
    return groups_with_count(rows.where(pred), "location", 1, weight=weight)


def top_types(rows: DataFrame, first: int = 2016, last: int = 2019, k: int = 15,
              arrests_only: bool = True, weight: str | None = None) -> DataFrame:
    """The ``k`` offence types with most (arrested) incidents in shifted years first..last."""
    pred = in_year_range(first, last)
    if arrests_only:
        pred = pred & F.col("arrest")
    return top_by_limit(count_by(rows.where(pred), "primary_type", weight=weight), k, "primary_type")


def most_arrested_types(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """The fifteen types with most arrests in shifted years 2016 to 2019."""
    return top_types(rows, 2016, 2019, 15, True, weight=weight)


def summarize(enriched: DataFrame, band: tuple[int, int] = NIGHT_BAND) -> DataFrame:
    """Counts of enriched rows per (year, month, location, type, arrest, in night band).

    Every report above can be computed from this summary with ``weight="n"``.  It is far
    smaller than the input, so a run aggregates the input once (map-side combined) and
    derives all five reports from it.
    """
    return enriched.groupBy(
        "year", "month", "location", "primary_type", "arrest",
        in_hour_band(*band).alias("in_band"),
    ).agg(F.count(F.lit(1)).alias("n"))


def report_set(rows: DataFrame, as_of_year: int, weight: str | None = None) -> dict[str, DataFrame]:
    """The five reports, keyed by published name.

    With ``weight="n"`` the rows must be a ``summarize`` result, whose ``in_band`` flag
    replaces the hour test of the night-band report.
    """
    in_band = F.col("in_band") if weight else None
    return {
        REPORT_TABLES["monthly_counts_trailing"]: monthly_counts_trailing(rows, as_of_year, weight=weight),
        REPORT_TABLES["top_theft_locations"]: top_theft_locations(rows, as_of_year, weight=weight),
        REPORT_TABLES["yearly_counts"]: yearly_counts(rows, weight=weight),
        REPORT_TABLES["single_incident_locations"]: single_incident_locations(rows, in_band=in_band, weight=weight),
        REPORT_TABLES["most_arrested_types"]: most_arrested_types(rows, weight=weight),
    }


def labelled_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All rows of the reports in one shape: table_name, label (as text), n and rank.

    n is NULL for a report that only lists locations, rank for all but the theft ranking.
    """
    def same_shape(name: str, rows: DataFrame) -> DataFrame:
        label = next(c for c in rows.columns if c not in ("n", "rank"))
        n, rank = (F.col(c) if c in rows.columns else F.lit(None) for c in ("n", "rank"))
        return rows.select(F.lit(name).alias("table_name"), F.col(label).cast("string").alias("label"),
                           n.cast("bigint").alias("n"), rank.cast("int").alias("rank"))

    return reduce(DataFrame.unionByName, [same_shape(*item) for item in reports.items()])
