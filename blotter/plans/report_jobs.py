"""Report jobs over the incident table: enrichment, the five reports and their variants.

Every job is a function of ``(spark, tables_dir, ...)`` that reads the tables it needs
from ``tables_dir`` by column name and returns a DataFrame; jobs that publish results
(folders, tables) return a small manifest of what they wrote.

Beside the jobs are SQL statements (DuckDB dialect) that state independently what several
of them return, over views named after the tables; ``{Y}`` stands for the as-of year.  The
tests compare the jobs with them; the jobs never run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.flags import parse_flag
from blotter.functions.timeparse import DEFAULT_SHIFT_DAYS, may_shift_into_years
from blotter.operators.counts import count_by
from blotter.operators.enrich import enrich, event_times
from blotter.operators.filters import in_hour_band, trailing_years
from blotter.plans import reports as R
from blotter.plans.params import resolve_as_of_year
from blotter.sources.tables import read_incidents

ENRICH_INPUT = ("id", "occurred_raw", "primary_type", "location_description", "arrest")



# Enriched incident rows: the parse, the 1,095-day shift, and both hour flavours.
ENRICHED_CTE = r"""
parsed AS (
  SELECT id, primary_type, location_description AS location, district, domestic,
         CASE WHEN lower(regexp_replace(arrest, '^\s+|\s+$', '', 'g')) IN ('true','t','yes','y','1') THEN TRUE
              WHEN lower(regexp_replace(arrest, '^\s+|\s+$', '', 'g')) IN ('false','f','no','n','0') THEN FALSE
         END AS arrest,
         CASE WHEN regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
              THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS event_time
  FROM incidents
),
enriched AS (
  SELECT id, primary_type, location, arrest, district, domestic,
         CAST(event_time AS DATE) + 1095 AS event_date,
         CAST(year(CAST(event_time AS DATE) + 1095) AS INTEGER) AS year,
         CAST(month(CAST(event_time AS DATE) + 1095) AS INTEGER) AS month,
         CASE WHEN event_time IS NOT NULL THEN 0 END AS hour,
         CAST(hour(event_time) AS INTEGER) AS clock_hour
  FROM parsed
)
"""


def with_enriched(body: str) -> str:
    return "WITH " + ENRICHED_CTE + body


CURRENT_YEAR = "CAST(year(current_date) AS INTEGER)"

INCIDENT_ENRICHMENT_SQL = with_enriched(
    "SELECT id, primary_type, location, arrest, event_date, year, month, hour FROM enriched"
)

INCIDENT_ENRICHMENT_CLOCK_SQL = with_enriched(
    "SELECT id, primary_type, location, arrest, event_date, year, month, clock_hour AS hour FROM enriched"
)

YEARLY_COUNTS_SQL = with_enriched("SELECT year, count(*) AS n FROM enriched GROUP BY year")

MONTHLY_COUNTS_TRAILING_SQL = with_enriched(
    "SELECT month, count(*) AS n FROM enriched "
    "WHERE year BETWEEN {Y} - 5 AND {Y} GROUP BY month"
)

TOP_THEFT_LOCATIONS_SQL = with_enriched(
    "SELECT location, n, rank FROM ("
    " SELECT location, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank"
    " FROM enriched WHERE year BETWEEN {Y} - 3 AND {Y} AND primary_type = 'THEFT'"
    " GROUP BY location) WHERE rank <= 10"
)

SINGLE_INCIDENT_LOCATIONS_SQL = with_enriched(
    "SELECT location FROM enriched WHERE hour >= 22 OR hour <= 4 "
    "GROUP BY location HAVING count(*) = 1"
)

SINGLE_INCIDENT_LOCATIONS_CLOCK_SQL = with_enriched(
    "SELECT location FROM enriched WHERE clock_hour >= 22 OR clock_hour <= 4 "
    "GROUP BY location HAVING count(*) = 1"
)

MOST_ARRESTED_TYPES_SQL = with_enriched(
    "SELECT primary_type, count(*) AS n FROM enriched "
    "WHERE year BETWEEN 2016 AND 2019 AND arrest GROUP BY primary_type "
    "ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 15"
)

TRAILING_YEARS_FILTER_SQL = with_enriched(
    "SELECT id, primary_type, location, arrest, event_date, year, month, hour FROM enriched "
    "WHERE year BETWEEN {Y} - 5 AND {Y}"
)

EXACT_COUNT_LOCATIONS_SQL = with_enriched(
    "SELECT location FROM enriched WHERE event_date IS NOT NULL "
    "GROUP BY location HAVING count(*) = 1"
)

HOUR_BAND_LOCATION_COUNTS_SQL = with_enriched(
    "SELECT location, count(*) AS n FROM enriched "
    "WHERE clock_hour >= 22 OR clock_hour <= 4 GROUP BY location"
)

INCIDENT_COUNTS_BY_TYPE_SQL = (
    "SELECT CAST(primary_type AS VARCHAR) AS value, count(*) AS n FROM incidents GROUP BY 1"
)

ARREST_FLAG_VALUES_SQL = r"""
SELECT arrest AS raw,
       CASE WHEN lower(regexp_replace(arrest, '^\s+|\s+$', '', 'g')) IN ('true','t','yes','y','1') THEN TRUE
            WHEN lower(regexp_replace(arrest, '^\s+|\s+$', '', 'g')) IN ('false','f','no','n','0') THEN FALSE
       END AS flag,
       count(*) AS n
FROM incidents GROUP BY arrest
"""

EVENT_TIME_PARSE_SQL = r"""
SELECT id, occurred_raw,
       CASE WHEN regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
            THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS event_time,
       CAST(CASE WHEN regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
            THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS DATE) + 1095 AS event_date
FROM incidents
"""


def with_year(sql: str, as_of_year: int | None = None) -> str:
    """Fill in the as-of year: a number, or the current year when None."""
    return sql.replace("{Y}", str(as_of_year) if as_of_year is not None else CURRENT_YEAR)


# --------------------------------------------------------------------------------------
# Enrichment and time parsing
# --------------------------------------------------------------------------------------

def enriched_incidents(spark: SparkSession, tables_dir: str, hour_mode: str = "compat",
                       keep: tuple[str, ...] = (),
                       years: tuple[int, int] | None = None) -> DataFrame:
    """Enriched rows of every incident record (the base of every report).

    ``years`` announces that only shifted years ``first..last`` will be used: raw rows
    whose text year cannot shift into that range are dropped before the time parse.
    The caller still filters on the enriched year.
    """
    raw = read_incidents(spark, tables_dir, ENRICH_INPUT + tuple(keep))
    if years is not None:
        raw = raw.where(may_shift_into_years("occurred_raw", *years))
    return enrich(raw, hour_mode=hour_mode, keep=keep)


def incident_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident record with its shifted event date, year, month and always-zero hour."""
    return enriched_incidents(spark, tables_dir, "compat")


def incident_enrichment_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``incident_enrichment`` but with the true clock hour of the event time."""
    return enriched_incidents(spark, tables_dir, "clock")


def event_time_parse(spark: SparkSession, tables_dir: str,
                     shift_days: int = DEFAULT_SHIFT_DAYS) -> DataFrame:
    """id, occurred_raw, its wall-clock time (NULL when it does not parse) and shifted date."""
    return event_times(read_incidents(spark, tables_dir, ("id", "occurred_raw")), shift_days)


# --------------------------------------------------------------------------------------
# The five reports and their parameterised forms
# --------------------------------------------------------------------------------------

def yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per shifted year, with a NULL-year group for undated records."""
    return R.yearly_counts(enriched_incidents(spark, tables_dir))


def monthly_counts_trailing(spark: SparkSession, tables_dir: str,
                            as_of_year: int | None = None) -> DataFrame:
    """Incidents per month of year over the six years ending at the as-of year."""
    y = resolve_as_of_year(spark, as_of_year)
    return R.monthly_counts_trailing(enriched_incidents(spark, tables_dir, years=(y - 5, y)), y)


def top_theft_locations(spark: SparkSession, tables_dir: str,
                        as_of_year: int | None = None) -> DataFrame:
    """Theft locations ranked ten or better over the four years ending at the as-of year."""
    y = resolve_as_of_year(spark, as_of_year)
    return R.top_theft_locations(enriched_incidents(spark, tables_dir, years=(y - 3, y)), y)


def ranked_locations_for_type(spark: SparkSession, tables_dir: str, primary_type: str = "THEFT",
                              as_of_year: int | None = None, span: int = 3,
                              k: int = 10) -> DataFrame:
    """Locations ranked by incidents of one type over a trailing window, ranks up to k."""
    y = resolve_as_of_year(spark, as_of_year)
    rows = enriched_incidents(spark, tables_dir, years=(y - span, y))
    return R.ranked_locations(rows, y, primary_type, span, k)


def single_incident_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with exactly one incident in the night band, by the always-zero hour."""
    return R.single_incident_locations(enriched_incidents(spark, tables_dir, "compat"))


def single_incident_locations_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with exactly one incident between 22:00 and 04:59 by clock hour."""
    return R.single_incident_locations(enriched_incidents(spark, tables_dir, "clock"))


def exact_count_locations(spark: SparkSession, tables_dir: str, c: int = 1) -> DataFrame:
    """Locations whose number of dated incidents is exactly ``c``."""
    return R.exact_count_locations(enriched_incidents(spark, tables_dir), c)


def hour_band_location_counts(spark: SparkSession, tables_dir: str, first: int = 22,
                              last: int = 4) -> DataFrame:
    """Incidents per location inside a clock-hour band (wrapping midnight when first > last)."""
    rows = enriched_incidents(spark, tables_dir, "clock").where(in_hour_band(first, last))
    return count_by(rows, "location")


def most_arrested_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen offence types with most arrests in shifted years 2016 to 2019."""
    return R.most_arrested_types(enriched_incidents(spark, tables_dir, years=(2016, 2019)))


def top_types_for_years(spark: SparkSession, tables_dir: str, first: int = 2016,
                        last: int = 2019, k: int = 15, arrests_only: bool = True) -> DataFrame:
    """The k types with most arrests (or incidents) in a range of shifted years."""
    rows = enriched_incidents(spark, tables_dir, years=(first, last))
    return R.top_types(rows, first, last, k, arrests_only)


def trailing_years_filter(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                          span: int = 5) -> DataFrame:
    """Enriched rows whose shifted year lies in ``[as_of_year - span, as_of_year]``."""
    y = resolve_as_of_year(spark, as_of_year)
    return trailing_years(enriched_incidents(spark, tables_dir, years=(y - span, y)), y, span)


def incident_counts_by_column(spark: SparkSession, tables_dir: str,
                              column: str = "primary_type") -> DataFrame:
    """Raw records per value of one column, the value rendered as text (NULL a group)."""
    raw = read_incidents(spark, tables_dir, (column,))
    return count_by(raw.select(F.col(column).cast("string").alias("value")), "value")


def arrest_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw arrest spelling, how it reads as a boolean, and how many records carry it."""
    raw = read_incidents(spark, tables_dir, ("arrest",))
    return (
        count_by(raw.select(F.col("arrest").alias("raw")), "raw")
        .select("raw", parse_flag("raw").alias("flag"), "n")
    )
