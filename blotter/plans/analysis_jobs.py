"""Analysis jobs over enriched incidents: profiles by time, place and type, and sketches.

All are grouped counts over the enriched rows (one scan, map-side combined); windows run
only over the aggregated counts, never over raw rows.  The sketch jobs use Spark's
HyperLogLog++ and quantile summaries, whose state is a few kilobytes per group.

SQL statements (DuckDB dialect) beside the jobs state independently what the exact jobs
return, over a view of the incidents; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.flags import parse_flag
from blotter.operators.counts import count_by, ranked
from blotter.operators.filters import in_trailing_years, in_year_range
from blotter.plans.params import resolve_as_of_year
from blotter.plans.report_jobs import enriched_incidents, with_enriched
from blotter.sources.tables import read_incidents

MONTHLY_COUNTS_BY_YEAR_SQL = with_enriched(
    "SELECT year, month, count(*) AS n FROM enriched WHERE year IS NOT NULL GROUP BY year, month"
)

YEARLY_COUNTS_BY_TYPE_SQL = with_enriched(
    "SELECT year, primary_type, count(*) AS n FROM enriched GROUP BY year, primary_type"
)

THEFT_LOCATIONS_RANKED_PER_YEAR_SQL = with_enriched(
    "SELECT year, location, n, rank FROM (SELECT year, location, count(*) AS n, "
    "CAST(rank() OVER (PARTITION BY year ORDER BY count(*) DESC) AS INTEGER) AS rank FROM enriched "
    "WHERE year BETWEEN {Y} - 3 AND {Y} AND primary_type = 'THEFT' GROUP BY year, location) WHERE rank <= 10"
)

ARREST_RATE_BY_TYPE_SQL = with_enriched(
    "SELECT primary_type, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests, "
    "count(arrest) AS known, CASE WHEN count(arrest) > 0 THEN "
    "(count(*) FILTER (WHERE arrest))::DOUBLE / count(arrest) END AS rate "
    "FROM enriched WHERE year BETWEEN 2016 AND 2019 GROUP BY primary_type"
)

CLOCK_HOUR_PROFILE_SQL = with_enriched(
    "SELECT clock_hour AS hour, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests "
    "FROM enriched WHERE clock_hour IS NOT NULL GROUP BY clock_hour"
)

WEEKDAY_PROFILE_SQL = with_enriched(
    "SELECT CAST(isodow(event_date) AS INTEGER) AS dow, primary_type, count(*) AS n "
    "FROM enriched WHERE event_date IS NOT NULL GROUP BY 1, 2"
)

DISTRICT_YEARLY_COUNTS_SQL = with_enriched(
    "SELECT district, year, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests "
    "FROM enriched GROUP BY district, year"
)

LOCATION_YEAR_OVER_YEAR_SQL = with_enriched(
    "SELECT a.location, a.year, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS change "
    "FROM (SELECT location, year, count(*) AS n FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2) a "
    "LEFT JOIN (SELECT location, year, count(*) AS n FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2) b "
    "ON a.location IS NOT DISTINCT FROM b.location AND b.year = a.year - 1"
)

TOP_TYPES_PER_DISTRICT_SQL = (
    "SELECT district, primary_type, n, rank FROM (SELECT district, primary_type, count(*) AS n, "
    "CAST(rank() OVER (PARTITION BY district ORDER BY count(*) DESC) AS INTEGER) AS rank "
    "FROM incidents GROUP BY district, primary_type) WHERE rank <= 3"
)

DOMESTIC_SHARE_BY_YEAR_SQL = with_enriched(
    "SELECT year, count(*) AS n, count(*) FILTER (WHERE lower(regexp_replace(domestic, '^\\s+|\\s+$', '', 'g')) "
    "IN ('true','t','yes','y','1')) AS domestic_n, "
    "(count(*) FILTER (WHERE lower(regexp_replace(domestic, '^\\s+|\\s+$', '', 'g')) "
    "IN ('true','t','yes','y','1')))::DOUBLE / count(*) AS share FROM enriched GROUP BY year"
)

RUNNING_MONTHLY_TOTALS_SQL = with_enriched(
    "SELECT year, month, n, CAST(sum(n) OVER (ORDER BY year, month) AS BIGINT) AS running_n "
    "FROM (SELECT year, month, count(*) AS n FROM enriched WHERE event_date IS NOT NULL GROUP BY 1, 2)"
)


def _arrests():
    return F.count(F.when(F.col("arrest"), F.lit(1))).alias("arrests")


def monthly_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per shifted (year, month), undated rows left out."""
    rows = enriched_incidents(spark, tables_dir).where(F.col("year").isNotNull())
    return count_by(rows, "year", "month")


def yearly_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per shifted year and offence type (NULL year a group)."""
    return count_by(enriched_incidents(spark, tables_dir), "year", "primary_type")


def theft_locations_ranked_per_year(spark: SparkSession, tables_dir: str,
                                    as_of_year: int | None = None, span: int = 3,
                                    k: int = 10) -> DataFrame:
    """Theft locations ranked within each shifted year of the trailing window, ranks <= k."""
    y = resolve_as_of_year(spark, as_of_year)
    rows = enriched_incidents(spark, tables_dir, years=(y - span, y)).where(
        in_trailing_years(y, span) & (F.col("primary_type") == "THEFT"))
    return ranked(count_by(rows, "year", "location"), k, partition_by=("year",)).select(
        "year", "location", "n", "rank")


def arrest_rate_by_type(spark: SparkSession, tables_dir: str, first: int = 2016,
                        last: int = 2019) -> DataFrame:
    """Per type over shifted years first..last: rows, arrests, known flags, arrest rate."""
    rows = enriched_incidents(spark, tables_dir, years=(first, last)).where(in_year_range(first, last))
    counts = rows.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("n"), _arrests(), F.count("arrest").alias("known"))
    rate = F.when(F.col("known") > 0, F.col("arrests").cast("double") / F.col("known"))
    return counts.withColumn("rate", rate)


def clock_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and arrests per clock hour of day."""
    rows = enriched_incidents(spark, tables_dir, "clock").where(F.col("hour").isNotNull())
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), _arrests())


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per ISO day of week (1 = Monday) of the shifted date and offence type."""
    rows = enriched_incidents(spark, tables_dir).where(F.col("event_date").isNotNull())
    iso_dow = ((F.dayofweek("event_date") + 5) % 7 + 1).alias("dow")
    return count_by(rows.select(iso_dow, "primary_type"), "dow", "primary_type")


def district_yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and arrests per raw district and shifted year."""
    rows = enriched_incidents(spark, tables_dir, keep=("district",))
    return rows.groupBy("district", "year").agg(F.count(F.lit(1)).alias("n"), _arrests())


def location_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and shifted year: count, the previous year's count (0 if none), change."""
    rows = enriched_incidents(spark, tables_dir).where(F.col("year").isNotNull())
    counts = count_by(rows, "location", "year")
    w = Window.partitionBy("location").orderBy("year")
    prev_year, prev_n = F.lag("year").over(w), F.lag("n").over(w)
    prev = F.when(prev_year == F.col("year") - 1, prev_n).otherwise(F.lit(0)).cast("bigint")
    return counts.withColumn("prev_n", prev).withColumn("change", F.col("n") - F.col("prev_n"))


def top_types_per_district(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Within each raw district, offence types ranked by incidents, ranks <= k with ties."""
    raw = read_incidents(spark, tables_dir, ("district", "primary_type"))
    return ranked(count_by(raw, "district", "primary_type"), k, partition_by=("district",)).select(
        "district", "primary_type", "n", "rank")


def domestic_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shifted year: rows, rows flagged domestic, and their share."""
    rows = enriched_incidents(spark, tables_dir, keep=("domestic",))
    counts = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(parse_flag("domestic"), F.lit(1))).alias("domestic_n"))
    return counts.withColumn("share", F.col("domestic_n").cast("double") / F.col("n"))


def running_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per shifted calendar month with the running total in time order.

    The running sum is a window over the monthly counts (a few hundred rows), not over
    the incidents.
    """
    rows = enriched_incidents(spark, tables_dir).where(F.col("event_date").isNotNull())
    counts = count_by(rows, "year", "month")
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("running_n", F.sum("n").over(w).cast("bigint"))


# ---- sketches ------------------------------------------------------------------------

def approx_distinct_locations_by_year(spark: SparkSession, tables_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL locations per shifted year (HyperLogLog++)."""
    rows = enriched_incidents(spark, tables_dir)
    return rows.groupBy("year").agg(
        F.approx_count_distinct("location", rsd).cast("double").alias("approx_locations"))


def approx_distinct_blocks_by_district(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct street blocks per raw district (HyperLogLog++)."""
    raw = read_incidents(spark, tables_dir, ("district", "block"))
    return raw.groupBy("district").agg(
        F.approx_count_distinct("block", rsd).cast("double").alias("approx_blocks"))


def heavy_hitter_locations(spark: SparkSession, tables_dir: str,
                           min_share: float = 0.01) -> DataFrame:
    """Location descriptions holding at least ``min_share`` of all rows, with their share.

    Counted exactly: a grouped count (map-side combined, so a hot value costs one partial
    count per task) divided by the table's row count, which Parquet answers from its
    file footers.
    """
    raw = read_incidents(spark, tables_dir, ("location_description",))
    total = raw.count()
    counts = count_by(raw.select(F.col("location_description").alias("location")), "location")
    shares = counts.withColumn("share", F.col("n") / F.lit(float(max(total, 1))))
    return shares.where(F.col("share") >= min_share).select("location", "share")


def location_count_percentiles(spark: SparkSession, tables_dir: str,
                               probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the per (location, year) incident counts."""
    rows = enriched_incidents(spark, tables_dir).where(F.col("year").isNotNull())
    counts = count_by(rows, "location", "year")
    quantiles = counts.agg(
        F.percentile_approx("n", list(probabilities), accuracy).alias("q"))
    return quantiles.select(
        F.posexplode("q").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").cast("bigint").alias("value"),
    )
