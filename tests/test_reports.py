"""The five reports and enrichment: hand-checked rows and DuckDB statements of the result."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from blotter.operators.enrich import enrich
from blotter.plans import report_jobs as J
from blotter.plans import reports as R
from helpers import assert_same_rows, duck, rows_of_spark

# Fourteen invented records sitting on the window boundaries (as-of year 2020).
TINY = [
    (1, "06/15/2011 10:00:00 AM", "THEFT", "STREET", "true"),
    (2, "01/02/2012 12:00:00 AM", "THEFT", "STREET", "true"),
    (3, "01/01/2012 11:59:59 PM", "BATTERY", "ALLEY", "true"),
    (4, "01/01/2013 12:00:00 PM", "BATTERY", "APARTMENT", "true"),
    (5, "01/01/2014 10:00:00 PM", "THEFT", "STREET", "false"),
    (6, "01/02/2014 09:59:59 PM", "THEFT", "STREET", "true"),
    (7, "02/29/2016 04:59:59 AM", "THEFT", "SCHOOL, PUBLIC", "false"),
    (8, "07/04/2016 05:00:00 AM", "THEFT", "SCHOOL, PUBLIC", "true"),
    (9, "12/31/2016 01:00:00 AM", "NARCOTICS", None, "true"),
    (10, "01/01/2017 03:00:00 PM", "THEFT", "STREET", "true"),
    (11, "12/31/2017 02:00:00 PM", "THEFT", "PARK", "false"),
    (12, "01/02/2018 11:00:00 PM", "THEFT", "ALLEY", "false"),
    (13, "not a date", "THEFT", "GARAGE", "true"),
    (14, "05/05/2015 08:00:00 AM", "BATTERY", "APARTMENT", None),
]
RAW_SCHEMA = "id bigint, occurred_raw string, primary_type string, location_description string, arrest string"


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, RAW_SCHEMA)


def as_set(df):
    return sorted(rows_of_spark(df).elements(), key=repr)


def test_enrichment_dates_and_hours(tiny):
    compat = {r.id: r for r in enrich(tiny).collect()}
    clock = {r.id: r for r in enrich(tiny, hour_mode="clock").collect()}
    assert compat[1].event_date == datetime.date(2014, 6, 14)
    assert compat[2].event_date == datetime.date(2015, 1, 1) and clock[2].hour == 0
    assert compat[4].event_date == datetime.date(2016, 1, 1) and clock[4].hour == 12
    assert compat[7].event_date == datetime.date(2019, 2, 28) and clock[7].hour == 4
    assert compat[13].event_date is None and compat[13].hour is None and clock[13].hour is None
    assert compat[13].year is None and compat[13].month is None
    assert {r.hour for i, r in compat.items() if i != 13} == {0}
    assert compat[14].arrest is None and compat[5].arrest is False


def test_report_set_on_tiny(tiny):
    rows = enrich(tiny)
    assert as_set(R.monthly_counts_trailing(rows, 2020)) == sorted(
        [(1, 4), (2, 1), (5, 1), (7, 1), (12, 3)], key=repr)
    assert as_set(R.top_theft_locations(rows, 2020)) == sorted(
        [("SCHOOL, PUBLIC", 2, 1), ("STREET", 2, 1), ("PARK", 1, 3)], key=repr)
    assert as_set(R.yearly_counts(rows)) == sorted(
        [(None, 1), (2014, 2), (2015, 1), (2016, 2), (2017, 1), (2018, 1), (2019, 3),
         (2020, 2), (2021, 1)], key=repr)
    assert as_set(R.single_incident_locations(rows)) == sorted([(None,), ("PARK",)], key=repr)
    clock = enrich(tiny, hour_mode="clock")
    assert as_set(R.single_incident_locations(clock)) == sorted([(None,), ("SCHOOL, PUBLIC",)], key=repr)
    assert [tuple(r) for r in R.most_arrested_types(rows).collect()] == [
        ("THEFT", 2), ("BATTERY", 1), ("NARCOTICS", 1)]


def test_summary_gives_the_same_reports(tiny):
    rows = enrich(tiny)
    direct = R.report_set(rows, 2020)
    summary = R.report_set(R.summarize(rows), 2020, weight="n")
    for name in direct:
        assert rows_of_spark(direct[name]) == rows_of_spark(summary[name]), name


def test_rank_ties_keep_more_than_k(spark):
    counts = [20, 19, 18, 17, 16, 15, 14, 13, 12, 5, 5, 5, 1]
    rows = []
    for i, c in enumerate(counts):
        rows += [(i * 100 + j, "06/01/2015 10:00:00 AM", "THEFT", f"L{i:02d}", "true") for j in range(c)]
    out = R.top_theft_locations(enrich(spark.createDataFrame(rows, RAW_SCHEMA)), 2020)
    got = sorted(out.collect(), key=lambda r: (r.rank, r.location))
    assert len(got) == 12
    assert [r.rank for r in got][-3:] == [10, 10, 10]


def test_limit_ties_decided_by_name(spark):
    rows = [(i, "06/01/2015 10:00:00 AM", f"T{16 - i:02d}", "X", "true") for i in range(17)]
    out = R.most_arrested_types(enrich(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    assert [r.primary_type for r in out] == [f"T{i:02d}" for i in range(15)]


def test_no_singletons_is_empty_with_schema(spark):
    rows = [(i, "06/01/2015 10:00:00 AM", "THEFT", f"L{i % 3}", "true") for i in range(6)]
    out = R.single_incident_locations(enrich(spark.createDataFrame(rows, RAW_SCHEMA)))
    assert out.count() == 0 and out.columns == ["location"]


def test_dst_gap_keeps_wall_clock_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(1, "03/08/2015 02:30:00 AM", "THEFT", "X", "y")], RAW_SCHEMA)
        assert enrich(df, hour_mode="clock").first().hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flag_spellings(spark):
    df = spark.createDataFrame(
        [(1, None, "T", "X", v) for v in ("true", "True", " Y ", "1", "no", "F", "n/a", "", None)],
        RAW_SCHEMA)
    assert [r.arrest for r in enrich(df).orderBy("id").collect()] == [
        True, True, True, True, False, False, None, None, None]


ORACLES = [
    ("incident_enrichment", J.incident_enrichment, J.INCIDENT_ENRICHMENT_SQL),
    ("incident_enrichment_clock", J.incident_enrichment_clock, J.INCIDENT_ENRICHMENT_CLOCK_SQL),
    ("yearly_counts", J.yearly_counts, J.YEARLY_COUNTS_SQL),
    ("monthly_counts_trailing", lambda s, d: J.monthly_counts_trailing(s, d, 2020), J.with_year(J.MONTHLY_COUNTS_TRAILING_SQL, 2020)),
    ("top_theft_locations", lambda s, d: J.top_theft_locations(s, d, 2020), J.with_year(J.TOP_THEFT_LOCATIONS_SQL, 2020)),
    ("single_incident_locations", J.single_incident_locations, J.SINGLE_INCIDENT_LOCATIONS_SQL),
    ("single_incident_locations_clock", J.single_incident_locations_clock, J.SINGLE_INCIDENT_LOCATIONS_CLOCK_SQL),
    ("most_arrested_types", J.most_arrested_types, J.MOST_ARRESTED_TYPES_SQL),
    ("trailing_years_filter", lambda s, d: J.trailing_years_filter(s, d, 2020, 5), J.with_year(J.TRAILING_YEARS_FILTER_SQL, 2020)),
    ("exact_count_locations", J.exact_count_locations, J.EXACT_COUNT_LOCATIONS_SQL),
    ("hour_band_location_counts", J.hour_band_location_counts, J.HOUR_BAND_LOCATION_COUNTS_SQL),
    ("incident_counts_by_column", J.incident_counts_by_column, J.INCIDENT_COUNTS_BY_TYPE_SQL),
    ("arrest_flag_values", J.arrest_flag_values, J.ARREST_FLAG_VALUES_SQL),
    ("event_time_parse", J.event_time_parse, J.EVENT_TIME_PARSE_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, data_root, name, job, sql, which):
    tables = os.path.join(data_root, which)
    if not os.path.isdir(tables):
        pytest.skip(f"no {which} tables")
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_yearly_counts_sum_to_input(spark, sf_mid):
    total = spark.read.parquet(f"{sf_mid}/incidents.parquet").count()
    assert J.yearly_counts(spark, sf_mid).agg(F.sum("n")).first()[0] == total


def test_ordering(spark, sf_small):
    years = [r.year for r in J.yearly_counts(spark, sf_small).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])
    months = [r.month for r in J.monthly_counts_trailing(spark, sf_small, 2020).collect()]
    assert months == sorted(months)


def test_text_year_prefilter_keeps_every_passing_row(spark):
    import datetime as dt
    from blotter.functions.timeparse import may_shift_into_years
    # Every day of four years, as export text; the prefilter must keep each row whose
    # shifted year falls in the window.
    start = dt.date(2012, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(4 * 366)]
    rows = [(i, d.strftime("%m/%d/%Y") + " 11:00:00 PM", "T", "X", "y") for i, d in enumerate(days)]
    df = enrich(spark.createDataFrame(rows, RAW_SCHEMA).where(may_shift_into_years("occurred_raw", 2015, 2016)))
    full = enrich(spark.createDataFrame(rows, RAW_SCHEMA))
    assert df.where("year BETWEEN 2015 AND 2016").count() == full.where("year BETWEEN 2015 AND 2016").count()
    for shift in (0, 1000, 1095, 1461):
        kept = spark.createDataFrame(rows, RAW_SCHEMA).where(may_shift_into_years("occurred_raw", 2015, 2016, shift))
        want = enrich(spark.createDataFrame(rows, RAW_SCHEMA), shift_days=shift).where("year BETWEEN 2015 AND 2016").count()
        got = enrich(kept, shift_days=shift).where("year BETWEEN 2015 AND 2016").count()
        assert got == want, shift


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = J.enriched_incidents(spark, sf_mid).repartition(int(parts) * 3)
            results.append({n: rows_of_spark(df) for n, df in R.report_set(rows, 2020).items()})
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_daytime_band_and_other_counts(spark, sf_small):
    con = duck(sf_small)
    sql = J.with_enriched("SELECT location, count(*) AS n FROM enriched "
                          "WHERE clock_hour BETWEEN 8 AND 17 GROUP BY location")
    assert_same_rows(J.hour_band_location_counts(spark, sf_small, 8, 17), con, sql)
    sql = J.with_enriched("SELECT location FROM enriched WHERE event_date IS NOT NULL "
                          "GROUP BY location HAVING count(*) = 3")
    assert_same_rows(J.exact_count_locations(spark, sf_small, 3), con, sql)
    sql = J.with_enriched("SELECT primary_type, count(*) AS n FROM enriched WHERE year BETWEEN 2010 AND 2012 "
                          "GROUP BY primary_type ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 5")
    assert_same_rows(J.top_types_for_years(spark, sf_small, 2010, 2012, 5, False), con, sql)
    sql = J.with_enriched("SELECT location, n, rank FROM (SELECT location, count(*) AS n, "
                          "CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank FROM enriched "
                          "WHERE year BETWEEN 2015 AND 2020 AND primary_type = 'BATTERY' GROUP BY location) WHERE rank <= 4")
    assert_same_rows(J.ranked_locations_for_type(spark, sf_small, "BATTERY", 2020, 5, 4), con, sql)
    sql = "SELECT CAST(district AS VARCHAR) AS value, count(*) AS n FROM incidents GROUP BY 1"
    assert_same_rows(J.incident_counts_by_column(spark, sf_small, "district"), con, sql)
    sql = "SELECT CAST(ward AS VARCHAR) AS value, count(*) AS n FROM incidents GROUP BY 1"
    assert_same_rows(J.incident_counts_by_column(spark, sf_small, "ward"), con, sql)


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_same_rows_with_or_without_ansi(spark, data_root, ansi):
    tables = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        con = duck(tables)
        assert_same_rows(J.incident_enrichment_clock(spark, tables), con, J.INCIDENT_ENRICHMENT_CLOCK_SQL)
        assert_same_rows(J.event_time_parse(spark, tables), con, J.EVENT_TIME_PARSE_SQL)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_same_rows_in_another_session_zone(spark, data_root):
    tables = os.path.join(data_root, "odd")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same_rows(J.incident_enrichment_clock(spark, tables), duck(tables), J.INCIDENT_ENRICHMENT_CLOCK_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
