"""Profiles and sketches over enriched incidents."""

from __future__ import annotations

import os

import pytest

from blotter.plans import analysis_jobs as A
from blotter.plans.report_jobs import with_year
from helpers import assert_same_rows, duck

ORACLES = [
    ("monthly_counts_by_year", A.monthly_counts_by_year, A.MONTHLY_COUNTS_BY_YEAR_SQL),
    ("yearly_counts_by_type", A.yearly_counts_by_type, A.YEARLY_COUNTS_BY_TYPE_SQL),
    ("theft_locations_ranked_per_year", lambda s, d: A.theft_locations_ranked_per_year(s, d, 2020),
     with_year(A.THEFT_LOCATIONS_RANKED_PER_YEAR_SQL, 2020)),
    ("arrest_rate_by_type", A.arrest_rate_by_type, A.ARREST_RATE_BY_TYPE_SQL),
    ("clock_hour_profile", A.clock_hour_profile, A.CLOCK_HOUR_PROFILE_SQL),
    ("weekday_profile", A.weekday_profile, A.WEEKDAY_PROFILE_SQL),
    ("district_yearly_counts", A.district_yearly_counts, A.DISTRICT_YEARLY_COUNTS_SQL),
    ("location_year_over_year", A.location_year_over_year, A.LOCATION_YEAR_OVER_YEAR_SQL),
    ("top_types_per_district", A.top_types_per_district, A.TOP_TYPES_PER_DISTRICT_SQL),
    ("domestic_share_by_year", A.domestic_share_by_year, A.DOMESTIC_SHARE_BY_YEAR_SQL),
    ("running_monthly_totals", A.running_monthly_totals, A.RUNNING_MONTHLY_TOTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, data_root, name, job, sql, which):
    tables = os.path.join(data_root, which)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def _exact(con, sql):
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_root, which):
    from blotter.plans.report_jobs import with_enriched
    tables = os.path.join(data_root, which)
    con = duck(tables)
    exact = _exact(con, with_enriched("SELECT year, count(DISTINCT location) FROM enriched GROUP BY year"))
    for r in A.approx_distinct_locations_by_year(spark, tables).collect():
        assert abs(r.approx_locations - exact[r.year]) <= 0.05 * exact[r.year]
    exact = _exact(con, "SELECT district, count(DISTINCT block) FROM incidents GROUP BY district")
    for r in A.approx_distinct_blocks_by_district(spark, tables).collect():
        assert abs(r.approx_blocks - exact[r.district]) <= 0.05 * exact[r.district]
    shares = _exact(con, "SELECT location_description, count(*) / (SELECT count(*) FROM incidents) FROM incidents GROUP BY 1")
    got = {r.location: r.share for r in A.heavy_hitter_locations(spark, tables).collect()}
    assert "STREET" in got
    assert {k for k, v in shares.items() if v >= 0.01} <= set(got)
    assert all(shares[k] >= 0.009 and abs(v - shares[k]) <= 0.1 * shares[k] for k, v in got.items())


def test_percentiles_within_rank_bounds(spark, sf_mid):
    from blotter.plans.report_jobs import with_enriched
    con = duck(sf_mid)
    counts = sorted(r[0] for r in con.execute(with_enriched(
        "SELECT count(*) FROM enriched WHERE year IS NOT NULL GROUP BY location, year")).fetchall())
    n = len(counts)
    for r in A.location_count_percentiles(spark, sf_mid).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1, r
