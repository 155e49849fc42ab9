"""Record versions, the correction merge and data-quality checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.operators.versions import latest_versions, merge_changes
from blotter.plans import record_jobs as J
from helpers import assert_same_rows, duck

ORACLES = [
    ("exact_duplicate_removal", J.exact_duplicate_removal, J.EXACT_DUPLICATE_REMOVAL_SQL),
    ("latest_incident_version", J.latest_incident_version, J.LATEST_INCIDENT_VERSION_SQL),
    ("change_feed_dedup", J.change_feed_dedup, J.CHANGE_FEED_DEDUP_SQL),
    ("incident_change_upsert", J.incident_change_upsert, J.INCIDENT_CHANGE_UPSERT_SQL),
    ("late_change_report", J.late_change_report, J.LATE_CHANGE_REPORT_SQL),
    ("case_number_conflicts", J.case_number_conflicts, J.CASE_NUMBER_CONFLICTS_SQL),
    ("location_text_variants", J.location_text_variants, J.LOCATION_TEXT_VARIANTS_SQL),
    ("source_year_mismatch", J.source_year_mismatch, J.SOURCE_YEAR_MISMATCH_SQL),
    ("unknown_iucr_codes", J.unknown_iucr_codes, J.UNKNOWN_IUCR_CODES_SQL),
    ("type_code_consistency", J.type_code_consistency, J.TYPE_CODE_CONSISTENCY_SQL),
    ("incident_validation", lambda s, d: J.incident_validation(s, d, None), J.INCIDENT_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, data_root, name, job, sql, which):
    tables = os.path.join(data_root, which)
    assert_same_rows(job(spark, tables), duck(tables), sql)


RECORD = ("id bigint, case_number string, occurred_raw string, block string, iucr string, "
          "primary_type string, description string, location_description string, arrest string, "
          "domestic string, beat string, district string, ward int, community_area int, "
          "fbi_code string, year int, updated_on string, latitude double, longitude double")
CHANGE = "change_id bigint, op string, received_at timestamp_ntz, " + RECORD


def _rec(i, updated, loc="STREET"):
    # Invented record values for the tests.
    return (i, f"ZZ{i}", "01/01/2015 10:00:00 AM", "001XX A ST", "0820", "THEFT", "D", loc, "true",
            "false", "0111", "001", 1, 1, "06", 2015, updated, 41.0, -87.0)


def test_merge_rules(spark):
    import datetime
    t = datetime.datetime(2021, 1, 1)
    base = spark.createDataFrame([
        _rec(1, "01/02/2015 10:00:00 AM", "BASE"),
        _rec(2, "01/02/2015 10:00:00 AM", "BASE"),
        _rec(3, "01/02/2015 10:00:00 AM", "BASE"),
        _rec(4, "01/02/2015 10:00:00 AM", "BASE"),
    ], RECORD)
    nulls = (None,) * 18
    changes = spark.createDataFrame([
        # 1: a later upsert wins; delivered twice
        (10, "upsert", t) + _rec(1, "01/03/2015 10:00:00 AM", "NEW"),
        (10, "upsert", t) + _rec(1, "01/03/2015 10:00:00 AM", "NEW"),
        # 2: an older upsert loses to the base row
        (11, "upsert", t) + _rec(2, "01/01/2015 10:00:00 AM", "OLD"),
        # 3: same update time: the change wins, then later receipt, then larger change id
        (12, "upsert", t) + _rec(3, "01/02/2015 10:00:00 AM", "TIE_A"),
        (13, "upsert", t + datetime.timedelta(minutes=1)) + _rec(3, "01/02/2015 10:00:00 AM", "TIE_B"),
        (14, "upsert", t + datetime.timedelta(minutes=1)) + _rec(3, "01/02/2015 10:00:00 AM", "TIE_C"),
        # 4: a later delete removes the id
        (15, "delete", t, 4) + nulls[:15] + ("01/05/2015 10:00:00 AM", None, None),
        # 5: a new id, upserted
        (16, "upsert", t) + _rec(5, "01/05/2015 10:00:00 AM", "FRESH"),
        # 6: a new id whose only change is a delete
        (17, "delete", t, 6) + nulls[:15] + ("01/05/2015 10:00:00 AM", None, None),
    ], CHANGE)
    out = {r.id: r.location_description for r in merge_changes(base, changes).collect()}
    assert out == {1: "NEW", 2: "BASE", 3: "TIE_C", 5: "FRESH"}


def test_latest_version_unparseable_is_earliest(spark):
    rows = spark.createDataFrame([
        _rec(1, "not a date", "A"), _rec(1, "01/01/2001 12:00:00 AM", "B"),
    ], RECORD)
    assert latest_versions(rows).first().location_description == "B"


def test_validation_tables(spark, sf_small, scratch):
    verdicts = J.incident_validation(spark, sf_small, scratch, database="t_quality")
    assert spark.table("t_quality.clean_incidents").count() + spark.table("t_quality.quarantined_incidents").count() == verdicts.count()
    clean = spark.table("t_quality.clean_incidents").count()
    quarantine = spark.table("t_quality.quarantined_incidents")
    total = spark.read.parquet(f"{sf_small}/incidents.parquet").count()
    assert clean + quarantine.count() == total == verdicts.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    assert spark.table("t_quality.clean_incidents").columns == spark.read.parquet(f"{sf_small}/incidents.parquet").columns


def test_validation_without_valid_rows(spark, sf_small, scratch):
    incidents = spark.read.parquet(f"{sf_small}/incidents.parquet")
    incidents.withColumn("arrest", F.lit("?")).write.parquet(f"{scratch}/incidents.parquet")
    spark.read.parquet(f"{sf_small}/iucr_codes.parquet").write.parquet(f"{scratch}/iucr_codes.parquet")
    J.incident_validation(spark, scratch, f"{scratch}/out", database="t_quality")
    assert spark.table("t_quality.clean_incidents").count() == 0
    assert spark.table("t_quality.quarantined_incidents").count() == incidents.count()


def test_hot_keys_give_exact_results(spark):
    import datetime
    import random

    rng = random.Random(5)
    rows = []
    # Invented records: id 1 has 600 versions and "HOT" holds a third of all rows.
    for i in range(1800):
        rid = 1 if i < 600 else i
        day = datetime.datetime(2010, 1, 1) + datetime.timedelta(minutes=rng.randrange(10**6))
        updated = day.strftime("%m/%d/%Y %I:%M:%S %p")
        rows.append(_rec(rid, updated, "HOT" if i % 3 == 0 else f"L{i}"))
    df = spark.createDataFrame(rows, RECORD).repartition(7)
    latest = {r.id: r for r in latest_versions(df).collect()}
    versions = [r for r in rows if r[0] == 1]
    newest = max(versions, key=lambda r: datetime.datetime.strptime(r[16], "%m/%d/%Y %I:%M:%S %p"))
    assert len(latest) == 1201 and latest[1].updated_on == newest[16]
    t = datetime.datetime(2021, 1, 1)
    changes = spark.createDataFrame(
        [(100 + k, "upsert", t + datetime.timedelta(minutes=k)) + _rec(1, "01/01/2030 10:00:00 AM", f"C{k}")
         for k in range(300)], CHANGE).repartition(5)
    merged = {r.id: r.location_description for r in merge_changes(df, changes).collect()}
    assert merged[1] == "C299" and len(merged) == 1201
