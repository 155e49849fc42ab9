"""Far dates, session zones, and reports run from a file path."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.plans import model_jobs, publish_jobs, report_jobs
from blotter.plans.ingest_jobs import report_run_from_path
from blotter.plans.stream_jobs import streaming_daily_counts_watermark
from blotter.sources.delivered import CANONICAL_NAME
from helpers import rows_of_spark


def test_second_sixty_is_not_a_time(spark):
    texts = spark.createDataFrame([("12/31/2015 11:59:60 PM",), ("12/31/2015 11:60:00 PM",)], "t string")
    assert texts.where(parse_export_time("t").isNotNull()).count() == 0


def test_one_far_date_does_not_move_the_forecast(spark):
    months = spark.range(2000).select(
        F.lit("THEFT").alias("primary_type"), F.lit(2020).alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"))
    far = spark.createDataFrame([("THEFT", 5999, 1)], "primary_type string, year int, month int")
    history = model_jobs.monthly_history(months.unionByName(far))
    assert history.agg(F.max("t")).first()[0] == 2020 * 12 + 11


def test_a_sparse_recent_feed_stays_in_the_forecast(spark):
    rows = spark.range(20_000).selectExpr("date '2010-06-01' as event_date", "'06/02/2007 01:00:00 PM' as updated_on")
    late = spark.sql("""select date '2020-03-05' as event_date, '03/09/2017 01:00:00 PM' as updated_on
                        union all select date '5999-01-01', '03/09/2017 01:00:00 PM'""")
    months = rows.unionByName(late).selectExpr(
        "'THEFT' as primary_type", "*", "year(event_date) as year", "month(event_date) as month")
    assert model_jobs.monthly_history(months).agg(F.max("t")).first()[0] == 2020 * 12 + 2


def test_daily_stream_counts_do_not_depend_on_the_zone(spark, sf_small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = rows_of_spark(streaming_daily_counts_watermark(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = report_jobs.incident_enrichment(spark, sf_small).where("event_date is not null").groupBy(
        F.col("event_date").alias("day"), "primary_type").agg(F.count(F.lit(1)).alias("n"))
    assert got == rows_of_spark(want)


def test_reports_from_a_plain_file_and_its_archive_agree(spark, sf_small, scratch):
    names = {v: k for k, v in CANONICAL_NAME.items()}
    rows = spark.read.parquet(f"{sf_small}/incidents.parquet").toPandas()
    rows = rows.rename(columns=names)
    os.makedirs(f"{scratch}/zipped")
    rows.to_csv(f"{scratch}/x.csv", index=False)
    with zipfile.ZipFile(f"{scratch}/zipped/x.csv.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.write(f"{scratch}/x.csv", "x.csv")
    found = []
    for k, path in enumerate([f"{scratch}/x.csv", f"{scratch}/zipped/x.csv"]):
        done = report_run_from_path(spark, path, 2020, f"{scratch}/s{k}", f"from_path_{k}", f"{scratch}/t{k}")
        found.append({r[0]: rows_of_spark(spark.table(f"from_path_{k}.`{r[0]}`")) for r in done.collect()})
    assert len(found[0]) == 5 and found[0] == found[1]
    with pytest.raises(FileNotFoundError):
        report_run_from_path(spark, f"{scratch}/none.csv", 2020)


def test_enriched_summary_counts_every_row(spark, sf_small, scratch):
    summary = publish_jobs.enriched_summary(spark, sf_small, f"{scratch}/summary")
    assert summary.columns == ["year", "month", "location", "primary_type", "arrest", "night", "n"]
    assert summary.agg(F.sum("n")).first()[0] == spark.read.parquet(f"{sf_small}/incidents.parquet").count()
