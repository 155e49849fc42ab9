"""Reports published as one set, and kept current batch by batch."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.plans import publish_jobs, refresh_jobs
from blotter.plans.reports import labelled_rows
from blotter.sinks.report_sets import publish_set
from blotter.sources.tables import read_changes, read_incidents

YEAR = 2020


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def published(spark, database):
    return rows(labelled_rows({n: spark.table(f"{database}.{n}") for n in publish_jobs.PUBLISHED_NAMES}))


def test_a_stop_leaves_all_old_tables(spark, scratch):
    def tables(i):
        return {name: spark.createDataFrame([(i, name)], f"n int, {name}_label string") for name in "abc"}

    def read():
        return [spark.table(f"sets_test.{name}").collect() for name in "abc"]

    publish_set(spark, tables(1), "sets_test", scratch)
    before = read()
    assert before == [[(1, name)] for name in "abc"]
    broken = tables(2) | {"c": tables(2)["c"].withColumn("n", F.raise_error(F.lit("made to fail")).cast("int"))}
    with pytest.raises(Exception, match="made to fail"):
        publish_set(spark, broken, "sets_test", scratch, at_once=1)
    assert read() == before
    publish_set(spark, tables(3), "sets_test", scratch)
    assert read() == [[(3, name)] for name in "abc"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolling_reports_end_as_those_after_a_full_merge(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    publish_jobs.post_merge_report_run(spark, tables, YEAR, f"{scratch}/full", "full_merge_test", f"{scratch}/full_tables")
    publish_jobs.current_report_run(spark, tables, YEAR, f"{scratch}/now", "no_merge_test", f"{scratch}/now_tables")

    changes = read_changes(spark, tables, ("change_id", "op", "received_at") + refresh_jobs.VERSION_COLUMNS)
    where = (f"{scratch}/state", "rolling_test", f"{scratch}/tables", YEAR)
    refresh_jobs.start_rolling_reports(spark, read_incidents(spark, tables), "timestamp_ntz", *where)
    assert published(spark, "rolling_test") == published(spark, "no_merge_test")
    # Out of order, overlapping and one delivered twice.
    for batch in ("change_id % 3 = 1", "change_id % 3 <> 1", "change_id % 3 = 1", "false"):
        refresh_jobs.refresh_reports(spark, changes.where(batch), *where)
    assert published(spark, "rolling_test") == published(spark, "full_merge_test")


def test_reports_after_each_year_follow_the_feed(spark, sf_small, scratch):
    for table, kept in (("incidents", "id % 5 = 0"), ("incident_changes", "year(received_at) BETWEEN 2010 AND 2012")):
        spark.read.parquet(f"{sf_small}/{table}.parquet").where(kept).write.parquet(f"{scratch}/{table}.parquet")
    after = refresh_jobs.rolling_report_refresh(spark, scratch, YEAR, f"{scratch}/s", "yearly_test", f"{scratch}/t")
    assert [r.batch for r in after.select("batch").distinct().orderBy("batch").collect()] == [2010, 2011, 2012]
    assert rows(after.where("batch = 2012").drop("batch")) == published(spark, "yearly_test")
    publish_jobs.post_merge_report_run(spark, scratch, YEAR, f"{scratch}/f", "yearly_full_test", f"{scratch}/ft")
    assert published(spark, "yearly_test") == published(spark, "yearly_full_test")


def test_a_batch_writes_only_what_it_changes(spark, sf_small, scratch, monkeypatch):
    where = (f"{scratch}/state", "small_batch_test", f"{scratch}/tables", YEAR)
    changes = read_changes(spark, sf_small, ("change_id", "op", "received_at") + refresh_jobs.VERSION_COLUMNS)
    refresh_jobs.start_rolling_reports(spark, read_incidents(spark, sf_small), "timestamp_ntz", *where)
    before = spark.read.parquet(f"{scratch}/state/data-*/versions").count()
    few = changes.where("change_id % 10 = 1")
    refresh_jobs.refresh_reports(spark, few, *where)
    added = spark.read.parquet(f"{scratch}/state/data-*/versions").count() - before
    assert 0 < added <= few.select("id").distinct().count()

    # Parts that are put together on the way give the same reports.
    monkeypatch.setattr(refresh_jobs, "MOST_PARTS", 2)
    for batch in ("change_id % 10 > 5", "change_id % 10 <= 5"):
        refresh_jobs.refresh_reports(spark, changes.where(batch), *where)
    publish_jobs.post_merge_report_run(spark, sf_small, YEAR, f"{scratch}/f", "small_batch_full_test", f"{scratch}/ft")
    assert published(spark, "small_batch_test") == published(spark, "small_batch_full_test")
