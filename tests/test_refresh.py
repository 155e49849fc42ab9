"""The current-incident table, incident history, report revisions and the full refresh."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import models as M
from blotter.plans import publish_jobs as P
from blotter.plans import record_jobs as J
from blotter.sinks.folders import list_folders
from blotter.sources.tables import read_changes, read_incidents
from blotter.streaming import changes as C
from blotter.streaming.sources import parquet_stream, run_to_end

from helpers import rows_of_spark

Y = 2020


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_merge_changes_the_table_and_can_be_repeated(spark, tables, scratch):
    once = rows_of_spark(J.incident_change_upsert(spark, tables, scratch, "t_current"))
    assert rows_of_spark(spark.table("t_current.current_incidents")) == once
    assert once != rows_of_spark(J.latest_incident_version(spark, tables).select(*J.CHANGE_RECORD_COLUMNS))
    again = J.merge_into_current(spark, read_changes(spark, tables), scratch, "t_current")
    assert rows_of_spark(again) == once


def test_history_spans_do_not_overlap_and_end_in_the_current_state(spark, sf_small):
    history = J.incident_history(spark, sf_small)
    spans = sorted((r.id, r.valid_from, r.valid_to) for r in history.select("id", "valid_from", "valid_to").collect())
    for (a, start, end), (b, following, _) in zip(spans, spans[1:]):
        assert end is None or end > start
        assert a != b or (end is not None and end <= following)
    # An id with an undated version may have a current state outside its history.
    undated = (read_incidents(spark, sf_small, ("id", "updated_on")).unionByName(
        read_changes(spark, sf_small, ("id", "updated_on"))).where(J.parse_export_time("updated_on").isNull()).select("id"))
    last = history.where("valid_to IS NULL").select(*J.CHANGE_RECORD_COLUMNS).join(undated, "id", "left_anti")
    current = J.incident_change_upsert(spark, sf_small).join(undated, "id", "left_anti")
    assert rows_of_spark(last) == rows_of_spark(current)


def test_revisions_are_the_figures_that_differ(spark, tables, scratch):
    P.current_report_run(spark, tables, Y, f"{scratch}/a", "t_old", f"{scratch}/ta")
    P.post_merge_report_run(spark, tables, Y, f"{scratch}/b", "t_new", f"{scratch}/tb")

    def published(database):
        rows = P.labelled_rows({n: spark.table(f"{database}.{n}") for n in P.PUBLISHED_NAMES}).collect()
        return {(r.table_name, r.label): (1 if r.n is None else r.n, r["rank"]) for r in rows}

    old, new, nothing = published("t_old"), published("t_new"), (None, None)
    want = {k: (old.get(k, nothing), new.get(k, nothing)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    got = P.report_revisions(spark, tables, Y, f"{scratch}/r").collect()
    assert {(r.table_name, r.label): ((r.old_n, r.old_rank), (r.new_n, r.new_rank)) for r in got} == want
    assert len(got) == len(want) > 0


def test_full_refresh_takes_the_latest_of_all_sources(spark, tables):
    rows = P.full_refresh_run(spark, tables, Y)
    assert rows.count() == rows.select("id").distinct().count()
    assert {r.source for r in rows.select("source").distinct().collect()} == {"export", "file", "change"}
    total = spark.table("incident_reports_refreshed.total_crimes_per_year").agg(F.sum("n")).first()[0]
    assert total == rows.count()
    merged = J.incident_change_upsert(spark, tables).select("id", "updated_on")
    without_files = rows.where("source <> 'file'").select("id", "updated_on")
    assert without_files.exceptAll(merged).isEmpty()


def test_checks_report_a_broken_table(spark, sf_small, scratch):
    P.report_run(spark, sf_small, Y, f"{scratch}/s", "t_broken", f"{scratch}/t")
    spark.sql("INSERT INTO t_broken.total_crimes_per_year VALUES (1999, 5)")
    failed = [r.check for r in P.report_invariants_check(spark, sf_small, Y, "t_broken").collect() if not r.passed]
    assert failed == ["yearly_total"]


def test_clusters_that_still_move_are_an_error(spark, sf_small):
    points = M.hotspot_points(read_incidents(spark, sf_small, ("latitude", "longitude")))
    with pytest.raises(RuntimeError, match="still move"):
        M.hotspots(points, k=20, max_iter=1)


def test_stream_restart_keeps_the_first_bucket_count(spark, sf_small, scratch):
    base = read_incidents(spark, sf_small, J.CHANGE_RECORD_COLUMNS)
    # Another checkpoint delivers the whole feed again to the same table.
    for run, buckets in enumerate((2, 3)):
        stream = parquet_stream(spark, f"{sf_small}/incident_changes.parquet")
        run_to_end(C.change_upsert_stream(stream, base, f"{scratch}/state", f"{scratch}/checkpoint{run}", buckets))
    state = spark.read.parquet(f"{scratch}/state/table")
    assert state.select("bucket").distinct().count() == 2
    assert rows_of_spark(C.current_table(spark, f"{scratch}/state", base)) == rows_of_spark(J.incident_change_upsert(spark, sf_small))


def test_first_batch_is_merged_while_the_table_is_written(spark, sf_small, scratch):
    base = read_incidents(spark, sf_small, J.CHANGE_RECORD_COLUMNS)
    stream = parquet_stream(spark, f"{sf_small}/incident_changes.parquet")
    run_to_end(C.change_upsert_stream(stream, base, f"{scratch}/state", f"{scratch}/checkpoint", 2))
    assert sorted(list_folders(spark, f"{scratch}/state")) == ["initialized", "table"]
    assert rows_of_spark(C.current_table(spark, f"{scratch}/state", base)) == rows_of_spark(J.incident_change_upsert(spark, sf_small))
