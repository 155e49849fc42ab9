"""Report runs, staged folders, CSV copies and catalog tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import publish_jobs as P
from blotter.plans import report_jobs as J
from blotter.plans import reports as R
from blotter.plans.run import ReportRunError, run_reports
from blotter.sinks.folders import read_csv, staged_scan, write_csv, write_parquet
from blotter.sinks.tables import replace_table
from blotter.sources.tables import read_incidents
from helpers import rows_of_spark

Y = 2020


def test_report_run_manifest_and_tables(spark, sf_small, scratch):
    manifest = P.report_run(spark, sf_small, Y, f"{scratch}/staged", "t_run", f"{scratch}/tables")
    got = {r.table_name: r for r in manifest.collect()}
    assert set(got) == set(R.REPORT_TABLES.values())
    yearly = got["total_crimes_per_year"]
    assert yearly.column_names == ["year", "n"] and yearly.column_types == ["int", "bigint"]
    ranked = got["top_10_theft_crimes_location_past_3y"]
    assert ranked.column_types == ["string", "bigint", "int"]
    assert got["safest_locations_4pm_to_10pm"].column_names == ["location"]
    assert all(r.status == "SUCCESS" for r in got.values())
    direct = R.report_set(J.enriched_incidents(spark, sf_small), Y)
    for name, df in direct.items():
        table = spark.table(f"t_run.{name}")
        assert rows_of_spark(table) == rows_of_spark(df), name
        assert got[name].n_rows == df.count()


def test_rerun_leaves_no_stale_files(spark, sf_small, scratch):
    staged, tables = f"{scratch}/staged", f"{scratch}/tables"
    first = {r.table_name: r.n_rows for r in P.report_run(spark, sf_small, Y, staged, "t_rerun", tables).collect()}
    # A part file left behind by an interrupted earlier write.
    stale = f"{staged}/total_crimes_per_year/part-99999-stale.parquet"
    spark.range(3).toPandas().to_parquet(stale)
    second = {r.table_name: r.n_rows for r in P.report_run_restart(spark, sf_small, Y, staged, "t_rerun", tables).collect()}
    assert first == second
    assert not os.path.exists(stale)
    assert spark.table("t_rerun.total_crimes_per_year").count() == first["total_crimes_per_year"]


def test_failing_report_changes_no_table(spark, sf_small, scratch):
    staged, tables = f"{scratch}/staged", f"{scratch}/tables"
    P.report_run(spark, sf_small, Y, staged, "t_fail", tables)
    before = {n: spark.table(f"t_fail.{n}").count() for n in R.REPORT_TABLES.values()}

    def broken(rows, as_of_year, weight):
        reports = R.report_set(rows, as_of_year, weight)
        name = list(reports)[2]
        reports[name] = reports[name].withColumn("n", F.raise_error(F.lit("boom")))
        return reports

    raw = read_incidents(spark, sf_small, J.ENRICH_INPUT).where(F.col("id") % 2 == 0)
    with pytest.raises(ReportRunError):
        run_reports(raw, Y, staged, "t_fail", tables, build_reports=broken)
    after = {n: spark.table(f"t_fail.{n}").count() for n in R.REPORT_TABLES.values()}
    assert before == after


def test_table_replace_truncates_rows_and_schema(spark, scratch):
    replace_table(spark.range(5).withColumn("x", F.lit("a")), "t_replace", "t", f"{scratch}/t")
    replace_table(spark.range(2), "t_replace", "t", f"{scratch}/t")
    t = spark.table("t_replace.t")
    assert t.count() == 2 and t.columns == ["id"]


def test_staged_scan_reads_every_part_and_needs_marker(spark, scratch):
    df = spark.range(30).repartition(3)
    write_parquet(df, f"{scratch}/base/report")
    parts = [f for f in os.listdir(f"{scratch}/base/report") if f.startswith("part-")]
    assert len(parts) == 3
    assert staged_scan(spark, f"{scratch}/base", "report").count() == 30
    with pytest.raises(FileNotFoundError):
        staged_scan(spark, f"{scratch}/base", "repo")
    os.remove(f"{scratch}/base/report/_SUCCESS")
    with pytest.raises(RuntimeError, match="incomplete"):
        staged_scan(spark, f"{scratch}/base", "report")


def test_csv_round_trip(spark, scratch):
    # Made-up values with commas, quotes, empty text and NULL.
    rows = [("a, b", 1), ('say "hi"', 2), ("", 3), (None, 4), ("plain", None), ("  STREET ", 5)]
    df = spark.createDataFrame(rows, "location string, n bigint")
    write_csv(df, f"{scratch}/csv")
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{scratch}/csv/{files[0]}") as fh:
        assert fh.readline().strip() == "location,n"
    assert rows_of_spark(read_csv(spark, f"{scratch}/csv", df.schema)) == rows_of_spark(df)


def test_report_writes_count_back(spark, sf_small, scratch):
    pq = {r.table_name: r.n_rows for r in P.report_parquet_write(spark, sf_small, base=f"{scratch}/pq", as_of_year=Y).collect()}
    csv = {r.table_name: r.n_rows for r in P.report_csv_write(spark, sf_small, base=f"{scratch}/csv", as_of_year=Y).collect()}
    scan = {r.table_name: r.n_rows for r in P.staged_report_scan(spark, sf_small, base=f"{scratch}/scan", as_of_year=Y).collect()}
    direct = {n: df.count() for n, df in R.report_set(J.enriched_incidents(spark, sf_small), Y).items()}
    assert pq == csv == scan == direct


def test_enriched_partitioned_write(spark, sf_small, scratch):
    folder = f"{scratch}/enriched"
    back = P.enriched_partitioned_write(spark, sf_small, folder)
    want = J.incident_enrichment(spark, sf_small)
    assert back.columns == want.columns
    assert rows_of_spark(back) == rows_of_spark(want)
    assert any(d.startswith("year=__HIVE_DEFAULT_PARTITION__") for d in os.listdir(folder))
    one = spark.read.parquet(folder).where(F.col("year") == 2010).count()
    assert one == want.where(F.col("year") == 2010).count()


def test_invariants_pass_on_a_correct_run(spark, sf_small):
    P.report_run(spark, sf_small, Y, database="t_inv")
    checks = {r.check: r for r in P.report_invariants_check(spark, sf_small, Y, database="t_inv").collect()}
    assert set(checks) == {"yearly_total", "monthly_window", "theft_ranks", "arrest_top", "singletons"}
    assert all(r.passed and r.detail is None for r in checks.values()), checks


def test_current_and_merged_runs_count_less(spark, sf_small, scratch):
    full = {r.table_name: r.n_rows for r in P.report_run(spark, sf_small, Y, f"{scratch}/a", "t_a", f"{scratch}/ta").collect()}
    cur = {r.table_name: r for r in P.current_report_run(spark, sf_small, Y, f"{scratch}/b", "t_b", f"{scratch}/tb").collect()}
    assert set(cur) == set(full)
    yearly_full = spark.table("t_a.total_crimes_per_year").agg(F.sum("n")).first()[0]
    yearly_cur = spark.table("t_b.total_crimes_per_year").agg(F.sum("n")).first()[0]
    n_ids = spark.read.parquet(f"{sf_small}/incidents.parquet").select("id").distinct().count()
    assert yearly_cur == n_ids < yearly_full
    merged = P.post_merge_report_run(spark, sf_small, Y, f"{scratch}/c", "t_c", f"{scratch}/tc")
    assert merged.count() == 5


def test_loaded_table_counts(spark, sf_small):
    counts = {r.table_name: r.n_rows for r in P.loaded_table_counts(spark, sf_small, Y, database="t_counts").collect()}
    direct = {n: df.count() for n, df in R.report_set(J.enriched_incidents(spark, sf_small), Y).items()}
    assert counts == direct


def test_one_column_csv_keeps_null_rows(spark, scratch):
    # Made-up location values.
    df = spark.createDataFrame([(None,), ("PARK",), ("",), ("a, b",), (" PARK",), ('x"y',)], "location string")
    write_csv(df, f"{scratch}/one")
    assert rows_of_spark(read_csv(spark, f"{scratch}/one", df.schema)) == rows_of_spark(df)
    empty = spark.createDataFrame([], "location string")
    write_csv(empty, f"{scratch}/empty")
    assert read_csv(spark, f"{scratch}/empty", empty.schema).count() == 0


def test_invariants_report_a_broken_table(spark, sf_small):
    from blotter.plans.publish_jobs import check_report_laws
    rows = J.enriched_incidents(spark, sf_small)
    tables = R.report_set(rows, Y)
    total = spark.read.parquet(f"{sf_small}/incidents.parquet").count()
    name = R.REPORT_TABLES["yearly_counts"]
    tables[name] = tables[name].where("year IS NOT NULL")
    safest = R.REPORT_TABLES["single_incident_locations"]
    tables[safest] = tables[safest].unionAll(tables[safest])
    checks = {r.check: r for r in check_report_laws(spark, tables, total, Y).collect()}
    assert not checks["yearly_total"].passed and str(total) in checks["yearly_total"].detail
    assert not checks["singletons"].passed
    assert checks["theft_ranks"].passed and checks["arrest_top"].passed


def test_reports_of_a_run_read_only_the_staged_summary(spark, sf_small, scratch):
    seen = {}

    def capture(rows, as_of_year, weight):
        reports = R.report_set(rows, as_of_year, weight)
        seen.update({n: df._jdf.queryExecution().executedPlan().toString() for n, df in reports.items()})
        return reports

    raw = read_incidents(spark, sf_small, J.ENRICH_INPUT)
    run_reports(raw, Y, f"{scratch}/staged", "t_scan", f"{scratch}/tables", build_reports=capture)
    assert len(seen) == 5
    assert all("incidents.parquet" not in plan and "_summary" in plan for plan in seen.values())


def test_table_loads_every_part_file(spark, scratch):
    from blotter.sinks.tables import ensure_database, load_staged_table
    write_parquet(spark.range(30).repartition(3), f"{scratch}/staged/report")
    ensure_database(spark, "t_parts")
    name = load_staged_table(spark, f"{scratch}/staged", "t_parts", "report", f"{scratch}/tables")
    assert spark.table(name).count() == 30


def test_empty_input_gives_five_empty_tables(spark, sf_small, scratch):
    raw = read_incidents(spark, sf_small, J.ENRICH_INPUT).where("false")
    manifest = run_reports(raw, Y, f"{scratch}/staged", "t_empty", f"{scratch}/tables").collect()
    assert len(manifest) == 5 and all(r.n_rows == 0 for r in manifest)
    assert spark.table("t_empty.total_crimes_per_year").columns == ["year", "n"]


def test_file_run_reports_on_ingested_rows(spark, sf_small, scratch):
    from blotter.plans import ingest_jobs as I
    from blotter.operators.enrich import enrich

    manifest = {r.table_name: r.n_rows for r in I.file_report_run(
        spark, sf_small, Y, f"{scratch}/staged", "t_files", f"{scratch}/tables").collect()}
    rows = enrich(I.zip_incident_ingest(spark, sf_small, f"{scratch}/ingest"))
    direct = R.report_set(rows, Y)
    for name, df in direct.items():
        assert rows_of_spark(spark.table(f"t_files.{name}")) == rows_of_spark(df), name
        assert manifest[name] == df.count()
    assert spark.read.parquet(f"{scratch}/staged/_rejected").count() >= 1


def test_clock_run_differs_only_in_the_night_report(spark, sf_small, scratch):
    P.report_run(spark, sf_small, Y, f"{scratch}/a", "t_compat", f"{scratch}/ta")
    P.report_run_clock(spark, sf_small, Y, f"{scratch}/b", "t_clock", f"{scratch}/tb")
    for name in R.REPORT_TABLES.values():
        same = rows_of_spark(spark.table(f"t_compat.{name}")) == rows_of_spark(spark.table(f"t_clock.{name}"))
        assert same == (name != "safest_locations_4pm_to_10pm"), name


def test_restart_after_a_stop_between_table_loads(spark, sf_small, scratch, monkeypatch):
    import blotter.plans.run as run_module

    staged, tables = f"{scratch}/staged", f"{scratch}/tables"
    P.report_run(spark, sf_small, 2019, staged, "t_stop", tables)
    real = run_module.load_staged_table
    calls = []

    def stop_on_third(*args, **kwargs):
        calls.append(args[3])
        if len(calls) == 3:
            raise KeyboardInterrupt("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(run_module, "load_staged_table", stop_on_third)
    with pytest.raises(KeyboardInterrupt):
        P.report_run(spark, sf_small, Y, staged, "t_stop", tables)
    monkeypatch.setattr(run_module, "load_staged_table", real)
    P.report_run_restart(spark, sf_small, Y, staged, "t_stop", tables)
    direct = R.report_set(J.enriched_incidents(spark, sf_small), Y)
    for name, df in direct.items():
        assert rows_of_spark(spark.table(f"t_stop.{name}")) == rows_of_spark(df), name


def test_run_can_refuse_bad_dates(spark, sf_small, scratch):
    with pytest.raises(ReportRunError):
        P.report_run(spark, sf_small, Y, f"{scratch}/staged", "t_strict", f"{scratch}/tables",
                     bad_dates="raise")
    assert not spark.catalog.databaseExists("t_strict")
