"""Plan shape: no Python in the report path, the parse once, scans pruned and pushed."""

from __future__ import annotations

from blotter.plans import report_jobs as J
from blotter.plans import reports as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_run_on_the_jvm(spark, sf_small):
    rows = J.enriched_incidents(spark, sf_small)
    plans = [physical(df) for df in R.report_set(rows, 2020).values()] + [physical(rows)]
    assert not any(node in p for p in plans for node in PYTHON_NODES)


def test_event_time_is_parsed_once(spark, sf_small):
    plan = optimized(J.incident_enrichment_clock(spark, sf_small))
    assert plan.count("try_make_timestamp_ntz") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = physical(J.most_arrested_types(spark, sf_small))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<occurred_raw:string,primary_type:string,arrest:string>"


def test_counts_combine_map_side(spark, sf_small):
    plan = physical(J.yearly_counts(spark, sf_small))
    assert "partial_count" in plan


def test_rank_limit_runs_before_the_single_partition_exchange(spark, sf_small):
    plan = physical(J.top_theft_locations(spark, sf_small, 2020))
    assert "WindowGroupLimit" in plan and "Partial" in plan
