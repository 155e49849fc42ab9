"""Published reports as one set, and reports kept current while corrections come in.

A rolling refresh keeps two things: the versions of incidents that won so far, and the
summary the five reports are computed from.  A batch of corrections looks up its incidents
among those versions and adds only what now wins over them; earlier versions are not written
again, except when many batches have left many parts.  Each incident it changes counts minus
one in the summary with its old values and plus one with its new ones, so no other incident is
counted again.  Both are written as one step that counts only once it is complete; a batch
that was stopped, or is delivered again, finds its changes already winning and adds nothing.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.enrich import enrich
from blotter.operators.versions import change_candidates, latest_versions, receipt_type, record_candidates, resolve, winners
from blotter.plans.params import resolve_as_of_year
from blotter.plans.publish_jobs import PUBLISHED_NAMES
from blotter.plans.report_jobs import ENRICH_INPUT
from blotter.plans.reports import labelled_rows, report_set, summarize
from blotter.plans.run import stage_summary
from blotter.sinks.folders import is_complete, job_folder, list_folders, path_exists, write_parquet
from blotter.sinks.report_sets import publish_set
from blotter.sources.tables import read_changes, read_incidents

VERSION_COLUMNS = ENRICH_INPUT + ("updated_on",)
MOST_PARTS = 50
REPORT_ROWS = "table_name string, label string, n bigint, rank int"


def published_reports(spark: SparkSession, database: str) -> DataFrame:
    """The rows of the five published reports in one shape: table_name, label, n, rank."""
    return labelled_rows({name: spark.table(f"`{database}`.`{name}`") for name in PUBLISHED_NAMES})


def report_set_publish(spark: SparkSession, tables_dir: str, as_of_year: int | None = None, current_only: bool = True,
                       staging_dir: str | None = None, database: str = "incident_report_set",
                       tables_base: str | None = None) -> DataFrame:
    """Publish the five reports as one set and return their rows.

    They are computed over the latest version of each incident, or over every exported row
    with ``current_only=False``.
    """
    rows = read_incidents(spark, tables_dir, VERSION_COLUMNS)
    rows = latest_versions(rows) if current_only else rows
    staged = staging_dir or job_folder(spark, "report_set_publish", uuid.uuid4().hex)
    summary = stage_summary(rows.select(*ENRICH_INPUT), staged)
    reports = report_set(summary, resolve_as_of_year(spark, as_of_year), "n")
    publish_set(spark, reports, database, tables_base or job_folder(spark, "report_set_publish", "tables"))
    return published_reports(spark, database)


class _State(NamedTuple):
    """The last complete step: its number, the folders of winning versions and that of the summary."""

    step: int
    parts: list[str]
    summary: str | None


_STEP_SCHEMA = "folder string"


def _last_state(spark: SparkSession, state_dir: str) -> _State:
    steps = [int(name.removeprefix("step-")) for name in list_folders(spark, state_dir) if name.startswith("step-")]
    for step in sorted(steps, reverse=True):
        if is_complete(spark, f"{state_dir}/step-{step}"):
            # One row per part, and one for the summary.
            folders = [r.folder for r in spark.read.schema(_STEP_SCHEMA).parquet(f"{state_dir}/step-{step}").collect()]
            summary = next(f for f in folders if f.endswith("/summary"))
            return _State(step, sorted(f for f in folders if f != summary), summary)
    return _State(0, [], None)


def _merge(spark: SparkSession, candidates: DataFrame, state_dir: str) -> str:
    """Merge versions or changes into the state as its next step; return the folder of the new summary."""
    state = _last_state(spark, state_dir)
    folder = f"{state_dir}/data-{uuid.uuid4().hex}"
    known, parts = F.col("known"), state.parts
    candidates = candidates.select("id", "order", "v")
    versions = candidates.withColumn("known", F.lit(False))
    if parts:
        # Written first, so that a join knows how few incidents a batch has and leaves the others where they are.
        write_parquet(winners(candidates), f"{folder}/batch")
        batch = spark.read.schema(candidates.schema).parquet(f"{folder}/batch")
        if batch.isEmpty():
            return state.summary
        earlier = spark.read.schema(candidates.schema).parquet(*parts)
        if len(parts) >= MOST_PARTS:
            write_parquet(winners(earlier), f"{folder}/earlier")
            parts = [f"{folder}/earlier"]
            earlier = spark.read.schema(candidates.schema).parquet(*parts)
        versions = batch.withColumn("known", F.lit(False)).unionByName(
            earlier.join(batch.select("id"), "id", "left_semi").withColumn("known", F.lit(True)))

    merged = versions.groupBy("id").agg(
        F.max("order").alias("order"), F.max_by("v", "order").alias("v"), F.max(F.when(known, F.col("order"))).alias("old_order"),
        F.max_by(F.when(known, F.col("v")), F.when(known, F.col("order"))).alias("old"))
    merged = merged.where("old_order IS NULL OR order > old_order").drop("old_order")
    write_parquet(merged, f"{folder}/versions")

    written = spark.read.schema(merged.schema).parquet(f"{folder}/versions").where(~F.col("v").eqNullSafe(F.col("old")))
    now = _counted(written.select("id", "v"))
    before = _counted(written.where("old IS NOT NULL").select("id", F.col("old").alias("v")))
    summary = now.unionByName(before.withColumn("n", -F.col("n")))
    if state.summary:
        summary = summary.unionByName(spark.read.schema(summary.schema).parquet(state.summary))
    keys = [c for c in summary.columns if c != "n"]
    write_parquet(summary.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0"), f"{folder}/summary")

    places = spark.createDataFrame([(f,) for f in (*parts, f"{folder}/versions", f"{folder}/summary")], _STEP_SCHEMA)
    write_parquet(places.coalesce(1), f"{state_dir}/step-{state.step + 1}")
    return f"{folder}/summary"


def _counted(versions: DataFrame) -> DataFrame:
    return summarize(enrich(resolve(versions, VERSION_COLUMNS).select(*ENRICH_INPUT)))


def start_rolling_reports(spark: SparkSession, incidents: DataFrame, received: str, state_dir: str, database: str,
                          tables_base: str, as_of_year: int) -> None:
    """Publish the reports over the latest version of each incident, and keep the state for later corrections.

    ``received`` is the type of the feed's ``received_at``.  A state that exists already is kept.
    """
    state = _last_state(spark, state_dir)
    summary = state.summary or _merge(spark, record_candidates(incidents, received, VERSION_COLUMNS), state_dir)
    publish_set(spark, report_set(spark.read.parquet(summary), as_of_year, "n"), database, tables_base)


def refresh_reports(spark: SparkSession, changes: DataFrame, state_dir: str, database: str, tables_base: str, as_of_year: int) -> None:
    """Bring the published reports up to date with a batch of corrections.

    A change counts if it wins over all that were received for its incident, in this batch
    or before, so batches may overlap, repeat and come in any order.
    """
    summary = _merge(spark, change_candidates(changes, VERSION_COLUMNS), state_dir)
    publish_set(spark, report_set(spark.read.parquet(summary), as_of_year, "n"), database, tables_base)


def rolling_report_refresh(spark: SparkSession, tables_dir: str, as_of_year: int | None = None, state_dir: str | None = None,
                           database: str = "incident_rolling_reports", tables_base: str | None = None) -> DataFrame:
    """Refresh the reports with the correction feed year by year; return their rows after each year's batch.

    With the ``state_dir`` of a run that was stopped, its state is taken up again.
    """
    state_dir = (state_dir or job_folder(spark, "rolling_report_refresh", uuid.uuid4().hex)).rstrip("/")
    tables_base = tables_base or job_folder(spark, "rolling_report_refresh", "tables")
    as_of_year = resolve_as_of_year(spark, as_of_year)
    changes = read_changes(spark, tables_dir, ("change_id", "op", "received_at") + VERSION_COLUMNS)
    start_rolling_reports(spark, read_incidents(spark, tables_dir, VERSION_COLUMNS), receipt_type(changes), state_dir,
                          database, tables_base, as_of_year)
    received = F.year("received_at")
    for row in changes.select(received.alias("year")).distinct().orderBy("year").collect():
        refresh_reports(spark, changes.where(received == row.year), state_dir, database, tables_base, as_of_year)
        write_parquet(published_reports(spark, database).coalesce(1), f"{state_dir}/reports/batch={row.year}")
    schema = f"batch int, {REPORT_ROWS}"
    if not path_exists(spark, f"{state_dir}/reports"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_dir}/reports").select("batch", "table_name", "label", "n", "rank")
