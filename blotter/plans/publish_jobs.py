"""Publishing jobs: report runs, staged folders, CSV copies and catalog tables.

Output locations default to folders below the cluster's shared folder
(``spark.checkpoint.dir``): ``<shared>/blotter/<job>/staged`` for the staged Parquet
folders and ``<shared>/blotter/<job>/tables`` for the table data.  Every location can be
passed explicitly.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.enrich import ENRICHED_COLUMNS
from blotter.operators.versions import latest_versions, merge_changes, receipt_type, update_time_key
from blotter.plans.params import resolve_as_of_year
from blotter.plans.report_jobs import ENRICH_INPUT, enriched_incidents
from blotter.plans.reports import REPORT_TABLES, labelled_rows, report_set, summarize
from blotter.plans.run import default_locations, run_reports, stage_reports, stage_summary
from blotter.sinks.folders import (
    is_complete,
    job_folder,
    path_exists,
    read_csv,
    staged_scan,
    write_csv,
    write_parquet,
)
from blotter.sinks.tables import ensure_database, load_staged_table, new_version, replace_table, table_row_count
from blotter.sources.delivered import ingest
from blotter.sources.tables import (
    read_changes,
    read_delivered_files,
    read_incidents,
)

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "table_name string, n_rows bigint"
PUBLISHED_NAMES = tuple(REPORT_TABLES.values())


def _locations(spark: SparkSession, job: str, staging_dir: str | None,
               tables_base: str | None) -> tuple[str, str]:
    default_staged, default_tables = default_locations(spark, job)
    return staging_dir or default_staged, tables_base or default_tables


def _run(spark: SparkSession, raw: DataFrame, job: str, as_of_year: int | None,
         staging_dir: str | None, database: str, tables_base: str | None,
         hour_mode: str = "compat", bad_dates: str = "null") -> DataFrame:
    staged, tables = _locations(spark, job, staging_dir, tables_base)
    y = resolve_as_of_year(spark, as_of_year)
    return run_reports(raw, y, staged, database, tables, hour_mode=hour_mode, bad_dates=bad_dates)


def report_run(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
               staging_dir: str | None = None, database: str = "incident_reports",
               tables_base: str | None = None, bad_dates: str = "null") -> DataFrame:
    """The whole job: enrich once, stage the five reports, then replace five tables.

    ``bad_dates="raise"`` stops the run, before any table changes, on the first event
    time that does not parse.
    """
    raw = read_incidents(spark, tables_dir, ENRICH_INPUT)
    return _run(spark, raw, "report_run", as_of_year, staging_dir, database, tables_base,
                bad_dates=bad_dates)


def report_run_clock(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                     staging_dir: str | None = None, database: str = "incident_reports_clock",
                     tables_base: str | None = None, bad_dates: str = "null") -> DataFrame:
    """The report job with true clock hours for the night-band report."""
    raw = read_incidents(spark, tables_dir, ENRICH_INPUT)
    return _run(spark, raw, "report_run_clock", as_of_year, staging_dir, database,
                tables_base, hour_mode="clock", bad_dates=bad_dates)


def report_run_restart(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                       staging_dir: str | None = None, database: str = "incident_reports",
                       tables_base: str | None = None) -> DataFrame:
    """Rerun the report job into the folders and tables of an earlier, possibly stopped run.

    Whatever the earlier run left (some folders written, some tables replaced), the
    rerun overwrites every folder and replaces every table, so the result equals one
    clean run.
    """
    staged, tables = _locations(spark, "report_run", staging_dir, tables_base)
    left = [n for n in PUBLISHED_NAMES if path_exists(spark, f"{staged}/{n}")]
    done = [n for n in left if is_complete(spark, f"{staged}/{n}")]
    log.info("report rerun: %d complete and %d partial folders found in %s",
             len(done), len(left) - len(done), staged)
    return report_run(spark, tables_dir, as_of_year, staged, database, tables)


def current_report_run(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                       staging_dir: str | None = None,
                       database: str = "incident_reports_current",
                       tables_base: str | None = None, bad_dates: str = "null") -> DataFrame:
    """The report job over the latest version of each incident instead of every row."""
    # Only the columns the reports use (and the update time) are carried through the
    # latest-version shuffle.
    latest = latest_versions(read_incidents(spark, tables_dir, ENRICH_INPUT + ("updated_on",)))
    return _run(spark, latest.select(*ENRICH_INPUT), "current_report_run", as_of_year,
                staging_dir, database, tables_base, bad_dates=bad_dates)


def merged_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the reports use of the incidents after merging the correction feed."""
    columns = ENRICH_INPUT + ("updated_on",)
    changes = read_changes(spark, tables_dir, ("change_id", "op", "received_at") + columns)
    return merge_changes(read_incidents(spark, tables_dir, columns), changes, columns)


def post_merge_report_run(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                          staging_dir: str | None = None,
                          database: str = "incident_reports_merged",
                          tables_base: str | None = None, bad_dates: str = "null") -> DataFrame:
    """The report job after merging the correction feed into the current incidents."""
    merged = merged_incidents(spark, tables_dir)
    return _run(spark, merged.select(*ENRICH_INPUT), "post_merge_report_run", as_of_year,
                staging_dir, database, tables_base, bad_dates=bad_dates)


def _chosen(names: tuple[str, ...] | None) -> tuple[str, ...]:
    return tuple(names) if names else PUBLISHED_NAMES


def report_parquet_write(spark: SparkSession, tables_dir: str,
                         names: tuple[str, ...] | None = None, base: str | None = None,
                         as_of_year: int | None = None) -> DataFrame:
    """Replace ``base/<name>`` with each chosen report as Parquet; count the rows read back."""
    base = base or job_folder(spark, "report_parquet_write")
    raw = read_incidents(spark, tables_dir, ENRICH_INPUT)
    written = stage_reports(raw, resolve_as_of_year(spark, as_of_year), base, names=_chosen(names))
    return spark.createDataFrame(
        [(n, spark.read.parquet(f"{base}/{n}").count()) for n in written], COUNTS_SCHEMA
    )


def report_csv_write(spark: SparkSession, tables_dir: str,
                     names: tuple[str, ...] | None = None, base: str | None = None,
                     as_of_year: int | None = None) -> DataFrame:
    """Replace ``base/<name>`` with each chosen report as CSV with a header line.

    The reports are computed once into a staging folder beside the CSV folders; each
    CSV folder is then read back with the report's column types and counted.
    """
    base = (base or job_folder(spark, "report_csv_write")).rstrip("/")
    staging = f"{base}/_staged"
    raw = read_incidents(spark, tables_dir, ENRICH_INPUT)
    written = stage_reports(raw, resolve_as_of_year(spark, as_of_year), staging,
                            names=_chosen(names))

    def copy(name: str) -> tuple[str, int]:
        rows = staged_scan(spark, staging, name)
        write_csv(rows, f"{base}/{name}")
        return name, read_csv(spark, f"{base}/{name}", rows.schema).count()

    # Five small, independent jobs: run them side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(written))) as pool:
        out = list(pool.map(inheritable_thread_target(spark)(copy), written))
    return spark.createDataFrame(out, COUNTS_SCHEMA)


def staged_report_scan(spark: SparkSession, tables_dir: str, base: str | None = None,
                       as_of_year: int | None = None) -> DataFrame:
    """Stage the five reports, then read each complete folder back for loading."""
    base = base or job_folder(spark, "staged_report_scan")
    raw = read_incidents(spark, tables_dir, ENRICH_INPUT)
    written = stage_reports(raw, resolve_as_of_year(spark, as_of_year), base)
    return spark.createDataFrame(
        [(n, staged_scan(spark, base, n).count()) for n in written], COUNTS_SCHEMA
    )


def report_table_replace(spark: SparkSession, tables_dir: str, base: str | None = None,
                         database: str = "incident_reports_loaded",
                         tables_base: str | None = None,
                         as_of_year: int | None = None) -> DataFrame:
    """Stage the five reports and replace one catalog table from each complete folder."""
    staged, tables = _locations(spark, "report_table_replace", base, tables_base)
    raw = read_incidents(spark, tables_dir, ENRICH_INPUT)
    written = stage_reports(raw, resolve_as_of_year(spark, as_of_year), staged)
    ensure_database(spark, database)
    out = []
    for n in written:
        full_name = load_staged_table(spark, staged, database, n, tables)
        out.append((n, table_row_count(spark, full_name)))
    return spark.createDataFrame(out, COUNTS_SCHEMA)


def loaded_table_counts(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                        database: str = "incident_reports") -> DataFrame:
    """Row count of each report table after a report run, read back from the catalog."""
    manifest = report_run(spark, tables_dir, as_of_year, database=database)
    return manifest.select("table_name", "n_rows")


def report_invariants_check(spark: SparkSession, tables_dir: str,
                            as_of_year: int | None = None,
                            database: str = "incident_reports") -> DataFrame:
    """Check the tables of a finished report run against each other and against its input."""
    y = resolve_as_of_year(spark, as_of_year)
    tables = {n: spark.table(f"`{database}`.`{n}`") for n in PUBLISHED_NAMES}
    input_rows = read_incidents(spark, tables_dir, ("id",)).count()
    return check_report_laws(spark, tables, input_rows, y)


def check_report_laws(spark: SparkSession, tables: dict[str, DataFrame], input_rows: int,
                      as_of_year: int) -> DataFrame:
    """One row per law, passed or not, with the compared numbers when it fails."""
    yearly = tables[REPORT_TABLES["yearly_counts"]]
    monthly = tables[REPORT_TABLES["monthly_counts_trailing"]]
    theft = tables[REPORT_TABLES["top_theft_locations"]]
    arrests = tables[REPORT_TABLES["most_arrested_types"]]
    safest = tables[REPORT_TABLES["single_incident_locations"]]

    yearly_sum = yearly.agg(F.sum("n")).first()[0] or 0
    window = yearly.where(F.col("year").between(as_of_year - 5, as_of_year))
    window_sum = window.agg(F.sum("n")).first()[0] or 0
    monthly_sum = monthly.agg(F.sum("n")).first()[0] or 0

    # rank must equal 1 + the number of listed rows with a larger count, which is the
    # standard rank over the listed rows (every row with a larger count is listed too).
    expected = F.rank().over(Window.orderBy(F.col("n").desc()))
    bad_ranks = (
        theft.withColumn("expected", expected)
        .where((F.col("rank") != F.col("expected")) | (F.col("rank") > 10))
        .count()
    )
    arrest_rows = arrests.count()
    arrest_types = arrests.select("primary_type").distinct().count()
    safest_rows = safest.count()
    safest_distinct = safest.distinct().count()

    def law(name, ok, detail):
        return (name, bool(ok), None if ok else detail)

    rows = [
        law("yearly_total", yearly_sum == input_rows,
            f"sum of yearly n {yearly_sum} != input rows {input_rows}"),
        law("monthly_window", monthly_sum == window_sum,
            f"sum of monthly n {monthly_sum} != yearly n over window {window_sum}"),
        law("theft_ranks", bad_ranks == 0, f"{bad_ranks} rows with a wrong rank"),
        law("arrest_top", arrest_rows <= 15 and arrest_rows == arrest_types,
            f"{arrest_rows} rows, {arrest_types} distinct types"),
        law("singletons", safest_rows == safest_distinct,
            f"{safest_rows} rows, {safest_distinct} distinct locations"),
    ]
    return spark.createDataFrame(rows, "check string, passed boolean, detail string")


def enriched_partitioned_write(spark: SparkSession, tables_dir: str, folder: str | None = None,
                               spread: int | None = None,
                               max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Stage the enriched rows as Parquet partitioned by shifted year; read them back.

    Rows are shuffled by (year, a hash of the row) into ``spread`` slices per year, by
    default one per input split, so a year holding a large share of the rows is written
    by many tasks, and each task writes one file per year it holds.  The hash is of the
    row's content, so a retried task writes the same rows.  ``max_rows_per_file`` caps the
    size of one file.  Undated rows land in the NULL-year partition.
    """
    folder = folder or job_folder(spark, "enriched_partitioned_write")
    enriched = enriched_incidents(spark, tables_dir)
    slices = spread or max(1, enriched.rdd.getNumPartitions())
    slice_of_row = F.pmod(F.xxhash64(*ENRICHED_COLUMNS), F.lit(slices))
    (
        enriched.repartition("year", slice_of_row)
        .write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("year").parquet(folder)
    )
    return spark.read.schema(enriched.schema).parquet(folder).select(*ENRICHED_COLUMNS)


def enriched_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Incidents counted once by all that the five reports filter or group on.

    Columns year, month, location, primary_type, arrest, night (the night band of the
    default hour) and n.  The summary is staged in a folder of its own, replacing what was
    there, and read back.
    """
    folder = output_dir or job_folder(spark, "enriched_summary")
    summary = summarize(enriched_incidents(spark, tables_dir)).withColumnRenamed("in_band", "night")
    write_parquet(summary, folder)
    return spark.read.parquet(folder)


def report_revisions(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                     staging_dir: str | None = None) -> DataFrame:
    """Report figures that the correction feed changes: table_name, label, old and new n and rank.

    The reports over the latest incident versions are compared with those after the merge.
    A label that only one side lists has NULL on the other; a listed location without a
    count has n 1.
    """
    base = (staging_dir or job_folder(spark, "report_revisions", uuid.uuid4().hex)).rstrip("/")
    y = resolve_as_of_year(spark, as_of_year)
    latest = latest_versions(read_incidents(spark, tables_dir, ENRICH_INPUT + ("updated_on",)))

    def side(name: str, raw: DataFrame) -> DataFrame:
        summary = stage_summary(raw.select(*ENRICH_INPUT), f"{base}/{name}")
        return labelled_rows(report_set(summary, y, "n")).withColumn("side", F.lit(name))

    def value(name: str, of):
        return F.max(F.when(F.col("side") == name, of))

    n = F.coalesce("n", F.lit(1).cast("bigint"))
    both = side("old", latest).unionByName(side("new", merged_incidents(spark, tables_dir)))
    return both.groupBy("table_name", "label").agg(
        value("old", n).alias("old_n"), value("new", n).alias("new_n"),
        value("old", F.col("rank")).alias("old_rank"), value("new", F.col("rank")).alias("new_rank"),
    ).where("NOT (old_n <=> new_n AND old_rank <=> new_rank)")


# What a full refresh keeps of each record, beside its id.
REFRESHED_COLUMNS = ("case_number", "occurred_raw", "primary_type", "location_description", "arrest",
                     "year", "updated_on")


def full_refresh_run(spark: SparkSession, tables_dir: str, as_of_year: int | None = None,
                     staging_dir: str | None = None, database: str = "incident_reports_refreshed",
                     tables_base: str | None = None) -> DataFrame:
    """Fold delivered files and the correction feed into the exported incidents; republish the reports.

    Of an id's rows the one updated last wins; on a tie a change beats a file row and a file
    row beats the exported one.  A winning delete removes the id.  The merged records replace
    the table ``<database>.merged_incidents`` and are returned, with the winner's ``source``.
    Rejected lines and files are written to ``<staging>/_rejected`` and do not stop the run.
    """
    staged, tables = _locations(spark, "full_refresh_run", staging_dir, tables_base)
    delivered, rejected = ingest(read_delivered_files(spark, tables_dir), f"{staged}/_ingest")
    write_parquet(rejected, f"{staged}/_rejected")
    changes = read_changes(spark, tables_dir, ("change_id", "id", "op", "received_at") + REFRESHED_COLUMNS)

    def candidates(rows: DataFrame, source: str, place: int) -> DataFrame:
        own = source == "change"
        received, number, op = (F.col(c) if own else F.lit(None) for c in ("received_at", "change_id", "op"))
        return rows.select(
            F.col("id").cast("bigint").alias("id"),
            F.struct(update_time_key().alias("t"), F.lit(place).alias("place"),
                     received.cast(receipt_type(changes)).alias("received"),
                     number.cast("bigint").alias("number"), F.col("updated_on").alias("text")).alias("order"),
            F.struct(F.lit(source).alias("source"), op.cast("string").alias("op"),
                     *[F.col(c).cast("int" if c == "year" else "string").alias(c) for c in REFRESHED_COLUMNS]).alias("v"))

    rows = (
        candidates(read_incidents(spark, tables_dir, ("id",) + REFRESHED_COLUMNS), "export", 0)
        .unionByName(candidates(delivered.where("id IS NOT NULL"), "file", 1))
        .unionByName(candidates(changes, "change", 2))
    )
    merged = (
        rows.groupBy("id").agg(F.max_by("v", "order").alias("v")).where("NOT (v.op <=> 'delete')")
        .select("id", "v.source", *[f"v.{c}" for c in REFRESHED_COLUMNS])
    )
    table = replace_table(merged, database, "merged_incidents", new_version(tables, "merged_incidents"))
    run_reports(spark.table(table), resolve_as_of_year(spark, as_of_year), staged, database, tables)
    return spark.table(table)
