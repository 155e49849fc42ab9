"""Record-level jobs: repeats, versions, the correction merge and data-quality checks.

Beside the jobs are SQL statements (DuckDB dialect) stating independently what several of
them return, over views named after the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators import quality as Q
from blotter.operators.dense_areas import dense_areas
from blotter.operators.near_repeats import near_repeats
from blotter.operators.versions import (
    distinct_changes,
    distinct_rows,
    effects_of_changes,
    latest_versions,
    merge_changes,
    version_spans,
)
from blotter.sinks.folders import job_folder, write_parquet
from blotter.sinks.place_store import places_within, store_places
from blotter.sinks.tables import new_version, replace_table, swap_table_rows, table_on_folder
from blotter.sources.tables import (
    CHANGE_COLUMNS,
    CHANGE_RECORD_COLUMNS,
    INCIDENT_COLUMNS,
    read_changes,
    read_iucr_codes,
    read_incidents,
)

# The table that corrections are merged into.
CURRENT_TABLE = "current_incidents"

# Wall-clock time of export text in DuckDB, NULL unless the text has the exact form.
_DUCK_TIME = (
    r"CASE WHEN regexp_full_match({c}, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}:\d{{2}} (AM|PM)') "
    r"THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)

EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM incidents"

LATEST_INCIDENT_VERSION_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    "coalesce(" + _DUCK_TIME.format(c="updated_on") + ", TIMESTAMP '0001-01-01') DESC, "
    "updated_on DESC) AS rn FROM incidents) WHERE rn = 1"
)

NEAR_REPEAT_INCIDENTS_SQL = (
    "WITH latest AS (" + LATEST_INCIDENT_VERSION_SQL + "), placed AS ("
    " SELECT id, primary_type, " + _DUCK_TIME.format(c="occurred_raw") + " AS t,"
    " x_coordinate AS x, y_coordinate AS y FROM latest"
    " WHERE isfinite(x_coordinate) AND isfinite(y_coordinate) AND x_coordinate <> 0 AND y_coordinate <> 0) "
    "SELECT b.id, b.primary_type, count(*) AS n_near,"
    " CAST(min(date_diff('second', a.t, b.t)) // 86400 AS INTEGER) AS days_since "
    "FROM placed a JOIN placed b ON a.primary_type = b.primary_type AND a.t < b.t"
    " AND a.t >= b.t - INTERVAL 30 DAY"
    " AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 2640.0 * 2640.0 "
    "GROUP BY b.id, b.primary_type"
)

OFFENCE_HOTSPOTS_SQL = f"""
WITH RECURSIVE spots AS (
  SELECT id, primary_type, x_coordinate AS x, y_coordinate AS y FROM ({LATEST_INCIDENT_VERSION_SQL})
  WHERE isfinite(x_coordinate) AND isfinite(y_coordinate) AND x_coordinate <> 0 AND y_coordinate <> 0),
pairs AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM spots a JOIN spots b USING (primary_type)
  WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1320 * 1320),
crowded AS MATERIALIZED (SELECT a AS id FROM pairs GROUP BY a HAVING count(*) >= 5),
reached AS (
  SELECT id, id AS hotspot FROM crowded
  UNION
  SELECT b, hotspot FROM reached JOIN pairs ON a = reached.id WHERE b IN (SELECT id FROM crowded)),
members AS (SELECT id, min(hotspot) AS hotspot FROM reached GROUP BY id)
SELECT hotspot, any_value(primary_type), count(*), min(x), max(x), min(y), max(y)
FROM members JOIN spots USING (id) GROUP BY hotspot"""

CHANGE_FEED_DEDUP_SQL = (
    "SELECT DISTINCT " + ", ".join(CHANGE_COLUMNS) + " FROM incident_changes"
)

INCIDENT_CHANGE_UPSERT_SQL = (
    "WITH latest AS (" + LATEST_INCIDENT_VERSION_SQL + "), "
    "candidates AS ("
    " SELECT 'base' AS op, 0 AS src, TIMESTAMP '0001-01-01' AS rcv, -9223372036854775808 AS cid, "
    + ", ".join(CHANGE_RECORD_COLUMNS) + " FROM latest"
    " UNION ALL SELECT op, 1, received_at, change_id, "
    + ", ".join(CHANGE_RECORD_COLUMNS) + " FROM (SELECT DISTINCT * FROM incident_changes)"
    "), ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    "coalesce(" + _DUCK_TIME.format(c="updated_on") + ", TIMESTAMP '0001-01-01') DESC, "
    "src DESC, rcv DESC, cid DESC) AS rn FROM candidates) "
    "SELECT " + ", ".join(CHANGE_RECORD_COLUMNS) + " FROM ranked WHERE rn = 1 AND op <> 'delete'"
)

LATE_CHANGE_REPORT_SQL = (
    "SELECT change_id, id, received_at, lag_days FROM (SELECT DISTINCT change_id, id, received_at, "
    "CAST(floor(date_diff('second', " + _DUCK_TIME.format(c="updated_on") + ", received_at) / 86400) AS BIGINT) AS lag_days "
    "FROM incident_changes) WHERE lag_days > 30"
)

CASE_NUMBER_CONFLICTS_SQL = (
    "SELECT case_number, list_sort(list(DISTINCT id)) AS ids, count(*) AS n_rows FROM incidents "
    "WHERE case_number IS NOT NULL GROUP BY case_number HAVING count(DISTINCT id) >= 2"
)

SOURCE_YEAR_MISMATCH_SQL = (
    "SELECT id, occurred_raw, year, parsed_year FROM (SELECT id, occurred_raw, year, "
    "CAST(year(" + _DUCK_TIME.format(c="occurred_raw") + ") AS INTEGER) AS parsed_year FROM incidents) "
    "WHERE parsed_year IS NOT NULL AND year IS DISTINCT FROM parsed_year"
)

UNKNOWN_IUCR_CODES_SQL = (
    "SELECT iucr, primary_type, count(*) AS n FROM incidents "
    "WHERE iucr NOT IN (SELECT iucr FROM iucr_codes) GROUP BY iucr, primary_type"
)

TYPE_CODE_CONSISTENCY_SQL = (
    "SELECT i.iucr, i.primary_type, c.primary_type AS listed_type, count(*) AS n "
    "FROM incidents i JOIN iucr_codes c ON i.iucr = c.iucr "
    "WHERE i.primary_type IS DISTINCT FROM c.primary_type GROUP BY 1, 2, 3"
)

LOCATION_TEXT_VARIANTS_SQL = r"""
SELECT canonical, list_sort(list(DISTINCT location_description)) AS variants, count(*) AS n
FROM (SELECT location_description,
             upper(regexp_replace(regexp_replace(location_description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS canonical
      FROM incidents WHERE location_description IS NOT NULL)
GROUP BY canonical HAVING count(DISTINCT location_description) >= 2
"""

INCIDENT_VALIDATION_SQL = (
    "SELECT id, updated_on, reasons, len(reasons) = 0 AS valid FROM (SELECT id, updated_on, list_filter(["
    "CASE WHEN " + _DUCK_TIME.format(c="occurred_raw") + " IS NULL THEN 'bad_date' END, "
    r"CASE WHEN lower(regexp_replace(arrest, '^\s+|\s+$', '', 'g')) NOT IN "
    "('true','t','yes','y','1','false','f','no','n','0') OR arrest IS NULL THEN 'bad_arrest' END, "
    r"CASE WHEN location_description IS NULL OR regexp_replace(location_description, '^\s+|\s+$', '', 'g') = '' "
    "THEN 'no_location' END, "
    "CASE WHEN iucr NOT IN (SELECT iucr FROM iucr_codes) OR iucr IS NULL THEN 'unknown_iucr' END, "
    "CASE WHEN latitude IS NULL OR longitude IS NULL OR latitude = 0 OR longitude = 0 "
    "THEN 'bad_coordinates' END], lambda x: x IS NOT NULL) AS reasons FROM incidents)"
)


def exact_duplicate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct incident row once (all 22 columns equal, NULL equal to NULL)."""
    return distinct_rows(read_incidents(spark, tables_dir))


def latest_incident_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every incident id by its update time."""
    return latest_versions(read_incidents(spark, tables_dir)).select(*INCIDENT_COLUMNS)


def near_repeat_incidents(spark: SparkSession, tables_dir: str, days: int = 30,
                          distance: float = 2640.0) -> DataFrame:
    """Incidents that follow others of their type close by and shortly before, to direct patrols.

    Looks at the latest version of each incident with a readable time and a real position.
    """
    current = _current_positions(spark, tables_dir, "occurred_raw")
    return near_repeats(current.withColumn("event_time", parse_export_time("occurred_raw")), days, distance)


def _current_positions(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """id, primary_type, x, y and ``columns`` of the latest version of each incident with a real position."""
    read = ("id", "updated_on", "primary_type", "x_coordinate", "y_coordinate") + columns
    current = latest_versions(read_incidents(spark, tables_dir, read)).select(
        "id", "primary_type", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), *columns)
    real = [(F.abs(c) > 0) & (F.abs(c) < float("inf")) for c in ("x", "y")]
    return current.where(real[0] & real[1])


def offence_hotspots(spark: SparkSession, tables_dir: str, distance: float = 1320.0, min_n: int = 5) -> DataFrame:
    """Areas of any shape in which incidents of one offence type crowd together, to direct patrols and prevention."""
    return dense_areas(_current_positions(spark, tables_dir), distance, min_n)


def change_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of the correction feed once."""
    return distinct_changes(read_changes(spark, tables_dir)).select(*CHANGE_COLUMNS)


def incident_change_upsert(spark: SparkSession, tables_dir: str, tables_base: str | None = None,
                           database: str = "incident_records") -> DataFrame:
    """Load the latest incident versions into a table and merge the correction feed into it.

    The table is ``<database>.current_incidents``; its rows after the merge are returned.
    """
    base = tables_base or job_folder(spark, "incident_change_upsert", "tables")
    latest = latest_versions(read_incidents(spark, tables_dir, CHANGE_RECORD_COLUMNS))
    replace_table(latest, database, CURRENT_TABLE, new_version(base, CURRENT_TABLE))
    return merge_into_current(spark, read_changes(spark, tables_dir), base, database)


def merge_into_current(spark: SparkSession, changes: DataFrame, tables_base: str,
                       database: str = "incident_records") -> DataFrame:
    """Merge a correction feed into the current-incident table: upserts replace, deletes remove.

    Merging the same feed again leaves the table as it is.  A deleted id is forgotten, so a
    feed must hold the delete along with any older upsert that it delivers late.
    """
    current = spark.table(f"`{database}`.`{CURRENT_TABLE}`")
    return spark.table(swap_table_rows(merge_changes(current, changes), database, CURRENT_TABLE, tables_base))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each incident with the time span in which it was current."""
    records = read_incidents(spark, tables_dir, CHANGE_RECORD_COLUMNS)
    return version_spans(records, read_changes(spark, tables_dir))


def late_change_report(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    """Changes received more than ``min_days`` whole days after their record's update time."""
    changes = distinct_changes(read_changes(spark, tables_dir, ("change_id", "id", "received_at", "updated_on")))
    updated = parse_export_time("updated_on")
    seconds = F.timestamp_diff("SECOND", updated, F.col("received_at").cast("timestamp_ntz"))
    lag = F.floor(seconds / F.lit(86400)).cast("bigint")
    return (
        changes.select("change_id", "id", "received_at", lag.alias("lag_days"))
        .where(F.col("lag_days") > min_days)
    )


def case_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case numbers used by more than one incident id."""
    return Q.case_number_conflicts(read_incidents(spark, tables_dir, ("case_number", "id")))


def location_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location descriptions that differ only in case or white space, grouped."""
    return Q.location_text_variants(read_incidents(spark, tables_dir, ("location_description",)))


def source_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose exported year differs from the year of their event time text."""
    return Q.source_year_mismatch(read_incidents(spark, tables_dir, ("id", "occurred_raw", "year")))


def unknown_iucr_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence codes used by incidents but missing from the code list."""
    return Q.unknown_codes(read_incidents(spark, tables_dir, ("iucr", "primary_type")),
                           read_iucr_codes(spark, tables_dir))


def type_code_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose type differs from the type the code list gives for their code."""
    return Q.type_code_mismatch(read_incidents(spark, tables_dir, ("iucr", "primary_type")),
                                read_iucr_codes(spark, tables_dir))


def incident_validation(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None,
                        database: str = "incident_quality") -> DataFrame:
    """Split incidents into clean and quarantined rows; one verdict row per input row.

    The checked rows are written once, to a new folder below ``output_dir``, valid and failing
    ones apart.  The catalog tables ``<database>.clean_incidents`` (valid rows) and
    ``<database>.quarantined_incidents`` (failing rows with their reasons) are then put on its
    two parts; folders of earlier runs stay.
    """
    out = (output_dir or job_folder(spark, "incident_validation")).rstrip("/")
    incidents = read_incidents(spark, tables_dir)
    checked = Q.with_validation(incidents, read_iucr_codes(spark, tables_dir))
    folder = new_version(out, "checked")
    write_parquet(checked, folder, ("valid",))
    table_on_folder(spark, f"{folder}/valid=true", database, "clean_incidents", incidents.schema)
    table_on_folder(spark, f"{folder}/valid=false", database, "quarantined_incidents", checked.drop("valid").schema)
    return spark.read.schema(checked.schema).parquet(folder).select("id", "updated_on", "reasons", "valid")


PLACE_COLUMNS = ("id", "event_time", "primary_type", "description", "block", "location_description", "arrest",
                 "latitude", "longitude")


def store_incident_places(spark: SparkSession, tables_dir: str, database: str = "incident_places",
                          tables_base: str | None = None) -> None:
    """Store the latest version of every incident for lookups by area and period."""
    current = latest_versions(read_incidents(spark, tables_dir)).withColumn("event_time", parse_export_time("occurred_raw"))
    store_places(current.select(*PLACE_COLUMNS), database, tables_base or job_folder(spark, "place_period_lookup", "tables"))


def incidents_within(spark: SparkSession, south: float, north: float, west: float, east: float, first_day: str,
                     last_day: str, database: str = "incident_places") -> DataFrame:
    """The stored incidents of an area and period, all limits included."""
    first, last = (datetime.date.fromisoformat(day) for day in (first_day, last_day))
    period = datetime.datetime.combine(first, datetime.time.min), datetime.datetime.combine(last, datetime.time.max)
    limits = {"latitude": (south, north), "longitude": (west, east),
              "event_time": tuple(F.lit(str(t)).cast("timestamp_ntz") for t in period)}
    return places_within(spark, database, limits)


def place_period_lookup(spark: SparkSession, tables_dir: str, south: float = 41.8, north: float = 41.9,
                        west: float = -87.8, east: float = -87.7, first_day: str = "2015-01-01",
                        last_day: str = "2015-12-31", database: str = "incident_places") -> DataFrame:
    """Store all current incidents, then fetch those of one area and period."""
    store_incident_places(spark, tables_dir, database)
    return incidents_within(spark, south, north, west, east, first_day, last_day, database)


def correction_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each correction did when it arrived: change_id, id, effect and the fields it changed."""
    return effects_of_changes(latest_versions(read_incidents(spark, tables_dir, CHANGE_RECORD_COLUMNS)),
                              distinct_changes(read_changes(spark, tables_dir)))
