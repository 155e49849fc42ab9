"""Enrichment: raw incident records -> rows with a parsed, shifted event date.

Every report works on enriched rows.  The enrichment keeps every input row (repeats and
old versions included), passes the category columns through untouched and adds:

* ``event_date``: the calendar date of the parsed ``occurred_raw`` plus 1,095 days;
* ``year`` and ``month`` of ``event_date``;
* ``hour``: in ``"compat"`` mode the hour of the shifted *date*, which is always 0 for a
  dated row (the behaviour the published reports were built on); in ``"clock"`` mode the
  true hour of day of the parsed wall-clock time.

``event_date``, ``year``, ``month`` and ``hour`` are NULL together.  The parse runs once
per row: it is computed in an inner projection, and Catalyst does not collapse a
projection that would copy a non-trivial expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.flags import parse_flag
from blotter.functions.timeparse import DEFAULT_SHIFT_DAYS, parse_export_time, shifted_date

HOUR_MODES = ("compat", "clock")

ENRICHED_COLUMNS = ("id", "primary_type", "location", "arrest", "event_date", "year", "month", "hour")


def enrich(
    raw: DataFrame,
    hour_mode: str = "compat",
    shift_days: int = DEFAULT_SHIFT_DAYS,
    keep: tuple[str, ...] = (),
    bad_dates: str = "null",
) -> DataFrame:
    """Enriched rows of raw incident records.

    ``raw`` needs ``id``, ``occurred_raw``, ``primary_type``, ``location_description`` and
    ``arrest`` (text as exported).  ``keep`` names further raw columns to carry along
    unchanged after the standard ones (for example ``district``).  ``bad_dates="raise"``
    fails the job on the first non-NULL ``occurred_raw`` that does not parse, instead of
    giving the row NULL dates.
    """
    if hour_mode not in HOUR_MODES:
        raise ValueError(f"hour_mode must be one of {HOUR_MODES}, got {hour_mode!r}")
    if bad_dates not in ("null", "raise"):
        raise ValueError(f"bad_dates must be 'null' or 'raise', got {bad_dates!r}")
    event_time = parse_export_time("occurred_raw")
    if bad_dates == "raise":
        text = F.col("occurred_raw")
        event_time = F.when(
            event_time.isNull() & text.isNotNull(),
            F.raise_error(F.concat(F.lit("unparseable event time: "), text)).cast("timestamp_ntz"),
        ).otherwise(event_time)
    parsed = raw.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("primary_type"),
        F.col("location_description").alias("location"),
        parse_flag("arrest").alias("arrest"),
        event_time.alias("_event_time"),
        *keep,
    )
    dated = parsed.withColumn("event_date", shifted_date("_event_time", shift_days))
    return dated.select(
        "id", "primary_type", "location", "arrest", "event_date",
        F.year("event_date").alias("year"),
        F.month("event_date").alias("month"),
        _hour(hour_mode).alias("hour"),
        *keep,
    )


def _hour(hour_mode: str) -> Column:
    if hour_mode == "clock":
        return F.hour("_event_time")
    # The hour of a DATE value is midnight: 0 when dated, NULL otherwise.
    return F.when(F.col("event_date").isNotNull(), F.lit(0))


def event_times(raw: DataFrame, shift_days: int = DEFAULT_SHIFT_DAYS) -> DataFrame:
    """id, occurred_raw as given, the parsed wall-clock time and the shifted date."""
    parsed = raw.select(
        F.col("id").cast("bigint").alias("id"),
        "occurred_raw",
        parse_export_time("occurred_raw").alias("event_time"),
    )
    return parsed.withColumn("event_date", shifted_date("event_time", shift_days))
