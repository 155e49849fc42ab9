"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession


def resolve_as_of_year(spark: SparkSession, as_of_year: int | None = None) -> int:
    """The as-of year of a run: the given one, else the current year in the session zone.

    Resolved once per run, so every report of a run uses the same year.
    """
    if as_of_year is not None:
        return int(as_of_year)
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    try:
        tz = ZoneInfo(zone)
    except (KeyError, ValueError):
        tz = datetime.timezone.utc
    return datetime.datetime.now(tz).year
