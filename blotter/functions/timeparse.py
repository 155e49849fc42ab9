"""Parsing of the export's wall-clock time text and the date shift applied to it.

The export writes event and update times as ``MM/dd/yyyy hh:mm:ss AM`` (12-hour clock,
no zone).  The parse is built from Spark built-ins only, so it stays inside whole-stage
code generation:

* the text must match the exact form (two-digit fields, a four-digit year, upper-case
  ``AM``/``PM``), otherwise the result is NULL;
* the fields are cut out by position and assembled with ``try_make_timestamp_ntz``,
  which returns NULL for impossible dates such as February 30 or minute 61;
* the result is a ``TIMESTAMP_NTZ``: no session time zone is applied, so a wall-clock
  time inside a daylight-saving gap keeps its hour.

Nothing here raises on bad text, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's time layout, as a Spark datetime pattern (for writing text back).
EXPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# The exact text form accepted by the parser: MM/dd/yyyy hh:mm:ss followed by AM or PM
# (\z is the very end of the text; $ would also match before a final line break).
EXPORT_TIME_REGEX = r"^\d{2}/\d{2}/\d{4} \d{2}:[0-5]\d:[0-5]\d (AM|PM)\z"

# The reports move every event forward by three 365-day years (not calendar years).
DEFAULT_SHIFT_DAYS = 1095


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_time(text: str | Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of export time text, NULL when it is not of the form.

    12 AM is hour 0 and 12 PM is hour 12; an hour field of 00 or above 12 is rejected.
    """
    c = _as_col(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    clock_hour = field(12, 2)
    hour24 = F.when(
        clock_hour.between(1, 12),
        clock_hour % 12 + F.when(F.substring(c, 21, 2) == "PM", F.lit(12)).otherwise(F.lit(0)),
    )
    return F.when(
        c.rlike(EXPORT_TIME_REGEX),
        F.try_make_timestamp_ntz(
            field(7, 4), field(1, 2), field(4, 2), hour24, field(15, 2), field(18, 2)
        ),
    )


def shifted_date(event_time: str | Column, shift_days: int = DEFAULT_SHIFT_DAYS) -> Column:
    """Calendar date of ``event_time`` plus ``shift_days`` days (the time of day is dropped)."""
    day = F.to_date(_as_col(event_time))
    return F.date_add(day, shift_days) if shift_days else day


def may_shift_into_years(text: str | Column, first: int, last: int,
                         shift_days: int = DEFAULT_SHIFT_DAYS) -> Column:
    """Cheap test on the raw text's year field that keeps every row whose shifted year can
    fall in ``first..last``.

    A shift of ``shift_days`` days moves a date forward by at least ``shift_days // 366``
    and at most ``ceil(shift_days / 365)`` calendar years, so only text years from
    ``first`` minus the most to ``last`` minus the least can land in the range.  The test
    compares four characters, so the expensive parse runs only on rows that can pass; it
    never drops a row the full test keeps.
    """
    if shift_days < 0:
        return F.lit(True)
    lo = first - (-(-shift_days // 365))
    hi = last - shift_days // 366
    c = _as_col(text)
    return F.substring(c, 7, 4).between(f"{max(lo, 0):04d}", f"{max(hi, 0):04d}")
