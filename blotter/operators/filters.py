"""Row filters of the reports: year windows and clock-hour bands.

All are plain predicates on enriched columns; a NULL year or hour never passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_trailing_years(as_of_year: int, span: int, col: str = "year") -> Column:
    """``as_of_year - span <= year <= as_of_year`` (both ends included)."""
    return F.col(col).between(as_of_year - span, as_of_year)


def in_year_range(first: int, last: int, col: str = "year") -> Column:
    return F.col(col).between(first, last)


def in_hour_band(first: int, last: int, col: str = "hour") -> Column:
    """Hour band that may wrap midnight: first..last, or hour >= first OR hour <= last."""
    for h in (first, last):
        if not 0 <= h <= 23:
            raise ValueError(f"band hours must lie in 0..23, got {h}")
    h = F.col(col)
    if first <= last:
        return h.between(first, last)
    return (h >= first) | (h <= last)


def trailing_years(df: DataFrame, as_of_year: int, span: int) -> DataFrame:
    """Rows whose year lies in the trailing window of ``as_of_year``."""
    return df.where(in_trailing_years(as_of_year, span))
