"""Reading of yes/no flags (``arrest``, ``domestic``) as the export spells them.

The export writes flags as ``true``/``false`` mostly, but also ``True``, ``FALSE``, ``Y``,
``N``, ``n/a`` or NULL.  After trimming surrounding white space and ignoring case, the
spellings below are read; anything else is unknown (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as true and as false, compared in lower case after trimming.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")
FALSE_SPELLINGS = ("false", "f", "no", "n", "0")


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_flag(text: str | Column) -> Column:
    """Boolean of a flag spelling; NULL for NULL, empty or unknown spellings."""
    c = F.col(text) if isinstance(text, str) else text
    norm = F.lower(trim_space(c))
    return (
        F.when(norm.isin(*TRUE_SPELLINGS), F.lit(True))
        .when(norm.isin(*FALSE_SPELLINGS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
