"""Grouped counts, ranks and top-k, over plain rows or over pre-aggregated counts.

Each function takes an optional ``weight`` column.  Without it every row counts once;
with it the rows are partial counts (as in a summary table) and are summed.  Both forms
give the same result, so a report can run over the raw rows or over a summary built in one
pass over the input.

Counts are hash aggregates with a partial (map-side) step, so a hot key such as one
location holding a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tally(weight: str | None = None) -> Column:
    """Row count, or the sum of ``weight`` for pre-aggregated rows (BIGINT either way)."""
    if weight is None:
        return F.count(F.lit(1))
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")


def count_by(df: DataFrame, *keys: str, weight: str | None = None, name: str = "n") -> DataFrame:
    """One row per distinct key combination (NULL is a group) with its row count."""
    return df.groupBy(*keys).agg(tally(weight).alias(name))


def ranked(
    counts: DataFrame,
    k: int,
    n_col: str = "n",
    partition_by: tuple[str, ...] = (),
    name: str = "rank",
) -> DataFrame:
    """Keep groups whose rank (1 + groups with a strictly larger count) is at most ``k``.

    Ties share a rank, so more than ``k`` rows can survive.  Spark plans the filter on the
    rank as a partial ``WindowGroupLimit`` in every task before the window's exchange, so
    only about ``k`` rows per task and partition key are shuffled.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(n_col).desc())
    return (
        counts.withColumn(name, F.rank().over(w).cast("int"))
        .where(F.col(name) <= k)
    )


def top_by_limit(counts: DataFrame, k: int, key: str, n_col: str = "n") -> DataFrame:
    """The ``k`` groups with the largest counts; ties at the cut go by key, NULL last.

    Planned as ``TakeOrderedAndProject``: a top-k in every task, then one merge.
    """
    return counts.orderBy(F.col(n_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def groups_with_count(df: DataFrame, key: str, c: int, weight: str | None = None) -> DataFrame:
    """Values of ``key`` whose group has exactly ``c`` rows; only the key is returned."""
    if c < 1:
        raise ValueError("the count must be at least 1")
    return count_by(df, key, weight=weight).where(F.col("n") == c).select(key)
