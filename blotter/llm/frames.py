"""Helpers shared by the corpus operators: exact column choice and staged results."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sinks.folders import job_folder

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, matched by exact spelling.

    Other columns may carry any name, also one that differs only in case or that the
    operator uses for a result.
    """
    places = [df.columns.index(name) for name in names]
    return by_place(df).select(*(F.col(f"_column_{i}").alias(name) for i, name in zip(places, names)))


def by_place(df: DataFrame) -> DataFrame:
    """``df`` with its columns named ``_column_0``, ``_column_1`` and so on."""
    return df.toDF(*(f"_column_{i}" for i in range(len(df.columns))))


def staged(df: DataFrame, what: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation, and
    several steps can use the rows without computing them again.
    """
    folder = job_folder(df.sparkSession, "llm", f"{what}-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it per element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(df: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not among ``dropped``'s only column; NULL is a key too."""
    own = F.col(f"_column_{df.columns.index(key)}")
    return by_place(df).join(dropped.toDF("_dropped"), own.eqNullSafe(F.col("_dropped")), "left_anti").toDF(*df.columns)


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one within ``group``.

    Rows are ordered by ``bucket``, then ``order``.  Each bucket is summed in a task of its
    own and then shifted by the total of the buckets before it, so a group that holds most
    of the rows is still spread over many tasks.
    """
    from pyspark.sql import Window

    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_bucket_total"))
    shifts = totals.select(
        group, bucket, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_shift"))
    summed = df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(shifts, [group, bucket]).withColumn(name, F.col(name) + F.col("_shift")).drop("_shift")
