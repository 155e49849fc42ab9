"""Jobs that follow offence types over time: stored daily summaries, and weeks with far more than usual."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators.versions import latest_versions
from blotter.sinks.folders import job_folder, write_parquet
from blotter.sources.tables import read_incidents

# Sketch sizes: about 0.8% error for distinct counts, 0.5% of the places for quantiles.
_DISTINCT_BITS = 14
_QUANTILE_SIZE = 800
_MONTHS = 12


def daily_spread(incidents: DataFrame) -> DataFrame:
    """One row per offence type and day: n, and sketches of the street blocks and of the delays until the last update.

    Sketches of any days can be merged, so a span of days never needs the incidents again.
    Rows whose event time does not parse are left out; a delay is in whole days, rounded down.
    """
    rows = incidents.select(
        "primary_type", "block", parse_export_time("occurred_raw").alias("event_time"),
        parse_export_time("updated_on").alias("updated")).where("event_time IS NOT NULL")
    delay = F.floor(F.timestamp_diff("SECOND", F.col("event_time"), F.col("updated")) / 86_400)
    return rows.groupBy("primary_type", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("block", _DISTINCT_BITS).alias("blocks"),
        F.count("updated").alias("n_delays"), F.kll_sketch_agg_bigint(delay, _QUANTILE_SIZE).alias("delays"))


def _merged(summaries: DataFrame, *groups: str | Column) -> DataFrame:
    return summaries.groupBy(*groups).agg(
        F.sum("n").alias("n"), F.hll_union_agg("blocks").alias("blocks"),
        F.sum("n_delays").alias("n_delays"), F.kll_merge_agg_bigint("delays").alias("delays"))


def _figures(merged: DataFrame, *columns: str) -> DataFrame:
    p90 = F.when(F.col("n_delays") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(0.9)))
    return merged.select(*columns, "n", F.hll_sketch_estimate("blocks").cast("double").alias("approx_blocks"), p90.alias("delay_p90"))


def spread_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per offence type: n, approx_blocks and delay_p90 of the days from first to last, from their summaries alone."""
    days = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return _figures(_merged(days, "primary_type"), "primary_type")


def offence_spread_trend(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """On how many street blocks each offence type occurs and how long its records stay open, over trailing years.

    One row per type and month with incidents; its figures cover the twelve months that end
    with it.  The daily summaries stay in ``summary_dir`` for other spans.
    """
    folder = summary_dir or job_folder(spark, "offence_spread_trend", uuid.uuid4().hex)
    write_parquet(daily_spread(read_incidents(spark, tables_dir, ("primary_type", "block", "occurred_raw", "updated_on"))), folder)
    own_month = F.trunc("day", "month").alias("own_month")
    months = _merged(spark.read.parquet(folder), "primary_type", own_month)
    ahead = months.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(_MONTHS - 1))))
    ahead = ahead.withColumn("month", F.add_months("own_month", F.col("ahead")))
    has_own = ahead.where("ahead = 0").select("primary_type", "month")
    return _figures(_merged(ahead.join(has_own, ["primary_type", "month"]), "primary_type", "month"), "primary_type", "month")


def weekly_surges(spark: SparkSession, tables_dir: str, min_n: int = 3, weeks: int = 52) -> DataFrame:
    """Weeks in which an offence type was far more frequent in a district than in the year before.

    ``expected`` is the mean over the ``weeks`` before; n must exceed it by three times its
    square root.  Weeks start on Monday and are judged once that many lie behind the first incident.
    """
    columns = ("id", "updated_on", "occurred_raw", "district", "primary_type")
    event_time = parse_export_time("occurred_raw")
    current = latest_versions(read_incidents(spark, tables_dir, columns)).withColumn("event_time", event_time)
    week = F.to_date(F.date_trunc("week", "event_time")).alias("week")
    counts = current.where("event_time IS NOT NULL").groupBy("district", "primary_type", week).agg(F.count(F.lit(1)).alias("n"))
    number = F.floor(F.datediff("week", F.lit("1970-01-05").cast("date")) / 7)
    before = Window.partitionBy("district", "primary_type").orderBy("number").rangeBetween(-weeks, -1)
    expected = F.coalesce(F.sum("n").over(before), F.lit(0)) / F.lit(float(weeks))
    # The first week is a single row.
    first = F.broadcast(counts.agg(F.min("week").alias("first_week")))
    return (
        counts.withColumn("number", number).withColumn("expected", expected).crossJoin(first)
        .where((F.col("n") >= min_n) & (F.col("n") > F.col("expected") + 3 * F.sqrt("expected"))
               & (F.datediff("week", "first_week") >= 7 * weeks))
        .select("district", "primary_type", "week", "n", "expected")
    )
