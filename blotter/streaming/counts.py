"""Streaming counts over raw incident records arriving as appended rows.

Each job enriches the stream with the same expressions as the batch jobs, keeps the
grouped counts in Spark's state store (checkpointed, so a restart resumes from the saved
progress), and publishes the current result after every micro-batch from
``foreachBatch``: small complete results replace an output folder, and the daily counts
swap in only the years a micro-batch touched.  Either way a micro-batch replayed after a
failure leaves the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import count_by, ranked
from blotter.operators.enrich import enrich
from blotter.operators.filters import in_trailing_years
from blotter.sinks.folders import path_exists, remove_own_folder, write_parquet
from blotter.streaming.sources import run_to_end

ENRICH_INPUT = ("id", "occurred_raw", "primary_type", "location_description", "arrest")


def _publish_complete(counts: DataFrame, output_dir: str, checkpoint_dir: str, finish=None,
                      available_now: bool = True):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_parquet(finish(batch) if finish else batch, output_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def yearly_counts_stream(raw: DataFrame, output_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Start the stream of incidents per shifted year; the current counts land in ``output_dir``."""
    counts = count_by(enrich(raw.select(*ENRICH_INPUT)), "year")
    return _publish_complete(counts, output_dir, checkpoint_dir, available_now=available_now)


def top_theft_locations_stream(raw: DataFrame, as_of_year: int, output_dir: str,
                               checkpoint_dir: str, available_now: bool = True):
    """Start the stream of theft counts per location in the trailing window; ranks <= 10.

    The state holds one count per location; the rank is computed on each micro-batch's
    complete result (one row per location), since ranking is not a streaming operator.
    """
    rows = enrich(raw.select(*ENRICH_INPUT)).where(
        in_trailing_years(as_of_year, 3) & (F.col("primary_type") == "THEFT"))
    counts = count_by(rows, "location")

    def finish(batch: DataFrame) -> DataFrame:
        return ranked(batch, 10).select("location", "n", "rank")

    return _publish_complete(counts, output_dir, checkpoint_dir, finish, available_now)


def daily_counts_watermark_stream(raw: DataFrame, output_dir: str, checkpoint_dir: str,
                                  delay: str = "30 days", available_now: bool = True):
    """Start the stream of incidents per type and shifted day, with a watermark.

    Records whose shifted day starts before the watermark (the latest shifted event time
    seen, minus ``delay``) are dropped as too late, and the state of closed days is
    evicted.  The published table is partitioned by year; each micro-batch's updated
    (day, type) counts replace those keys in the years they fall in: the touched years
    are merged into a scratch folder and swapped in with a dynamic partition overwrite.
    Updated counts are totals, so a replayed micro-batch leaves the same table.
    """
    rows = enrich(raw.select(*ENRICH_INPUT)).where(F.col("event_date").isNotNull())
    # Midnight of the session's zone; a time window would cut days in UTC.
    timed = rows.withColumn("event_ts", F.col("event_date").cast("timestamp"))
    counts = (
        timed.withWatermark("event_ts", delay)
        .groupBy("event_ts", "primary_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.to_date("event_ts").alias("day"), "primary_type", "n")
    )
    output_dir = output_dir.rstrip("/")
    table = f"{output_dir}/table"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scratch = f"{output_dir}/_batches/batch={batch_id}"
        write_parquet(batch.withColumn("year", F.year("day")), f"{scratch}/updates")
        updates = spark.read.parquet(f"{scratch}/updates")
        years = [r.year for r in updates.select("year").distinct().collect()]
        if years:
            merged = updates
            if path_exists(spark, table):
                current = spark.read.parquet(table).where(F.col("year").isin(years))
                kept = current.join(updates.select("day", "primary_type"), ["day", "primary_type"], "left_anti")
                merged = kept.unionByName(updates)
            write_parquet(merged.repartition("year"), f"{scratch}/years", ("year",))
            (
                spark.read.parquet(f"{scratch}/years").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(table)
            )
        remove_own_folder(spark, scratch)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_counts(spark, output_dir: str) -> DataFrame:
    """The published (day, primary_type, n) table of ``daily_counts_watermark_stream``."""
    table = f"{output_dir.rstrip('/')}/table"
    if not path_exists(spark, table):
        return spark.createDataFrame([], "day date, primary_type string, n bigint")
    return spark.read.parquet(table).select("day", "primary_type", "n")


def run_and_read(query, spark, output_dir: str) -> DataFrame:
    run_to_end(query)
    return spark.read.parquet(output_dir)
