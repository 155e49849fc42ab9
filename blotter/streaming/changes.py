"""The correction feed as a stream: repeated deliveries removed, changes merged.

``change_dedup_stream`` keeps every ``change_id`` seen in the state store, so a repeated
delivery is dropped however late it comes, and appends first deliveries to a Parquet
folder through the exactly-once file sink.

``change_upsert_stream`` merges each micro-batch into the current incident table.  The
merge state holds one row per id with its winning candidate, deletes included (a delete
must keep beating older upserts that arrive later), as Parquet partitioned into buckets
by a hash of the id.  The first micro-batch is merged with the records the table starts
from, in the same write.  A later one reads only the buckets its changes fall in, merges,
stages the new buckets, and swaps them in with a dynamic partition overwrite, so the
rewrite grows with the buckets touched rather than with the whole table.  The merge picks
a maximum, so applying a change twice gives the same state: a micro-batch replayed after
a failure, even one that had swapped in some of its buckets, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import (
    change_candidates,
    receipt_type,
    record_candidates,
    resolve,
    winners,
)
from blotter.sinks.folders import is_complete, remove_own_folder, write_parquet
from blotter.sources.tables import CHANGE_COLUMNS, CHANGE_RECORD_COLUMNS


def change_dedup_stream(changes: DataFrame, output_dir: str, checkpoint_dir: str,
                        available_now: bool = True, redelivery_within: str | None = None):
    """Start the stream of first deliveries of each change, appended to ``output_dir``.

    By default every change id ever seen stays in the state, so a repeat is dropped
    however late it comes.  When repeats are known to arrive within a bound (for example
    ``"7 days"`` of receipt time), ``redelivery_within`` keeps ids only that long, which
    bounds the state.
    """
    rows = changes.select(*CHANGE_COLUMNS)
    if redelivery_within:
        timed = rows.withColumn("_received", F.col("received_at").cast("timestamp"))
        firsts = (
            timed.withWatermark("_received", redelivery_within)
            .dropDuplicatesWithinWatermark(["change_id"])
            .drop("_received")
        )
    else:
        firsts = rows.dropDuplicates(["change_id"])
    writer = (
        firsts.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


STATE_BUCKETS = 64


def _spread(df: DataFrame, buckets: int) -> DataFrame:
    """``df`` with its bucket, each bucket dealt to as many tasks as the session's shuffles allow."""
    slices = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    part = F.pmod(F.xxhash64(F.col("id"), F.lit(1)), F.lit(slices))
    return df.withColumn("bucket", _bucket(buckets)).repartition("bucket", part)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, folder: str) -> None:
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket").parquet(folder)
    )


def change_upsert_stream(changes: DataFrame, base: DataFrame, state_dir: str,
                         checkpoint_dir: str, buckets: int = STATE_BUCKETS,
                         available_now: bool = True):
    """Start merging the change stream into the table that starts as ``base``.

    The number of buckets is fixed when the table is first written and kept with it; a
    restart with another ``buckets`` goes on with the first one.
    """
    state_dir = state_dir.rstrip("/")
    table, marker, asked = f"{state_dir}/table", f"{state_dir}/initialized", buckets

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = change_candidates(batch)
        if not is_complete(spark, marker):
            # The first micro-batch is merged as the table is written, not into the written table.
            start = record_candidates(base.select(*CHANGE_RECORD_COLUMNS), receipt_type(batch))
            write_parquet(_spread(winners(start.unionByName(candidates)), asked), table, ("bucket",))
            write_parquet(spark.range(1).select(F.lit(asked).alias("buckets")), marker)
            return
        buckets = spark.read.parquet(marker).first()["buckets"]
        scratch = f"{state_dir}/_batches/batch={batch_id}"
        staged_candidates = f"{scratch}/candidates"
        write_parquet(candidates, staged_candidates)
        candidates = spark.read.parquet(staged_candidates)
        touched = [r.bucket for r in candidates.select(_bucket(buckets).alias("bucket")).distinct().collect()]
        if not touched:
            remove_own_folder(spark, scratch)
            return
        current = spark.read.parquet(table).where(F.col("bucket").isin(touched))
        merged = winners(current.drop("bucket").unionByName(candidates))
        staged = f"{scratch}/buckets"
        write_parquet(_spread(merged, buckets), staged, ("bucket",))
        _write_buckets(spark.read.parquet(staged), table)
        remove_own_folder(spark, scratch)

    writer = (
        changes.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, state_dir: str, base: DataFrame) -> DataFrame:
    """The incident table of the merge state (``base`` before the first micro-batch)."""
    state_dir = state_dir.rstrip("/")
    if is_complete(spark, f"{state_dir}/initialized"):
        return resolve(spark.read.parquet(f"{state_dir}/table").drop("bucket"))
    return resolve(winners(record_candidates(base.select(*CHANGE_RECORD_COLUMNS))))
