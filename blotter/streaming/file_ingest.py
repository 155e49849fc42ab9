"""Incremental and streaming ingest of delivered files into a raw incident table.

Receipts are applied in batches.  The target folder holds:

* ``rows/``: parsed rows and rejects, partitioned by ``receipt`` (the delivered path and
  receipt time).  A batch only adds partitions, or rewrites the partitions of its own
  receipts, so a replayed batch leaves the same files.
* ``receipts/batch=<n>/``: the receipts batch ``n`` processed.
* ``choices/batch=<n>/``: after batch ``n``, the receipt read for every base name (the
  latest receipt of each path, the plain file winning over the archive).  The choices of
  a batch are written last; a batch counts as done once they are complete.

The table is the rows of the chosen receipts: earlier receipts of a path, and archives
replaced by their plain file, stay on storage but are never read.  A stop at any point
is safe: the next run resumes after the last complete batch and redoes the interrupted
one, rewriting the same partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from blotter.sinks.folders import is_complete, remove_own_folder, staged, write_parquet
from blotter.sources.delivered import (
    INGEST_COLUMNS,
    PARSED_SCHEMA,
    base_name,
    incident_rows,
    is_archive,
    parse_files,
    rejects,
)

BATCH_BYTES = 16 << 30


def receipt_key(path: str = "path", received_at: str = "received_at"):
    """Text key of one receipt: its path and receipt time."""
    return F.concat_ws("@", F.col(path), F.col(received_at).cast("string"))


def _batches_done(spark: SparkSession, target: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{target}/choices")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and is_complete(spark, status.getPath().toString()):
            done.append(int(name[len("batch="):]))
    return sorted(done)


def last_batch(spark: SparkSession, target: str) -> int | None:
    done = _batches_done(spark, target)
    return done[-1] if done else None


def choices(spark: SparkSession, target: str) -> DataFrame | None:
    """The receipt read for every base name after the last complete batch."""
    last = last_batch(spark, target)
    if last is None:
        return None
    return spark.read.parquet(f"{target}/choices/batch={last}")


def processed_receipts(spark: SparkSession, target: str) -> DataFrame | None:
    """(path, received_at) of every receipt of the complete batches."""
    done = _batches_done(spark, target)
    if not done:
        return None
    return spark.read.parquet(*[f"{target}/receipts/batch={b}" for b in done])


def apply_receipts(files: DataFrame, target: str, batch_id: int) -> None:
    """Apply one batch of receipts (path, received_at, size_bytes, content) to the target."""
    spark = files.sparkSession
    target = target.rstrip("/")
    earlier = choices(spark, target)
    meta = files.select("path", "received_at").withColumn("base", base_name("path"))
    candidates = meta if earlier is None else earlier.select("path", "received_at", "base").unionByName(meta)
    order = F.struct((~is_archive("path")).alias("plain"), F.col("received_at"), F.col("path"))
    chosen = (
        candidates.groupBy("base")
        .agg(F.max_by(F.struct("path", "received_at"), order).alias("w"))
        .select("base", "w.path", "w.received_at")
    )
    chosen_dir = f"{target}/_chosen/batch={batch_id}"
    write_parquet(chosen, chosen_dir)
    chosen = spark.read.parquet(chosen_dir)

    # One row per base name: broadcast both lookups of it when it is small.
    small = chosen.count() <= BROADCAST_ROW_LIMIT

    def lookup(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    new_files = files.join(lookup(chosen.select("path", "received_at", "base")),
                           ["path", "received_at"], "inner")
    # Rows carry their base name and rejects their delivered path; both lead back to the
    # base, and each base has one chosen receipt.
    receipts = chosen.select("base", receipt_key().alias("receipt"))
    parsed = (
        parse_files(new_files)
        .withColumn("base", base_name("path"))
        .join(lookup(receipts), "base", "inner")
        .drop("base")
    )
    (
        parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("receipt").parquet(f"{target}/rows")
    )
    write_parquet(files.select("path", "received_at"), f"{target}/receipts/batch={batch_id}")
    write_parquet(chosen, f"{target}/choices/batch={batch_id}")


def _parsed_rows(spark: SparkSession, target: str) -> DataFrame:
    current = choices(spark, target)
    if current is None:
        return spark.createDataFrame([], PARSED_SCHEMA + ", receipt string")
    keys = current.select(receipt_key().alias("receipt"))
    parsed = spark.read.parquet(f"{target}/rows")
    return parsed.join(broadcast_if_small(keys), "receipt", "left_semi")


def ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    """The target table: rows of the chosen receipt of every base name."""
    return incident_rows(_parsed_rows(spark, target)).select(*INGEST_COLUMNS)


def ingested_rejects(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines and files of the chosen receipts."""
    return rejects(_parsed_rows(spark, target))


def ingest_in_batches(files: DataFrame, target: str, batch_size: int | None = None,
                      max_batches: int | None = None, batch_bytes: int = BATCH_BYTES) -> int:
    """Apply the receipts not yet processed, oldest first, in batches of about ``batch_bytes``.

    With ``batch_size`` a batch has that many files instead.  Returns the number of batches
    applied.  ``max_batches`` stops early (a later call resumes where this one stopped).

    Several batches are first written apart in one pass, so each then reads its own files only.
    """
    spark = files.sparkSession
    target = target.rstrip("/")
    pending = files.groupBy("path", "received_at").agg(F.max("size_bytes").alias("size_bytes"))
    done = processed_receipts(spark, target)
    if done is not None:
        pending = pending.join(done, ["path", "received_at"], "left_anti")
    # One short row per file.
    before = Window.orderBy("received_at", "path").rowsBetween(Window.unboundedPreceding, -1)
    size, limit = (F.lit(1), batch_size) if batch_size else (F.col("size_bytes"), batch_bytes)
    number = F.floor(F.coalesce(F.sum(size).over(before), F.lit(0)) / limit)
    numbered = staged(pending.select("path", "received_at", number.alias("number")), "pending_receipts")
    numbers = [r.number for r in numbered.select("number").distinct().orderBy("number").collect()][:max_batches]
    if not numbers:
        return 0

    batches = files.join(broadcast_if_small(numbered.where(F.col("number") <= numbers[-1])), ["path", "received_at"])
    last = last_batch(spark, target)
    first = 0 if last is None else last + 1
    if len(numbers) == 1:
        apply_receipts(batches.select(*files.columns), target, first)
        return 1
    folder = f"{target}/_pending/{uuid.uuid4().hex}"
    write_parquet(batches, folder, ("number",))
    try:
        for batch_id, n in enumerate(numbers, first):
            apply_receipts(spark.read.schema(files.schema).parquet(f"{folder}/number={n}"), target, batch_id)
    finally:
        remove_own_folder(spark, folder)
    return len(numbers)


def file_ingest_stream(landed: DataFrame, target: str, checkpoint_dir: str,
                       available_now: bool = True):
    """Start applying a stream of landed files (path, received_at, content) to the target.

    ``foreachBatch`` applies each micro-batch as one batch of receipts under Spark's batch
    id; the checkpoint records which landed files were taken, so a restart neither
    repeats nor skips files, and a replayed micro-batch rewrites its own partitions.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_receipts(batch, target, batch_id)

    writer = landed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

