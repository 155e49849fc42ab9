"""Streaming and incremental jobs: final results equal the batch jobs, across restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.plans import ingest_jobs as I
from blotter.plans import record_jobs as RJ
from blotter.plans import report_jobs as J
from blotter.plans import stream_jobs as SJ
from blotter.streaming import changes as C
from blotter.streaming import counts as S
from blotter.streaming import file_ingest as FI
from blotter.streaming.sources import parquet_stream, run_to_end
from helpers import rows_of_spark


def split_table(src: str, folder: str, parts: int, order_by: str | None = None):
    """Write the rows of a Parquet table as ``parts`` files, landing one after another."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by(order_by)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def land(names, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for name in names[:upto]:
        target = os.path.join(landing, os.path.basename(name))
        if not os.path.exists(target):
            os.link(name, target)


def test_registered_streams_equal_batch(spark, sf_small):
    assert rows_of_spark(SJ.streaming_yearly_counts(spark, sf_small)) == rows_of_spark(J.yearly_counts(spark, sf_small))
    assert rows_of_spark(SJ.streaming_top_theft_locations(spark, sf_small, 2020)) == rows_of_spark(J.top_theft_locations(spark, sf_small, 2020))
    assert rows_of_spark(SJ.streaming_change_dedup(spark, sf_small)) == rows_of_spark(RJ.change_feed_dedup(spark, sf_small))
    assert rows_of_spark(SJ.streaming_change_upsert(spark, sf_small)) == rows_of_spark(RJ.incident_change_upsert(spark, sf_small))
    assert rows_of_spark(SJ.streaming_file_ingest(spark, sf_small)) == rows_of_spark(I.zip_incident_ingest(spark, sf_small))
    assert rows_of_spark(SJ.incremental_file_ingest(spark, sf_small)) == rows_of_spark(I.zip_incident_ingest(spark, sf_small))
    daily = SJ.streaming_daily_counts_watermark(spark, sf_small)
    assert daily.agg(F.sum("n")).first()[0] == J.incident_enrichment(spark, sf_small).where("event_date IS NOT NULL").count()


def test_counts_across_batches_and_restart(spark, sf_mid, scratch):
    names = split_table(f"{sf_mid}/incidents.parquet", f"{scratch}/parts", 4)
    landing = f"{scratch}/landing"
    for upto in (2, 4):
        land(names, landing, upto)
        stream = parquet_stream(spark, landing, max_files_per_trigger=1)
        out = S.run_and_read(S.yearly_counts_stream(stream, f"{scratch}/out", f"{scratch}/cp"), spark, f"{scratch}/out")
    assert rows_of_spark(out) == rows_of_spark(J.yearly_counts(spark, sf_mid))


def test_change_upsert_across_batches_and_restart(spark, sf_mid, scratch):
    from blotter.operators.versions import latest_versions
    from blotter.sources.tables import read_incidents
    names = split_table(f"{sf_mid}/incident_changes.parquet", f"{scratch}/parts", 5, "received_at")
    landing = f"{scratch}/landing"
    base = latest_versions(read_incidents(spark, sf_mid))
    for upto in (3, 5):
        land(names, landing, upto)
        stream = parquet_stream(spark, landing, max_files_per_trigger=1)
        run_to_end(C.change_upsert_stream(stream, base, f"{scratch}/state", f"{scratch}/cp"))
    merged = C.current_table(spark, f"{scratch}/state", base)
    assert rows_of_spark(merged) == rows_of_spark(RJ.incident_change_upsert(spark, sf_mid))
    stream = parquet_stream(spark, landing, max_files_per_trigger=1)
    run_to_end(C.change_dedup_stream(stream, f"{scratch}/dedup", f"{scratch}/cp2"))
    assert rows_of_spark(spark.read.parquet(f"{scratch}/dedup")) == rows_of_spark(RJ.change_feed_dedup(spark, sf_mid))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_incremental_ingest_resumes(spark, data_root, which, scratch, monkeypatch):
    tables = os.path.join(data_root, which)
    files = spark.read.parquet(f"{tables}/incident_files.parquet")
    assert FI.ingest_in_batches(files, scratch, batch_size=3, max_batches=2) == 2
    # A stop inside the third batch: its rows and receipts are written, its choices not.
    real_write = FI.write_parquet

    def stop_at_choices(df, folder, *args):
        if "/choices/" in folder:
            raise KeyboardInterrupt("stopped")
        return real_write(df, folder, *args)

    monkeypatch.setattr(FI, "write_parquet", stop_at_choices)
    with pytest.raises(KeyboardInterrupt):
        FI.ingest_in_batches(files, scratch, batch_size=3)
    monkeypatch.setattr(FI, "write_parquet", real_write)
    assert FI.last_batch(spark, scratch) == 1
    FI.ingest_in_batches(files, scratch, batch_size=3)
    want = rows_of_spark(I.zip_incident_ingest(spark, tables))
    assert rows_of_spark(FI.ingested_rows(spark, scratch)) == want
    assert FI.ingest_in_batches(files, scratch, batch_size=3) == 0


def test_file_stream_in_receipt_order(spark, sf_mid, scratch):
    names = split_table(f"{sf_mid}/incident_files.parquet", f"{scratch}/parts", 6, "received_at")
    landing = f"{scratch}/landing"
    for upto in (3, 6):
        land(names, landing, upto)
        stream = parquet_stream(spark, landing, max_files_per_trigger=1)
        run_to_end(FI.file_ingest_stream(stream, f"{scratch}/target", f"{scratch}/cp"))
    assert rows_of_spark(FI.ingested_rows(spark, f"{scratch}/target")) == rows_of_spark(I.zip_incident_ingest(spark, sf_mid))


def test_watermark_drops_late_days(spark, scratch):
    import pandas as pd
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cols = ["id", "occurred_raw", "primary_type", "location_description", "arrest"]
    # Invented records: the second file holds one day far behind the first file's latest.
    pd.DataFrame([[1, "06/01/2015 10:00:00 AM", "THEFT", "X", "true"]], columns=cols).to_parquet(f"{landing}/a.parquet")
    stream = parquet_stream(spark, landing, max_files_per_trigger=1)
    run_to_end(S.daily_counts_watermark_stream(stream, f"{scratch}/out", f"{scratch}/cp", "10 days"))
    pd.DataFrame([[2, "01/01/2015 10:00:00 AM", "THEFT", "X", "true"],
                  [3, "05/30/2015 10:00:00 AM", "THEFT", "X", "true"]], columns=cols).to_parquet(f"{landing}/b.parquet")
    stream = parquet_stream(spark, landing, max_files_per_trigger=1)
    run_to_end(S.daily_counts_watermark_stream(stream, f"{scratch}/out", f"{scratch}/cp", "10 days"))
    got = {str(r.day): r.n for r in S.daily_counts(spark, f"{scratch}/out").collect()}
    assert got == {"2018-05-31": 1, "2018-05-29": 1}


def test_daily_counts_across_batches_without_late_rows(spark, sf_mid, scratch):
    names = split_table(f"{sf_mid}/incidents.parquet", f"{scratch}/parts", 4)
    landing = f"{scratch}/landing"
    for upto in (2, 4):
        land(names, landing, upto)
        stream = parquet_stream(spark, landing, max_files_per_trigger=1)
        run_to_end(S.daily_counts_watermark_stream(stream, f"{scratch}/out", f"{scratch}/cp", "100000 days"))
    want = (J.incident_enrichment(spark, sf_mid).where("event_date IS NOT NULL")
            .groupBy(F.col("event_date").alias("day"), "primary_type").count())
    assert rows_of_spark(S.daily_counts(spark, f"{scratch}/out")) == rows_of_spark(want)


def test_stream_of_landed_files(spark, sf_mid, scratch):
    from collections import Counter

    from blotter.streaming.sources import landed_file_stream

    latest = {}
    for r in pq.read_table(f"{sf_mid}/incident_files.parquet").to_pylist():
        if r["path"] not in latest or r["received_at"] > latest[r["path"]]["received_at"]:
            latest[r["path"]] = r
    ordered = sorted(latest.values(), key=lambda r: r["received_at"])
    landing = f"{scratch}/landing"
    for upto in (5, len(ordered)):
        for r in ordered[:upto]:
            target = os.path.join(landing, r["path"])
            if not os.path.exists(target):
                os.makedirs(os.path.dirname(target), exist_ok=True)
                with open(target, "wb") as fh:
                    fh.write(r["content"])
        stream = landed_file_stream(spark, landing, max_files_per_trigger=2)
        run_to_end(FI.file_ingest_stream(stream, f"{scratch}/target", f"{scratch}/cp"))
    got = Counter()
    for row, n in rows_of_spark(FI.ingested_rows(spark, f"{scratch}/target")).items():
        got[(row[0].split("/landing/", 1)[1],) + row[1:]] += n
    assert got == rows_of_spark(I.zip_incident_ingest(spark, sf_mid))


def test_dedup_with_a_redelivery_bound(spark, sf_mid, scratch):
    names = split_table(f"{sf_mid}/incident_changes.parquet", f"{scratch}/parts", 3, "received_at")
    land(names, f"{scratch}/landing", 3)
    stream = parquet_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    run_to_end(C.change_dedup_stream(stream, f"{scratch}/out", f"{scratch}/cp",
                                     redelivery_within="100000 days"))
    assert rows_of_spark(spark.read.parquet(f"{scratch}/out")) == rows_of_spark(RJ.change_feed_dedup(spark, sf_mid))
