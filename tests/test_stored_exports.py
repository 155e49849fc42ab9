"""Export files read by path: many blocks, archives, quoted line breaks and damage."""

import io
import os
import random
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.plans import ingest_jobs
from blotter.sources import csv_records
from blotter.sources.delivered import STANDARD_HEADER
from blotter.sources.stored_exports import parse_stored

HEADER = ",".join(STANDARD_HEADER).encode() + b"\n"


def line(i, block="1 MAIN ST", **more):
    values = {"ID": str(i), "Block": block, "Date": "06/01/2015 10:00:00 PM", "Primary Type": "THEFT", "Year": "2015"} | more
    return ",".join(values.get(h, "") for h in STANDARD_HEADER).encode() + b"\n"


def with_line_breaks(count):
    """Made-up rows of which many hold quoted text with line breaks, commas and doubled quotes."""
    draw = random.Random(6)
    texts = ["1 MAIN ST", '"a\nb"', '"x, ""y""\n,""\n\nz"', '5" pipe', '""', '"\n"', '"é\r\n,"""']
    return [line(i, draw.choice(texts)) for i in range(count)]


def stored(folder, name, data):
    with open(os.path.join(folder, name), "wb") as out:
        out.write(data)
    return os.path.join(folder, name)


def zipped(name, data):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, data)
    return out.getvalue()


def found(df):
    return Counter((r.record, r.line, r.id, r.block, r.text) for r in df.collect())


@pytest.mark.parametrize("block_bytes", [150, 997, 20_000])
def test_many_blocks_give_the_rows_of_one(spark, scratch, block_bytes):
    lines = with_line_breaks(400)
    # Put in on purpose: a short row, a byte that is not UTF-8 and, at the end, no line feed.
    lines[50], lines[200] = b"1,2\n", lines[200].replace(b"THEFT", b"TH\xffFT")
    path = stored(scratch, "a.csv", HEADER + b"".join(lines)[:-1])
    one = found(parse_stored(spark, path))
    assert sum(n for row, n in one.items() if row[0] == "row") == 398
    assert found(parse_stored(spark, path, block_bytes=block_bytes)) == one


def test_the_text_of_an_archive_is_parsed_by_many_tasks(spark, scratch):
    lines = with_line_breaks(400)
    # Made up for the test: a short row, and an archive with some bytes overwritten.
    lines[50] = b"1,2\n"
    data = HEADER + b"".join(lines)
    plain = parse_stored(spark, stored(scratch, "a.csv", data))
    stored(scratch, "b.csv.zip", zipped("b.csv", data))
    rows = parse_stored(spark, f"{scratch}/b.csv", block_bytes=997)
    assert found(rows) == found(plain)
    assert rows.select(F.spark_partition_id()).distinct().count() > 10
    assert {(r.record, r.path.rsplit("/", 1)[-1]) for r in rows.collect()} == {("row", "b.csv"), ("reject", "b.csv.zip")}
    damaged = bytearray(zipped("c.csv", data))
    damaged[500:600] = bytes(100)
    stored(scratch, "c.csv.zip", damaged)
    (reject,) = parse_stored(spark, f"{scratch}/c.csv", block_bytes=997).collect()
    assert (reject.record, reject.line, reject.path.rsplit("/", 1)[-1]) == ("reject", None, "c.csv.zip")
    assert reject.reason.startswith("damaged archive")


@pytest.mark.parametrize("block_bytes", [30_000, 1 << 27])
def test_damage_costs_only_its_own_lines(spark, scratch, block_bytes):
    # Damaged on purpose: a stray quote, a quote that is never closed and a byte that is not UTF-8.
    lines = [line(i) for i in range(3000)]
    lines[11], lines[700] = line(11, '5" pipe'), line(700, '"never closed')
    lines[2500] = lines[2500].replace(b"THEFT", b"TH\xffFT")
    rows = parse_stored(spark, stored(scratch, "a.csv", HEADER + b"".join(lines)), block_bytes=block_bytes).collect()
    assert sorted(int(r.id) for r in rows if r.record == "row") == [i for i in range(3000) if i not in (700, 2500)]
    assert sorted(r.line for r in rows if r.record == "reject") == [702, 2502]


def test_good_records_survive_any_damage():
    draw = random.Random(2)
    for _ in range(300):
        rows = [b"%d,a,b\n" % i for i in range(40)]
        for i in draw.sample(range(40), 4):
            rows[i] = draw.choice([b'%d,"open,b\n', b'%d,x"y,b\n', b'%d,\xff,b\n', b'%d,"a\nb",c\n', b"%d,short\n", b'%d,"q"x,b\n']) % i
        bad = []
        batches = csv_records.good_records(io.BytesIO(b"".join(rows)), 3, lambda *r: bad.append(r))
        ids = [i for b in batches for i in b.column(0).to_pylist()]
        whole = {str(i) for i, r in enumerate(rows) if b'"open' not in r and b"\xff" not in r and b"short" not in r}
        # A quote that is never closed may take in the row whose quote closes it.
        closers = {str(i) for i, r in enumerate(rows) if b'"' in r}
        assert whole - closers <= set(ids) and len(ids) == len(set(ids))


def test_a_folder_becomes_one_typed_table(spark, scratch):
    rows = with_line_breaks(60)
    a, b = HEADER + b"".join(rows[:30]), HEADER + b"".join(rows[30:])
    stored(scratch, "a.csv", a), stored(scratch, "a.csv.zip", zipped("a.csv", HEADER + line(99)))
    stored(scratch, "b.csv.zip", zipped("b.csv", b)), stored(scratch, "_note.csv", b"not an export")
    for _ in range(2):
        table = ingest_jobs.load_stored_exports(spark, scratch, "stored_exports_test", tables_base=f"{scratch}/tables")
    assert sorted((r.file, r.id) for r in table.collect()) == [("a.csv" if i < 30 else "b.csv", i) for i in range(60)]
    assert dict(table.dtypes)["year"] == "int" and table.columns[0] == "file" and len(table.columns) == 23
    stored(scratch, "c.csv", HEADER + line("x7"))
    with pytest.raises(Exception, match="x7"):
        ingest_jobs.load_stored_exports(spark, scratch, "stored_exports_test", tables_base=f"{scratch}/tables")
    assert spark.table("stored_exports_test.incidents").count() == 60
    empty = ingest_jobs.load_stored_exports(
        spark, stored(scratch, "d.csv", HEADER), "stored_exports_test", "empty", f"{scratch}/tables")
    assert empty.count() == 0


def test_reports_from_a_path_are_equal_for_plain_file_and_archive(spark, scratch):
    data = HEADER + b"".join(with_line_breaks(200))
    plain = stored(scratch, "p.csv", data)
    stored(scratch, "q.csv.zip", zipped("q.csv", data))
    runs = [ingest_jobs.report_run_from_path(spark, path, 2018, f"{scratch}/{n}", f"path_test_{n}", f"{scratch}/t{n}").collect()
            for n, path in enumerate((plain, f"{scratch}/q.csv"))]
    assert runs[0] == runs[1]
    years = [spark.table(f"path_test_{n}.total_crimes_per_year").collect() for n in range(2)]
    assert years[0] == years[1] and sum(r.n for r in years[0]) == 200
    with pytest.raises(ValueError, match="missing columns"):
        ingest_jobs.report_run_from_path(spark, stored(scratch, "r.csv", b"ID,Date\n1,2\n"), 2018, f"{scratch}/0", "path_test_0")
    assert spark.table("path_test_0.total_crimes_per_year").collect() == years[0]
