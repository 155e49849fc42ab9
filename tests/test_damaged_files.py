"""Delivered files with long fields, bad bytes and damage keep every good row."""

import datetime
import io
import zipfile

import pytest

from blotter.sources.delivered import STANDARD_HEADER, ingest

SCHEMA = "path string, received_at timestamp_ntz, size_bytes bigint, content binary"
NOW = datetime.datetime(2024, 1, 1)


def line(i, block="1 MAIN ST"):
    values = {"ID": str(i), "Block": f'"{block}"', "Primary Type": "THEFT", "Year": "2015"}
    return ",".join(values.get(h, "") for h in STANDARD_HEADER).encode() + b"\n"


def read(spark, scratch, *files):
    table = spark.createDataFrame([(path, NOW, len(data), data) for path, data in files], SCHEMA)
    rows, rejects = ingest(table, scratch)
    return sorted(r.id for r in rows.select("id").collect()), rejects.collect()


def archive(data):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("b.csv", data)
    return out.getvalue()


HEADER = ",".join(STANDARD_HEADER).encode() + b"\n"


def test_a_field_longer_than_a_block_keeps_all_rows(spark, scratch):
    body = b"".join(line(i, "x\n" * 2_500_000 if i == 300 else "y") for i in range(600))
    ids, rejects = read(spark, scratch, ("d/a.csv", HEADER + body))
    assert ids == list(range(600)) and not rejects


@pytest.mark.parametrize("bad", [3, 59_990])
def test_a_bad_byte_costs_one_line(spark, scratch, bad):
    # The 0xFF byte is put in on purpose; it is never valid UTF-8.
    lines = [line(i, "z" * 60) for i in range(60_000)]
    lines[bad] = lines[bad].replace(b"THEFT", b"TH\xffFT")
    lines[10] = b"1,2,3\n"
    ids, rejects = read(spark, scratch, ("d/a.csv", HEADER + b"".join(lines)))
    assert ids == [i for i in range(60_000) if i not in (bad, 10)]
    assert sorted(r.line for r in rejects) == sorted([bad + 2, 12])


def test_a_damaged_archive_is_rejected_whole(spark, scratch):
    # The archive is damaged on purpose in the middle of its data.
    data = bytearray(archive(HEADER + b"".join(line(i, str(i * 7919)) for i in range(50_000))))
    data[len(data) // 2] ^= 0xFF
    ids, rejects = read(spark, scratch, ("d/b.csv.zip", bytes(data)), ("d/a.csv", HEADER + line(7)))
    assert ids == [7] and [r.path for r in rejects] == ["d/b.csv.zip"]


def test_only_a_repeated_required_column_rejects_a_file(spark, scratch):
    spare = HEADER.replace(b"Ward", b"Beat")
    needed = HEADER.replace(b"Ward", b"ID")
    ids, rejects = read(spark, scratch, ("d/a.csv", spare + line(1)), ("d/b.csv", needed + line(2)))
    assert ids == [1] and len(rejects) == 1
