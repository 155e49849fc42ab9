"""Delivered-file ingest: checked against a plain-Python reading of the same files."""

from __future__ import annotations

import csv
import datetime
import io
import os
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from blotter.plans import ingest_jobs as I
from blotter.sources.delivered import INGEST_REQUIRED, STANDARD_HEADER, ingest
from helpers import rows_of_spark

FILES_SCHEMA = "path string, received_at timestamp_ntz, size_bytes bigint, content binary"
OUT = ("ID", "Case Number", "Date", "Primary Type", "Location Description", "Arrest", "Year", "Updated On")


def _int(v, bits):
    if v is None or not v.lstrip("+-").isdigit() or v[:1] == "+" and not v[1:].isdigit():
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def brute_force_rows(receipts, plain_only=False):
    """Rows the ingest must return, computed file by file with the csv module."""
    latest = {}
    for path, received_at, content in receipts:
        if plain_only and not path.endswith(".csv"):
            continue
        if path not in latest or received_at > latest[path][0]:
            latest[path] = (received_at, content)
    chosen = {}
    for path, (received_at, content) in latest.items():
        base = path[:-4] if path.endswith(".zip") else path
        if base in latest and path != base:
            continue
        chosen[base] = (path, content)
    out = Counter()
    for base, (path, content) in chosen.items():
        if path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            member = base.rsplit("/", 1)[-1]
            if member not in archive.namelist():
                continue
            content = archive.read(member)
        lines = list(csv.reader(io.StringIO(content.decode("utf-8"), newline="")))
        if not lines:
            continue
        header = lines[0]
        if any(c not in header for c in INGEST_REQUIRED):
            continue
        for rec in lines[1:]:
            if not rec or rec == [""] * len(rec) and len(rec) <= 1:
                continue
            if len(rec) != len(header):
                continue
            v = {h: (x if x != "" else None) for h, x in zip(header, rec)}
            out[(base, _int(v["ID"], 64), v["Case Number"], v["Date"], v["Primary Type"],
                 v["Location Description"], v["Arrest"], _int(v["Year"], 32), v["Updated On"])] += 1
    return out


def receipts_of(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "incident_files.parquet")).to_pylist()
    return [(r["path"], r["received_at"], r["content"]) for r in t]


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_zip_ingest_matches_brute_force(spark, data_root, which, scratch):
    tables = os.path.join(data_root, which)
    got = rows_of_spark(I.zip_incident_ingest(spark, tables, scratch))
    assert got == brute_force_rows(receipts_of(tables))


def test_csv_ingest_matches_brute_force(spark, sf_mid, scratch):
    got = rows_of_spark(I.csv_incident_ingest(spark, sf_mid, scratch))
    assert got == brute_force_rows(receipts_of(sf_mid), plain_only=True)


def _csv(header, rows, eol="\n"):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=eol)
    w.writerow(header)
    w.writerows(rows)
    return buf.getvalue().encode()


def _zip(member, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, data)
    return buf.getvalue()


def _row(i, **kw):
    # Invented record values for the tests.
    v = {h: "" for h in STANDARD_HEADER}
    v.update({"ID": str(i), "Case Number": f"ZZ{i:08d}", "Date": "06/01/2015 10:00:00 PM",
              "Primary Type": "THEFT", "Location Description": "STREET", "Arrest": "true",
              "Year": "2015", "Updated On": "06/02/2015 10:00:00 AM"})
    v.update(kw)
    return v


def test_made_up_deliveries(spark, scratch):
    # Invented deliveries, some deliberately broken, made up for the test.
    t0 = datetime.datetime(2021, 1, 1)
    hdr = list(STANDARD_HEADER)
    reordered = list(reversed(hdr))
    no_location = hdr[:-1]
    r = [_row(i) for i in range(1, 4)]
    files = [
        # plain file, CRLF, a quoted comma and doubled quotes, then a broken last row
        ("in/a.csv", t0, _csv(hdr, [[x["ID"], x["Case Number"], x["Date"], "", "", "THEFT", "",
                                     'SCHOOL, "PUBLIC"', "true", "", "", "", "", "", "", "", "",
                                     "2015", x["Updated On"], "", "", ""] for x in r], "\r\n") + b"\r\n9,broken"),
        # columns in another order
        ("in/b.csv", t0, _csv(reordered, [[_row(10)[h] for h in reordered]])),
        # the Location column is absent
        ("in/c.csv", t0, _csv(no_location, [[_row(20)[h] for h in no_location]])),
        # only a header
        ("in/d.csv", t0, _csv(hdr, [])),
        # archive only, expected member
        ("in/e.csv.zip", t0, _zip("e.csv", _csv(hdr, [[_row(30)[h] for h in hdr]]))),
        # archive with a wrong member name
        ("in/f.csv.zip", t0, _zip("other.csv", _csv(hdr, [[_row(40)[h] for h in hdr]]))),
        # plain beside archive: the plain file wins even though the archive is newer
        ("in/g.csv", t0, _csv(hdr, [[_row(50)[h] for h in hdr]])),
        ("in/g.csv.zip", t0 + datetime.timedelta(days=1), _zip("g.csv", _csv(hdr, [[_row(60)[h] for h in hdr], [_row(61)[h] for h in hdr]]))),
        # a file lacking a required column
        ("in/h.csv", t0, _csv(["ID", "Date"], [["70", "x"]])),
        # non-integer id and year
        ("in/i.csv", t0, _csv(hdr, [[_row(0, ID="12.5", Year="20x5")[h] for h in hdr]])),
    ]
    df = spark.createDataFrame([(p, t, len(c), c) for p, t, c in files], FILES_SCHEMA)
    rows, rejects = ingest(df, scratch)
    got = {(r.path, r.id) for r in rows.collect()}
    assert got == {("in/a.csv", 1), ("in/a.csv", 2), ("in/a.csv", 3), ("in/b.csv", 10),
                   ("in/c.csv", 20), ("in/e.csv", 30), ("in/g.csv", 50), ("in/i.csv", None)}
    a = {r.id: r for r in rows.where("path = 'in/a.csv'").collect()}
    assert a[1].location_description == 'SCHOOL, "PUBLIC"' and a[1].primary_type == "THEFT"
    assert rows.where("path = 'in/i.csv'").first().year is None
    reasons = {r.path: r.reason for r in rejects.collect()}
    assert "in/a.csv" in reasons and "fields" in reasons["in/a.csv"]
    assert "member" in reasons["in/f.csv.zip"]
    assert "missing columns" in reasons["in/h.csv"]
    # an archive and a plain file holding the same bytes give the same rows
    same = [("x/p.csv", t0, files[0][2]), ("y/p.csv.zip", t0, _zip("p.csv", files[0][2]))]
    rows2, _ = ingest(spark.createDataFrame([(p, t, len(c), c) for p, t, c in same], FILES_SCHEMA), scratch + "/2")
    by_path = Counter(r.path for r in rows2.collect())
    assert by_path == {"x/p.csv": 3, "y/p.csv": 3}


def test_header_check_and_inventory(spark, sf_mid):
    checks = I.file_header_check(spark, sf_mid).collect()
    inventory = I.file_inventory(spark, sf_mid).collect()
    n = len(receipts_of(sf_mid))
    assert len(checks) == n and len(inventory) == n
    unreadable = [c for c in checks if not c.readable]
    assert all(c.missing is None and c.n_data_lines is None for c in unreadable)
    used = [r for r in inventory if r.used]
    assert len({r.path for r in used}) == len(used)
    assert all(r.kind == ("zip" if r.path.endswith(".zip") else "csv") for r in inventory)


def test_type_inference(spark, sf_mid):
    types = {r.column_name: r.spark_type for r in I.csv_type_inference(spark, sf_mid).collect()}
    assert types["ID"] in ("INT", "BIGINT") and types["Date"] == "STRING"
    assert types["Latitude"] == "DOUBLE" and types["Primary Type"] == "STRING"


def test_files_read_from_storage(spark, sf_mid, scratch):
    from blotter.sources.tables import read_landed_files

    latest = {}
    for path, received_at, content in receipts_of(sf_mid):
        if path not in latest or received_at > latest[path][0]:
            latest[path] = (received_at, content)
    landed = os.path.join(scratch, "landed")
    for path, (_, content) in latest.items():
        target = os.path.join(landed, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
    files = read_landed_files(spark, f"{landed}/exports/*/*")
    rows, _ = ingest(files, os.path.join(scratch, "staged"))
    strip = lambda c: Counter({(k[0].split("/landed/", 1)[1],) + k[1:]: v for k, v in c.items()})
    got = strip(rows_of_spark(rows))
    want = brute_force_rows(receipts_of(sf_mid))
    assert got == want


def test_bad_dates_can_fail_the_job(spark):
    from blotter.operators.enrich import enrich

    df = spark.createDataFrame([(1, "not a date", "T", "X", "y"), (2, None, "T", "X", "y")],
                               "id bigint, occurred_raw string, primary_type string, "
                               "location_description string, arrest string")
    assert enrich(df).where("event_date IS NULL").count() == 2
    assert enrich(df.where("id = 2"), bad_dates="raise").count() == 1
    with pytest.raises(Exception, match="unparseable event time"):
        enrich(df, bad_dates="raise").collect()


def test_spark_csv_reader_binds_by_name(spark, scratch):
    from blotter.sources.csv_export import read_export_csv

    hdr = list(STANDARD_HEADER)
    folder = os.path.join(scratch, "same_header")
    os.makedirs(folder)
    for k in range(2):
        rows = [[_row(k * 10 + i, **{"Location Description": 'SCHOOL, "PUBLIC"'})[h] for h in hdr] for i in range(3)]
        with open(os.path.join(folder, f"e{k}.csv"), "wb") as fh:
            fh.write(_csv(hdr, rows, "\r\n"))
    df = read_export_csv(spark, folder)
    got = sorted((r.id, r.location_description, r.beat) for r in df.collect())
    assert got[0] == ("0", 'SCHOOL, "PUBLIC"', None) and len(got) == 6
    typed = read_export_csv(spark, folder, infer_schema=True)
    assert dict(typed.dtypes)["id"] in ("int", "bigint")


def _member_text(path, content):
    if not path.endswith(".zip"):
        return content
    archive = zipfile.ZipFile(io.BytesIO(content))
    member = path[:-4].rsplit("/", 1)[-1]
    return archive.read(member) if member in archive.namelist() else None


def _non_blank_after_header(text):
    lines = text.split(b"\n")
    return sum(1 for line in lines[1:] if line.strip())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_header_check_and_inventory_match_brute_force(spark, data_root, which):
    tables = os.path.join(data_root, which)
    receipts = receipts_of(tables)
    required = ["Date", "Primary Type", "Location Description", "Arrest"]
    want_check, want_inv = Counter(), Counter()
    chosen = {}
    latest = {}
    for path, received_at, _ in receipts:
        latest[path] = max(latest.get(path, received_at), received_at)
    for path, received_at in latest.items():
        base = path[:-4] if path.endswith(".zip") else path
        if path.endswith(".zip") and base in latest:
            continue
        chosen[path] = received_at
    for path, received_at, content in receipts:
        text = _member_text(path, content)
        if text is None:
            want_check[(path, received_at, False, None, None, None)] += 1
        else:
            first = text.split(b"\n", 1)[0].decode().lstrip("\ufeff").rstrip("\r")
            header = next(csv.reader([first]), []) if first.strip() else []
            want_check[(path, received_at, True, tuple(c for c in required if c not in header),
                        header != list(STANDARD_HEADER), _non_blank_after_header(text))] += 1
        used = chosen.get(path) == received_at and text is not None
        want_inv[(path, received_at, "zip" if path.endswith(".zip") else "csv", used,
                  None if text is None else _non_blank_after_header(text))] += 1
    assert rows_of_spark(I.file_header_check(spark, tables)) == want_check
    assert rows_of_spark(I.file_inventory(spark, tables)) == want_inv


def _type_of(values):
    import re
    values = [v for v in values if v not in (None, "")]
    if not values:
        return "STRING"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in values):
        nums = [int(v) for v in values]
        if all(-(2**31) <= n < 2**31 for n in nums):
            return "INT"
        if all(-(2**63) <= n < 2**63 for n in nums):
            return "BIGINT"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values):
        return "DOUBLE"
    if all(v.lower() in ("true", "false") for v in values):
        return "BOOLEAN"
    return "STRING"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_type_inference_matches_brute_force(spark, data_root, which):
    tables = os.path.join(data_root, which)
    latest = {}
    for path, received_at, content in receipts_of(tables):
        if path not in latest or received_at > latest[path][0]:
            latest[path] = (received_at, content)
    values = {}
    for path, (_, content) in latest.items():
        base = path[:-4] if path.endswith(".zip") else path
        if path != base and base in latest:
            continue
        text = _member_text(path, content)
        if text is None:
            continue
        lines = list(csv.reader(io.StringIO(text.decode("utf-8"), newline="")))
        if not lines or any(c not in lines[0] for c in INGEST_REQUIRED):
            continue
        header = lines[0]
        for name in header:
            values.setdefault(name, [])
        for rec in lines[1:]:
            if len(rec) == len(header):
                for name, v in zip(header, rec):
                    values[name].append(v)
    want = {name: _type_of(v) for name, v in values.items()}
    got = {r.column_name: r.spark_type for r in I.csv_type_inference(spark, tables).collect()}
    assert got == want


def test_a_path_is_read_from_the_plain_file_before_its_archive(spark, scratch):
    from blotter.sources.stored_exports import parse_stored

    hdr = list(STANDARD_HEADER)
    plain = _csv(hdr, [[_row(1)[h] for h in hdr]])
    with open(os.path.join(scratch, "x.csv"), "wb") as fh:
        fh.write(plain)
    with open(os.path.join(scratch, "x.csv.zip"), "wb") as fh:
        fh.write(_zip("x.csv", _csv(hdr, [[_row(2)[h] for h in hdr]])))
    with open(os.path.join(scratch, "y z+é.csv.zip"), "wb") as fh:
        fh.write(_zip("y z+é.csv", plain))
    assert [r.id for r in parse_stored(spark, os.path.join(scratch, "x.csv")).collect()] == ["1"]
    only_zipped = parse_stored(spark, os.path.join(scratch, "y z+é.csv")).collect()
    assert [(r.id, r.path.rsplit("/", 1)[-1]) for r in only_zipped] == [("1", "y z+é.csv")]
    with pytest.raises(FileNotFoundError, match="neither"):
        parse_stored(spark, os.path.join(scratch, "none.csv"))
