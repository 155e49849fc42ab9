"""Ingest of delivered export files: plain CSV, or CSV inside a ZIP archive.

The files arrive as rows of (path, received_at, size_bytes, content): a table of
receipts, or ``binaryFile`` rows read straight from storage.  The ingest works in three
steps, each a Spark job:

1. **Choose receipts** (metadata only, no file bytes move): the latest receipt of each
   path; then, for every base name ``B`` (a path without ``.zip``), the plain file ``B``
   if it was ever delivered, else the archive ``B.zip``.
2. **Parse** the chosen files with ``mapInArrow``.  Each file is parsed in one task (see
   ``blotter.sources.csv_records``: quoted commas and line breaks, doubled quotes, LF or
   CRLF), so neither a long field nor damage beside it loses a row; an archive's member is
   inflated as a stream.  Columns bind by header name.  A line with
   another field count than the header or with bytes that are not UTF-8 becomes a reject
   row with its line number; a file lacking required columns, an archive without the
   expected member and a damaged archive are rejected whole.
3. **Stage** the parsed rows and rejects as Parquet and read them back, so the files are
   parsed once even though rows and rejects are consumed separately.

A deflated archive member cannot be split, so parallelism comes from the number of files,
which are spread over all cores before they are parsed.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import broadcast_if_small
from blotter.sinks.folders import write_parquet
from blotter.sources.csv_records import BATCH_BYTES, good_records
from blotter.sources.tables import INCIDENT_COLUMNS

# The export's header names, in the standard column order; they map one to one onto the
# canonical column names of an incident record.
STANDARD_HEADER = (
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year", "Updated On",
    "Latitude", "Longitude", "Location",
)
CANONICAL_NAME = dict(zip(STANDARD_HEADER, INCIDENT_COLUMNS))

# Header names a file must carry to be ingested as incident rows.
INGEST_REQUIRED = ("ID", "Case Number", "Date", "Primary Type", "Location Description",
                   "Arrest", "Year", "Updated On")

# Header names the reports need (checked by the header report).
REPORT_REQUIRED = ("Date", "Primary Type", "Location Description", "Arrest")

INGEST_COLUMNS = ("path", "id", "case_number", "occurred_raw", "primary_type",
                  "location_description", "arrest", "year", "updated_on")

PARSED_SCHEMA = (
    "path string, record string, line bigint, reason string, text string, "
    + ", ".join(f"{c} string" for c in INCIDENT_COLUMNS)
)
PARSED_ARROW = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string())
                          for name, kind in (column.split() for column in PARSED_SCHEMA.split(", "))])
REJECT_COLUMNS = ("path", "line", "reason", "text")


def base_name(path: str | Column) -> Column:
    """The path without a trailing ``.zip``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(p, r"\.zip$", "")


def is_archive(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".zip")


def latest_receipts(files: DataFrame) -> DataFrame:
    """(path, received_at) of the latest receipt of every path."""
    return files.groupBy("path").agg(F.max("received_at").alias("received_at"))


def chosen_receipts(files: DataFrame, plain_only: bool = False) -> DataFrame:
    """(path, received_at, base) of the receipt to read for every base name.

    The plain file wins over the archive of the same base name whatever their receipt
    times; among receipts of one path the latest wins.  Only metadata columns are read.
    """
    meta = files.select("path", "received_at")
    if plain_only:
        meta = meta.where(F.col("path").endswith(".csv"))
    latest = latest_receipts(meta).withColumn("base", base_name("path"))
    order = F.struct((~is_archive("path")).alias("plain"), F.col("received_at"))
    return (
        latest.groupBy("base")
        .agg(F.max_by(F.struct("path", "received_at"), order).alias("w"))
        .select("w.path", "w.received_at", "base")
    )


def select_receipts(files: DataFrame, chosen: DataFrame, broadcast_limit: int = 1_000_000) -> DataFrame:
    """The file rows (with content) of the chosen receipts.

    The chosen keys are one short row per file; when there are at most
    ``broadcast_limit`` of them they are broadcast, so the file bytes are read in place
    and never shuffled.  Beyond that a shuffle join is used.
    """
    keys = broadcast_if_small(chosen.select("path", "received_at", "base"), broadcast_limit)
    return files.join(keys, ["path", "received_at"], "inner")


# --------------------------------------------------------------------------------------
# Parsing inside tasks
# --------------------------------------------------------------------------------------

def _split_header(line: bytes) -> list[str]:
    import csv

    text = line.decode("utf-8").lstrip("\ufeff").rstrip("\r\n")
    return next(csv.reader([text]), [])


def member_name(base: str) -> str:
    """Name of the CSV member an archive of base name ``base`` must hold."""
    return base.rsplit("/", 1)[-1]


class UnreadableArchive(Exception):
    """An archive without its member, or with a damaged one."""


def member_text(base: str, file) -> Iterator[bytes]:
    """The text of the member in an archive (an open binary file), piece by piece."""
    try:
        archive = zipfile.ZipFile(file)
    except zipfile.BadZipFile:
        raise UnreadableArchive("not a readable zip archive") from None
    name = member_name(base)
    if name not in archive.namelist():
        raise UnreadableArchive(f"archive lacks member {name}")
    try:
        with archive.open(name) as member:
            while piece := member.read(BATCH_BYTES):
                yield piece
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError) as exc:
        raise UnreadableArchive(f"damaged archive: {exc}") from exc


def open_delivered(path: str, base: str, file):
    """A binary stream of the CSV text in one delivered file (an open binary file), or (None, reason)."""
    if path.endswith(".zip"):
        # Read to the end once: a member that turns out damaged must not leave some rows behind.
        try:
            for _ in member_text(base, file):
                pass
        except UnreadableArchive as exc:
            return None, str(exc)
        return zipfile.ZipFile(file).open(member_name(base)), None
    return file, None


def _reject(path: str, reason: str, line=None, text=None) -> dict:
    return {"path": path, "record": "reject", "line": line, "reason": reason, "text": text}


def reject_rows(path: str, reason: str) -> pa.RecordBatch:
    """One reject that stands for a whole file."""
    return _batch_of([_reject(path, reason)], PARSED_ARROW)


def _batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def parse_csv_stream(stream, path: str, required: tuple[str, ...], schema: pa.Schema,
                     keep_blank_lines: bool = False,
                     delivered_path: str | None = None) -> Iterator[pa.RecordBatch]:
    """Parse one CSV text stream into batches of ``PARSED_SCHEMA`` rows (and rejects).

    Data rows carry ``path``; rejects carry ``delivered_path`` (the archive's own path for
    an archive member), defaulting to ``path``.
    """
    row_path, path = path, delivered_path or path
    header, reason = read_header(stream.readline(), required)
    if reason:
        yield _batch_of([_reject(path, reason)], schema)
        return
    yield from parsed_rows(stream, header, row_path, path, schema, keep_blank_lines)


def read_header(line: bytes, required: tuple[str, ...]) -> tuple[list[str], str | None]:
    """The column names in a file's first line, and why the file cannot be read, if so."""
    if not line.strip():
        return [], "no header line"
    try:
        header = _split_header(line)
    except UnicodeDecodeError:
        return [], "header is not UTF-8"
    missing = [c for c in required if c not in header]
    if missing:
        return header, "missing columns: " + ", ".join(missing)
    repeated = [c for c in required if header.count(c) > 1]
    return header, "repeated columns: " + ", ".join(repeated) if repeated else None


def parsed_rows(stream, header: list[str], row_path: str, path: str, schema: pa.Schema,
                keep_blank_lines: bool = False, first_line: int = 2) -> Iterator[pa.RecordBatch]:
    """The records after the header as rows with ``row_path``, bad ones as rejects with ``path``."""
    bad: list[dict] = []

    def on_bad_record(line: int, reason: str, text: str) -> None:
        bad.append(_reject(path, reason, line, text))

    for batch in good_records(stream, len(header), on_bad_record, keep_blank_lines, first_line):
        yield _records(batch, row_path, header, schema)
        if bad:
            yield _batch_of(bad, schema)
            bad.clear()
    if bad:
        yield _batch_of(bad, schema)


def _records(batch: pa.RecordBatch, path: str, header: list[str], schema: pa.Schema) -> pa.RecordBatch:
    rows = batch.num_rows
    columns = {
        "path": pa.array([path] * rows, pa.string()),
        "record": pa.array(["row"] * rows, pa.string()),
        "line": pa.nulls(rows, pa.int64()),
        "reason": pa.nulls(rows, pa.string()),
        "text": pa.nulls(rows, pa.string()),
    }
    # The first of several columns with the same name counts.
    by_canonical = {CANONICAL_NAME[h]: batch.column(header.index(h)) for h in header if h in CANONICAL_NAME}
    for c in INCIDENT_COLUMNS:
        columns[c] = by_canonical.get(c, pa.nulls(rows, pa.string()))
    return pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema=schema)


def _files(batch: pa.RecordBatch, *names: str):
    """The rows of an input batch one at a time, so only one file's bytes are copied out."""
    columns = [batch.column(n) for n in names]
    for i in range(batch.num_rows):
        yield tuple(c[i].as_py() for c in columns)


def _parse_partition(required: tuple[str, ...], schema: pa.Schema):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base, content in _files(batch, "path", "base", "content"):
                stream, reason = open_delivered(path, base, io.BytesIO(content))
                if stream is None:
                    yield _batch_of([_reject(path, reason)], schema)
                    continue
                with stream:
                    yield from parse_csv_stream(stream, base, required, schema,
                                                delivered_path=path)
    return parse


def _spread(files: DataFrame) -> DataFrame:
    """Files dealt to all cores: a file table may be a single split, so the bytes are moved once."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism)


def parse_files(chosen_files: DataFrame, required: tuple[str, ...] = INGEST_REQUIRED) -> DataFrame:
    """Rows and rejects of the chosen files, all record columns as text.

    ``record`` is ``row`` for a data line and ``reject`` for a rejected line or file;
    ``path`` is the base name (an archive's rows carry the name of its member's file).
    """
    return _spread(chosen_files.select("path", "base", "content")).mapInArrow(
        _parse_partition(required, PARSED_ARROW), PARSED_SCHEMA)


_INTEGER = r"^[+-]?[0-9]+$"


def whole_number(col: str, kind: str) -> Column:
    """Text of a whole decimal number as ``kind`` (NULL if not an integer or out of range)."""
    c = F.col(col)
    return F.when(c.rlike(_INTEGER), c.try_cast(kind))


def incident_rows(parsed: DataFrame) -> DataFrame:
    """Data rows of parsed files in the ingest shape (id and year as numbers)."""
    return parsed.where(F.col("record") == "row").select(
        "path",
        whole_number("id", "bigint").alias("id"),
        "case_number", "occurred_raw", "primary_type", "location_description", "arrest",
        whole_number("year", "int").alias("year"),
        "updated_on",
    )


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("record") == "reject").select(*REJECT_COLUMNS)


def ingest(files: DataFrame, staging_dir: str, plain_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse the files to read once, stage the result, and return (rows, rejects).

    ``plain_only`` reads only ``.csv`` paths (latest receipt of each); otherwise the plain
    file is preferred over the archive of the same base name.
    """
    spark = files.sparkSession
    chosen = select_receipts(files, chosen_receipts(files, plain_only))
    folder = f"{staging_dir.rstrip('/')}/parsed"
    write_parquet(parse_files(chosen), folder)
    parsed = spark.read.parquet(folder)
    return incident_rows(parsed), rejects(parsed)


# --------------------------------------------------------------------------------------
# Per-file facts: header, line counts, value types
# --------------------------------------------------------------------------------------

FILE_FACTS_SCHEMA = (
    "path string, received_text string, readable boolean, header array<string>, "
    "n_data_lines bigint"
)

_NON_BLANK_LINE = re.compile(rb"(?m)^[^\n]*\S[^\n]*$")


def _count_non_blank(stream) -> int:
    n = 0
    tail = b""
    while True:
        chunk = stream.read(BATCH_BYTES)
        if not chunk:
            break
        chunk = tail + chunk
        cut = chunk.rfind(b"\n")
        if cut < 0:
            tail = chunk
            continue
        n += len(_NON_BLANK_LINE.findall(chunk[: cut + 1]))
        tail = chunk[cut + 1:]
    if tail.strip():
        n += 1
    return n


def _facts_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for path, received_text, content in _files(batch, "path", "received_text", "content"):
            base = re.sub(r"\.zip$", "", path)
            stream, _ = open_delivered(path, base, io.BytesIO(content))
            if stream is None:
                out.append({"path": path, "received_text": received_text, "readable": False,
                            "header": None, "n_data_lines": None})
                continue
            with stream:
                first = stream.readline()
                try:
                    header = _split_header(first) if first.strip() else []
                except UnicodeDecodeError:
                    header = []
                lines = _count_non_blank(stream)
            out.append({"path": path, "received_text": received_text, "readable": True,
                        "header": header, "n_data_lines": lines})
        yield pa.RecordBatch.from_pylist(out, schema=_FACTS_ARROW)


_FACTS_ARROW = pa.schema([
    ("path", pa.string()), ("received_text", pa.string()),
    ("readable", pa.bool_()), ("header", pa.list_(pa.string())), ("n_data_lines", pa.int64()),
])


def file_facts(files: DataFrame) -> DataFrame:
    """Per receipt: whether its CSV text can be opened, its header and non-blank data lines.

    For an archive the CSV text is its expected member; without it ``readable`` is false.
    """
    received_type = files.schema["received_at"].dataType
    inputs = files.select("path", F.col("received_at").cast("string").alias("received_text"), "content")
    return (
        _spread(inputs).mapInArrow(_facts_partition, FILE_FACTS_SCHEMA)
        .withColumn("received_at", F.col("received_text").cast(received_type))
        .select("path", "received_at", "readable", "header", "n_data_lines")
    )


# Value classes for type inference, from the narrowest to the widest.
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT32 = (-(2**31), 2**31 - 1)


def _integer_widths(values: pa.Array) -> tuple[bool, bool]:
    """(fits 32 bits, fits 64 bits) for text values that are all whole decimal numbers."""
    try:
        ints = pc.cast(pc.replace_substring_regex(values, r"^\+", ""), pa.int64())
    except pa.ArrowInvalid:
        return False, False
    low, high = pc.min_max(ints).values()
    return _INT32[0] <= low.as_py() and high.as_py() <= _INT32[1], True


def value_classes(column: pa.Array) -> dict:
    """Which types every non-empty value of a text column fits (vectorised checks)."""
    values = pc.drop_null(column)
    values = values.filter(pc.not_equal(values, ""))
    if len(values) == 0:
        return {"any": False, "int": True, "bigint": True, "double": True, "boolean": True}
    integral = pc.all(pc.match_substring_regex(values, _INTEGER)).as_py()
    is_int = is_bigint = False
    if integral:
        is_int, is_bigint = _integer_widths(values)
    return {
        "any": True,
        "int": is_int,
        "bigint": is_bigint,
        "double": bool(pc.all(pc.match_substring_regex(values, _DOUBLE)).as_py()),
        "boolean": bool(pc.all(pc.is_in(pc.utf8_lower(values), pa.array(["true", "false"]))).as_py()),
    }


TYPE_FACTS_SCHEMA = (
    "column_name string, any_value boolean, all_int boolean, all_bigint boolean, "
    "all_double boolean, all_boolean boolean"
)


def _types_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Value facts of the files the ingest reads: good lines of files it accepts."""
    for batch in batches:
        for path, base, content in _files(batch, "path", "base", "content"):
            stream, _ = open_delivered(path, base, io.BytesIO(content))
            if stream is None:
                continue
            with stream:
                header, reason = read_header(stream.readline(), INGEST_REQUIRED)
                if reason:
                    continue
                reader = good_records(stream, len(header), lambda *_: None)
                rows = []
                seen = False
                for data in reader:
                    seen = True
                    for i, name in enumerate(header):
                        k = value_classes(data.column(i))
                        rows.append({"column_name": name, "any_value": k["any"], "all_int": k["int"],
                                     "all_bigint": k["bigint"], "all_double": k["double"],
                                     "all_boolean": k["boolean"]})
                if not seen:
                    rows = [{"column_name": name, "any_value": False, "all_int": True,
                             "all_bigint": True, "all_double": True, "all_boolean": True}
                            for name in header]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_TYPES_ARROW)


_TYPES_ARROW = pa.schema([
    ("column_name", pa.string()), ("any_value", pa.bool_()), ("all_int", pa.bool_()),
    ("all_bigint", pa.bool_()), ("all_double", pa.bool_()), ("all_boolean", pa.bool_()),
])


def type_facts(chosen_files: DataFrame) -> DataFrame:
    """Per file batch and header name: which types all its non-empty values fit."""
    return _spread(chosen_files.select("path", "base", "content")).mapInArrow(_types_partition, TYPE_FACTS_SCHEMA)


def infer_column_types(chosen_files: DataFrame) -> DataFrame:
    """One row per header name: the narrowest Spark type all its non-empty values fit.

    Per-batch facts are computed inside the tasks and only they are shuffled, so the
    inference is one pass with a tiny aggregation; the result does not depend on order.
    """
    facts = type_facts(chosen_files)
    agg = facts.groupBy("column_name").agg(
        F.max("any_value").alias("any_value"),
        F.min(F.when(F.col("any_value"), F.col("all_int"))).alias("all_int"),
        F.min(F.when(F.col("any_value"), F.col("all_bigint"))).alias("all_bigint"),
        F.min(F.when(F.col("any_value"), F.col("all_double"))).alias("all_double"),
        F.min(F.when(F.col("any_value"), F.col("all_boolean"))).alias("all_boolean"),
    )
    spark_type = (
        F.when(~F.col("any_value"), F.lit("STRING"))
        .when(F.col("all_int"), F.lit("INT"))
        .when(F.col("all_bigint"), F.lit("BIGINT"))
        .when(F.col("all_double"), F.lit("DOUBLE"))
        .when(F.col("all_boolean"), F.lit("BOOLEAN"))
        .otherwise(F.lit("STRING"))
    )
    return agg.select("column_name", spark_type.alias("spark_type"))
