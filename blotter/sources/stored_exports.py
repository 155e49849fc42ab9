"""Export files of any size, read from storage by path.

A plain file is cut into blocks of whole lines, and each block is parsed by a task of its
own.  Whether a block begins inside a quoted text with line breaks depends on all blocks
before it.  So a first pass notes for every block how it ends if it begins outside a quoted
text, and how if it begins inside one; put in order, these notes give each block's true
beginning.  A record belongs to the block it starts in.  An archive cannot be cut: one task
unpacks its member as a stream to a plain file, which is then read like any other.  Neither
kind is ever held whole.

Tasks open the files through Arrow's file systems (local or shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from blotter.sinks.folders import job_folder, list_files, new_folder
from blotter.sources.csv_records import BATCH_BYTES, quoted_spans, record_ends
from blotter.sources.delivered import (
    INGEST_REQUIRED,
    PARSED_ARROW,
    PARSED_SCHEMA,
    UnreadableArchive,
    member_text,
    parsed_rows,
    read_header,
    reject_rows,
)

BLOCK_BYTES = 128 << 20


class Block(NamedTuple):
    """A part of a plain file, which may have been unpacked from an archive."""

    uri: str
    start: int
    upto: int
    size: int
    # The file as delivered, and why nothing in it can be read, if so.
    delivered: str
    unreadable: str | None = None
    # Known after the first pass: the block begins inside a quoted text, the place by which
    # a record that runs into this or the next block has ended, and the first line's number.
    inside: bool = False
    own_limit: int = 0
    next_inside: bool = False
    next_limit: int = 0
    first_line: int = 1

    @property
    def path(self) -> str:
        return unquote(self.delivered)


BLOCK_SCHEMA = ("uri string, start long, upto long, size long, delivered string, unreadable string, inside boolean, "
                "own_limit long, next_inside boolean, next_limit long, first_line long")
_NOTE_SCHEMA = "uri string, start long, lines long, quotes boolean, from_outside boolean, from_inside boolean"


def stored_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """URI and size of the files to read at ``path``: a folder of exports, or one export.

    Of a plain file ``x`` and an archive ``x.zip`` only the plain one is read.  ``path`` may
    also name an export that lies there only as an archive.
    """
    found = dict(list_files(spark, path) or list_files(spark, f"{path}.zip"))
    if not found:
        raise FileNotFoundError(f"neither {path} nor {path}.zip holds export files")
    return sorted((uri, size) for uri, size in found.items() if not (uri.endswith(".zip") and uri[:-4] in found))


def _place(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def open_stored(uri: str) -> pa.NativeFile:
    """The file at ``uri``, open for reading at any place."""
    files, path = _place(uri)
    return files.open_input_file(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the member of each archive to its place as a plain file; gives its size, or why it cannot be read."""
    for batch in batches:
        for archive, target in zip(*batch.to_pydict().values()):
            files, path = _place(target)
            size, reason = 0, None
            with open_stored(archive) as file, files.open_output_stream(path) as out:
                try:
                    for piece in member_text(unquote(archive)[:-4], file):
                        size += out.write(piece)
                except UnreadableArchive as exc:
                    reason = str(exc)
            yield pa.RecordBatch.from_pylist([{"uri": target, "size": size, "delivered": archive, "unreadable": reason}])


def _unpacked(spark: SparkSession, archives: list[str], scratch: str | None) -> list[tuple[str, int, str, str | None]]:
    """URI and size of the plain files unpacked from archives, by one task each, with the archive and what is wrong with it."""
    if not archives:
        return []
    folder = scratch or new_folder(spark, job_folder(spark, "unpacked", uuid.uuid4().hex))
    places = [(uri, f"{folder}/{i}.csv") for i, uri in enumerate(archives)]
    tasks = spark.createDataFrame(places, "archive string, target string").repartitionByRange(len(places), "archive")
    return [tuple(r) for r in tasks.mapInArrow(
        _unpack, "uri string, size long, delivered string, unreadable string").collect()]


def _line_start(file, at: int, size: int) -> int:
    """Where the first line that begins at ``at`` or later begins."""
    if at == 0 or at >= size:
        return min(at, size)
    file.seek(at - 1)
    place = at - 1
    while chunk := file.read(1 << 16):
        found = chunk.find(b"\n")
        if found >= 0:
            return place + found + 1
        place += len(chunk)
    return size


def _after_open_record(file, at: int, limit: int) -> int:
    """Where the record ends that began before ``at`` and is inside a quoted text there; ``limit`` at most."""
    file.seek(at)
    data, size = b"", 1 << 16
    while at + len(data) < limit:
        data += file.read(min(size, limit - at - len(data)))
        whole_lines = data[:data.rfind(b"\n") + 1]
        ends = record_ends(whole_lines, inside=True)
        if len(ends):
            return at + int(ends[0])
        size *= 2
    return limit


class Stretch(io.RawIOBase):
    """The bytes of a file between two places, as a stream."""

    def __init__(self, file, start: int, end: int):
        file.seek(start)
        self.file, self.left = file, max(0, end - start)

    def read(self, size: int = -1) -> bytes:
        data = self.file.read(self.left if size < 0 else min(size, self.left))
        self.left -= len(data)
        return data


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_pylist():
            yield Block(**row)


def _note_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its lines, whether it has quotes, and whether it ends inside a quoted text, for both beginnings."""
    for block in _blocks(batches):
        with open_stored(block.uri) as file:
            start, end = _line_start(file, block.start, block.size), _line_start(file, block.upto, block.size)
            stream, rest = Stretch(file, start, end), b""
            lines, quotes, outside, inside = 0, False, False, True
            while chunk := stream.read(BATCH_BYTES):
                lines += chunk.count(b"\n")
                cut = chunk.rfind(b"\n") + 1
                whole, rest = (rest + chunk[:cut], chunk[cut:]) if cut else (b"", rest + chunk)
                if b'"' in whole:
                    quotes, outside, inside = True, quoted_spans(whole, outside)[1], quoted_spans(whole, inside)[1]
            if b'"' in rest:
                quotes, outside, inside = True, quoted_spans(rest, outside)[1], quoted_spans(rest, inside)[1]
        yield pa.RecordBatch.from_pylist([{
            "uri": block.uri, "start": block.start, "lines": lines, "quotes": quotes,
            "from_outside": outside, "from_inside": inside}])


def _one_per_task(spark: SparkSession, blocks: list[Block]) -> DataFrame:
    return spark.createDataFrame(blocks, BLOCK_SCHEMA).repartitionByRange(len(blocks), "uri", "start")


def _with_beginnings(spark: SparkSession, blocks: list[Block]) -> list[Block]:
    """The blocks of plain files with what the first pass found out.

    One short row per block reaches the driver, as many as a scan of the files has splits.
    A quoted text that would cover a whole block counts as damage: the block is read as if
    it began outside.
    """
    if not blocks:
        return []
    notes = {(n.uri, n.start): n for n in _one_per_task(spark, blocks).mapInArrow(_note_quotes, _NOTE_SCHEMA).collect()}
    known: list[Block] = []
    inside, line = False, 1
    for block in blocks:
        note = notes[block.uri, block.start]
        if block.start == 0:
            inside, line = False, 1
        inside = inside and note.quotes
        known.append(block._replace(inside=inside, first_line=line))
        inside, line = note.from_inside if inside else note.from_outside, line + note.lines
    # From the last block back: where a record that is open at a block's beginning must have ended.
    following = None
    for i in range(len(known) - 1, -1, -1):
        block = known[i]
        if following is None or following.start == 0:
            next_inside, next_limit = False, block.size
        else:
            next_inside, next_limit = following.inside, following.own_limit
        own_limit = next_limit if next_inside else block.upto
        following = known[i] = block._replace(own_limit=own_limit, next_inside=next_inside, next_limit=next_limit)
    return known


def _parse_block(block: Block, file, required: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """The records that start in a block of a plain file."""
    def edge(at: int, inside: bool, limit: int) -> int:
        start = _line_start(file, at, block.size)
        return _after_open_record(file, start, _line_start(file, limit, block.size)) if inside else start

    start, end = edge(block.start, block.inside, block.own_limit), edge(block.upto, block.next_inside, block.next_limit)
    file.seek(0)
    first = b""
    while b"\n" not in first and (chunk := file.read(1 << 16)):
        first += chunk
    first = first[:first.find(b"\n") + 1] or first
    header, reason = read_header(first, required)
    if reason:
        if block.start == 0:
            yield reject_rows(block.path, reason)
        return
    at = _line_start(file, block.start, block.size)
    line = block.first_line
    if block.start == 0:
        start, line = len(first), 2
    elif start > at:
        line += Stretch(file, at, start).read().count(b"\n")
    yield from parsed_rows(
        Stretch(file, start, end), header, block.path.removesuffix(".zip"), block.path, PARSED_ARROW, first_line=line)


def parse_stored(spark: SparkSession, path: str, required: tuple[str, ...] = INGEST_REQUIRED,
                 block_bytes: int = BLOCK_BYTES, scratch: str | None = None) -> DataFrame:
    """Rows and rejects of the export files at ``path``, as ``delivered.parse_files`` gives them.

    ``path`` is that of the file, in a row without ``.zip``.  Archives are unpacked to the folder
    with the URI ``scratch``, which must stay until the rows have been read; without it, to a new
    one below the shared folder.
    """
    files = stored_files(spark, path)
    texts = [(uri, size, uri, None) for uri, size in files if not uri.endswith(".zip")]
    texts += _unpacked(spark, [uri for uri, _ in files if uri.endswith(".zip")], scratch)
    unreadable = [Block(uri, 0, 0, 0, archive, reason) for uri, _, archive, reason in texts if reason]
    blocks = _with_beginnings(spark, [
        Block(uri, start, min(start + block_bytes, size), size, delivered)
        for uri, size, delivered, reason in texts if not reason for start in range(0, max(size, 1), block_bytes)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if block.unreadable:
                yield reject_rows(block.path, block.unreadable)
                continue
            with open_stored(block.uri) as file:
                yield from _parse_block(block, file, required)

    return _one_per_task(spark, blocks + unreadable).mapInArrow(parse, PARSED_SCHEMA)
