"""CSV text as records, where a stray quote or a bad byte costs no other record.

A quote opens a quoted text only at the start of a field and closes it at the next quote
that is not doubled; anywhere else it is text.  Inside a quoted text, commas and line breaks
are data.  Bytes are handled in blocks of whole records and parsed by Arrow's CSV reader.

A record that cannot be right (another number of fields, bytes that are not UTF-8, or a
quote that is never closed) may have swallowed the lines after it.  If good records can be
read from its second line on, they are kept and only what lies before them is set aside.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.csv as pacsv

BATCH_BYTES = 4 << 20
# A quoted text that is still open after this many bytes counts as never closed.
LONGEST_RECORD = 256 << 20

_QUOTED = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+("?)')
_REST_OF_QUOTED = re.compile(rb'(?:[^"]++|"")*+("?)')
# Damage inside damage is looked into this deep.
_DEEPEST = 30

BadRecord = Callable[[int, str, str], None]


def quoted_spans(data: bytes, inside: bool = False) -> tuple[list[tuple[int, int]], bool]:
    """Places of the quoted texts in whole lines, and whether the last one is still open.

    ``inside`` says that the data begin within a quoted text.
    """
    if b'"' not in data:
        return ([(0, len(data))] if inside else []), inside
    spans, at, is_open = [], 0, False
    if inside:
        rest = _REST_OF_QUOTED.match(data)
        spans, at, is_open = [rest.span()], rest.end(), not rest[1]
    for found in _QUOTED.finditer(data, at):
        spans.append(found.span())
        is_open = not found[1]
    return spans, is_open


def record_ends(data: bytes, inside: bool = False) -> np.ndarray:
    """Places just after the line breaks outside quoted texts."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    spans, _ = quoted_spans(data, inside)
    if spans:
        begins, ends = np.array(spans).T
        breaks = breaks[np.searchsorted(begins, breaks, side="right") == np.searchsorted(ends, breaks, side="right")]
    return breaks + 1


def record_blocks(stream, block_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, bytes]]:
    """The stream in blocks of whole records, each with the number of lines before it.

    A block grows, by reading twice as much each time, while a record is longer than it.
    """
    lines, rest, size = 0, b"", block_bytes
    while True:
        chunk = stream.read(size)
        data = rest + chunk
        if not chunk:
            if data:
                yield lines, data
            return
        ends = record_ends(data)
        end = int(ends[-1]) if len(ends) else data.rfind(b"\n") + 1 if len(data) > LONGEST_RECORD else 0
        if end:
            yield lines, data[:end]
            lines += data.count(b"\n", 0, end)
            size = block_bytes
        else:
            size *= 2
        rest = data[end:]


def good_records(stream, fields: int, on_bad_record: BadRecord, keep_blank_lines: bool = False,
                 first_line: int = 2) -> Iterator[pa.RecordBatch]:
    """Batches of the well-formed records in the stream, all ``fields`` as text.

    ``on_bad_record(line, reason, text)`` gets the others; ``line`` is the line a record
    starts on, counted from ``first_line``.
    """
    for lines_before, block in record_blocks(stream):
        yield from _read(block, first_line + lines_before, fields, on_bad_record, keep_blank_lines, 0)


def _is_text(data: bytes) -> bool:
    try:
        data.decode()
        return True
    except UnicodeDecodeError:
        return False


def _read(data: bytes, line: int, fields: int, on_bad: BadRecord, keep_blank: bool, depth: int) -> Iterator[pa.RecordBatch]:
    """Records of a block: readable stretches are parsed together, what lies between is salvaged."""
    spans, never_closed = quoted_spans(data)
    # A text over several lines with more text right behind it has probably met another text's quote.
    doubtful = [start for start, end in spans if data[end:end + 1] not in (b"", b",", b"\r", b"\n") and b"\n" in data[start:end]]
    if not never_closed and not doubtful and _is_text(data):
        yield from _parse(data, line, fields, on_bad, keep_blank, depth)
        return
    start = good_from = 0
    good_line = line
    ends = record_ends(data).tolist()
    for end in ends if ends and ends[-1] == len(data) else [*ends, len(data)]:
        record = data[start:end]
        reason = "quote that is never closed" if never_closed and end == len(data) else None if _is_text(record) else "not UTF-8"
        in_doubt = bool(doubtful) and doubtful[0] < end
        if reason or in_doubt:
            yield from _parse(data[good_from:start], good_line, fields, on_bad, keep_blank, depth)
            yield from _salvage(record, line, reason, fields, on_bad, keep_blank, depth)
            good_from, good_line = end, line + record.count(b"\n")
            doubtful = [place for place in doubtful if place >= end] if in_doubt else doubtful
        line += record.count(b"\n")
        start = end
    yield from _parse(data[good_from:], good_line, fields, on_bad, keep_blank, depth)


def _salvage(record: bytes, line: int, reason: str | None, fields: int, on_bad: BadRecord, keep_blank: bool,
             depth: int) -> Iterator[pa.RecordBatch]:
    """Set a bad record aside, but keep the good ones that begin on one of its later lines.

    Without a ``reason`` the record is only in doubt: it counts if none of its later lines does.
    """
    after_first = record.find(b"\n") + 1
    if after_first and record[after_first:].strip(b"\r\n") and depth < _DEEPEST:
        held: list[tuple[int, str, str]] = []
        found = list(_read(record[after_first:], line + 1, fields, lambda *bad: held.append(bad), keep_blank, depth + 1))
        if any(batch.num_rows for batch in found):
            on_bad(line, reason or "quote that is never closed", record[:after_first].decode(errors="replace").rstrip("\r\n"))
            for bad in held:
                on_bad(*bad)
            yield from found
            return
    if reason is None:
        yield from _parse(record, line, fields, on_bad, keep_blank, _DEEPEST)
        return
    on_bad(line, reason, record.decode(errors="replace").rstrip("\r\n"))


def _parse(data: bytes, line: int, fields: int, on_bad: BadRecord, keep_blank: bool, depth: int) -> Iterator[pa.RecordBatch]:
    """Arrow's CSV reader over whole records; those with another number of fields are salvaged."""
    if not data or (not keep_blank and not data.strip(b"\r\n")):
        return
    wrong: list[tuple[int, str]] = []

    def on_bad_row(row) -> str:
        wrong.append((row.number, f"expected {row.expected_columns} fields, found {row.actual_columns}"))
        return "skip"

    try:
        table = pacsv.read_csv(
            io.BytesIO(data),
            read_options=pacsv.ReadOptions(
                column_names=[str(i) for i in range(fields)], block_size=len(data) + 1, use_threads=False),
            parse_options=pacsv.ParseOptions(
                newlines_in_values=True, ignore_empty_lines=not keep_blank, invalid_row_handler=on_bad_row),
            convert_options=pacsv.ConvertOptions(
                column_types={str(i): pa.string() for i in range(fields)},
                strings_can_be_null=True, quoted_strings_can_be_null=False, null_values=[""]),
        )
    except pa.ArrowInvalid as exc:
        yield from _halves(data, line, str(exc), fields, on_bad, keep_blank, depth)
        return
    yield from table.to_batches()
    if not wrong:
        return
    # Arrow numbers the records from 1; blank lines count only where they are kept.
    starts = np.concatenate([[0], record_ends(data)])
    starts = starts[starts < len(data)]
    if not keep_blank:
        codes = np.frombuffer(data, np.uint8)
        following = codes[np.minimum(starts + 1, len(data) - 1)]
        starts = starts[(codes[starts] != ord("\n")) & ~((codes[starts] == ord("\r")) & (following == ord("\n")))]
    bounds = np.append(starts, len(data)).tolist()
    counted, at = line, 0
    for number, reason in wrong:
        start, end = bounds[number - 1], bounds[number]
        counted, at = counted + data.count(b"\n", at, start), start
        yield from _salvage(data[start:end], counted, reason, fields, on_bad, keep_blank, depth)


def _halves(data: bytes, line: int, reason: str, fields: int, on_bad: BadRecord, keep_blank: bool,
            depth: int) -> Iterator[pa.RecordBatch]:
    """Find the record that Arrow refuses by halving the data."""
    ends = record_ends(data)
    ends = ends[ends < len(data)]
    if not len(ends):
        on_bad(line, f"unreadable CSV: {reason}", data.decode(errors="replace").rstrip("\r\n"))
        return
    middle = int(ends[len(ends) // 2])
    yield from _parse(data[:middle], line, fields, on_bad, keep_blank, depth)
    yield from _parse(data[middle:], line + data.count(b"\n", 0, middle), fields, on_bad, keep_blank, depth)
