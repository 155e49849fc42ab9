"""Repeated passages, found by content-defined chunking and compared character by character.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash is lowest
among its neighbours.  Ends depend only on the few bytes around them, so equal passages yield
equal chunks wherever they stand.  A chunk that stands at an earlier place too is an anchor:
from there the text is compared with that around the earlier place, to both sides.  What
is alike and long enough is cut out, so every passage stays where it stands first.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import pick, staged

SHORTEST_CHUNK = 24
LONGEST_CHUNK = 128
# Shared lines such as a licence notice are shorter, passages of 50 words much longer.
SHORTEST_RUN = 96
# Characters compared on either side of an anchor: a chunk, and the bytes its ends depend on.
CONTEXT = 192
# Words up to this length are not cut apart; scripts without spaces have longer ones.
LONGEST_WORD = 32

_GEAR = np.frombuffer(b"".join(hashlib.blake2b(bytes([i]), digest_size=2).digest() for i in range(256)), "<u2")
_HIGHEST = np.uint16(0xFFFF)
_WORD_START, _WORD_END = re.compile(r"(?<!\S)\S"), re.compile(r"\S(?!\S)")


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of a UTF-8 text, each on a character boundary.

    The hash is the sum of the last 16 bytes' gear values, each shifted by its age; it is
    built for all places at once by doubling the number of bytes summed.  The lowest hash
    before and after each place is found in the same way.
    """
    if not data:
        return []
    codes = np.frombuffer(data, np.uint8)
    rolled = _GEAR[codes]
    for span in (1, 2, 4, 8):
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint16(span)
        rolled = longer
    starts_character = np.append((codes[1:] & 0xC0) != 0x80, True)
    rolled[~starts_character] = _HIGHEST
    reach, span = SHORTEST_CHUNK - 1, 1
    lowest = np.pad(rolled, reach, constant_values=_HIGHEST)
    while span < reach:
        step = min(span, reach - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    places = np.flatnonzero((rolled < lowest[:len(data)]) & (rolled <= lowest[reach + 1:])) + 1
    ends, last = [], 0
    for place in [*places.tolist(), len(data)]:
        while place - last > LONGEST_CHUNK:
            last += LONGEST_CHUNK
            while not starts_character[last - 1]:
                last -= 1
            ends.append(last)
        if place > last:
            ends.append(place)
            last = place
    return ends


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``mark``, a hash that tells texts with the same doc_id apart."""
    texts = pick(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    return texts.withColumn("mark", F.xxhash64("text"))


def _same_text(left: DataFrame, right: DataFrame, doc_id: str, mark: str) -> Column:
    return left["doc_id"].eqNullSafe(right[doc_id]) & (left["mark"] == right[mark])


def chunks(texts: DataFrame) -> DataFrame:
    """doc_id, mark, start, size (code points) and digest of the chunks of every text.

    Chunks under SHORTEST_CHUNK bytes, at the ends of a text, are no anchors and left out.
    """
    def run(batches):
        import xxhash

        for batch in batches:
            owner, start, size, digest = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                data = text.as_py().encode()
                cuts = np.array([0, *chunk_ends(data)])
                long_enough = np.diff(cuts) >= SHORTEST_CHUNK
                if not long_enough.any():
                    continue
                characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
                # A character is counted at its first byte, so the count at a boundary is exact.
                places = characters[cuts]
                owner += [row] * int(long_enough.sum())
                start.append(places[:-1][long_enough])
                size.append(np.diff(places)[long_enough])
                digest += [xxhash.xxh3_64_intdigest(data[i:j])
                           for i, j in zip(cuts[:-1][long_enough].tolist(), cuts[1:][long_enough].tolist())]
            if owner:
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("mark").take(rows),
                     pa.array(np.concatenate(start), pa.int32()), pa.array(np.concatenate(size), pa.int32()),
                     pa.array(np.array(digest, np.uint64).view(np.int64))],
                    ["doc_id", "mark", "start", "size", "digest"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, mark long, start int, size int, digest long")


def anchors(texts: DataFrame) -> DataFrame:
    """Runs of neighbouring chunks that also stand, in the same order, at an earlier place.

    doc_id, mark, start and end say where a run stands; first_id, first_mark, first_start and
    first_end where it stands first.  Earlier means a smaller doc_id (NULL is the smallest),
    then a smaller mark, then a smaller start in the same text.
    """
    pieces = staged(chunks(texts), "chunks")
    place = F.struct("doc_id", "mark", "start")
    firsts = pieces.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    again = pieces.join(firsts.filter("n > 1").select("digest", "first"), "digest").filter(place > F.col("first"))
    again = again.select("doc_id", "mark", "start", (F.col("start") + F.col("size")).alias("end"),
                         F.col("first.doc_id").alias("first_id"), F.col("first.mark").alias("first_mark"),
                         (F.col("start") - F.col("first.start")).alias("shift")).distinct()
    order = Window.partitionBy("doc_id", "mark").orderBy("start")
    follows = F.lit(True)
    for name, before in (("start", "end"), ("first_id", "first_id"), ("first_mark", "first_mark"), ("shift", "shift")):
        follows = follows & F.col(name).eqNullSafe(F.lag(before).over(order))
    return (again.withColumn("new", (~follows).cast("int")).withColumn("run", F.sum("new").over(order))
            .groupBy("doc_id", "mark", "run", "first_id", "first_mark", "shift")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc_id", "mark", "start", "end", "first_id", "first_mark",
                    (F.col("start") - F.col("shift")).alias("first_start"), (F.col("end") - F.col("shift")).alias("first_end")))


def _body(text: str) -> int:
    """A second hash of an anchor, so that one chance agreement of digests cuts nothing."""
    import xxhash

    return xxhash.xxh3_64_intdigest(text.encode(), 1) >> 1


def surroundings(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """For each place where anchors stand first: the text before and after it, and its hash."""
    def run(batches):
        for batch in batches:
            found = []
            for doc_id, mark, text, spans in zip(*(batch.column(n) for n in ("doc_id", "mark", "text", "spans"))):
                text = text.as_py()
                for span in spans.as_py():
                    i, j = span["start"], span["end"]
                    found.append((doc_id.as_py(), mark.as_py(), i, j, text[max(0, i - CONTEXT):i],
                                  text[j:j + CONTEXT], _body(text[i:j])))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (
                        batch.column("doc_id").type, pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64()))],
                    ["first_id", "first_mark", "first_start", "first_end", "before", "after", "body"])

    places = runs.select("first_id", "first_mark", "first_start", "first_end").distinct()
    spans = places.groupBy("first_id", "first_mark").agg(F.collect_list(
        F.struct(F.col("first_start").alias("start"), F.col("first_end").alias("end"))).alias("spans"))
    joined = texts.join(spans, _same_text(texts, spans, "first_id", "first_mark")).select("doc_id", "mark", "text", "spans")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"first_id {kind}, first_mark long, first_start int, first_end int, "
                                  "before string, after string, body long").distinct()


def alike(text: str, anchor: dict) -> tuple[int, int]:
    """Start and end of what is alike around an anchor, at most CONTEXT characters to each side."""
    start, end = anchor["start"], anchor["end"]
    if _body(text[start:end]) != anchor["body"]:
        return start, start
    before = os.path.commonprefix([text[max(0, start - CONTEXT):start][::-1], anchor["before"][::-1]])
    after = os.path.commonprefix([text[end:end + CONTEXT], anchor["after"]])
    return start - len(before), end + len(after)


def whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the parts of words and the white space at its ends.

    At the start and end of the text there is nothing to keep apart, so white space goes too.
    """
    first = _WORD_START.search(text, start, min(end, start + LONGEST_WORD)) if start else None
    # One character more shows whether the last word goes on.
    low = max(start, end - LONGEST_WORD)
    lasts = [m.end() for m in _WORD_END.finditer(text[low:end + 1]) if low + m.end() <= end] if end < len(text) else []
    return first.start() if first else start, low + lasts[-1] if lasts else end


def passages_of(text: str, found: list[dict], shortest_run: int) -> list[tuple[int, int]]:
    """The spans of text to cut, in order and apart from each other."""
    long_enough = [(i, j) for i, j in (alike(text, anchor) for anchor in found) if j - i >= shortest_run]
    spans = []
    for start, end in sorted(whole_words(text, i, j) for i, j in long_enough):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def drop_repeated_passages(docs: DataFrame, shortest_run: int = SHORTEST_RUN) -> DataFrame:
    """One row per document: doc_id, text without its repeated passages, n_removed, passages.

    A passage is repeated if it also stands at an earlier place, in another text or in the same
    one.  n_removed counts code points.  NULL counts as empty text.  Rows with the same doc_id
    and the same text are one text.
    """
    def run(batches):
        for batch in batches:
            texts, removed, passages = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                spans = passages_of(text, found, shortest_run) if found else []
                if spans:
                    ends = [0, *(end for _, end in spans)]
                    text = "".join(text[i:j] for i, j in zip(ends, [*(start for start, _ in spans), len(text)]))
                texts.append(text)
                removed.append(sum(end - start for start, end in spans))
                passages.append([{"start": start, "end": end} for start, end in spans])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()),
                 pa.array(passages, pa.list_(span))], ["doc_id", "text", "n_removed", "passages"])

    texts = _texts(docs)
    runs = staged(anchors(texts), "anchors")
    around = surroundings(texts, runs)
    same = runs["first_id"].eqNullSafe(around["first_id"])
    for name in ("first_mark", "first_start", "first_end"):
        same = same & (runs[name] == around[name])
    found = runs.join(around, same).groupBy(runs["doc_id"].alias("found_id"), runs["mark"].alias("found_mark")).agg(
        F.collect_list(F.struct("start", "end", "before", "after", "body")).alias("found"))
    joined = texts.join(found, _same_text(texts, found, "found_id", "found_mark"), "left").select("doc_id", "text", "found")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, text string, n_removed long, passages array<struct<start:int,end:int>>")


def passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut repeated passages out of all documents."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
