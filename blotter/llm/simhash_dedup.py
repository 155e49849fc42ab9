"""SimHash near-duplicates: fingerprints within a few bits of each other, as components.

Two fingerprints that differ in at most two bits have bit counts per segment that differ by
at most two in total (the Manhattan distance never exceeds the Hamming distance), so some
grid point of segment counts lies within one step of both.  Every fingerprint is placed on
the grid points within one step of its own, those at one point are paired, and the pairs
are verified on the bits themselves.

Pairs at a point grow with the square of its fingerprints, so those at crowded points are
linked in another exact way: fingerprints within one bit of the same value are within two
bits of each other, and there are at most 65 of them.  No link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import pick, staged, without
from blotter.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_HASHES_AT_ONCE = 1 << 16
# A grid point with more fingerprints is crowded.
MOST_PAIRED = 64
# The lower bit of each two-bit segment.
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles as a signed number, 0 without words.

    A bit is set when more than half of the shingle hashes have it.  A-Z count as a-z;
    a text with fewer words than a shingle is one shingle.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    set_bits = np.zeros(64, np.int64)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    ends = (starts[width:] - 1).tolist()
    starts = starts.tolist()
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _HASHES_AT_ONCE):
        upto = min(n, at + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[at:upto], ends[at:upto])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the signed 64-bit ``mark`` of every document."""
    def run(batches):
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())], ["doc_id", "mark"])

    rows = pick(docs, "doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, mark long")


def _shared_points(marks: DataFrame) -> DataFrame:
    """mark, point, here: the grid points of segment counts that hold several marks, and how many.

    A segment is two bits wide and its count (0, 1 or 2) fits into the same two bits, so a
    grid point is one long.  Steps between 0 and 1 flip a segment's low bit, steps between
    1 and 2 flip both bits.
    """
    left, right = F.shiftrightunsigned("mark", 1).bitwiseAND(F.lit(_LOW_BITS)), F.col("mark").bitwiseAND(F.lit(_LOW_BITS))
    counted = marks.withColumn(
        "counts", F.shiftleft(left.bitwiseAND(right), 1).bitwiseOR(left.bitwiseXOR(right)))
    points = [F.col("counts")]
    for low in range(0, 64, 2):
        segment = F.shiftrightunsigned("counts", low).bitwiseAND(F.lit(3))
        points.append(F.when(segment < 2, F.col("counts").bitwiseXOR(_bits(1 << low))))
        points.append(F.when(segment > 0, F.col("counts").bitwiseXOR(_bits(3 << low))))
    # Every mark becomes up to 65 rows; few bytes of marks would otherwise be read by few tasks.
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = counted.repartition(tasks, "mark").select("mark", F.explode(F.array(*points)).alias("point")).filter("point is not null")
    here = F.count(F.lit(1)).over(Window.partitionBy("point"))
    return placed.withColumn("here", here).filter("here > 1")


def _bits(value: int) -> Column:
    """A 64-bit pattern as a signed literal."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links a, b between distinct marks such that marks within ``max_bits`` bits are connected.

    Marks at a grid point are paired and verified, those at crowded points are linked by
    ``_links_by_value``.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    placed = staged(_shared_points(marks), "grid-points")
    paired = placed.filter(F.col("here") <= MOST_PAIRED)
    pairs = paired.select("point", F.col("mark").alias("a")).join(paired.select("point", F.col("mark").alias("b")), "point")
    verified = pairs.filter("a > b").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")
    crowded = placed.filter(F.col("here") > MOST_PAIRED).select("mark").distinct()
    return verified.unionByName(_links_by_value(crowded, max_bits)).distinct()


def _links_by_value(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links between marks within one bit of the same value.

    They are linked to the smallest of them: any two are at most two bits apart.  With
    ``max_bits=1`` they are linked to that value itself, if it is a mark.
    """
    values = F.array(F.col("mark"), *(F.col("mark").bitwiseXOR(_bits(1 << i)) for i in range(64)))
    around = marks.select("mark", F.explode(values).alias("value"))
    same = Window.partitionBy("value")
    hub = F.min("mark") if max_bits == 2 else F.min(F.when(F.col("mark") == F.col("value"), F.col("mark")))
    return around.withColumn("hub", hub.over(same)).filter("hub <> mark").select(
        F.col("mark").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over fingerprints at most
    ``max_bits`` bits apart.  Documents without words have the fingerprint 0 and are linked
    like any other.  Equal fingerprints are one node, so copies cost nothing.
    """
    docs_marks = staged(fingerprints(docs, shingle_words), "fingerprints")
    firsts = docs_marks.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("mark"), max_bits))
    linked = firsts.join(roots.withColumnRenamed("node", "mark"), "mark")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    reached = linked.join(smallest, "root").select("mark", "least_id")
    classes = firsts.join(reached, "mark", "left").select(
        "mark", F.coalesce("least_id", "first_id").alias("component_id"))
    return docs_marks.join(classes, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each near-duplicate component.

    Rows that share a doc_id stay or go together; they stay if one of them is to stay.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    found = near_duplicates(docs, shingle_words, max_bits).groupBy("doc_id").agg(F.bool_or(stays).alias("stays"))
    return without(docs, found.filter("not stays").select("doc_id"), "doc_id")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
