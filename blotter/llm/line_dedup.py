"""Lines that many documents share, dropped everywhere but in one document.

The hashes of all lines long enough to matter are range-partitioned and sorted by document
and position within each hash, so one pass over the sorted rows sees a line's documents one
after the other.  What comes back to the texts is a bitmap per document that says which
lines stay, in 64-bit words of which only those with a dropped line are kept.

A line that is on a large share of all rows would put that share into one task.  A
Misra-Gries summary (``freqItems``) names every such line; at most ``1 / support`` of them
exist, they are counted with map-side aggregation, and the result is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import by_place, let, pick, staged

SHORTEST_LINE = 40
LEAST_DOCUMENTS = 5
SUPPORT = 0.001

_WHITE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINE = ("high", "low")
_DOCUMENT = ("doc_id", "text_mark")


def line_key(line: Column) -> Column:
    """A line without white space at both ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_WHITE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Two 64-bit hashes, document and position of every line with at least ``shortest`` characters."""
    text = F.col("text")
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_mark"), F.posexplode(_lines(text)).alias("line", "value"))
    keyed = lines.filter(F.char_length("value") >= shortest).withColumn("key", line_key(F.col("value")))
    return keyed.filter(F.char_length("key") >= shortest).select(
        F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), *_DOCUMENT, "line")


def _dropped_lines(lines: DataFrame, least_documents: int, support: float) -> DataFrame:
    """Document and position of the lines to drop."""
    frequent = lines.stat.freqItems(["high"], support).select(F.explode("high_freqItems").alias("high"))
    frequent = staged(frequent, "frequent-lines")

    holders = lines.join(F.broadcast(frequent), "high").select(*_LINE, *_DOCUMENT).distinct()
    spread = staged(holders.groupBy(*_LINE).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id")),
                    "frequent-line-documents")
    settled = lines.join(F.broadcast(spread), list(_LINE))

    same_line = Window.partitionBy(*_LINE)
    in_order = same_line.orderBy(F.desc_nulls_last("doc_id"), "text_mark")
    rest = (lines.join(F.broadcast(frequent), "high", "left_anti")
            .repartitionByRange("high").sortWithinPartitions(*_LINE, F.desc_nulls_last("doc_id"), "text_mark", "line")
            .withColumn("nth", F.dense_rank().over(in_order))
            .withColumn("last_id", F.first("doc_id").over(in_order))
            .withColumn("documents", F.max("nth").over(same_line)).drop("nth"))
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("last_id"))
    return settled.unionByName(rest).filter((F.col("documents") >= least_documents) & elsewhere).select(*_DOCUMENT, "line")


def line_bitmaps(docs: DataFrame, shortest: int = SHORTEST_LINE, least_documents: int = LEAST_DOCUMENTS,
                 support: float = SUPPORT) -> DataFrame:
    """doc_id, text_mark, stays, n_dropped: which lines stay, for documents that lose any.

    A line counts without white space at its ends and with A-Z in lower case.  One of at
    least ``shortest`` characters that stands in at least ``least_documents`` documents
    stays only in the document with the largest doc_id, there as often as it occurs.  Bit b
    of ``stays[w]`` tells whether line ``64 * w + b`` stays; a word that is missing has no
    dropped line.  ``text_mark`` tells texts apart that share a doc_id; rows that are equal
    in both count as one document.  A NULL doc_id is smaller than any other.
    """
    lines = staged(_hashed_lines(pick(docs, "doc_id", "text"), shortest), "line-hashes")
    bit = F.expr("shiftleft(1L, line % 64)")
    words = _dropped_lines(lines, least_documents, support).groupBy(
        *_DOCUMENT, F.expr("int(line div 64)").alias("word")).agg(F.bit_or(bit).alias("gone"))
    return words.groupBy(*_DOCUMENT).agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("stays"),
        F.sum(F.bit_count("gone")).alias("n_dropped"))


def _kept_text(text: Column, stays: Column) -> Column:
    """The lines of ``text`` whose bit is set, joined again."""
    def kept(lines: Column) -> Column:
        words = F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int"))
        all_words = F.transform(words, lambda w: F.coalesce(F.try_element_at(stays, w), F.lit(-1).cast("long")))
        return let(all_words, lambda bits: F.filter(
            lines, lambda _, i: F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64) == 1))

    return F.array_join(let(_lines(text), kept), "\n")


def _cut(docs: DataFrame, shortest: int, least_documents: int, support: float) -> DataFrame:
    """``docs`` by place with the shared lines cut, and the columns _n_lines (before) and _n_dropped."""
    bitmaps = line_bitmaps(docs, shortest, least_documents, support).toDF("_id", "_mark", "_stays", "_dropped")
    rows = by_place(docs)
    own_id, text = (f"_column_{docs.columns.index(name)}" for name in ("doc_id", "text"))
    same = F.col(own_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_mark"))
    joined = rows.join(bitmaps.hint("shuffle_hash"), same, "left")
    left = F.when(F.col("_stays").isNotNull(), _kept_text(F.col(text), F.col("_stays"))).otherwise(F.col(text))
    return joined.select(
        *(left.alias(c) if c == text else F.col(c) for c in rows.columns),
        F.size(_lines(F.col(text))).cast("long").alias("_n_lines"),
        F.coalesce("_dropped", F.lit(0)).cast("long").alias("_n_dropped"))


def without_repeated_lines(docs: DataFrame, shortest: int = SHORTEST_LINE, least_documents: int = LEAST_DOCUMENTS,
                           support: float = SUPPORT) -> DataFrame:
    """``docs`` with the shared lines cut from ``text``.

    Every row stays; one that loses all its lines keeps an empty text.  Texts are shuffled
    once, to meet the bitmaps.
    """
    return _cut(docs, shortest, least_documents, support).drop("_n_lines", "_n_dropped").toDF(*docs.columns)


def lines_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop repeated lines in all documents: doc_id, n_lines (before), n_dropped, kept_sha256."""
    docs = pick(spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id", "text")
    cut = _cut(docs, SHORTEST_LINE, LEAST_DOCUMENTS, SUPPORT).toDF("doc_id", "text", "n_lines", "n_dropped")
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
