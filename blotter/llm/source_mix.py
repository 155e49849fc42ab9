"""Mixing sources to target weights with a low-discrepancy schedule of word blocks.

Each source's documents are laid end to end in a shuffled order and cut into blocks of
equal word count.  The schedule's slots are the points of the van der Corput sequence,
mapped through the sources' cumulative slot shares, so every stretch of the mix holds the
sources in nearly their target proportions.  The r-th slot of a source takes its r-th
block, starting over after the last one; the final slot is cut so that the source meets its
target exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import by_place, pick, running_total, staged, word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16_384
_ROWS_PER_BUCKET = 20_000
_SLOTS_PER_BUCKET = 65_536
_POINT_BITS = 48


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: source, source_no, n_rows, source_size, target.

    Sources in code point order (NULL last) get the weights in turn and share
    ``total_share`` times all words.  No target exceeds ``most_repeats`` times the source's
    size; what is cut off is shared again by weight among the others.  Sources are filled in
    the order in which a rising common level would reach their limits, which gives the
    final level in one pass.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.array(*(F.lit(float(w)) for w in weights))
    numbered = totals.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.get(turn, F.col("source_no") % len(weights))).withColumn(
        "limit", F.col("source_size").cast("double") * most_repeats)
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levels = numbered.withColumn("level", left / F.sum("weight").over(onward)).withColumn(
        "full", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).select(
        "source", "source_no", "n_rows", "source_size", "target")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots: position, source_no, block, take (words of the block that are used).

    A source needs one slot for each block of each full pass and one for each block of the
    last, partial pass.  The sequence's first 2^m points are an even grid, so with 2^m at
    least the number of slots every source is hit as often as it needs; later hits are
    dropped.
    """
    size, goal = F.col("source_size"), F.round("target").cast("long")
    passes = F.when(size > 0, F.floor(goal / size)).otherwise(0)
    blocks = F.ceil(size / block_words)
    needs = staged(
        targets.filter(size > 0)
        .select("source_no", "source_size", goal.alias("goal"), blocks.alias("blocks"),
                (passes * blocks + F.ceil((goal - passes * size) / block_words)).alias("slots"))
        .filter("slots > 0")
        .withColumn("upto", F.sum("slots").over(Window.orderBy("source_no"))), "slot-shares")
    found = needs.agg(F.max("upto").alias("slots"), F.count(F.lit(1)).alias("sources")).first()
    slots, sources = found["slots"] or 0, found["sources"]
    points = 1 << max(0, slots - 1).bit_length()

    # Sources and points meet on a grid of cells, then the exact bounds decide.
    cells = 4 * sources + 1

    def cell(share: Column) -> Column:
        return F.floor(share * cells)

    shares = needs.withColumn("high", F.col("upto") / slots).withColumn(
        "low", (F.col("upto") - F.col("slots")) / slots).withColumn(
        "cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    reversed_bits = F.reverse(F.lpad(F.bin("position"), _POINT_BITS, "0"))
    drawn = targets.sparkSession.range(points if slots else 0).toDF("position").withColumn(
        "point", F.conv(reversed_bits, 2, 10).cast("double") / (1 << _POINT_BITS))
    hits = drawn.withColumn("cell", cell(F.col("point"))).join(shares, "cell").filter(
        "point >= low and point < high").drop("cell", "point", "low", "high", "upto")

    hits = hits.withColumn("stretch", F.floor(F.col("position") / _SLOTS_PER_BUCKET))
    ranked = running_total(hits, "source_no", "stretch", ["position"], F.lit(1), "rank").filter("rank < slots")
    block = F.col("rank") % F.col("blocks")
    before = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + block * block_words
    return ranked.select("position", "source_no", block.alias("block"), F.least(
        F.lit(block_words), F.col("source_size") - block * block_words, F.col("goal") - before).alias("take"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
        most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, places.

    ``taken`` counts the document's words in the mix, repeats included.  ``places`` says
    where a mix made of whole documents holds it: one entry for each pass in which its first
    word is taken, with the position of that word's slot in the schedule and the place of
    the word in its source.  A document without words takes no part.  The shuffle depends on
    doc_id alone, so reruns agree.
    """
    sizes = staged(pick(docs, "doc_id", "source", "text").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("draw"),
        F.monotonically_increasing_id().alias("row_no")), "word-counts")
    targets = staged(source_targets(sizes, weights, total_share, most_repeats), "source-targets")

    named = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(named, sizes["source"].eqNullSafe(named["_source"])).drop("source", "_source")
    buckets = F.ceil(F.col("n_rows") / _ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.floor(F.col("draw") / float(1 << 63) * buckets))
    line = running_total(rows, "source_no", "bucket", ["draw", "doc_id", "size", "row_no"], F.col("size"), "start")

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = line.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    slots = schedule(targets, block_words)
    begin = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    end = F.col("start") + F.col("size") - F.col("block") * block_words
    take = F.coalesce("take", F.lit(0))
    used = F.greatest(F.least(end, take) - begin, F.lit(0))
    opens = (F.col("block") == first) & (take > begin)
    return (pieces.join(slots, ["source_no", "block"], "left")
            .groupBy("row_no", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(used), F.lit(0)).cast("long").alias("taken"),
                 F.sort_array(F.collect_list(F.when(opens, F.struct("position", "start")))).alias("places"))
            .select("doc_id", "size", "source_size", "target", "taken", "places"))


def apply_mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix in the order of the schedule, each as often as it is drawn.

    Rows are sorted across partitions, so every stretch of the written files holds the
    sources in nearly their target shares.  Rows that share a doc_id are drawn together.
    """
    drawn = mix(docs, block_words=block_words).filter(F.size("places") > 0).groupBy("doc_id").agg(
        F.max(F.struct(F.size("places").alias("n"), "places"))["places"]).toDF("_id", "_places")
    own = F.col(f"_column_{docs.columns.index('doc_id')}")
    joined = by_place(docs).join(drawn.hint("shuffle_hash"), own.eqNullSafe(F.col("_id"))).drop("_id")
    placed = joined.withColumn("_place", F.explode("_places")).drop("_places")
    return placed.repartitionByRange("_place").sortWithinPartitions("_place").drop("_place").toDF(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the sources' target weights."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
