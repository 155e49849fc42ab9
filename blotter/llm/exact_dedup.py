"""Exact duplicates of texts, with very frequent texts split off before the shuffle.

A Misra-Gries summary (``freqItems``) names at most ``1 / SUPPORT`` digests that may each
hold more than that share of the rows.  Their true counts and winners are computed with a
map-side aggregation and broadcast, so copies of a very frequent text are settled where they
are read.  Every other digest is rarer than the bound and goes through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import by_place, pick, staged

SUPPORT = 0.001

# Runs of white space that are not already one plain space.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of white space as one space; NULL counts as empty text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256)


def duplicate_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after every run of white space became one
    space; NULL counts as empty text.  The row with the smallest doc_id stays.  Rows that
    share that doc_id as well as the text are all marked as kept; a NULL doc_id stays only
    if its group has no other.
    """
    digests = staged(
        pick(docs, "doc_id", "text").select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")

    frequent = (digests.stat.freqItems(["text_sha256"], support)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    winners = (digests.join(F.broadcast(frequent), "text_sha256")
               .groupBy("text_sha256")
               .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = staged(winners, "frequent-digests")

    settled = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumn("keep_id", F.min("doc_id").over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, that of the smallest doc_id.

    Rows are told apart by doc_id and text, so one whose doc_id is also that of another
    text's copy stays.  Of rows that share both, any one stays.
    """
    groups = duplicate_groups(docs).groupBy("doc_id", "text_sha256").agg(
        F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    settled = staged(groups.filter("not kept or n > 1"), "copies").toDF("_id", "_sha256", "_kept", "_n")
    # Rows that came several times are few or none.  As a table of their own they can be
    # broadcast, so this join moves no texts as long as they are.
    several = staged(settled.filter("_kept").select("_id", "_sha256"), "repeated-rows")

    rows = by_place(docs)
    own_id, text = (F.col(f"_column_{docs.columns.index(name)}") for name in ("doc_id", "text"))
    rows = rows.withColumn("_digest", text_digest(text))
    same = own_id.eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha256"))
    repeated = rows.join(several, same, "left_semi").dropDuplicates([f"_column_{docs.columns.index('doc_id')}", "_digest"])
    # The one shuffle of the texts.
    once = rows.join(settled.select("_id", "_sha256").hint("shuffle_hash"), same, "left_anti")
    return once.unionByName(repeated).drop("_digest").toDF(*docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find exact duplicates among all documents."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
