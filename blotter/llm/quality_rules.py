"""Text quality by weak supervision: rules vote or abstain, and a model weighs the votes.

Each rule looks at one statistic and says good, bad or nothing.  Documents are counted by
their combination of votes (at most 3 to the number of rules, whatever the corpus size),
expectation-maximisation on those counts estimates how each rule votes on good and on bad
texts, and a document's posterior probability of being good decides.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.frames import SPACE, WORD, let, pick, staged

WINDOW_WORDS = 8
# The accuracy a rule is taken to have before any document is seen.
START = 0.8
SYMBOLS = r"[#*$%&|<>]"


class Votes(NamedTuple):
    """A rule: it votes bad where ``bad`` holds, else good where ``good`` holds, else not at all."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    Votes("prose", "word_chars not between 2 * n_words and 14 * n_words",
          "n_words >= 50 and word_chars between 3 * n_words and 9 * n_words"),
    Votes("symbols", "n_symbols > 0.1 * n_words"),
    Votes("symbol_share", "n_symbols > 0.03 * word_chars", "n_words >= 20 and n_symbols = 0"),
    Votes("lines", "n_lines >= 4 and n_dup_lines > 0.5 * n_lines"),
    Votes("repeats", "n_repeat_words > 0.25 * n_words"),
    Votes("marks", "n_marks > 0.3 * n_words"),
    Votes("capitals", "n_words >= 5 and n_capitals > 0.5 * word_chars"),
)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW_WORDS words found twice or more in the text."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            twice = F.filter(rows, lambda r, k: (r["h"] == F.get(rows, k - 1)["h"]).eqNullSafe(True)
                             | (r["h"] == F.get(rows, k + 1)["h"]).eqNullSafe(True))
            return F.array_sort(F.transform(twice, lambda r: r["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(let(placed, repeated), start, lambda s, i: F.struct(
            (s["n"] + i + WINDOW_WORDS - F.greatest(i, s["end"])).alias("n"), (i + WINDOW_WORDS).alias("end")),
            lambda s: s["n"])

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(let(let(hashes, windows), counted)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics the rules look at, for every whole text (NULL: no words).

    Windows are compared by 64-bit hashes of their words.
    """
    texts = pick(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    split = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).withColumn(
        "lines", F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def estimate(counts: dict[tuple[int, ...], int], steps: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good text before any vote, and what each vote of each rule adds to them.

    ``counts`` holds how many documents cast each combination of votes (-1 bad, 0 none,
    1 good).  For each rule the shares of its votes among good and among bad texts are
    estimated apart, so a rule that rarely votes counts for as much as one that often does.
    Votes start with the accuracy START, which one imagined text of each class keeps up.
    A bad vote never speaks for a text, and a good one or none never against it.
    """
    start = math.log(START / (1 - START))
    prior, weights = 0.0, [{-1: -start, 0: 0.0, 1: start} for _ in next(iter(counts), ())]
    for _ in range(steps):
        good = {v: 1 / (1 + math.exp(-log_odds(v, prior, weights))) for v in counts}
        n_good = sum(n * good[v] for v, n in counts.items()) + 1
        n_bad = sum(counts.values()) + 2 - n_good
        prior = math.log(n_good / n_bad)
        for j, added in enumerate(weights):
            for vote, imagined in ((-1, 1 - START), (0, 0.5), (1, START)):
                cast = {v: n for v, n in counts.items() if v[j] == vote}
                in_good = sum(n * good[v] for v, n in cast.items())
                in_bad = sum(cast.values()) - in_good
                odds = math.log((in_good + imagined) / n_good) - math.log((in_bad + 1 - imagined) / n_bad)
                added[vote] = min(0.0, odds) if vote < 0 else max(0.0, odds)
    return prior, weights


def log_odds(votes: tuple[int, ...], prior: float, weights: list[dict[int, float]]) -> float:
    """Log-odds of a good text given the votes."""
    return prior + sum(added[v] for v, added in zip(votes, weights))


def judge(docs: DataFrame, rules: tuple[Votes, ...] = RULES) -> DataFrame:
    """One row per document: its statistics, base_failed, kept and the posterior ``quality``.

    A text under 20 words, or with over 30% of its words in repeated windows, fails
    whatever the votes say.
    """
    ballot = [F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0) for r in rules]
    stats = staged(text_statistics(docs).select("*", F.array(*ballot).alias("votes")), "text-statistics")
    # At most 3 ** len(rules) rows.
    counts = {tuple(r["votes"]): r["count"] for r in stats.groupBy("votes").count().collect()}
    prior, weights = estimate(counts)
    odds = F.lit(prior)
    for j, added in enumerate(weights):
        odds = odds + F.get(F.array(*(F.lit(added[vote]) for vote in (-1, 0, 1))), F.get("votes", F.lit(j)) + 1)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-odds))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (quality >= 0.5)).alias("kept"), quality.alias("quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
