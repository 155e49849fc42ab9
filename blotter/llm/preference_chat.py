"""Preference formatting: pairs of conversations as one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import let, pick

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _written(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(CLOSE), t["text"], F.lit(END)))


def _trained_spans(turns: Column, role: str) -> Column:
    """Spans (start, end) of the trained turns' texts with their end mark, in the written turns."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(OPEN + CLOSE)
        end = start + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conv_id: n_common, prompt, chosen, rejected, chosen_spans, rejected_spans.

    Both inputs hold turns as rows (conv_id, turn, role, text).  The longest run of equal
    first turns becomes the prompt, written once; the rest of each side is its completion.
    Loss is meant for the listed spans only (code points within the completion), which
    cover what the trained role says.

    Turns are ordered by turn, then role and text, and exact repeats count once.  NULL role
    or text is written as empty text.  A conversation that only one side has gets an empty
    prompt and an empty completion for the other side; equal conversations get two empty
    completions.  A row holds one conversation, so its size is that of its longest pair.
    """
    def side(turns: DataFrame, name: str) -> DataFrame:
        rows = pick(turns, "conv_id", "turn", "role", "text")
        return rows.select("conv_id", F.struct("turn", *(
            F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))).alias("said"),
            F.lit(name).alias("side"))

    def of(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)

    pairs = side(chosen, "chosen").unionByName(side(rejected, "rejected")).groupBy("conv_id").agg(of("chosen"), of("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter),
                      lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    first_other = let(F.array_position(same, False), lambda at: F.when(at > 0, at - 1).otherwise(shorter))
    cut = pairs.withColumn("n_common", first_other.cast("int"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_common") + 1, F.size(name))

    parts = cut.select("conv_id", "n_common", F.slice("chosen", 1, F.col("n_common")).alias("shared"),
                       rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return parts.select(
        "conv_id", "n_common", F.array_join(_written(F.col("shared")), "").alias("prompt"),
        F.array_join(_written(F.col("chosen")), "").alias("chosen"),
        F.array_join(_written(F.col("rejected")), "").alias("rejected"),
        _trained_spans(F.col("chosen"), trained_role).alias("chosen_spans"),
        _trained_spans(F.col("rejected"), trained_role).alias("rejected_spans"))
