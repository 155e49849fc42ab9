"""Dense areas: incidents of one offence type that crowd together, in areas of any shape."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.sinks.folders import staged

# Squares are small enough that everything in one lies within the distance of each other.
SQUARES_PER_DISTANCE = 1.5
REACH = 2
SPLIT = 4
DEEPEST = 5
SQUARE = ["primary_type", "column", "line"]


def dense_areas(incidents: DataFrame, distance: float = 1320.0, min_n: int = 5) -> DataFrame:
    """hotspot, primary_type, n and the limits of each dense area of ``incidents(id, primary_type, x, y)``.

    An incident is crowded if at least ``min_n`` of its type, itself included, lie within
    ``distance``.  Crowded incidents that close to each other share an area, and so do all
    that a chain of them links; ``hotspot`` is the smallest id of the area.  Rows with a NULL
    are left out.

    All incidents in one small square are within the distance, so a square with ``min_n`` of
    them needs no comparison, and areas are chains of squares.  Only the few incidents of
    other squares are compared with those around them.
    """
    spots = staged(
        incidents.select("id", "primary_type", "x", "y").dropna().groupBy("primary_type", "x", "y")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
        .withColumns({"column": _place("x", distance), "line": _place("y", distance)}), "dense_areas")
    crowded = staged(_crowded(spots, distance, min_n), "dense_areas")
    squares = crowded.groupBy(*SQUARE).agg(
        F.min("id").alias("square"), F.sum("n").alias("n"), F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"))
    squares = staged(squares, "dense_areas")

    roots = _areas(crowded.join(squares.select(*SQUARE, "square"), SQUARE), distance)
    return (squares.join(roots.withColumnRenamed("node", "square"), "square", "left")
            .groupBy(F.coalesce("root", "square").alias("hotspot"))
            .agg(F.min("primary_type").alias("primary_type"), F.sum("n").alias("n"), F.min("x_min").alias("x_min"),
                 F.max("x_max").alias("x_max"), F.min("y_min").alias("y_min"), F.max("y_max").alias("y_max")))


def _place(c: str, distance: float, finer: int = 1) -> Column:
    return F.floor(F.col(c) / distance * SQUARES_PER_DISTANCE * finer)


def _crowded(spots: DataFrame, distance: float, min_n: int) -> DataFrame:
    counted = spots.join(spots.groupBy(*SQUARE).agg(F.sum("n").alias("n_near")), SQUARE)
    steps = range(-REACH, REACH + 1)
    around = _shifted(counted.where(F.col("n_near") < min_n), [(i, j) for i in steps for j in steps if i or j])
    others = spots.select(*SQUARE, F.col("x").alias("other_x"), F.col("y").alias("other_y"), F.col("n").alias("others"))
    apart = [F.col(c) - F.col(f"other_{c}") for c in ("x", "y")]
    met = (around.join(others, SQUARE).where(apart[0] * apart[0] + apart[1] * apart[1] <= distance * distance)
           .groupBy("primary_type", "x", "y").agg(F.sum("others").alias("others")))
    return (counted.join(met, ["primary_type", "x", "y"], "left")
            .where(F.col("n_near") + F.coalesce("others", F.lit(0)) >= min_n).select(*spots.columns))


def _shifted(rows: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Each row once per step, moved by that many squares."""
    step = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps)))
    return rows.withColumn("step", step).withColumns(
        {"column": F.col("column") + F.col("step.i"), "line": F.col("line") + F.col("step.j")}).drop("step")


def _areas(crowded: DataFrame, distance: float) -> DataFrame:
    """Columns node, root: the squares that chains of crowded incidents within the distance link, by smallest square.

    Two squares are compared by the limits of what they hold and by one incident of each.  If
    that settles nothing, both are split and the parts compared, so crowded squares are not
    compared incident by incident.  Squares that others already link are not compared further,
    which leaves little to split where incidents are many.
    """
    crowded = staged(crowded, "dense_areas")
    whole = _parts(crowded, distance, 0).join(crowded.select(*SQUARE, "square").distinct(), "square")
    ahead = [(i, j) for i in range(REACH + 1) for j in range(-REACH, REACH + 1) if (i, j) > (0, 0)]
    pairs = (_shifted(whole.withColumnsRenamed({"square": "a", "part": "p"}), ahead).drop("parent")
             .join(whole.withColumnsRenamed({"square": "b", "part": "q"}), SQUARE).select("a", "b", "p", "q"))

    def squared(x: Column, y: Column) -> Column:
        return x * x + y * y

    def gap(c: str) -> Column:
        low, high = f"{c}_min", f"{c}_max"
        return F.greatest(F.col("p")[low] - F.col("q")[high], F.col("q")[low] - F.col("p")[high], F.lit(0.0))

    limit = distance * distance
    linked = squared(*(F.col(f"p.one.{c}") - F.col(f"q.one.{c}") for c in ("x", "y"))) <= limit
    roots = None
    # The last parts are single positions, which settle every pair.
    for depth in count(1):
        judged = staged(pairs.where(squared(gap("x"), gap("y")) <= limit).withColumn("linked", linked), "dense_areas")
        links = judged.where("linked").select("a", "b").distinct()
        roots = staged(connected_components(links if roots is None else links.unionByName(roots.toDF("a", "b"))), "dense_areas")
        unsettled = staged(_apart(judged.where("NOT linked"), roots).select(
            "a", "b", F.col("p.key").alias("p_key"), F.col("q.key").alias("q_key")), "dense_areas")
        if unsettled.isEmpty():
            return roots
        parts = staged(_parts(crowded, distance, depth), "dense_areas")
        pairs = unsettled
        for square, side in (("a", "p"), ("b", "q")):
            pairs = pairs.join(parts.toDF(square, f"{side}_key", side), [square, f"{side}_key"])
        pairs = pairs.select("a", "b", "p", "q")


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs of squares ``a`` and ``b`` that no chain links yet."""
    for side in ("a", "b"):
        pairs = pairs.join(roots.toDF(side, f"{side}_root"), side, "left")
    return pairs.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b"))


def _parts(crowded: DataFrame, distance: float, depth: int) -> DataFrame:
    """square, parent and part: what each part of a square holds, and the larger part it was split from."""
    def places(finer: int) -> Column:
        return F.struct(_place("x", distance, finer).alias("x"), _place("y", distance, finer).alias("y"))

    key = places(SPLIT ** depth) if depth <= DEEPEST else F.struct("x", "y")
    keyed = crowded.select("square", places(SPLIT ** max(depth - 1, 0)).alias("parent"), key.alias("key"), "x", "y")
    return keyed.groupBy("square", "parent", "key").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max"),
        F.min(F.struct("x", "y")).alias("one")).select(
        "square", "parent", F.struct("key", "x_min", "x_max", "y_min", "y_max", "one").alias("part"))
