"""Near repeats: incidents that follow others of their type close by and shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sinks.folders import staged

DAY = 86_400


def wall_clock_seconds(event_time: str) -> Column:
    """Seconds since 1970 of a wall-clock time; every day has 24 hours, whatever the session zone."""
    t = F.col(event_time)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * DAY + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def near_repeats(incidents: DataFrame, days: int = 30, distance: float = 2640.0) -> DataFrame:
    """id, primary_type, n_near, days_since of incidents with a near predecessor.

    ``incidents`` holds id, primary_type, event_time, x and y.  A near predecessor has the
    same type, happened before by at most ``days`` days and lies at most ``distance`` away;
    days_since counts whole days since the latest one.  Rows with a NULL are left out.

    Incidents of one type, place and moment are one row while predecessors are sought.
    Those at the same place are counted by a sliding sum, so a place that very many
    incidents are booked to costs no pairs.  Those at other places meet in squares twice as
    wide as the distance and periods as long as the time limit, and pairs are summed up as
    the join makes them.  A square this wide is reached from at most three others, so few
    copies of an incident are needed.
    """
    span = days * DAY
    spot = ["primary_type", "x", "y", "at"]
    # Both tables are read by several steps, which would each parse and group anew.
    timed = staged(incidents.select("id", "primary_type", "x", "y", "event_time"), "near_repeats")
    rows = timed.select("id", "primary_type", "x", "y", wall_clock_seconds("event_time").alias("at")).dropna()
    moments = staged(
        rows.groupBy(*spot).agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"moment": F.monotonically_increasing_id(), "period": F.floor(F.col("at") / span)}), "near_repeats")
    # Whatever precedes an incident by the time limit at most lies in its period or the one before.
    seen = moments.withColumn("period", F.explode(F.array(F.col("period"), F.col("period") + 1)))

    before = Window.partitionBy("primary_type", "x", "y", "period").orderBy("at").rangeBetween(-span, -1)
    here = (seen.withColumn("n_near", F.sum("n").over(before)).withColumn("last", F.max("at").over(before))
            .where((F.col("period") == F.floor(F.col("at") / span)) & F.col("last").isNotNull())
            .select("moment", "n_near", "last"))

    # A little more than the distance, so that rounding never parts two incidents at the limit.
    reach = distance * 1.001

    def square(c: Column) -> Column:
        return F.floor(c / (2 * reach)).cast("double")

    def reached(c: str) -> Column:
        first = square(F.col(c) - reach)
        return F.explode(F.array_distinct(F.array(first, first + 1.0)))

    others = (seen.select("primary_type", "period", "n", F.col("x").alias("other_x"), F.col("y").alias("other_y"),
                          F.col("at").alias("earlier"))
              .withColumn("column", reached("other_x")).withColumn("line", reached("other_y")))
    # Sorting by one number is much faster than by four values; the hash settles nearly every comparison.
    cell = ["column", "line", "period", "primary_type"]
    hashed = F.xxhash64(*cell)
    apart_x, apart_y = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    there = (moments.drop("n").withColumn("column", square(F.col("x"))).withColumn("line", square(F.col("y")))
             .withColumn("cell", hashed).join(others.withColumn("cell", hashed), ["cell", *cell])
             .where((F.col("earlier") < F.col("at")) & (F.col("earlier") >= F.col("at") - span)
                    & ((apart_x != 0) | (apart_y != 0))
                    & (apart_x * apart_x + apart_y * apart_y <= distance * distance))
             .groupBy("moment").agg(F.sum("n").alias("n_near"), F.max("earlier").alias("last")))

    found = here.unionByName(there).groupBy("moment").agg(F.sum("n_near").alias("n_near"), F.max("last").alias("last"))
    return rows.join(moments.select(*spot, "moment").join(found, "moment"), spot).select(
        "id", "primary_type", "n_near", F.floor((F.col("at") - F.col("last")) / DAY).cast("int").alias("days_since"))
