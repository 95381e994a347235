"""How far the distributions of columns move from one month to later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ordered values are summed in steps of this width first, so that no task holds
#: all values of a column.
STEP = 1 / 64


def monthly_shift(trips: DataFrame, base: str, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Distance of each later month's distributions from those of month ``base``.

    Numeric columns: the largest difference between the shares of rows up to a
    value.  Categorical columns: half the sum of the differences of all shares.
    NULL counts as a value, below all others.  All sums are exact integers, so
    equal distributions give 0.  Returns ``month``, ``feature`` and ``shift``;
    nothing without rows in ``base``.
    """
    values = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numeric],
        *[F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("text")) for c in categorical],
    )
    counts = trips.where(F.col("month") >= base).select("month", F.inline(values)).groupBy(
        "month", "feature", "number", "text"
    ).agg(F.count("*").alias("n"))
    totals = trips.groupBy("month").agg(F.count("*").cast("decimal(18,0)").alias("rows"))
    # One row per later month: both sides are calendar months.
    later = totals.where(F.col("month") > base).crossJoin(
        F.broadcast(totals.where(F.col("month") == base).select(F.col("rows").alias("base_rows")))
    )
    own = counts.join(F.broadcast(later), "month").withColumn("part", F.col("n").cast("decimal(18,0)") * F.col("base_rows"))
    old = counts.where(F.col("month") == base).drop("month").crossJoin(F.broadcast(later)).withColumn(
        "part", -F.col("n").cast("decimal(18,0)") * F.col("rows")
    )
    keys = ["month", "feature", "rows", "base_rows"]
    moved = own.unionByName(old).groupBy(*keys, "number", "text").agg(F.sum("part").cast("decimal(38,0)").alias("part"))
    moved = moved.withColumn("step", F.floor(F.col("number") / STEP))
    before = Window.partitionBy("month", "feature").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = moved.where(F.col("feature").isin(numeric)).groupBy("month", "feature", "step").agg(
        F.sum("part").alias("part")
    ).select("month", "feature", F.coalesce("step", F.lit(-1)).alias("step"), F.coalesce(F.sum("part").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("month", "feature", "step").orderBy("number")
    share = lambda c: c.cast("double") / (F.col("rows") * F.col("base_rows")).cast("double")
    ordered = (
        moved.where(F.col("feature").isin(numeric)).withColumn("step", F.coalesce("step", F.lit(-1)))
        .withColumn("upto", F.sum("part").over(within)).join(steps, ["month", "feature", "step"])
        .groupBy(*keys).agg(F.max(F.abs(F.col("upto") + F.col("before"))).alias("gap"))
        .select("month", "feature", share(F.col("gap")).alias("shift"))
    )
    named = moved.where(F.col("feature").isin(categorical)).groupBy(*keys).agg(F.sum(F.abs("part")).alias("gap")).select(
        "month", "feature", (share(F.col("gap")) / 2).alias("shift")
    )
    return ordered.unionByName(named)
