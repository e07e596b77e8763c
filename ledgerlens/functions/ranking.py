"""Global ranks without moving every row into one task.

``rank() over (order by v desc)`` puts the whole table in one partition. Here
the rank of ``v`` is ``1 + number of rows with a strictly greater value``:
rows collapse to distinct values with counts (map-side, so heavy ties cost
nothing), the distinct values are cut into value ranges by approximate
quantiles, each range is ranked on its own, and per-range offsets (one row per
range) are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, out: str, ranges: int = 64) -> DataFrame:
    """Add ``out`` = 1 + count of rows whose ``value`` is strictly greater.

    Rows with a NULL value all get 1 + the number of non-NULL rows. Equal
    values share a rank and the next rank is skipped, as SQL ``RANK`` does.
    """
    v = F.col(value)
    counts = (df.where(v.isNotNull()).groupBy(v.alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx("_v", fractions, 10000)).scalar()
    keyed = (counts.withColumn("_bounds", bounds)
             .withColumn("_range", F.size(F.filter("_bounds", lambda b: b > F.col("_v"))))
             .drop("_bounds"))
    totals = keyed.groupBy("_range").agg(F.sum("_n").alias("_range_rows"))
    # one row per value range: a bounded, tiny window
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (keyed.join(F.broadcast(offsets), "_range")
              .select("_v", (F.lit(1) + F.col("_before")
                             + F.coalesce(F.sum("_n").over(within), F.lit(0))).cast("int").alias("_rank")))
    non_null = totals.agg(F.coalesce(F.sum("_range_rows"), F.lit(0))).scalar()
    return (df.join(ranked, v == F.col("_v"), "left")
            .withColumn(out, F.when(v.isNull(), (non_null + 1).cast("int")).otherwise(F.col("_rank")))
            .drop("_v", "_rank"))
