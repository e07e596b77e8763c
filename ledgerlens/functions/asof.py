"""As-of lookup: for each left row, the best right row at or before its time.

Spark has no as-of join. A window per key (symbol) would put every row of a
busy key in one task, and a join on the key alone would pair every left row
with every right row of that key. Instead, time is cut into buckets:

* within a bucket, left and right rows of a key are merged in time order and
  each left row takes the last right row seen (a running ``last``);
* for left rows with no right row earlier in their own bucket, the last right
  row of any earlier bucket is carried in from a small table holding one row
  per (key, bucket).

Both steps stay partitioned by (key, bucket), so a hot key spreads over as
many tasks as it has buckets. Several right sides (for example quotes, price
history and spot prices) are looked up in the same pass: one shuffle and one
sort serve them all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Lookup:
    """One right side: rows with ``time``; ties broken by greater ``order`` values;
    ``payload`` columns come back in the struct ``out``."""

    frame: DataFrame
    time: str
    out: str
    payload: list[str]
    order: list[str] = field(default_factory=list)


def asof_lookup(left: DataFrame, key: str, left_time: str, lookups: list[Lookup],
                bucket_seconds: int = 86_400) -> DataFrame:
    """Attach, for each lookup, a struct of the right row with the same ``key``, time
    at or before ``left_time`` and the greatest (time, order); NULL when none."""
    b = F.lit(bucket_seconds * 1_000_000)
    rights = []
    for i, lk in enumerate(lookups):
        cols = [lk.time] + list(lk.order)
        packed = lk.frame.select(
            F.col(key).alias("_k"), F.unix_micros(F.col(lk.time)).alias("_t"),
            F.struct(*[F.col(c).alias(f"_o{j}") for j, c in enumerate(cols)],
                     *[F.col(c) for c in lk.payload]).alias(f"_r{i}"))
        rights.append(packed.where(F.col("_t").isNotNull()).withColumn("_bucket", F.floor(F.col("_t") / b)))
    n = len(lookups)
    lrows = (left.withColumn("_k", F.col(key)).withColumn("_t", F.unix_micros(F.col(left_time)))
             .withColumn("_bucket", F.floor(F.col("_t") / b)))
    lcols = [c for c in lrows.columns if c not in ("_k", "_t", "_bucket")]
    types = [r.schema[f"_r{i}"].dataType for i, r in enumerate(rights)]

    def null_r(exclude: int | None = None):
        return [F.lit(None).cast(types[j]).alias(f"_r{j}") for j in range(n) if j != exclude]

    # last right row of each (key, bucket) per lookup, carried into later buckets
    per_bucket = None
    for i, r in enumerate(rights):
        agg = r.groupBy("_k", "_bucket").agg(F.max(f"_r{i}").alias(f"_r{i}"))
        agg = agg.select("_k", "_bucket", *[F.col(f"_r{j}") if j == i else F.lit(None).cast(types[j]).alias(f"_r{j}")
                                            for j in range(n)])
        per_bucket = agg if per_bucket is None else per_bucket.unionByName(agg)
    left_buckets = lrows.where(F.col("_t").isNotNull()).select("_k", "_bucket").distinct() \
        .select("_k", "_bucket", *null_r())
    buckets = per_bucket.unionByName(left_buckets).groupBy("_k", "_bucket").agg(
        *[F.max(f"_r{i}").alias(f"_last{i}") for i in range(n)])
    earlier = Window.partitionBy("_k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_k", "_bucket", *[F.last(f"_last{i}", ignorenulls=True).over(earlier).alias(f"_carry{i}")
                                              for i in range(n)])

    # running last right row within the bucket; right rows sort before left rows at equal time
    merged = lrows.select(*lcols, "_k", "_t", "_bucket", F.lit(1).alias("_side"), *null_r())
    for i, r in enumerate(rights):
        merged = merged.unionByName(r.select(*[F.lit(None).cast(lrows.schema[c].dataType).alias(c) for c in lcols],
                                             "_k", "_t", "_bucket", F.lit(0).alias("_side"), f"_r{i}", *null_r(i)))
    tie_breaks = [F.col(f"_r{i}._o{j}") for i, lk in enumerate(lookups) for j in range(1, 1 + len(lk.order))]
    running = (Window.partitionBy("_k", "_bucket").orderBy("_t", "_side", *tie_breaks)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = merged.select(*lcols, "_k", "_t", "_bucket", "_side",
                           *[F.last(f"_r{i}", ignorenulls=True).over(running).alias(f"_within{i}") for i in range(n)]) \
        .where(F.col("_side") == 1).drop("_side")
    joined = within.join(carry, ["_k", "_bucket"], "left")
    found = [F.when(F.col("_t").isNotNull(), F.coalesce(F.col(f"_within{i}"), F.col(f"_carry{i}"))).alias(lk.out)
             for i, lk in enumerate(lookups)]
    return joined.select(*lcols, *found)


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              right_order: list[str], payload: list[str], out: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Single right side: ``out`` is the right row with the same ``key``, ``right_time <= left_time``
    and the greatest ``(right_time, *right_order)``."""
    return asof_lookup(left, key, left_time, [Lookup(right, right_time, out, payload, right_order)], bucket_seconds)
