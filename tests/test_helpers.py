"""The as-of lookup and the distributed rank against brute-force definitions, on
random rows with heavy ties, NULLs and bucket-edge times."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlens.functions.asof import asof_join
from ledgerlens.functions.ranking import rank_desc


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def when():
        return base + dt.timedelta(seconds=rng.choice([0, 3600, 86399, 86400, 86401]) + 86400 * rng.randint(0, 4))

    left = [(i, rng.choice("AB"), when() if i % 11 else None) for i in range(200)]
    right = [(rng.choice("ABC"), when(), rng.randint(1, 3), float(j)) for j in range(60)]
    ldf = spark.createDataFrame(left, "id int, k string, t timestamp")
    rdf = spark.createDataFrame(right, "k string, rt timestamp, tie int, price double")
    got = {r.id: (r.m.price if r.m else None) for r in
           asof_join(ldf, rdf, "k", "t", "rt", ["tie"], ["price"], "m", bucket_seconds=86400).collect()}
    for i, k, t in left:
        cands = [(rt, tie, p) for kk, rt, tie, p in right if kk == k and t is not None and rt <= t]
        want = max(cands)[2] if cands else None
        assert got[i] == want, (i, k, t)


def test_rank_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 0, 0, 0, 1, 2, 5, 5, 7]) if i % 5 else rng.randint(-50, 50) for i in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    got = {r.id: r.rank for r in rank_desc(df, "v", "rank", ranges=8).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        want = len(non_null) + 1 if v is None else 1 + sum(1 for w in non_null if w > v)
        assert got[i] == want


def test_rank_keeps_rows(spark):
    df = spark.range(50).withColumn("v", F.lit(1))
    assert rank_desc(df, "v", "r").where(F.col("r") == 1).count() == 50
