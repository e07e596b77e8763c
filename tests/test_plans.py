"""Physical plans: no Python in the hot path, no pairwise joins, no single-task
windows over facts, filters and column pruning reaching the scan."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import books
from ledgerlens.session import prepare
from ledgerlens.sources.ledger import load_ledger
from tests.ledgers import frame


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["customer_risk_dashboard", "customer_segments", "monthly_trends",
                                  "price_trades", "enrich_market_notes", "audit_constraints", "net_worth_ranking"])
def test_plan_shape(spark, data_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # a window without partition keys would run the whole input in one task
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip(), f"unpartitioned window in {name}"


def test_scan_is_pruned_and_filtered(spark, data_dir):
    df = jobs.large_transactions(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [s for s in re.findall(r"FileScan parquet [^\n]*", text) if "txns" in s]
    assert scans
    for s in scans:
        assert "description" not in s and "merchant_name" not in s
        assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status,COMPLETED\)", s)


def test_busy_account_is_split(spark, data_dir):
    """With thresholds scaled to the small table, adaptive execution splits the busiest account's postings."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.shuffle.partitions": "40",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    # jobs set the usual target size themselves, so these are set after the plan is described
    df = jobs.large_transactions(spark, f"{data_dir}/sf0.01")
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = df.select("*")
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_postings_without_reference_are_spread(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(books.journal(load_ledger(prepare(spark), f"{data_dir}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(_key" in plan and "hashpartitioning(reference_id" not in plan


def test_a_task_reads_a_bounded_share(spark):
    """A busy task has at most 16 MB of a table or a shuffle, whose rows are many times larger in memory."""
    prepare(spark)
    for size in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"):
        assert spark.conf.get(f"spark.sql.{size}") == "16m"


def test_a_large_shuffle_is_cut_into_more_tasks_than_the_session_names(spark):
    """With the share scaled down to 1 MB, an aggregate of some 20 MB takes more tasks than ``spark.sql.shuffle.partitions``."""
    prepare(spark)
    named, share = int(spark.conf.get("spark.sql.shuffle.partitions")), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(share)
    try:
        spark.conf.set(share, "1m")
        texts = spark.range(500_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).distinct()
        assert texts.select(F.spark_partition_id().alias("task")).distinct().count() > 2 * named
    finally:
        spark.conf.set(share, before)
