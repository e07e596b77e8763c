"""Open fraud flags bundled into cases, one per customer and incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import BIG_MONEY, MICROS_PER_DAY, cents
from ledgerlens.operators import fraud
from ledgerlens.sources.ledger import Ledger

#: Severities from the gravest down.
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def fraud_cases(ledger: Ledger, as_of=None, gap_days: int = 7) -> DataFrame:
    """Flags that await review, grouped where a customer's flags follow each other within ``gap_days``.

    A flag's time is its posting's, or the first moment after its month. Flags without a time form one case per customer,
    numbered last. Cases begin where the day-long silence before a moment exceeds the gap, so the windows hold one row per
    customer and moment, not per flag; a transaction flagged by several rules counts once in ``amount``.
    """
    dated = ledger.postings_of("txn_date", "amount").select("transaction_id", "txn_date", cents("amount").alias("_amount"))
    after_month = F.add_months(F.to_date(F.concat("flag_month", F.lit("-01"))), 1).cast("timestamp")
    flags = (fraud.replace_flags(ledger, as_of).where(~F.col("is_reviewed")).join(dated, "transaction_id", "left")
             .select("customer_id", "account_id", "transaction_id", "_amount", F.coalesce("txn_date", after_month).alias("_at"),
                     F.array_position(F.lit(SEVERITIES), F.col("severity")).alias("_severity")))
    moments = flags.select("customer_id", "_at").distinct()
    ordered = Window.partitionBy("customer_id").orderBy(F.col("_at").asc_nulls_last())
    gap = F.unix_micros("_at") - F.unix_micros(F.lag("_at").over(ordered))
    begins = F.when(gap <= gap_days * MICROS_PER_DAY, 0).otherwise(1)
    numbered = moments.withColumn("_begins", begins).withColumn("case_number", F.sum("_begins").over(ordered)).select(
        F.col("customer_id").alias("_customer"), F.col("_at").alias("_moment"), "case_number")
    placed = flags.join(numbered, (F.col("customer_id") == F.col("_customer")) & F.col("_at").eqNullSafe(F.col("_moment")))
    key = ["customer_id", "case_number"]
    # one row per transaction first, so that its amount adds up once
    events = placed.groupBy(*key, "account_id", "transaction_id", "_at").agg(
        F.count(F.lit(1)).alias("_flags"), F.min("_severity").alias("_severity"), F.max("_amount").alias("_amount"))
    return events.groupBy(*key).agg(
        F.min("_at").alias("first_at"), F.max("_at").alias("last_at"), F.sum("_flags").alias("flags"),
        F.count_distinct("account_id").alias("accounts"), F.min("_severity").alias("_severity"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast(BIG_MONEY).alias("amount")).select(
        *key, "first_at", "last_at", "flags", "accounts",
        F.lit(SEVERITIES)[F.col("_severity").cast("int") - 1].alias("severity"), "amount")
