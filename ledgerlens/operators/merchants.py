"""Merchants where card data may have been stolen.

Each purchase needs only the account's next fraud after it: if that one comes too
late, so do all others. With time turned round, the next fraud is the last one at
or before the purchase, which the bucketed as-of join finds without pairing an
account's purchases with its frauds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.asof import asof_join
from ledgerlens.functions.money import MICROS_PER_DAY, div_half_up
from ledgerlens.operators.common import completed
from ledgerlens.sources.ledger import Ledger


def confirmed_frauds(reviews: DataFrame) -> DataFrame:
    """transaction_id of the postings whose latest review confirms fraud."""
    verdict = F.max(F.struct("reviewed_at", "review_id", "is_confirmed_fraud"))["is_confirmed_fraud"]
    return (reviews.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(verdict.alias("_verdict"))
            .where("_verdict = 1").select("transaction_id"))


def _backwards(date: str, micros: int = 0) -> Column:
    """A time as far before 1970 as ``date`` and ``micros`` come after it."""
    return F.timestamp_micros(-F.unix_micros(date) - micros)


def compromised_merchants(ledger: Ledger, days: int = 30) -> DataFrame:
    """Per merchant: accounts that bought there, and those with a confirmed fraud at most ``days`` days after a purchase."""
    postings = ledger.postings_of("account_id", "txn_date", "status", "txn_type", "merchant_name").where("txn_date IS NOT NULL")
    confirmed = confirmed_frauds(ledger.flag_reviews)
    frauds = postings.join(confirmed, "transaction_id", "left_semi").select(
        "account_id", "txn_date", _backwards("txn_date").alias("_fraud_time"))
    merchant = F.lower(F.trim("merchant_name"))
    purchases = (postings.where(completed() & (F.col("txn_type") == "DEBIT") & (merchant != ""))
                 .join(confirmed, "transaction_id", "left_anti")
                 .select("account_id", merchant.alias("merchant"), "txn_date", _backwards("txn_date", 1).alias("_time")))
    # only purchases of accounts with a fraud need the search
    hit = frauds.select("account_id").distinct()
    searched = asof_join(purchases.join(hit, "account_id", "left_semi"), frauds, "account_id", "_time", "_fraud_time", [],
                         ["txn_date"], "_next")
    gap = F.unix_micros("_next.txn_date") - F.unix_micros("txn_date")
    victims = searched.select("account_id", "merchant", F.coalesce(gap <= days * MICROS_PER_DAY, F.lit(False)).alias("victim"))
    others = purchases.join(hit, "account_id", "left_anti").select("account_id", "merchant", F.lit(False).alias("victim"))
    pairs = victims.unionByName(others).groupBy("merchant", "account_id").agg(F.max("victim").alias("victim"))
    return pairs.groupBy("merchant").agg(F.count(F.lit(1)).alias("accounts"), F.count_if("victim").alias("victims")).select(
        "merchant", "accounts", "victims",
        div_half_up("victims", "accounts", 4, precision=5).cast(DecimalType(5, 4)).alias("victim_share"))
