"""Monthly account statements, worked back from the stored balance.

The store keeps only today's balance. Postings add up to one row per account and
month; from the last month backwards, each month's closing balance is the stored
balance less all that was posted later. The calendar has no gaps, so every month
opens with the balance at which the one before it closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import BIG_MONEY, cents
from ledgerlens.operators.common import as_of_lit, completed_rows
from ledgerlens.sources.ledger import Ledger


def account_statements(ledger: Ledger, as_of=None) -> DataFrame:
    """One row per account and month, from the month of its first posting to the last month that begins before ``as_of``.

    Accounts without postings have no statement. Without a stored balance, both balances are NULL in every month.
    """
    posted = (ledger.postings_of("account_id", "txn_date", "amount", "txn_type", "status")
              .where(completed_rows() & F.col("txn_type").isin("CREDIT", "DEBIT") & (F.col("txn_date") < as_of_lit(as_of))))
    amount = cents("amount")
    monthly = posted.groupBy("account_id", F.trunc("txn_date", "month").alias("_month")).agg(
        F.sum(F.when(F.col("txn_type") == "CREDIT", amount)).alias("money_in"),
        F.sum(F.when(F.col("txn_type") == "DEBIT", amount)).alias("money_out"), F.count(F.lit(1)).alias("postings"))
    last_month = F.trunc(as_of_lit(as_of) - F.expr("interval 1 microsecond"), "month")
    months = monthly.groupBy("account_id").agg(F.min("_month").alias("_first")).select(
        "account_id", F.explode(F.sequence("_first", last_month, F.expr("interval 1 month"))).alias("_month"))
    zero = F.lit(0).cast(BIG_MONEY)
    filled = months.join(monthly, ["account_id", "_month"], "left").join(
        ledger.accounts.select("account_id", cents("balance").alias("_balance")), "account_id").select(
        "account_id", "_month", "_balance", F.coalesce("money_in", zero).cast(BIG_MONEY).alias("money_in"),
        F.coalesce("money_out", zero).cast(BIG_MONEY).alias("money_out"), F.coalesce("postings", F.lit(0)).alias("postings"))
    # a window holds one account's months, never its postings
    onwards = Window.partitionBy("account_id").orderBy(F.col("_month").desc())
    opening = (F.col("_balance") - F.sum(F.col("money_in") - F.col("money_out")).over(onwards)).cast(BIG_MONEY)
    return filled.withColumn("opening_balance", opening).select(
        "account_id", F.date_format("_month", "yyyy-MM").alias("month"), "opening_balance", "money_in", "money_out",
        F.col("postings").cast("long").alias("postings"),
        (F.col("opening_balance") + F.col("money_in") - F.col("money_out")).cast(BIG_MONEY).alias("closing_balance"))
