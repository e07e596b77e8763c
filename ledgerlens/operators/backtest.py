"""Testing the credit score against the instalments that customers missed afterwards.

Customers are scored at past dates from what was known then. Postings are read
once: one pass takes each account's balance back to every date, and a narrow copy
split by month lets each date read only the months that its score looks at.
"""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents
from ledgerlens.operators import credit
from ledgerlens.operators.common import DEFAULT_AS_OF, as_of_lit, completed_rows, month_of
from ledgerlens.plans.io import write_and_read
from ledgerlens.sources.ledger import Ledger, with_postings

#: Months after a date in which missed instalments count.
OUTCOME_MONTHS = 3
#: Months before a date that hold its last ninety days.
ACTIVITY_MONTHS = 4


def shifted(moment: dt.datetime, months: int) -> dt.datetime:
    """The same moment ``months`` later (earlier if negative); a day the month lacks becomes its last one."""
    year, month = divmod(moment.year * 12 + moment.month - 1 + months, 12)
    return moment.replace(year=year, month=month + 1, day=min(moment.day, calendar.monthrange(year, month + 1)[1]))


def _before(column: str, moment: dt.datetime) -> Column:
    return F.col(column).isNull() | (F.col(column).cast("timestamp") < as_of_lit(moment))


def _known_instalments(instalments: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Instalments due before ``cut_off`` as they stood then: later payments had not been made, lateness was still growing."""
    moment = as_of_lit(cut_off)
    unpaid = F.col("status").isin("PAID", "PARTIAL") & (F.col("paid_date").cast("timestamp") >= moment)
    late = F.when(F.col("days_late").isNotNull(), F.least("days_late", F.datediff(F.to_date(moment), "due_date")))
    return instalments.where(F.col("due_date").cast("timestamp") < moment).withColumns(
        {"status": F.when(unpaid, "OVERDUE").otherwise(F.col("status")), "days_late": late})


def _outcomes(accounts: DataFrame, instalments: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Per customer: instalments due in the months after ``cut_off``, and how many of them were missed."""
    due = F.col("due_date").cast("timestamp")
    missed = F.col("status").isin("OVERDUE", "PARTIAL") | (F.col("days_late") > 0)
    per_account = instalments.where((due >= as_of_lit(cut_off)) & (due < as_of_lit(shifted(cut_off, OUTCOME_MONTHS)))) \
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("due_after"), F.count_if(missed).alias("missed_after"))
    return accounts.select("account_id", "customer_id").join(per_account, "account_id").groupBy("customer_id").agg(
        F.sum("due_after").alias("due_after"), F.sum("missed_after").alias("missed_after"))


def score_backtest(ledger: Ledger, out_dir: str, as_of: dt.datetime | None = None, months: int = 12) -> DataFrame:
    """One row per date and customer who had joined by then: score, grade, and instalments due and missed afterwards.

    The dates are ``as_of`` and the same moment of the months before it, ``months`` in all. Instalments of the three months
    after a date are counted; both counts are NULL where those months are not over by ``as_of``. The rows are stored at
    ``scores`` below ``out_dir``.
    """
    as_of = as_of or DEFAULT_AS_OF
    cut_offs = [shifted(as_of, -back) for back in range(months)]
    postings = ledger.postings_of("account_id", "status", "txn_date", "txn_type", "amount").where(
        completed_rows() & (F.col("txn_date") < as_of_lit(as_of)))
    postings = write_and_read(postings.withColumn("txn_month", month_of("txn_date")).hint("rebalance", "txn_month"),
                              f"{out_dir}/_postings", ["txn_month"])
    flow = F.when(F.col("txn_type") == "CREDIT", cents("amount")).when(F.col("txn_type") == "DEBIT", -cents("amount"))
    flows = postings.where(F.col("txn_month") >= f"{cut_offs[-1]:%Y-%m}").groupBy("account_id").agg(
        *[F.sum(F.when(F.col("txn_date") >= as_of_lit(c), flow)).alias(f"_since_{i}") for i, c in enumerate(cut_offs)])
    accounts = write_and_read(ledger.accounts.join(flows, "account_id", "left"), f"{out_dir}/_accounts")
    parts = []
    for i, cut_off in enumerate(cut_offs):
        held = accounts.where(_before("opened_date", cut_off)).withColumn(
            "balance", cents("balance") - F.coalesce(f"_since_{i}", F.lit(0)))
        recent = postings.where((F.col("txn_month") >= f"{shifted(cut_off, -ACTIVITY_MONTHS):%Y-%m}")
                                & (F.col("txn_month") <= f"{cut_off:%Y-%m}") & (F.col("txn_date") < as_of_lit(cut_off)))
        known = with_postings(ledger.with_tables(
            customers=ledger.customers.where(_before("joined_date", cut_off)), accounts=held,
            loan_payments=_known_instalments(ledger.loan_payments, cut_off)), recent)
        scores = credit.credit_scores(known, cut_off).select(
            as_of_lit(cut_off).alias("cut_off"), "customer_id", "credit_score", "credit_grade")
        if shifted(cut_off, OUTCOME_MONTHS) <= as_of:
            scores = scores.join(_outcomes(held, ledger.loan_payments, cut_off), "customer_id", "left").fillna(
                0, ["due_after", "missed_after"])
        else:
            scores = scores.withColumns({c: F.lit(None).cast("long") for c in ("due_after", "missed_after")})
        parts.append(scores.select("cut_off", "customer_id", "credit_score", "credit_grade", "due_after", "missed_after"))
    return write_and_read(reduce(DataFrame.unionByName, parts), f"{out_dir}/scores")


def missed_share_by_grade(scores: DataFrame) -> DataFrame:
    """Per grade: instalments due after the score was given, and the share of them that was missed."""
    return scores.where("due_after IS NOT NULL").groupBy("credit_grade").agg(
        F.sum("due_after").alias("due_after"), F.sum("missed_after").alias("missed_after")).withColumn(
        "missed_share", F.round(F.try_divide("missed_after", "due_after"), 4))
