"""Five-factor credit scoring.

Each factor aggregates to one row per customer. Facts are reduced to one row
per account before they meet the accounts table, so the join and the final
per-customer aggregation handle a few rows per account, never the raw facts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import MICROS_PER_YEAR, MONEY, cents, div_half_up
from ledgerlens.operators.common import as_of_lit, band, completed, ratio_at_most
from ledgerlens.sources.ledger import Ledger

# Factor weights (percent) of the composite score, in factor order.
WEIGHTS = {"payment": 35, "utilization": 30, "age": 15, "mix": 10, "activity": 10}
# Factor scores given to a customer who holds no account, in factor order.
NO_ACCOUNT_SCORES = {"payment": 80, "utilization": 80, "age": 50, "mix": 60, "activity": 60}


def _owners(ledger: Ledger) -> DataFrame:
    return ledger.accounts.select("account_id", "customer_id")


ZERO = Decimal("0.00")
LOAN_COUNTS = ("_total", "_paid", "_overdue", "_partial", "_late", "_n1", "_n30", "_n60")


def _loans_per_account(ledger: Ledger) -> DataFrame:
    dl = F.col("days_late")
    return ledger.loan_payments.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("status") == "PAID").alias("_paid"),
        F.count_if(F.col("status") == "OVERDUE").alias("_overdue"),
        F.count_if(F.col("status") == "PARTIAL").alias("_partial"),
        F.count_if(dl > 0).alias("_late"),
        F.count_if(dl.between(1, 29)).alias("_n1"),
        F.count_if(dl.between(30, 59)).alias("_n30"),
        F.count_if(dl >= 60).alias("_n60"),
        F.max(dl).alias("_max_late"))


def _activity_per_account(ledger: Ledger, as_of, days: int) -> DataFrame:
    cutoff = F.date_sub(F.to_date(as_of_lit(as_of)), days).cast("timestamp")
    recent = ledger.postings_of("account_id", "status", "txn_date", "txn_type", "amount").where(
        completed() & (F.col("txn_date") >= cutoff))
    return recent.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_recent_n"),
        F.sum(F.when(F.col("txn_type") == "DEBIT", cents("amount"))).alias("_recent_debits"),
        F.sum(F.when(F.col("txn_type") == "CREDIT", cents("amount"))).alias("_recent_credits"))


# Per-customer aggregates of each factor, over rows of one account each.
def _payment_aggs():
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in LOAN_COUNTS] + \
        [F.max("_max_late").alias("_max_late")]


def _utilization_aggs():
    card = F.col("account_type") == "CREDIT"
    return [F.sum(F.when(card, F.coalesce(F.abs(cents("balance")), F.lit(ZERO)))).alias("_used"),
            F.sum(F.when(card, F.coalesce(cents("credit_limit"), F.lit(ZERO)))).alias("_limit")]


def _age_aggs():
    return [F.min("opened_date").alias("oldest_account"), F.max("opened_date").alias("newest_account"),
            F.count(F.lit(1)).alias("_accounts")]


def _mix_aggs():
    return [F.array_sort(F.collect_set("account_type")).alias("_types")]


def _activity_aggs():
    return [F.coalesce(F.sum("_recent_n"), F.lit(0)).cast("long").alias("txns_last_90_days"),
            F.coalesce(F.sum("_recent_debits"), F.lit(ZERO)).cast(MONEY).alias("total_debits_90d"),
            F.coalesce(F.sum("_recent_credits"), F.lit(ZERO)).cast(MONEY).alias("total_credits_90d")]


# Factor columns computed from those aggregates.
def _payment_cols():
    penalty = (F.col("_overdue") * 25 + F.col("_partial") * 10 + F.col("_n1") * 5
               + F.col("_n30") * 15 + F.col("_n60") * 30)
    return [F.col("_total").alias("total_payments"), F.col("_paid").alias("on_time_payments"),
            F.col("_overdue").alias("missed_payments"), F.col("_partial").alias("partial_payments"),
            F.col("_late").alias("late_payments"), F.col("_max_late").cast("int").alias("max_days_late"),
            F.greatest(F.lit(0), F.lit(100) - penalty).cast("int").alias("payment_score")]


def _utilization_cols():
    used = F.coalesce(F.col("_used"), F.lit(ZERO))
    limit = F.coalesce(F.col("_limit"), F.lit(ZERO))
    pct100 = used * 100
    score = (F.when(limit == 0, F.lit(80))
             .when(pct100 <= limit * 10, F.lit(100))
             .when(pct100 <= limit * 30, F.lit(85))
             .when(pct100 <= limit * 50, F.lit(65))
             .when(pct100 <= limit * 70, F.lit(45))
             .otherwise(F.lit(20)))
    return [used.cast(MONEY).alias("total_credit_used"), limit.cast(MONEY).alias("total_credit_limit"),
            F.coalesce(div_half_up(used, limit, 2, factor=100, precision=12),
                       F.lit(ZERO)).cast(DecimalType(12, 2)).alias("utilization_pct"),
            score.cast("int").alias("utilization_score")]


def _age_cols(as_of):
    micros = F.unix_micros(as_of_lit(as_of)) - F.unix_micros(F.col("oldest_account").cast("timestamp"))
    year = F.lit(MICROS_PER_YEAR)
    score = (F.when(micros.isNull(), F.lit(25))
             .when(micros >= year * 7, F.lit(100))
             .when(micros >= year * 5, F.lit(85))
             .when(micros >= year * 3, F.lit(70))
             .when(micros >= year, F.lit(50))
             .otherwise(F.lit(25)))
    return [F.col("oldest_account"), F.col("newest_account"),
            div_half_up(micros, year, 1, precision=6).alias("years_oldest"),
            F.col("_accounts").cast("long").alias("total_accounts"), score.cast("int").alias("age_score")]


def _mix_cols():
    n = F.size("_types")
    return [n.cast("long").alias("account_types_count"), F.array_join("_types", ",").alias("account_types"),
            band(n, [(n >= 4, 100), (n == 3, 80), (n == 2, 60)], 40).cast("int").alias("mix_score")]


def _activity_cols():
    d, c = F.col("total_debits_90d"), F.col("total_credits_90d")
    score = (F.when(F.col("txns_last_90_days") == 0, F.lit(50))
             .when(c == 0, F.lit(40))
             .when(ratio_at_most(d, c, Decimal("0.6")), F.lit(100))
             .when(ratio_at_most(d, c, Decimal("0.8")), F.lit(85))
             .when(ratio_at_most(d, c, Decimal("1")), F.lit(65))
             .otherwise(F.lit(40)))
    return [d, c, F.col("txns_last_90_days"), score.cast("int").alias("activity_score")]


def payment_history(ledger: Ledger) -> DataFrame:
    """Instalment outcomes and a 0-100 repayment score per account holder.

    100 minus 25 per OVERDUE, 10 per PARTIAL, and 5, 15 or 30 per instalment
    late by 1-29, 30-59 or 60+ days; penalties add up, floor 0.
    """
    per_customer = _owners(ledger).join(_loans_per_account(ledger), "account_id", "left") \
        .groupBy("customer_id").agg(*_payment_aggs())
    return per_customer.select("customer_id", *_payment_cols())


def credit_utilization(ledger: Ledger) -> DataFrame:
    """Card balances against the customer's credit limit, and a 0-100 score.

    The limit belongs to the customer and counts once per CREDIT account; an
    overpaid card counts as usage. Bands use the unrounded percentage.
    """
    acc = ledger.accounts.select("customer_id", "account_type", "balance")
    cust = ledger.customers.select("customer_id", "credit_limit")
    per_customer = acc.join(cust, "customer_id").groupBy("customer_id").agg(*_utilization_aggs())
    return per_customer.select("customer_id", *_utilization_cols())


def account_age(ledger: Ledger, as_of=None) -> DataFrame:
    """Oldest and newest account openings, years since the oldest, and a 0-100 score.

    Years are fractional days since midnight UTC of the oldest opening divided
    by 365.25; bands use the unrounded value.
    """
    return ledger.accounts.groupBy("customer_id").agg(*_age_aggs()).select("customer_id", *_age_cols(as_of))


def credit_mix(ledger: Ledger) -> DataFrame:
    """Distinct account types held (exact text), listed in code-point order, and a 0-100 score."""
    return ledger.accounts.groupBy("customer_id").agg(*_mix_aggs()).select("customer_id", *_mix_cols())


def recent_activity(ledger: Ledger, as_of=None, days: int = 90) -> DataFrame:
    """Completed postings since midnight UTC ``days`` before as_of, and a 0-100 score.

    There is no upper bound: postings dated after as_of count too.
    """
    per_customer = _owners(ledger).join(_activity_per_account(ledger, as_of, days), "account_id", "left") \
        .groupBy("customer_id").agg(*_activity_aggs())
    return per_customer.select("customer_id", *_activity_cols()).select(
        "customer_id", "txns_last_90_days", "total_debits_90d", "total_credits_90d", "activity_score")


def credit_scores(ledger: Ledger, as_of=None, weights: dict[str, int] | None = None) -> DataFrame:
    """Composite of the five factors on a 300-850 scale, with a letter grade.

    All five factors come from one frame of one row per account (instalment
    and recent-posting aggregates joined on) and one aggregation per
    customer. With k = 35*payment + 30*utilization + 15*age + 10*mix +
    10*activity, the composite is k/100 and the score is
    300 + (11k + 100) div 200, i.e. 300 + 5.5 * composite rounded half-up, in
    integer arithmetic. ``weights`` (whole percents summing to 100) may
    replace the default factor weights. A customer without accounts gets the
    no-account factor scores.
    """
    weights = weights or WEIGHTS
    accounts = (ledger.accounts.select("account_id", "customer_id", "account_type", "balance", "opened_date")
                .join(_loans_per_account(ledger), "account_id", "left")
                .join(_activity_per_account(ledger, as_of, 90), "account_id", "left")
                .join(ledger.customers.select("customer_id", "credit_limit"), "customer_id", "left"))
    per_customer = accounts.groupBy("customer_id").agg(
        *_payment_aggs(), *_utilization_aggs(), *_age_aggs(), *_mix_aggs(), *_activity_aggs())
    factors = per_customer.select(
        "customer_id", *[c for c in _payment_cols() + _utilization_cols() + _age_cols(as_of) + _mix_cols()
                         + _activity_cols()])
    names = [("payment_score", "payment"), ("utilization_score", "utilization"), ("age_score", "age"),
             ("mix_score", "mix"), ("activity_score", "activity")]
    scored = ledger.customers.select("customer_id", "full_name", "email").join(
        factors.select("customer_id", *[c for c, _ in names]), "customer_id", "left")
    scored = scored.select("customer_id", "full_name", "email",
                           *[F.coalesce(F.col(c), F.lit(NO_ACCOUNT_SCORES[n])).cast("int").alias(c) for c, n in names])
    k = sum((F.col(c) * weights[n] for c, n in names), F.lit(0))
    scored = scored.withColumn("_k", k)
    credit_score = (F.lit(300) + F.call_function("div", F.col("_k") * 11 + 100, F.lit(200))).cast("int")
    grade = (F.when(credit_score >= 750, "EXCELLENT").when(credit_score >= 670, "GOOD")
             .when(credit_score >= 580, "FAIR").otherwise("POOR"))
    return scored.select(
        "customer_id", "full_name", "email", *[c for c, _ in names],
        (F.col("_k").cast(DecimalType(9, 0)) / 100).cast(DecimalType(5, 2)).alias("composite_score"),
        credit_score.alias("credit_score"),
        grade.alias("credit_grade"))
