"""Dashboard datasets: small, aggregated DataFrames derived from scores, flags,
segments and balance sheets.

Top-k reports sort with ``orderBy().limit()``, which Spark runs as a per-task
top-k followed by a merge of k rows per task; shares divide by a one-row total
that is broadcast.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import BIG_MONEY, MONEY, cents, div_half_up
from ledgerlens.operators import analytics, credit, fraud
from ledgerlens.operators.common import completed_rows
from ledgerlens.sources.ledger import Ledger

# Score-chart bands (inclusive bounds), in chart order.
SCORE_BANDS = [("300-579", 300, 579), ("580-669", 580, 669), ("670-739", 670, 739),
               ("740-799", 740, 799), ("800-850", 800, 850)]
FACTORS = [("payment", "payment_score"), ("utilization", "utilization_score"), ("age", "age_score"),
           ("mix", "mix_score"), ("activity", "activity_score")]


def _share(counts: DataFrame, count_col: str) -> DataFrame:
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("share_pct", (F.col(count_col) * 100.0 / total).cast("double"))


def _pick(frame: DataFrame, ids) -> DataFrame:
    if ids is None:
        return frame
    if isinstance(ids, DataFrame):
        return frame.join(ids.select(F.col(ids.columns[0]).alias("customer_id")), "customer_id", "left_semi")
    return frame.where(F.col("customer_id").isin(list(ids)))


def top_credit_scores(ledger: Ledger, as_of=None, k: int = 10, scores: DataFrame | None = None) -> DataFrame:
    """The k highest credit scores (ties by customer_id), with grade and factor scores."""
    s = scores if scores is not None else credit.credit_scores(ledger, as_of)
    return s.orderBy(F.col("credit_score").desc(), F.col("customer_id").asc()).limit(k).select(
        "customer_id", "full_name", "credit_score", "credit_grade", *[c for _, c in FACTORS])


def grade_distribution(ledger: Ledger, as_of=None, scores: DataFrame | None = None) -> DataFrame:
    """Customers, share of all customers and mean score (half-up) per credit grade."""
    s = scores if scores is not None else credit.credit_scores(ledger, as_of)
    per_grade = s.groupBy("credit_grade").agg(F.count(F.lit(1)).alias("customers"),
                                              F.sum("credit_score").alias("_sum"))
    return _share(per_grade, "customers").select(
        "credit_grade", F.col("customers").cast("long"), "share_pct",
        div_half_up(F.col("_sum"), F.col("customers"), 0).cast("int").alias("avg_score"))


def customer_cash_flow(ledger: Ledger, customer_ids=None) -> DataFrame:
    """Completed income and expenses per customer and month (all customers by default)."""
    flows = analytics._customer_month_flows(ledger).where(F.col("txn_count") > 0)
    return _pick(flows, customer_ids).select(
        "customer_id", "full_name", "month", F.col("income").cast(MONEY).alias("income"),
        F.col("expenses").cast(MONEY).alias("expenses"))


def top_spending_categories(ledger: Ledger, k: int = 8) -> DataFrame:
    """The k expense categories with the largest completed debits (ties by name)."""
    cats = F.broadcast(ledger.categories.where(F.col("category_type") == "EXPENSE")
                       .select("category_id", "category_name", "category_type"))
    p = ledger.postings_of("category_id", "status", "txn_type", "amount").where(completed_rows() & (F.col("txn_type") == "DEBIT"))
    per_cat = p.groupBy("category_id").agg(F.sum(cents("amount")).alias("_s"))
    totals = per_cat.join(cats, "category_id").groupBy("category_name", "category_type").agg(
        F.sum("_s").cast(BIG_MONEY).alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("category_name").asc()).limit(k)


def segment_distribution(ledger: Ledger, as_of=None, segments: DataFrame | None = None) -> DataFrame:
    """Customers per segment (true totals), largest first."""
    s = segments if segments is not None else analytics.customer_segments(ledger, as_of)
    return (s.groupBy("segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
            .orderBy(F.col("customers").desc(), "segment"))


def risk_distribution(ledger: Ledger, as_of=None, summary: DataFrame | None = None) -> DataFrame:
    """Customers per fraud risk level."""
    s = summary if summary is not None else fraud.fraud_summary(ledger, as_of)
    return s.groupBy("risk_level").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def savings_series(ledger: Ledger, customer_ids=None) -> DataFrame:
    """Projected savings balance and interest by month (all customers by default)."""
    proj = _pick(analytics.savings_projections(ledger), customer_ids)
    return proj.select("customer_id", "full_name", "account_id", "month_number", "projected_balance",
                       "interest_earned")


def portfolio_kpis(ledger: Ledger, as_of=None, scores: DataFrame | None = None,
                   summary: DataFrame | None = None) -> DataFrame:
    """One row: customers, accounts, distinct transactions, mean score, flagged customers, share clean."""
    s = scores if scores is not None else credit.credit_scores(ledger, as_of)
    fs = summary if summary is not None else fraud.fraud_summary(ledger, as_of)
    row = ledger.customers.agg(F.count(F.lit(1)).alias("customers")).select(
        "customers",
        ledger.accounts.agg(F.count(F.lit(1))).scalar().alias("accounts"),
        ledger.txns.agg(F.count_distinct("transaction_id")).scalar().alias("transactions"),
        s.agg(F.sum("credit_score")).scalar().alias("_ss"),
        s.agg(F.count(F.lit(1))).scalar().alias("_sn"),
        fs.agg(F.count_if(F.col("total_flags") > 0)).scalar().alias("flagged_customers"))
    return row.select(
        F.col("customers").cast("long"), F.col("accounts").cast("long"), F.col("transactions").cast("long"),
        div_half_up(F.col("_ss"), F.col("_sn"), 0).cast("int").alias("avg_credit_score"),
        F.col("flagged_customers").cast("long"),
        div_half_up(F.col("customers") - F.col("flagged_customers"), F.col("customers"), 1, factor=100,
                    precision=4).cast(DecimalType(4, 1)).alias("pct_clean"))


def score_bands(ledger: Ledger, as_of=None, scores: DataFrame | None = None) -> DataFrame:
    """Customers per score-chart band; every band listed, zero when empty."""
    s = scores if scores is not None else credit.credit_scores(ledger, as_of)
    counts = s.agg(*[F.count_if(F.col("credit_score").between(lo, hi)).alias(f"_b{i}")
                     for i, (_, lo, hi) in enumerate(SCORE_BANDS)])
    stacked = ", ".join(f"'{name}', _b{i}" for i, (name, _, _) in enumerate(SCORE_BANDS))
    return counts.selectExpr(f"stack({len(SCORE_BANDS)}, {stacked}) as (band, customers)") \
        .select("band", F.col("customers").cast("long"))


def loan_health(ledger: Ledger) -> DataFrame:
    """Instalments per repayment status as stored, and their share of all instalments."""
    per_status = ledger.loan_payments.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("instalments"))
    return _share(per_status, "instalments")


def factor_profile(ledger: Ledger, as_of=None, customer_ids=None, scores: DataFrame | None = None) -> DataFrame:
    """The five factor scores per customer as (customer, factor, score) rows."""
    s = _pick(scores if scores is not None else credit.credit_scores(ledger, as_of), customer_ids)
    named = s.select("customer_id", *[F.col(c).alias(name) for name, c in FACTORS])
    return named.unpivot("customer_id", [name for name, _ in FACTORS], "factor", "score") \
        .select("customer_id", "factor", F.col("score").cast("int"))


def top_balance_sheets(ledger: Ledger, k: int = 6, by: str = "assets") -> DataFrame:
    """Assets and liabilities of the k customers with the largest ``by`` ('assets',
    'liabilities' or 'net_worth'; ties by customer_id)."""
    sheets = analytics.balance_sheets(ledger)
    measure = {"assets": "total_assets", "liabilities": "total_liabilities", "net_worth": "net_worth"}[by]
    return sheets.orderBy(F.col(measure).desc(), F.col("customer_id").asc()).limit(k).select(
        "customer_id", "full_name", "total_assets", "total_liabilities")


