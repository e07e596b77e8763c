"""Refresh every dashboard dataset in one run.

Scores, the fraud summary, segments and balance sheets are computed once and
stored; the small datasets are derived from the stored copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import analytics, credit, fraud, reports
from ledgerlens.plans.io import write_and_read, write_table
from ledgerlens.sources.ledger import Ledger


def dashboard_refresh(ledger: Ledger, out_dir: str, as_of=None) -> DataFrame:
    """Write each dashboard dataset below ``out_dir``; return (dataset, rows) per dataset."""
    scores = write_and_read(credit.credit_scores(ledger, as_of), f"{out_dir}/credit_scores")
    summary = write_and_read(fraud.fraud_summary(ledger, as_of), f"{out_dir}/fraud_summary")
    segments = write_and_read(analytics.customer_segments(ledger, as_of), f"{out_dir}/customer_segments")
    datasets = {
        "top_credit_scores": reports.top_credit_scores(ledger, scores=scores),
        "grade_distribution": reports.grade_distribution(ledger, scores=scores),
        "customer_cash_flow": reports.customer_cash_flow(ledger),
        "top_spending_categories": reports.top_spending_categories(ledger),
        "segment_distribution": reports.segment_distribution(ledger, segments=segments),
        "risk_distribution": reports.risk_distribution(ledger, summary=summary),
        "savings_series": reports.savings_series(ledger),
        "portfolio_kpis": reports.portfolio_kpis(ledger, scores=scores, summary=summary),
        "score_bands": reports.score_bands(ledger, scores=scores),
        "loan_health": reports.loan_health(ledger),
        "factor_profile": reports.factor_profile(ledger, scores=scores),
        "top_balance_sheets": reports.top_balance_sheets(ledger),
        "portfolio_cash_flow": analytics.portfolio_cash_flow(ledger),
    }
    spark = ledger.spark
    counts = None
    for name, frame in datasets.items():
        path = f"{out_dir}/{name}"
        write_table(frame, path)
        row = spark.read.parquet(path).agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"))
        counts = row if counts is None else counts.unionByName(row)
    return counts
