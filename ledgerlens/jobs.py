"""Runnable jobs: one function per query, taking a session and the folder of tables.

Each job reads the tables it needs from ``path`` (``{path}/{table}.parquet``),
runs its operator with the default parameters and returns a lazy DataFrame.
Jobs that write tables (ingest, refresh, migration, streams) write below the
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (analytics, backtest, cases, credit, fraud, holdings, market, merchants, model, quality, reports,
                                  statements, views)
from ledgerlens.plans import books, dashboard, flags, ingest, market_run, merge, migrate, nightly, risk
from ledgerlens.plans.io import write_and_read
from ledgerlens.session import new_run_dir, prepare
from ledgerlens.sources.ledger import Ledger, load_ledger


def _ledger(spark: SparkSession, path: str) -> Ledger:
    return load_ledger(prepare(spark), path)


# credit scoring
def payment_history(spark: SparkSession, path: str) -> DataFrame:
    return credit.payment_history(_ledger(spark, path))


def credit_utilization(spark: SparkSession, path: str) -> DataFrame:
    return credit.credit_utilization(_ledger(spark, path))


def account_age(spark: SparkSession, path: str) -> DataFrame:
    return credit.account_age(_ledger(spark, path))


def credit_mix(spark: SparkSession, path: str) -> DataFrame:
    return credit.credit_mix(_ledger(spark, path))


def recent_activity(spark: SparkSession, path: str) -> DataFrame:
    return credit.recent_activity(_ledger(spark, path))


def credit_scores(spark: SparkSession, path: str) -> DataFrame:
    return credit.credit_scores(_ledger(spark, path))


def score_backtest(spark: SparkSession, path: str) -> DataFrame:
    """Past scores beside what followed; the share missed per grade is written beside the run and logged."""
    out_dir = new_run_dir(spark, "score_backtest")
    scores = backtest.score_backtest(_ledger(spark, path), out_dir)
    report = write_and_read(backtest.missed_share_by_grade(scores), f"{out_dir}/missed_by_grade")
    for row in report.collect():  # one row per grade
        logging.getLogger("ledgerlens").info("grade %s: %s of %s instalments missed", row.credit_grade, row.missed_after, row.due_after)
    return scores


# fraud rules
def large_transactions(spark: SparkSession, path: str) -> DataFrame:
    return fraud.large_transactions(_ledger(spark, path))


def large_transactions_all_activity(spark: SparkSession, path: str) -> DataFrame:
    return fraud.large_transactions_all_activity(_ledger(spark, path))


def velocity_flags(spark: SparkSession, path: str) -> DataFrame:
    return fraud.velocity_flags(_ledger(spark, path))


def foreign_transaction_flags(spark: SparkSession, path: str) -> DataFrame:
    return fraud.foreign_transaction_flags(_ledger(spark, path))


def account_drain_flags(spark: SparkSession, path: str) -> DataFrame:
    return fraud.account_drain_flags(_ledger(spark, path))


def dormant_account_flags(spark: SparkSession, path: str) -> DataFrame:
    return fraud.dormant_account_flags(_ledger(spark, path))


def fraud_flags(spark: SparkSession, path: str) -> DataFrame:
    return fraud.fraud_flags(_ledger(spark, path))


def flag_volume_by_month(spark: SparkSession, path: str) -> DataFrame:
    return fraud.flag_volume_by_month(_ledger(spark, path))


def fraud_summary(spark: SparkSession, path: str) -> DataFrame:
    return fraud.fraud_summary(_ledger(spark, path))


def customer_risk_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return fraud.customer_risk_dashboard(_ledger(spark, path))


# customer and cash-flow analytics
def expense_ratio_ranking(spark: SparkSession, path: str) -> DataFrame:
    return analytics.expense_ratio_ranking(_ledger(spark, path))


def overspend_months(spark: SparkSession, path: str) -> DataFrame:
    return analytics.overspend_months(_ledger(spark, path))


def net_worth_ranking(spark: SparkSession, path: str) -> DataFrame:
    return analytics.net_worth_ranking(_ledger(spark, path))


def approx_net_worth_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_net_worth_percentiles(_ledger(spark, path))


def loan_delinquency(spark: SparkSession, path: str) -> DataFrame:
    return analytics.loan_delinquency(_ledger(spark, path))


def category_growth(spark: SparkSession, path: str) -> DataFrame:
    return analytics.category_growth(_ledger(spark, path))


def monthly_trends(spark: SparkSession, path: str) -> DataFrame:
    return analytics.monthly_trends(_ledger(spark, path))


def portfolio_cash_flow(spark: SparkSession, path: str) -> DataFrame:
    return analytics.portfolio_cash_flow(_ledger(spark, path))


def savings_projections(spark: SparkSession, path: str) -> DataFrame:
    return analytics.savings_projections(_ledger(spark, path))


def customer_segments(spark: SparkSession, path: str) -> DataFrame:
    return analytics.customer_segments(_ledger(spark, path))


def customer_segments_weighted(spark: SparkSession, path: str) -> DataFrame:
    return analytics.customer_segments_weighted(_ledger(spark, path))


# dashboard datasets
def top_credit_scores(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_credit_scores(_ledger(spark, path))


def grade_distribution(spark: SparkSession, path: str) -> DataFrame:
    return reports.grade_distribution(_ledger(spark, path))


def customer_cash_flow(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_cash_flow(_ledger(spark, path))


def top_spending_categories(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_spending_categories(_ledger(spark, path))


def segment_distribution(spark: SparkSession, path: str) -> DataFrame:
    return reports.segment_distribution(_ledger(spark, path))


def risk_distribution(spark: SparkSession, path: str) -> DataFrame:
    return reports.risk_distribution(_ledger(spark, path))


def savings_series(spark: SparkSession, path: str) -> DataFrame:
    return reports.savings_series(_ledger(spark, path))


def portfolio_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.portfolio_kpis(_ledger(spark, path))


def score_bands(spark: SparkSession, path: str) -> DataFrame:
    return reports.score_bands(_ledger(spark, path))


def loan_health(spark: SparkSession, path: str) -> DataFrame:
    return reports.loan_health(_ledger(spark, path))


def factor_profile(spark: SparkSession, path: str) -> DataFrame:
    return reports.factor_profile(_ledger(spark, path))


def top_balance_sheets(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_balance_sheets(_ledger(spark, path))


# market feeds
def parse_stock_quotes(spark: SparkSession, path: str) -> DataFrame:
    return market.parse_stock_quotes(_ledger(spark, path))


def parse_intraday_bars(spark: SparkSession, path: str) -> DataFrame:
    return market.parse_intraday_bars(_ledger(spark, path))


def parse_company_overviews(spark: SparkSession, path: str) -> DataFrame:
    return market.parse_company_overviews(_ledger(spark, path))


def parse_crypto_spots(spark: SparkSession, path: str) -> DataFrame:
    return market.parse_crypto_spots(_ledger(spark, path))


def parse_crypto_history(spark: SparkSession, path: str) -> DataFrame:
    return market.parse_crypto_history(_ledger(spark, path))


def payload_rejects(spark: SparkSession, path: str) -> DataFrame:
    return market.payload_rejects(_ledger(spark, path))


def latest_stock_quotes(spark: SparkSession, path: str) -> DataFrame:
    return market.latest_stock_quotes(_ledger(spark, path))


def eligible_accounts(spark: SparkSession, path: str) -> DataFrame:
    return market.eligible_accounts(_ledger(spark, path))


def price_trades(spark: SparkSession, path: str) -> DataFrame:
    return market.price_trades(_ledger(spark, path))


def post_stock_trades(spark: SparkSession, path: str) -> DataFrame:
    return market.post_stock_trades(_ledger(spark, path))


def post_crypto_trades(spark: SparkSession, path: str) -> DataFrame:
    return market.post_crypto_trades(_ledger(spark, path))


def enrich_stock_notes(spark: SparkSession, path: str) -> DataFrame:
    return market.enrich_stock_notes(_ledger(spark, path))


def enrich_crypto_notes(spark: SparkSession, path: str) -> DataFrame:
    return market.enrich_crypto_notes(_ledger(spark, path))


def volatile_symbols(spark: SparkSession, path: str) -> DataFrame:
    return market.volatile_symbols(_ledger(spark, path))


def tag_volatile_day(spark: SparkSession, path: str) -> DataFrame:
    return market.tag_volatile_day(_ledger(spark, path))


def enrich_market_notes(spark: SparkSession, path: str) -> DataFrame:
    return market.enrich_market_notes(_ledger(spark, path))


def market_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return market.market_snapshot(_ledger(spark, path))


def recent_runs(spark: SparkSession, path: str) -> DataFrame:
    return market.recent_runs(_ledger(spark, path))


def investment_positions(spark: SparkSession, path: str) -> DataFrame:
    return holdings.investment_positions(_ledger(spark, path))


def realised_gains(spark: SparkSession, path: str) -> DataFrame:
    return holdings.realised_gains(_ledger(spark, path))


# statements, and records of one person
def account_statements(spark: SparkSession, path: str) -> DataFrame:
    return statements.account_statements(_ledger(spark, path))


def double_entry_books(spark: SparkSession, path: str) -> DataFrame:
    return books.double_entry_books(_ledger(spark, path), new_run_dir(spark, "double_entry_books"))


def merge_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    return merge.merge_duplicate_customers(_ledger(spark, path), new_run_dir(spark, "merge_duplicate_customers"))


# reviews and the fraud model
def fraud_cases(spark: SparkSession, path: str) -> DataFrame:
    return cases.fraud_cases(_ledger(spark, path))


def compromised_merchants(spark: SparkSession, path: str) -> DataFrame:
    return merchants.compromised_merchants(_ledger(spark, path))


def replace_flags(spark: SparkSession, path: str) -> DataFrame:
    return flags.replace_flags(_ledger(spark, path), new_run_dir(spark, "replace_flags"))


def rerun_fraud_rule(spark: SparkSession, path: str) -> DataFrame:
    """The flag table stored a month earlier, after the large-debit rule ran again at five times the mean."""
    ledger, table_dir = _ledger(spark, path), new_run_dir(spark, "rerun_fraud_rule")
    flags.replace_flags(ledger, table_dir, as_of="2024-12-01")
    return flags.rerun_large_transactions(ledger, table_dir, multiple=5)


def flag_review_precision(spark: SparkSession, path: str) -> DataFrame:
    return fraud.flag_review_precision(_ledger(spark, path))


def confirmed_fraud_model(spark: SparkSession, path: str) -> DataFrame:
    """Fraud probability per posting; the held-out AUC is written beside the run and logged."""
    ledger = _ledger(spark, path)
    scores = model.confirmed_fraud_model(ledger)
    report = model.held_out_auc(ledger, scores)
    report.write.parquet(f"{new_run_dir(spark, 'confirmed_fraud_model')}/held_out_report")
    row = report.first()
    logging.getLogger("ledgerlens").info("fraud model held-out AUC %s on %s verdicts", row.auc, row.held_out)
    return scores


# ledger quality
def audit_constraints(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_constraints(_ledger(spark, path))


def insert_or_ignore(spark: SparkSession, path: str) -> DataFrame:
    return quality.insert_or_ignore(_ledger(spark, path).accounts)


def ensure_categories(spark: SparkSession, path: str) -> DataFrame:
    return quality.ensure_categories(_ledger(spark, path).categories)


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.table_counts(_ledger(spark, path))


# end-to-end runs, each writing below a fresh folder of the shared work folder
def risk_refresh(spark: SparkSession, path: str) -> DataFrame:
    return risk.risk_refresh(_ledger(spark, path), new_run_dir(spark, "risk_refresh"))


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.dashboard_refresh(_ledger(spark, path), new_run_dir(spark, "dashboard_refresh"))


def migrate_ledger(spark: SparkSession, path: str) -> DataFrame:
    return migrate.migrate_ledger(_ledger(spark, path), new_run_dir(spark, "migrate_ledger"))


def ledger_ingest(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ledger_ingest(prepare(spark), path, new_run_dir(spark, "ledger_ingest"))


def market_ingest(spark: SparkSession, path: str) -> DataFrame:
    return market_run.market_ingest(_ledger(spark, path), new_run_dir(spark, "market_ingest"))


def nightly_run(spark: SparkSession, path: str) -> DataFrame:
    return nightly.nightly_run(prepare(spark), path, new_run_dir(spark, "nightly_run"))


def register_views(spark: SparkSession, path: str) -> DataFrame:
    return views.view_row_counts(_ledger(spark, path))
