"""Expose the ledger and its derived views under stable names for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.operators import analytics, credit, fraud
from ledgerlens.session import materialize
from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.schemas import LEDGER_TABLES


def view_frames(ledger: Ledger, as_of=None) -> dict[str, DataFrame]:
    """Derived views by name, over the ledger tables.

    The flag table and the scores are stored once (below the checkpoint
    folder) and the views that depend on them read the stored copies, as a
    stored flag table is read by the fraud views.
    """
    flags = materialize(fraud.fraud_flags(ledger, as_of))
    scores = materialize(credit.credit_scores(ledger, as_of))
    return {
        "v_payment_history": credit.payment_history(ledger),
        "v_credit_utilization": credit.credit_utilization(ledger),
        "v_account_age": credit.account_age(ledger, as_of),
        "v_credit_mix": credit.credit_mix(ledger),
        "v_recent_activity": credit.recent_activity(ledger, as_of),
        "v_credit_scores": scores,
        "v_fraud_flags": flags,
        "v_fraud_summary": fraud.fraud_summary(ledger, as_of, flags=flags),
        "v_customer_risk_dashboard": fraud.decide(scores, fraud.fraud_summary(ledger, as_of, flags=flags)),
        "v_monthly_trends": analytics.monthly_trends(ledger),
        "v_savings_projections": analytics.savings_projections(ledger),
        "v_customer_segments": analytics.customer_segments(ledger, as_of),
    }


def register_views(ledger: Ledger, as_of=None) -> list[str]:
    """Register the five ledger tables and the derived ``v_*`` views as temporary views."""
    names = []
    for table in LEDGER_TABLES:
        ledger.table(table).createOrReplaceTempView(table)
        names.append(table)
    for name, frame in view_frames(ledger, as_of).items():
        frame.createOrReplaceTempView(name)
        names.append(name)
    return names


def view_row_counts(ledger: Ledger, as_of=None) -> DataFrame:
    """Register the views and count each one's rows with ad-hoc SQL over them."""
    names = register_views(ledger, as_of)
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return ledger.spark.sql(sql)
