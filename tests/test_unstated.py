"""Queries without a fixed statement, checked against brute force or their parts."""

import math
import uuid

from ledgerlens.operators import analytics, reports, views
from ledgerlens.plans.dashboard import dashboard_refresh
from ledgerlens.session import shared_dir
from ledgerlens.sources.ledger import load_ledger


def test_percentiles_within_rank_error(spark, data_dir):
    lg = load_ledger(spark, f"{data_dir}/sf0.01")
    values = sorted(r.net_worth for r in analytics.balance_sheets(lg).select("net_worth").collect())
    n = len(values)
    got = {r.percentile: r.net_worth for r in analytics.approx_net_worth_percentiles(lg).collect()}
    assert sorted(got) == [1, 5, 10, 25, 50, 75, 90, 95, 99]
    previous = None
    for p, v in sorted(got.items()):
        target = math.ceil(p * n / 100)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(r - target) for r in positions) <= 0.01 * n
        assert previous is None or v >= previous
        previous = v


def test_views_answer_sql(spark, data_dir):
    lg = load_ledger(spark, f"{data_dir}/sf0.001")
    names = views.register_views(lg)
    assert {"customers", "txns", "v_credit_scores", "v_fraud_flags", "v_customer_segments"} <= set(names)
    joined = spark.sql("SELECT s.segment, d.loan_decision, count(*) AS n FROM v_customer_segments s "
                       "JOIN v_customer_risk_dashboard d USING (customer_id) GROUP BY 1, 2")
    assert sum(r.n for r in joined.collect()) == spark.sql("SELECT count(*) FROM v_customer_segments").first()[0]


def test_dashboard_refresh_matches_datasets(spark, data_dir):
    lg = load_ledger(spark, f"{data_dir}/sf0.001")
    out = f"{shared_dir(spark)}/dashboard-{uuid.uuid4().hex[:8]}"
    counts = {r.dataset: r.rows for r in dashboard_refresh(lg, out).collect()}
    assert counts["score_bands"] == 5 and counts["portfolio_kpis"] == 1
    stored = sorted(tuple(r) for r in spark.read.parquet(f"{out}/grade_distribution").collect())
    assert stored == sorted(tuple(r) for r in reports.grade_distribution(lg).collect())
    assert counts["customer_cash_flow"] == reports.customer_cash_flow(lg).count()
