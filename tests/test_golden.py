"""Published and derived results of the five-customer demonstration ledger."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import analytics, credit, fraud, reports
from tests.seed import seed_ledger

AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
EARLY = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def seed(spark):
    return seed_ledger(spark)


def by_id(rows, key="customer_id"):
    return {r[key]: r for r in rows}


def test_scores_and_decisions(seed):
    rows = by_id(fraud.customer_risk_dashboard(seed, AS_OF).collect())
    expected = {1: (755, "EXCELLENT", "82.75", "MEDIUM RISK", 1), 2: (678, "GOOD", "68.75", "CLEAN", 0),
                3: (743, "GOOD", "80.50", "CLEAN", 0), 4: (755, "EXCELLENT", "82.75", "CLEAN", 0),
                5: (732, "GOOD", "78.50", "CLEAN", 0)}
    for cid, (score, grade, composite, risk, flags) in expected.items():
        r = rows[cid]
        assert (r.credit_score, r.credit_grade, r.composite_score, r.fraud_risk_level, r.fraud_flags) == \
            (score, grade, Decimal(composite), risk, flags)
        assert r.loan_decision == "APPROVED"
    assert rows[2].fraud_flag_types == "None"


def test_factor_scores(seed):
    rows = by_id(credit.credit_scores(seed, AS_OF).collect())
    expected = {1: (100, 80, 85, 60, 50), 2: (50, 85, 85, 80, 50), 3: (100, 80, 70, 60, 50),
                4: (100, 80, 85, 60, 50), 5: (100, 80, 70, 40, 50)}
    for cid, factors in expected.items():
        r = rows[cid]
        assert (r.payment_score, r.utilization_score, r.age_score, r.mix_score, r.activity_score) == factors


def test_only_one_flag(seed):
    flags = fraud.fraud_flags(seed, AS_OF).collect()
    assert [(f.flag_type, f.transaction_id) for f in flags] == [("LARGE_TRANSACTION", 3)]
    large = fraud.large_transactions(seed).collect()[0]
    assert large.account_mean == Decimal("404.26")
    assert large.description == "Debit of $1500.0 exceeds 3x account avg ($404.26)"


def test_utilization_and_delinquency(seed):
    util = by_id(credit.credit_utilization(seed).collect())
    assert util[2].utilization_pct == Decimal("19.17")
    d = by_id(analytics.loan_delinquency(seed).collect())[2]
    assert (d.total_loan_payments, d.problematic_payments, d.pct_problematic, d.worst_late_days, d.total_unpaid) == \
        (6, 4, Decimal("66.7"), 15, Decimal("1200.00"))


def test_savings_projection(seed):
    rows = analytics.savings_projections(seed).collect()
    assert len(rows) == 36
    final = {r.account_id: r.projected_balance for r in rows if r.month_number == 12}
    assert final == {2: 12426.80, 7: 517.78, 9: 88023.19}


def test_top_spending_categories(seed):
    rows = reports.top_spending_categories(seed).collect()
    assert [(r.category_name, r.total) for r in rows] == [
        ("Rent", Decimal("9200.00")), ("Travel", Decimal("5000.00")), ("Loan Payment", Decimal("1350.00")),
        ("Shopping", Decimal("700.00")), ("Groceries", Decimal("683.80")), ("Healthcare", Decimal("350.00")),
        ("Utilities", Decimal("195.00")), ("Entertainment", Decimal("105.98"))]


def test_churned_at_late_as_of(seed):
    assert {r.segment for r in analytics.customer_segments(seed, AS_OF).collect()} == {"CHURNED"}


def test_rankings_and_segments_early(seed):
    ratio = by_id(analytics.expense_ratio_ranking(seed).collect())
    assert {c: (r.expense_ratio_pct, r.rank_highest_spender) for c, r in ratio.items()} == {
        1: (Decimal("18.87"), 4), 2: (Decimal("15.05"), 5), 3: (Decimal("20.83"), 2), 4: (Decimal("19.29"), 3),
        5: (Decimal("24.09"), 1)}
    worth = by_id(analytics.net_worth_ranking(seed).collect())
    assert {c: (r.net_worth, r.wealth_rank) for c, r in worth.items()} == {
        1: (Decimal("16250.75"), 2), 2: (Decimal("-8399.50"), 5), 3: (Decimal("1700.00"), 3),
        4: (Decimal("107000.00"), 1), 5: (Decimal("320.00"), 4)}
    assert worth[2].net_worth_display == "$-8,399.50"
    seg = by_id(analytics.customer_segments(seed, EARLY).collect())
    assert {c: (r.days_since_last_txn, r.savings_rate_pct, r.avg_monthly_income, r.total_assets, r.total_txns,
                r.segment) for c, r in seg.items()} == {
        1: (22, Decimal("81.1"), Decimal("5000.00"), Decimal("16250.75"), 10, "GROWING"),
        2: (30, Decimal("84.9"), Decimal("9500.00"), Decimal("8900.50"), 9, "GROWING"),
        3: (29, Decimal("79.2"), Decimal("2800.00"), Decimal("1700.00"), 7, "GROWING"),
        4: (41, Decimal("80.7"), Decimal("19962.50"), Decimal("107000.00"), 6, "HIGH VALUE"),
        5: (12, Decimal("75.9"), Decimal("2200.00"), Decimal("320.00"), 5, "GROWING")}
    weighted = by_id(analytics.customer_segments_weighted(seed, EARLY).collect())
    assert {c: (r.total_assets, r.total_txns, r.segment) for c, r in weighted.items()} == {
        1: (Decimal("163522.50"), 30, "HIGH VALUE"), 2: (Decimal("133507.50"), 27, "HIGH VALUE"),
        3: (Decimal("26700.00"), 21, "GROWING"), 4: (Decimal("434000.00"), 12, "HIGH VALUE"),
        5: (Decimal("3200.00"), 10, "GROWING")}
