"""Band edges, ties and NULL cases of the scoring, fraud and report rules."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import analytics, credit, fraud
from tests.ledgers import account, customer, ledger, txn

T0 = "2024-03-01 12:00:00"


def at(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def flagged(frame):
    return sorted(r.transaction_id for r in frame.collect())


def test_velocity_window_is_centred_and_inclusive(spark):
    accts = [account(a, 1) for a in (1, 2, 3)]
    rows = [txn(1, 1, at(0), 10), txn(2, 1, at(540), 10), txn(3, 1, at(1080), 10),          # minutes 0, 9, 18
            txn(4, 2, at(0), 10), txn(5, 2, at(300), 10), txn(6, 2, at(600), 10),           # 0, 300, 600 s
            txn(7, 3, at(0), 10), txn(8, 3, at(300), 10), txn(9, 3, at(601), 10),           # 0, 300, 601 s
            txn(10, 3, at(90000), 10), txn(11, 3, at(90000), 10),
            txn(12, 3, at(90000), 10, status="FAILED")]                                     # two done + one failed
    lg = ledger(spark, customers=[customer(1)], accounts=accts, txns=rows)
    assert flagged(fraud.velocity_flags(lg)) == [2, 4, 5, 6, 8, 12]


def test_velocity_across_bucket_edge(spark):
    midnight = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    rows = [txn(1, 1, midnight - dt.timedelta(seconds=200), 1), txn(2, 1, midnight + dt.timedelta(seconds=100), 1),
            txn(3, 1, midnight + dt.timedelta(seconds=350), 1)]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(1, 1)], txns=rows)
    assert flagged(fraud.velocity_flags(lg)) == [1, 2, 3]


def test_foreign_first_ties_and_nulls(spark):
    rows = [txn(1, 1, "2024-01-01", 5, country="UK"), txn(2, 1, "2024-01-01", 5, country="UK"),
            txn(3, 1, "2024-02-01", 5, country="UK"), txn(4, 1, "2024-01-01", 5, country=None),
            txn(5, 2, "2024-01-01", 5, country="UK", status="FAILED"), txn(6, 2, "2024-01-02", 5, country="UK"),
            txn(7, 2, None, 5, country="FR"), txn(8, 2, "2024-01-03", 5, country="us")]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(1, 1), account(2, 1)], txns=rows)
    assert flagged(fraud.foreign_transaction_flags(lg)) == [1, 2, 6, 7, 8]


def test_drain_ratio_edge(spark):
    rows = [txn(1, 1, "2024-01-05", 100, "CREDIT"), txn(2, 1, "2024-01-06", 150),
            txn(3, 2, "2024-01-05", 100, "CREDIT"), txn(4, 2, "2024-01-06", 150.01),
            txn(5, 3, "2024-01-06", 500)]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(a, 1) for a in (1, 2, 3)], txns=rows)
    out = fraud.account_drain_flags(lg).collect()
    assert [(r.account_id, r.flag_month, r.excess_pct) for r in out] == [(2, "2024-01", Decimal("50.0"))]
    assert out[0].description == "Month 2024-01: Debits ($150.01) exceeded credits ($100.0) by 50.0%"


def test_dormant_gap_edge_and_ties(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [txn(1, 1, start, 1), txn(2, 1, start + dt.timedelta(days=60), 1),
            txn(3, 2, start, 1), txn(4, 2, start + dt.timedelta(days=60, microseconds=1), 1),
            txn(5, 3, start, 1), txn(6, 3, start + dt.timedelta(days=61), 1),
            txn(7, 3, start + dt.timedelta(days=61), 1), txn(8, 3, start + dt.timedelta(days=30), 1, status="FAILED")]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(a, 1) for a in (1, 2, 3)], txns=rows)
    out = {r.transaction_id: r.gap_days for r in fraud.dormant_account_flags(lg).collect()}
    assert out == {4: 60, 6: 61, 7: 61}


def test_large_needs_four_debits(spark):
    rows = [txn(i, 1, f"2024-01-0{i}", 1) for i in (1, 2, 3)] + [txn(4, 1, "2024-01-04", 9)]
    rows += [txn(10 + i, 2, f"2024-01-0{i}", 1) for i in (1, 2, 3)] + [txn(14, 2, "2024-01-04", 9.01)]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(1, 1), account(2, 1)], txns=rows)
    assert flagged(fraud.large_transactions(lg)) == [14]


def test_repeated_rows_count_once(spark):
    rows = [txn(1, 1, "2024-01-01", 100, "CREDIT")] * 3 + [txn(2, 1, "2024-01-02", 40)] * 2
    lg = ledger(spark, customers=[customer(1)], accounts=[account(1, 1)], txns=rows)
    r = analytics.expense_ratio_ranking(lg).collect()[0]
    assert (r.total_income, r.total_expenses, r.expense_ratio_pct) == (Decimal("100.00"), Decimal("40.00"),
                                                                       Decimal("40.00"))


def test_payment_and_utilization_bands(spark):
    loans = [{"payment_id": i, "account_id": i, "due_date": dt.date(2024, 1, 1), "amount_due": 1.0, "principal": 1.0,
              "interest": 0.0, "amount_paid": 1.0, "status": "PAID", "days_late": late}
             for i, late in [(1, 29), (2, 30), (3, 59), (4, 60)]]
    accts = [account(i, i, "LOAN") for i in (1, 2, 3, 4)]
    accts += [account(10 + i, 10 + i, "CREDIT", balance=-b) for i, b in enumerate([500, 500.2, 3500, 3500.5])]
    custs = [customer(i) for i in (1, 2, 3, 4)] + [customer(10 + i, limit=5000.0) for i in range(4)]
    lg = ledger(spark, customers=custs, accounts=accts, loan_payments=loans)
    pay = {r.customer_id: r.payment_score for r in credit.payment_history(lg).collect()}
    assert [pay[i] for i in (1, 2, 3, 4)] == [95, 85, 85, 70]
    util = {r.customer_id: r.utilization_score for r in credit.credit_utilization(lg).collect()}
    assert [util[10 + i] for i in range(4)] == [100, 85, 45, 20]


def test_age_and_activity_edges(spark):
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    accts = [account(1, 1, opened="2024-01-02"), account(2, 2, opened="2024-01-01"), account(3, 3)]
    rows = [txn(1, 3, "2024-10-03 00:00:00", 5), txn(2, 3, dt.datetime(2024, 10, 2, 23, 59, 59, tzinfo=dt.timezone.utc), 5)]
    lg = ledger(spark, customers=[customer(1), customer(2), customer(3), customer(4)], accounts=accts, txns=rows)
    age = {r.customer_id: r.age_score for r in credit.account_age(lg, as_of).collect()}
    assert (age[1], age[2]) == (25, 50)
    act = {r.customer_id: r.txns_last_90_days for r in credit.recent_activity(lg, as_of).collect()}
    assert act[3] == 1
    scores = {r.customer_id: (r.credit_score, r.credit_grade) for r in credit.credit_scores(lg, as_of).collect()}
    assert scores[4] == (693, "GOOD")


def test_ten_medium_flags_is_low_risk(spark):
    rows = [txn(i, 1, f"2024-01-{i:02d}", 5, country=f"C{i}") for i in range(1, 11)]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(1, 1)], txns=rows)
    r = fraud.fraud_summary(lg).collect()[0]
    assert (r.medium_flags, r.risk_level, r.flag_types) == (10, "LOW RISK", "FOREIGN_TRANSACTION")


def test_rank_ties_and_missing_income(spark):
    rows = [txn(1, 1, "2024-01-01", 100, "CREDIT"), txn(2, 1, "2024-01-02", 50),
            txn(3, 2, "2024-01-01", 200, "CREDIT"), txn(4, 2, "2024-01-02", 100),
            txn(5, 3, "2024-01-02", 100)]
    lg = ledger(spark, customers=[customer(i) for i in (1, 2, 3)], accounts=[account(i, i) for i in (1, 2, 3)],
                txns=rows)
    ranks = {r.customer_id: r.rank_highest_spender for r in analytics.expense_ratio_ranking(lg).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}


def test_growth_skips_empty_months_and_pending_months_show_zeros(spark):
    cats = [{"category_id": 1, "category_name": "Food", "category_type": "EXPENSE"}]
    rows = [txn(1, 1, "2024-01-10", 100, category=1), txn(2, 1, "2024-03-10", 150, category=1),
            txn(3, 1, "2024-04-10", 80, "CREDIT", status="PENDING")]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(1, 1)], txns=rows, categories=cats)
    growth = {r.month: (r.prev_month, r.mom_growth) for r in analytics.category_growth(lg).collect()}
    assert growth == {"2024-01": ("$0.00", "N/A (first month)"), "2024-03": ("$100.00", "50.0%")}
    trends = {r.month: (r.income, r.txn_count) for r in analytics.monthly_trends(lg).collect()}
    assert trends["2024-04"] == (Decimal("0.00"), 0)


def test_segment_edges(spark):
    as_of = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    accts = [account(1, 1, balance=500.0), account(2, 2, balance=5000.0), account(3, 3), account(4, 4)]
    rows = [txn(1, 3, as_of - dt.timedelta(days=90, hours=21), 100, "CREDIT"),
            txn(2, 4, as_of - dt.timedelta(days=91), 100, "CREDIT")]
    lg = ledger(spark, customers=[customer(i) for i in (1, 2, 3, 4)], accounts=accts, txns=rows)
    seg = {r.customer_id: (r.segment, r.recommended_action) for r in analytics.customer_segments(lg, as_of).collect()}
    assert seg[1] == ("AT RISK", "Standard engagement")
    assert seg[2] == ("STABLE", "Standard engagement")
    assert seg[3][0] == "GROWING" and seg[4][0] == "CHURNED"


def test_null_status_row_is_screened(spark):
    rows = [txn(1, 1, at(0), 10), txn(2, 1, at(60), 10, status=None), txn(3, 1, at(120), 10)]
    lg = ledger(spark, customers=[customer(1)], accounts=[account(1, 1)], txns=rows)
    assert flagged(fraud.velocity_flags(lg)) == [2]
