"""The stored flag table: rules are replaced one by one."""

from ledgerlens.operators.fraud import LARGE_TRANSACTION, decide
from ledgerlens.plans.flags import replace_flags, rerun_large_transactions, stored_flags
from ledgerlens.session import new_run_dir
from tests.ledgers import account, customer, ledger, ts, txn


def test_rerun_replaces_one_rule_only(spark):
    txns = [txn(i, 1, f"2024-01-{i:02d}", 10.0) for i in range(1, 10)] + [
        txn(10, 1, "2024-01-10", 100.0), txn(11, 1, "2024-01-11", 5.0, country="FR")]
    reviews = [{"review_id": 1, "transaction_id": 11, "account_id": 1, "flag_type": "FOREIGN_TRANSACTION",
                "reviewed_at": ts("2024-02-01"), "reviewer": "a", "is_confirmed_fraud": 1}]
    bank = ledger(spark, customers=[customer(1)], accounts=[account(1, 1)], txns=txns, flag_reviews=reviews)
    table = new_run_dir(spark, "flags")

    def rows(df):
        return sorted((r.flag_type, r.transaction_id or 0, r.flagged_at, r.is_reviewed, r.is_confirmed_fraud)
                      for r in df.collect())

    first = rows(replace_flags(bank, table, as_of="2024-12-01"))
    assert [r[1] for r in first if r[0] == LARGE_TRANSACTION] == [10]
    second = rows(rerun_large_transactions(bank, table, multiple=50))
    assert second == [r for r in first if r[0] != LARGE_TRANSACTION]
    assert any(r[0] == "FOREIGN_TRANSACTION" and r[3] and r[4] for r in second)
    assert rows(rerun_large_transactions(bank, table, multiple=50)) == second == rows(stored_flags(spark, table))


def test_the_latest_run_always_counts(spark):
    quiet = [txn(i, 1, f"2024-01-{i:02d}", 10.0) for i in range(1, 10)]
    owners = {"customers": [customer(1)], "accounts": [account(1, 1)]}
    table = new_run_dir(spark, "flags")

    def large(flags):
        return sorted(r.transaction_id for r in flags.where(f"flag_type = '{LARGE_TRANSACTION}'").collect())

    for day in range(10, 14):
        bank = ledger(spark, txns=[*quiet, txn(day, 1, f"2024-01-{day}", 500.0)], **owners)
        assert large(replace_flags(bank, table)) == [day]
        assert large(rerun_large_transactions(bank, table, multiple=5)) == [day]
        assert large(rerun_large_transactions(bank, table, multiple=500)) == []


def test_every_loan_decision(spark):
    cases = [(1, "CRITICAL RISK", 800, "DECLINE — FREEZE ACCOUNT"), (2, "HIGH RISK", 579, "DECLINE — HIGH RISK"),
             (3, "HIGH RISK", 580, "MANUAL REVIEW REQUIRED"), (4, "CLEAN", 579, "DECLINE — POOR CREDIT"),
             (5, "LOW RISK", 669, "CONDITIONAL APPROVAL"), (6, "MEDIUM RISK", 670, "APPROVED")]
    scores = spark.createDataFrame([(i, "n", s, "g", 1.0) for i, _, s, _ in cases],
                                   "customer_id long, full_name string, credit_score int, credit_grade string, "
                                   "composite_score double")
    summary = spark.createDataFrame([(i, r, 1, 0, None) for i, r, _, _ in cases],
                                    "customer_id long, risk_level string, total_flags long, critical_flags long, "
                                    "flag_types string")
    assert {r.customer_id: r.loan_decision for r in decide(scores, summary).collect()} == {c[0]: c[3] for c in cases}
