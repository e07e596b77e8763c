"""The nightly run on a small landed ledger, and past scores, with rows made up for the tests."""

import datetime as dt

from ledgerlens.operators.backtest import missed_share_by_grade, score_backtest, shifted
from ledgerlens.session import new_run_dir
from ledgerlens.sources.schemas import TABLES
from tests.ledgers import account, customer, ledger, txn
from tests.test_market import  payload


def landed(spark, **tables) -> str:
    folder, bank = new_run_dir(spark, "landed"), ledger(spark, **tables)
    for name in TABLES:
        bank.table(name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_past_scores_know_nothing_of_the_future(spark):
    def due(i, day, status, paid=None, late=0):
        return {"payment_id": i, "account_id": 1, "due_date": dt.date.fromisoformat(day), "amount_due": 10.0, "status": status,
                "paid_date": paid and dt.date.fromisoformat(paid), "days_late": late}

    bank = ledger(spark, customers=[customer(1), customer(2, joined_date=dt.date(2024, 11, 1))],
                  accounts=[account(1, 1, "LOAN"), account(2, 1, "CREDIT", balance=-4000.0), account(3, 1, opened="2024-09-15")],
                  txns=[txn(1, 2, "2024-09-01", 4000.0), txn(2, 2, "2025-02-01", 1.0)],
                  loan_payments=[due(1, "2024-07-20", "PAID", "2024-09-10", 52), due(2, "2024-09-05", "OVERDUE", late=90),
                                 due(3, "2024-10-31", "PAID", "2024-10-31"), due(4, "2024-11-01", "PARTIAL")])
    rows = score_backtest(bank, new_run_dir(spark, "backtest-test"))
    found = {(f"{r.cut_off:%Y-%m}", r.customer_id): r for r in rows.collect()}
    assert len(found) == 14 and {m for m, c in found if c == 2} == {"2024-12", "2025-01"}
    august = found["2024-08", 1]
    # 12 days late and unpaid then (70), an unused card (100), 4.6 years (70), two kinds of account (60), no activity (50)
    assert august.credit_score == 300 + (11 * (35 * 70 + 30 * 100 + 15 * 70 + 10 * 60 + 10 * 50) + 100) // 200
    assert (august.due_after, august.missed_after) == (2, 1) and found["2024-11", 1].due_after is None
    assert sum(r.due_after for r in missed_share_by_grade(rows).collect()) == sum(r.due_after or 0 for r in found.values())


def test_a_day_that_a_month_lacks_becomes_its_last():
    assert shifted(dt.datetime(2024, 3, 31, 5), -1) == dt.datetime(2024, 2, 29, 5)
    assert shifted(dt.datetime(2024, 11, 30), 3) == dt.datetime(2025, 2, 28)
