"""Records of one person, statements, merchants and holdings on small ledgers made up for the tests."""

import datetime as dt
import itertools
import random

from ledgerlens.functions.components import connected_components
from ledgerlens.operators import fraud, holdings, market
from ledgerlens.operators.analytics import monthly_trends
from ledgerlens.operators.merchants import compromised_merchants
from ledgerlens.operators.statements import account_statements
from ledgerlens.plans.books import double_entry_books, journal
from ledgerlens.plans.merge import merge_duplicate_customers
from ledgerlens.session import new_run_dir
from tests.ledgers import account, customer, ledger, ts, txn
from tests.test_market import INSTRUMENTS, QUOTE, payload


def test_a_chain_becomes_one_person_and_no_account_is_lost(spark):
    born = dt.date(1990, 1, 2)
    people = [customer(5, "Ann  Lee ", email="x@example.test", date_of_birth=born),
              customer(3, "ann lee", email=" Y@example.test", date_of_birth=born),
              customer(9, "Other Name", email="y@EXAMPLE.test "),
              customer(7, "Ann Lee", email="", date_of_birth=None), customer(8, "Ann Lee", email=" ", date_of_birth=None),
              customer(10, " ", email=None, date_of_birth=born), customer(11, "", email=None, date_of_birth=born)]
    bank = ledger(spark, customers=people, accounts=[account(i, c) for i, c in enumerate([5, 3, 9, 7, 99, 9])])
    out = new_run_dir(spark, "merge-test")
    found = {tuple(r) for r in merge_duplicate_customers(bank, out).collect()}
    assert found == {(5, 3, 3), (3, 3, 3), (9, 3, 3), (7, 7, 1), (8, 8, 1), (10, 10, 1), (11, 11, 1)}
    written = bank.with_tables(customers=spark.read.parquet(f"{out}/customers"), accounts=spark.read.parquet(f"{out}/accounts"))
    assert {(r.account_id, r.customer_id) for r in written.accounts.collect()} == {(0, 3), (1, 3), (2, 3), (3, 7), (4, 99), (5, 3)}
    assert written.customers.count() == 5 and written.customers.columns == bank.customers.columns
    again = merge_duplicate_customers(written, new_run_dir(spark, "merge-again")).collect()
    assert all(r.customer_id == r.kept_customer_id and r.person_records == 1 for r in again)


def test_long_chains_and_stars_are_connected(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_months_open_where_the_last_one_closed(spark):
    txns = [txn(1, 1, "2024-01-05", 100.0, "CREDIT"), txn(2, 1, "2024-04-30 23:59:59", 30.25), txn(2, 1, "2024-04-30 23:59:59", 30.25),
            txn(3, 1, "2024-05-01", -5.0), txn(4, 1, "2025-01-01", 999.0), txn(5, 1, "2024-02-01", 7.0, status="PENDING"),
            txn(6, 2, "2024-12-31", 1.0), txn(7, 3, "2025-01-01", 1.0), txn(8, 99, "2024-12-01", 1.0)]
    bank = ledger(spark, txns=txns, accounts=[account(1, 1, balance=50.0), account(2, 1, balance=None), account(3, 1)])
    rows = sorted(account_statements(bank).collect(), key=lambda r: (r.account_id, r.month))
    assert [r.month for r in rows if r.account_id == 1] == [f"2024-{m:02d}" for m in range(1, 13)]
    assert all(a.closing_balance == b.opening_balance for a, b in itertools.pairwise(rows[:12]))
    assert rows[11].closing_balance == 50 and float(rows[0].opening_balance) == 50 - 5 + 30.25 - 100
    assert [tuple(r) for r in rows[12:]] == [(2, "2024-12", None, 0, 1, 1, None)]


def test_victims_equal_all_pairs_of_purchase_and_fraud(spark):
    pick = random.Random(3)
    start = ts("2024-01-01")
    txns = [txn(i, pick.choice([1, 1, 1, 2, 3, 4]), start + dt.timedelta(days=pick.randrange(90), hours=pick.randrange(2)), 5.0,
                merchant_name=pick.choice(["Shop", " shop ", "Cafe", "Bar", " ", None])) for i in range(150)]
    txns += [txn(900, 5, start, 5.0, merchant_name="Edge"), txn(901, 5, start + dt.timedelta(days=30), 5.0),
             txn(902, 6, start, 5.0, merchant_name="Edge"), txn(903, 6, start + dt.timedelta(days=30, microseconds=1), 5.0)]
    frauds = [*range(0, 150, 12), 901, 903]
    reviews = [{"review_id": i, "transaction_id": t, "account_id": 1, "flag_type": "F", "reviewer": "r", "reviewed_at": start,
                "is_confirmed_fraud": verdict} for i, (t, verdict) in enumerate([(1, 1), (1, 0)] + [(t, 1) for t in frauds])]
    bank = ledger(spark, txns=txns, flag_reviews=reviews)
    bought: dict = {}
    for t in txns:
        name = (t.get("merchant_name") or "").strip().lower()
        if name and t["transaction_id"] not in frauds:
            late = any(f["account_id"] == t["account_id"] and f["transaction_id"] in frauds
                       and dt.timedelta(0) < f["txn_date"] - t["txn_date"] <= dt.timedelta(days=30) for f in txns)
            seen = bought.setdefault(name, {})
            seen[t["account_id"]] = seen.get(t["account_id"], False) or late
    found = {r.merchant: (r.accounts, r.victims) for r in compromised_merchants(bank).collect()}
    assert found == {name: (len(seen), sum(seen.values())) for name, seen in bought.items()} and found["edge"] == (2, 1)


def test_one_absurd_number_leaves_all_else_unchanged(spark):
    txns = [txn(i, 1, f"2024-01-{i:02d}", 10.0) for i in range(1, 10)] + [txn(10, 1, "2024-01-10", 100.0)]
    orders = [{"trade_id": i, "account_id": 1, "symbol": "ABCX", "side": side, "quantity": q, "traded_at": ts("2024-01-02"),
               "landed_at": ts("2024-01-02")} for i, (side, q) in enumerate([("BUY", 3.0), ("SELL", 5.5), ("BUY", 1e15)])]

    def bank(more, n):
        return ledger(spark, txns=txns + more, trades=orders[:n], instruments=INSTRUMENTS, customers=[customer(1)],
                      accounts=[account(1, 1)], raw_payloads=[payload(1, "quote", "ABCX", "2024-01-01", QUOTE % ("90.00", "2.00", "2.01%"))])
    usual, absurd = bank([], 2), bank([txn(11, 1, "2024-01-11", 1e14)], 3)
    for job in (fraud.large_transactions, market.post_stock_trades, holdings.investment_positions):
        assert sorted(map(str, job(absurd).collect())) == sorted(map(str, job(usual).collect())) != []
    assert fraud.fraud_flags(absurd).count() and monthly_trends(absurd).count() == 1
    position = holdings.investment_positions(usual).first()
    assert (float(position.quantity), float(position.market_value), float(position.gain)) == (-2.5, -225.0, 0.0)


def test_every_event_has_one_debit_and_one_credit(spark):
    txns = [txn(1, 1, "2024-01-01", 50.0, "DEBIT", reference_id="T1"), txn(2, 2, "2024-01-02", 50.0, "CREDIT", reference_id="T1"),
            txn(3, 1, "2024-01-01", 9.0, "DEBIT", reference_id="T2", category=1), txn(4, 2, "2024-01-02", 8.0, "CREDIT", reference_id="T2"),
            txn(5, 1, None, -7.0, "CREDIT", reference_id=" ", category=77), txn(6, 99, "2024-01-05", 1.0, "DEBIT", reference_id=" "),
            *[txn(i, 1, "2024-02-01", 4.0, side, reference_id="T3") for i, side in ((7, "DEBIT"), (8, "CREDIT"), (9, "CREDIT"))]]
    bank = ledger(spark, txns=[*txns, txns[0]], accounts=[account(1, 1, "checking "), account(2, 1, "SAVINGS")],
                  categories=[{"category_id": 1, "category_name": "Food", "category_type": "EXPENSE"}])
    events: dict = {}
    for row in journal(bank).collect():
        events.setdefault(row.reference, []).append((row.txn_type, row.amount))
    assert len(events) == 8 and all({side for side, _ in e} == {"DEBIT", "CREDIT"} and len(e) == 2 and e[0][1] == e[1][1]
                                    for e in events.values())
    books = {(r.month, r.book_type, r.book): (r.entries, float(r.debits), float(r.credits))
             for r in double_entry_books(bank, new_run_dir(spark, "books-test")).collect()}
    assert books["2024-01", "ACCOUNT", "CHECKING"] == (2, 59, 0) and books["2024-01", "CATEGORY", "Food"] == (1, 0, 9)
    assert books[None, "CATEGORY", "UNKNOWN"] == (1, -7, 0) and sum(b[1] - b[2] for b in books.values()) == 0
