"""The five-customer demonstration ledger whose scores and decisions are published.

Names and emails are made up for the test; amounts, dates, types and statuses
are the demonstration values.
"""

from __future__ import annotations

import datetime as dt

from tests.ledgers import account, customer, ledger, txn

# Category ids and names of the demonstration ledger, with their types.
CATEGORIES = [(1, "Salary", "INCOME"), (2, "Freelance", "INCOME"), (3, "Interest Earned", "INCOME"),
              (4, "Groceries", "EXPENSE"), (5, "Rent", "EXPENSE"), (6, "Utilities", "EXPENSE"),
              (7, "Entertainment", "EXPENSE"), (8, "Travel", "EXPENSE"), (9, "Healthcare", "EXPENSE"),
              (10, "Shopping", "EXPENSE"), (11, "Restaurants", "EXPENSE"), (12, "Loan Payment", "EXPENSE"),
              (13, "Transfer In", "TRANSFER"), (14, "Transfer Out", "TRANSFER")]

# (transaction id, account, date in 2024, signed amount, category); + is a credit.
POSTINGS = [
    (1, 1, "01-01", 5000, 1), (2, 1, "01-03", -120.50, 4), (3, 1, "01-05", -1500, 5), (4, 1, "01-07", -45, 11),
    (5, 1, "01-12", -15.99, 7), (6, 1, "02-01", 5000, 1), (7, 1, "02-04", -98.30, 4), (8, 1, "02-14", -250, 10),
    (9, 1, "03-01", 5000, 1), (10, 1, "03-10", -800, 8),
    (11, 3, "01-02", 9500, 1), (12, 3, "01-05", -2200, 5), (13, 3, "01-06", -200, 4), (16, 3, "02-02", 9500, 1),
    (19, 3, "03-02", 9500, 1),
    (14, 4, "01-15", -450, 10), (15, 4, "01-20", -89.99, 7), (17, 4, "02-10", -500, 12),
    (18, 5, "02-15", -850, 12),
    (20, 6, "01-03", 2800, 1), (21, 6, "01-05", -1100, 5), (22, 6, "01-08", -180, 4), (23, 6, "01-15", -120, 6),
    (24, 6, "02-03", 2800, 1), (25, 6, "02-20", -350, 9), (26, 6, "03-03", 2800, 1),
    (27, 8, "01-02", 18000, 1), (28, 8, "01-10", 3500, 2), (29, 8, "01-31", 425, 3), (30, 8, "01-05", -3500, 5),
    (31, 8, "02-02", 18000, 1), (32, 8, "02-20", -4200, 8),
    (33, 10, "02-14", 2200, 1), (34, 10, "02-16", -900, 5), (35, 10, "02-18", -85, 4), (36, 10, "03-14", 2200, 1),
    (37, 10, "03-20", -75, 6),
]

# Account 5's instalments: (status, paid, days late), due on the 15th from January 2024.
INSTALMENTS = [("PAID", 850, 0), ("PAID", 850, 0), ("PAID", 850, 3), ("PAID", 850, 5), ("PARTIAL", 500, 0),
               ("OVERDUE", 0, 15)]


def seed_ledger(spark):
    customers = [customer(1, limit=8000.0), customer(2, limit=12000.0), customer(3, limit=5000.0),
                 customer(4, limit=15000.0), customer(5, limit=3000.0)]
    accounts = [
        account(1, 1, "CHECKING", 4250.75, "2021-01-10"), account(2, 1, "SAVINGS", 12000.0, "2021-01-10"),
        account(3, 2, "CHECKING", 8900.50, "2020-06-05"), account(4, 2, "CREDIT", -2300.0, "2020-06-05"),
        account(5, 2, "LOAN", -15000.0, "2021-03-01"),
        account(6, 3, "CHECKING", 1200.0, "2022-03-18"), account(7, 3, "SAVINGS", 500.0, "2022-03-18"),
        account(8, 4, "CHECKING", 22000.0, "2019-09-01"), account(9, 4, "SAVINGS", 85000.0, "2019-09-01"),
        account(10, 5, "CHECKING", 320.0, "2023-02-14"),
    ]
    txns = [txn(t, a, f"2024-{d}", abs(amt), "CREDIT" if amt > 0 else "DEBIT", category=c)
            for t, a, d, amt, c in POSTINGS]
    loans = [{"payment_id": i + 1, "account_id": 5, "due_date": dt.date(2024, i + 1, 15), "amount_due": 850.0,
              "principal": 800.0, "interest": 50.0, "amount_paid": float(paid), "status": status,
              "days_late": late} for i, (status, paid, late) in enumerate(INSTALMENTS)]
    cats = [{"category_id": i, "category_name": n, "category_type": t} for i, n, t in CATEGORIES]
    return ledger(spark, customers=customers, accounts=accounts, txns=txns, loan_payments=loans, categories=cats)
