"""Build small in-memory ledgers with the declared schemas for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DoubleType

from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.schemas import TABLES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """'2024-01-05' or '2024-01-05 10:00:00' as a UTC instant."""
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=UTC)


def _fit(value, dtype):
    if isinstance(dtype, DoubleType) and isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    return value


def frame(spark, table: str, rows: list[dict]):
    schema = TABLES[table]
    return spark.createDataFrame([tuple(_fit(r.get(f.name), f.dataType) for f in schema.fields) for r in rows],
                                 schema)


def ledger(spark, **tables) -> Ledger:
    frames = {name: frame(spark, name, rows) for name, rows in tables.items()}
    for name in TABLES:
        frames.setdefault(name, frame(spark, name, []))
    return Ledger(spark=spark, frames=frames)


def txn(tid, account, when, amount, txn_type="DEBIT", status="COMPLETED", country="US", category=None, **extra):
    row = {"transaction_id": tid, "account_id": account, "txn_date": ts(when) if isinstance(when, str) else when,
           "amount": amount, "txn_type": txn_type, "status": status, "merchant_country": country,
           "category_id": category}
    row.update(extra)
    return row


def account(aid, customer, account_type="CHECKING", balance=0.0, opened="2020-01-01", is_active=1, **extra):
    row = {"account_id": aid, "customer_id": customer, "account_type": account_type,
           "account_number": f"N-{aid}", "balance": balance, "currency": "USD",
           "opened_date": dt.date.fromisoformat(opened), "is_active": is_active}
    row.update(extra)
    return row


def customer(cid, name=None, limit=5000.0, **extra):
    row = {"customer_id": cid, "full_name": name or f"Customer {cid}", "email": f"c{cid}@example.test",
           "credit_limit": limit, "is_active": 1}
    row.update(extra)
    return row
