"""Declared schemas of the landed tables, as the operational store keeps them.

Money is a double with at most two decimals and flags are 0/1 integers; the
operators convert to exact decimals and booleans where they compute.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


CUSTOMERS = _s(("customer_id", LongType()), ("full_name", StringType()), ("email", StringType()),
               ("phone", StringType()), ("date_of_birth", DateType()), ("joined_date", DateType()),
               ("credit_limit", DoubleType()), ("is_active", IntegerType()))

ACCOUNTS = _s(("account_id", LongType()), ("customer_id", LongType()), ("account_type", StringType()),
              ("account_number", StringType()), ("balance", DoubleType()), ("currency", StringType()),
              ("opened_date", DateType()), ("is_active", IntegerType()))

CATEGORIES = _s(("category_id", LongType()), ("category_name", StringType()),
                ("category_type", StringType()))

TXNS = _s(("transaction_id", LongType()), ("account_id", LongType()), ("category_id", LongType()),
          ("txn_date", TimestampType()), ("amount", DoubleType()), ("txn_type", StringType()),
          ("description", StringType()), ("reference_id", StringType()), ("merchant_name", StringType()),
          ("merchant_city", StringType()), ("merchant_country", StringType()), ("channel", StringType()),
          ("status", StringType()), ("market_notes", StringType()))

LOAN_PAYMENTS = _s(("payment_id", LongType()), ("account_id", LongType()), ("due_date", DateType()),
                   ("amount_due", DoubleType()), ("principal", DoubleType()), ("interest", DoubleType()),
                   ("amount_paid", DoubleType()), ("paid_date", DateType()), ("status", StringType()),
                   ("days_late", IntegerType()))

INSTRUMENTS = _s(("symbol", StringType()), ("asset_class", StringType()), ("merchant_name", StringType()),
                 ("watch_order", IntegerType()))

RAW_PAYLOADS = _s(("payload_id", LongType()), ("kind", StringType()), ("symbol", StringType()),
                  ("fetched_at", TimestampType()), ("payload", StringType()))

TRADES = _s(("trade_id", LongType()), ("account_id", LongType()), ("symbol", StringType()),
            ("side", StringType()), ("quantity", DoubleType()), ("traded_at", TimestampType()),
            ("landed_at", TimestampType()))

FLAG_REVIEWS = _s(("review_id", LongType()), ("transaction_id", LongType()), ("account_id", LongType()),
                  ("flag_type", StringType()), ("flag_month", StringType()), ("reviewed_at", TimestampType()),
                  ("reviewer", StringType()), ("is_confirmed_fraud", IntegerType()), ("review_note", StringType()))

API_RUN_LOG = _s(("log_id", LongType()), ("run_time", TimestampType()), ("data_source", StringType()),
                 ("records_added", LongType()), ("records_enriched", LongType()), ("notes", StringType()))

TABLES = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "categories": CATEGORIES,
    "txns": TXNS,
    "loan_payments": LOAN_PAYMENTS,
    "instruments": INSTRUMENTS,
    "raw_payloads": RAW_PAYLOADS,
    "trades": TRADES,
    "flag_reviews": FLAG_REVIEWS,
    "api_run_log": API_RUN_LOG,
}

LEDGER_TABLES = ("customers", "accounts", "categories", "txns", "loan_payments")
