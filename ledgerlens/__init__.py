"""ledgerlens: retail-banking ledger analytics as Spark DataFrame jobs.

Credit scoring, rule-based fraud screening, lending decisions, cash-flow and
segment reports, dashboard datasets, ledger quality checks and market-feed
ingestion, each expressed with Spark's built-in DataFrame operators so that
Catalyst and adaptive execution plan them for any cluster size.
"""

from ledgerlens.sources.ledger import Ledger, load_ledger

__all__ = ["Ledger", "load_ledger"]
