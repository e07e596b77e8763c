"""Typed readers and writers for the ledger and the landed market tables."""
