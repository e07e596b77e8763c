"""DataFrame operators: each takes a Ledger (and parameters) and returns a lazy DataFrame."""
