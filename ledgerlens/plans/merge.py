"""Merge customer records of one person and move their accounts to the record that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.identity import persons
from ledgerlens.plans.io import write_and_read, write_table
from ledgerlens.sources.ledger import Ledger


def merge_duplicate_customers(ledger: Ledger, out_dir: str) -> DataFrame:
    """Write ``customers`` with one record per person and ``accounts`` pointing at it; return where each record went.

    Kept records are unchanged. Accounts of unknown customers stay as they are, and none is lost. A run on the written
    tables merges nothing more, because records that match have been merged already.
    """
    merged = write_and_read(persons(ledger.customers), f"{out_dir}/merged_customers")
    moved = merged.where("customer_id != kept_customer_id")
    write_table(ledger.customers.join(moved, "customer_id", "left_anti").select(*ledger.customers.columns), f"{out_dir}/customers")
    accounts = ledger.accounts.join(moved.select("customer_id", "kept_customer_id"), "customer_id", "left")
    write_table(accounts.withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
                .select(*ledger.accounts.columns), f"{out_dir}/accounts")
    return merged
