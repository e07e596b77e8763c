"""True double-entry books from a ledger of single rows.

Transfers between two accounts are already two rows under one reference. Every
other posting moves money between an account and a category, so it gets the entry
that the ledger leaves out. The journal holds each event as one debit and one
credit under a shared reference; the trial balance adds it up per month and book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import BIG_MONEY, cents
from ledgerlens.operators.common import completed_rows, month_of
from ledgerlens.plans.io import write_and_read
from ledgerlens.sources.ledger import Ledger

UNKNOWN = "UNKNOWN"


def _entry(book_type: str, book: str, side: Column) -> Column:
    return F.struct(F.lit(book_type).alias("book_type"), F.coalesce(book, F.lit(UNKNOWN)).alias("book"), side.alias("txn_type"))


def journal(ledger: Ledger) -> DataFrame:
    """Every completed posting and its counter-entry: reference, txn_date, amount, book_type, book and txn_type.

    Two postings pair up if they alone share a reference and have equal amounts and opposite sides.
    """
    posted = (ledger.postings_of("account_id", "category_id", "txn_date", "amount", "txn_type", "status", "reference_id")
              .where(completed_rows() & F.col("txn_type").isin("DEBIT", "CREDIT")).withColumn("amount", cents("amount")))
    debit = F.col("txn_type") == "DEBIT"
    # postings without a reference have keys of their own, else they would all meet in one task
    referenced = F.trim("reference_id") != ""
    posted = posted.withColumn("_key", F.when(referenced, F.concat(F.lit("R"), "reference_id"))
                               .otherwise(F.concat(F.lit("P"), F.col("transaction_id").cast("string"))))
    pairs = (posted.where(referenced).groupBy("_key")
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if(debit).alias("_debits"),
                  F.min("amount").alias("_low"), F.max("amount").alias("_high"))
             .where("_n = 2 AND _debits = 1 AND _low = _high").select("_key", F.substring("_key", 2, 2**31 - 1).alias("_pair")))
    named = (posted.join(pairs, "_key", "left")
             .join(ledger.accounts.select("account_id", F.upper(F.trim("account_type")).alias("_account")), "account_id", "left")
             .join(F.broadcast(ledger.categories.select("category_id", "category_name")), "category_id", "left"))
    own = _entry("ACCOUNT", "_account", F.col("txn_type"))
    counter = _entry("CATEGORY", "category_name", F.when(debit, "CREDIT").otherwise("DEBIT"))
    entries = F.when(F.col("_pair").isNotNull(), F.array(own)).otherwise(F.array(own, counter))
    own_reference = F.concat(F.lit("POSTING-"), F.col("transaction_id").cast("string"))
    return named.select(F.coalesce("_pair", own_reference).alias("reference"), "txn_date", month_of("txn_date").alias("month"),
                        "amount", F.inline(entries))


def double_entry_books(ledger: Ledger, out_dir: str) -> DataFrame:
    """Write the journal, and return the trial balance: entries, debits and credits per month, kind of book and book.

    Entries without a date are in a month of their own, NULL. Over all rows, debits equal credits.
    """
    written = write_and_read(journal(ledger).hint("rebalance", "month"), f"{out_dir}/journal", ["month"])

    def total(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("txn_type") == side, F.col("amount"))), F.lit(0)).cast(BIG_MONEY)

    return written.groupBy("month", "book_type", "book").agg(
        F.count(F.lit(1)).alias("entries"), total("DEBIT").alias("debits"), total("CREDIT").alias("credits"))
