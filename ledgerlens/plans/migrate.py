"""Copy the ledger into exact-typed target tables, parents first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quality import LEDGER_ORDER, key_column, migration_rejects, typed
from ledgerlens.plans.io import write_and_read, write_table
from ledgerlens.sources.ledger import Ledger


def migrate_ledger(ledger: Ledger, target: str, jdbc_properties: dict | None = None) -> DataFrame:
    """Write customers, categories, accounts, txns and loan_payments, in that order,
    with decimal money and boolean flags; rows holding a value that does not fit
    are reported instead of copied. ``target`` is a folder, or a JDBC URL.

    Returns (table_name, row_id, column_name, rule) of the values that do not fit.
    """
    spark = ledger.spark
    rejects = write_and_read(migration_rejects(ledger), f"{target}/_rejects") if not target.startswith("jdbc:") \
        else migration_rejects(ledger).cache()
    for table in LEDGER_ORDER:
        df = ledger.table(table)
        if table == "txns":
            df = df.distinct()  # repeated deliveries are identical rows
        key = key_column(table)
        bad = rejects.where(F.col("table_name") == table).select(F.col("row_id").alias(key)).distinct()
        clean = typed(df.join(bad, key, "left_anti"), table).select(*df.columns)
        if target.startswith("jdbc:"):
            clean.write.mode("append").jdbc(target, table, properties=jdbc_properties or {})
        else:
            write_table(clean, f"{target}/{table}")
    return rejects if target.startswith("jdbc:") else spark.read.parquet(f"{target}/_rejects")
