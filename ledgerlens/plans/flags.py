"""The stored flag table: each rule's rows come from the latest run that replaced them.

A run writes its rows once and logs the rules that it replaced. Readers take,
for every rule, the rows of its latest run, so a rule that now flags nothing has
no rows left, other rules keep theirs, and no stored file is ever changed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import fraud
from ledgerlens.plans.io import write_table
from ledgerlens.sources.ledger import Ledger


def _latest_runs(spark: SparkSession, table_dir: str) -> list:
    """(flag_type, number, run) of the latest run of each rule; no more rows than rules."""
    log = spark.read.parquet(f"{table_dir}/replaced")
    return log.groupBy("flag_type").agg(F.max(F.struct("number", "run")).alias("latest")) \
        .select("flag_type", "latest.number", "latest.run").collect()


def _next_number(spark: SparkSession, table_dir: str) -> int:
    """A number above those of all runs so far."""
    try:
        return 1 + max(row.number for row in _latest_runs(spark, table_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def store_flags(flags: DataFrame, table_dir: str, rules: list[str]) -> None:
    """Replace the stored rows of ``rules`` by those in ``flags``, whatever run stored them before."""
    run, number = uuid.uuid4().hex, _next_number(flags.sparkSession, table_dir)
    write_table(flags.where(F.col("flag_type").isin(rules)), f"{table_dir}/runs/{run}")
    replaced = flags.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, rules))).alias("flag_type"), F.lit(number).alias("number"), F.lit(run).alias("run"))
    replaced.write.mode("append").parquet(f"{table_dir}/replaced")


def stored_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current flag table."""
    rules_of: dict[str, list[str]] = {}
    for row in _latest_runs(spark, table_dir):
        rules_of.setdefault(row.run, []).append(row.flag_type)
    parts = [spark.read.parquet(f"{table_dir}/runs/{run}").where(F.col("flag_type").isin(rules))
             for run, rules in sorted(rules_of.items())]
    flags = parts[0]
    for part in parts[1:]:
        flags = flags.unionByName(part)
    return flags


def replace_flags(ledger: Ledger, table_dir: str, as_of=None) -> DataFrame:
    """Run every rule, store its rows with their review status, and return the stored table."""
    store_flags(fraud.replace_flags(ledger, as_of), table_dir, fraud.RULE_TYPES)
    return stored_flags(ledger.spark, table_dir)


def rerun_large_transactions(ledger: Ledger, table_dir: str, multiple: int, as_of=None) -> DataFrame:
    """Run the large-debit rule again with another threshold and replace only its stored rows."""
    flags = fraud.large_transaction_flags(ledger, multiple, as_of)
    store_flags(fraud.replace_flags(ledger, as_of, flags), table_dir, [fraud.LARGE_TRANSACTION])
    return stored_flags(ledger.spark, table_dir)
