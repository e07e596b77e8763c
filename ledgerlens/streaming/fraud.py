"""Fraud screening as postings are recorded, revising flags as late rows arrive.

No batch reads an account's whole history. Postings are stored by month, and a
batch reads only the months of the accounts that its rows fall into:

* Rapid bursts and drained months depend on one month of one account (and ten
  minutes around it). Each batch screens such months anew, and the latest
  screening of a month counts.
* First postings abroad and activity after dormancy depend only on the first
  and last postings of an account's months. Each batch keeps those of its rows,
  and the rules run on them when the flags are read.
* Every debit moves an account's mean, and with it the verdict on all others.
  So large debits are judged once, when the flags are read, not in each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerlens.operators import fraud
from ledgerlens.operators.common import completed_rows, month_of
from ledgerlens.plans.io import write_and_read
from ledgerlens.session import new_run_dir
from ledgerlens.sources.ledger import Ledger, with_postings
from ledgerlens.sources.schemas import TXNS
from ledgerlens.streaming.sinks import append_batch, stored_batch

#: Rows this close to a month's edge are stored with the neighbouring month too.
BURST_MINUTES = 10
PLACED = StructType([*(TXNS[c] for c in fraud.SCREEN_COLUMNS), StructField("own", BooleanType()),
                     StructField("month", StringType())])
STORED = StructType([*PLACED.fields, StructField("batch_id", LongType())])


def by_month(postings: DataFrame) -> DataFrame:
    """Distinct postings, one row for each month that they may matter to; ``own`` marks the month of the posting."""
    margin = F.make_dt_interval(mins=F.lit(BURST_MINUTES))
    date = F.col("txn_date")
    months = F.array_distinct(F.array(*(F.coalesce(month_of(d), F.lit("undated")) for d in (date, date - margin, date + margin))))
    return (postings.where("account_id is not null").select(*fraud.SCREEN_COLUMNS).distinct()
            .select(*fraud.SCREEN_COLUMNS, F.posexplode(months).alias("_place", "month"))
            .select(*fraud.SCREEN_COLUMNS, (F.col("_place") == 0).alias("own"), "month"))


def month_edges(postings: DataFrame) -> DataFrame:
    """Completed postings at the first or last instant of their account, month and country, and undated ones."""
    done = postings.where(completed_rows()).withColumn("_country", F.coalesce("merchant_country", F.lit("")))
    keys = ["account_id", "month", "_country"]
    edges = done.groupBy(*keys).agg(F.min("txn_date").alias("_first"), F.max("txn_date").alias("_last"))
    return (done.join(edges, keys)
            .where(F.col("txn_date").isNull() | F.col("txn_date").isin(F.col("_first"), F.col("_last")))
            .select(*fraud.SCREEN_COLUMNS))


def month_flags(ledger: Ledger, postings: DataFrame) -> DataFrame:
    """Rapid bursts and drained months among complete months of accounts, each with the month it belongs to."""
    own = postings.where("own")
    near = with_postings(ledger, postings.select(*fraud.SCREEN_COLUMNS).distinct())
    bursts = fraud.rule_rows(fraud.velocity_flags(near, BURST_MINUTES, owners=False)) \
        .join(own.select("transaction_id", "account_id", "month"), ["transaction_id", "account_id"])
    drained = fraud.rule_rows(fraud.account_drain_flags(with_postings(ledger, own), owners=False))
    return bursts.unionByName(drained.withColumn("month", F.col("flag_month")))


def start_fraud_screening(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Start screening landed postings; ``current_flags`` reads the result from ``out_dir``."""
    rows = spark.readStream.schema(TXNS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    ledger = Ledger(spark=spark)

    def screen(batch: DataFrame, batch_id: int) -> None:
        arrived = write_and_read(by_month(stored_batch(batch, spark)), new_run_dir(spark, "arrived"))
        touched = arrived.select("account_id", "month").distinct()
        months = [r.month for r in arrived.select("month").distinct().collect()]

        def stored(batches) -> DataFrame:
            found = spark.read.schema(STORED).parquet(f"{out_dir}/postings").where(F.col("month").isin(months) & batches)
            return found.join(touched, ["account_id", "month"], "left_semi").select(*PLACED.names)

        # A batch that runs again after a failure must not take its own rows for earlier ones.
        new = arrived.subtract(stored(F.col("batch_id") < batch_id)) if batch_id else arrived
        append_batch(new.hint("rebalance", "month"), f"{out_dir}/postings", batch_id, ["month"])
        append_batch(month_edges(arrived.where("own")), f"{out_dir}/month_edges", batch_id)
        append_batch(month_flags(ledger, stored(F.col("batch_id") <= batch_id).distinct()), f"{out_dir}/month_flags", batch_id)
        append_batch(touched, f"{out_dir}/screened_months", batch_id)

    return (rows.writeStream.foreachBatch(screen)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/fraud").trigger(**trigger).start())


def current_flags(accounts: DataFrame, out_dir: str, as_of=None) -> DataFrame:
    """The flag table over all postings screened so far."""
    spark = accounts.sparkSession
    ledger = Ledger(spark=spark).with_tables(accounts=accounts)
    postings = spark.read.schema(STORED).parquet(f"{out_dir}/postings").where("own")
    edges = with_postings(ledger, spark.read.parquet(f"{out_dir}/month_edges").select(*fraud.SCREEN_COLUMNS).distinct())
    latest = spark.read.parquet(f"{out_dir}/screened_months").groupBy("account_id", "month").agg(F.max("batch_id").alias("batch_id"))
    by_months = spark.read.parquet(f"{out_dir}/month_flags").join(latest, ["account_id", "month", "batch_id"], "left_semi")
    return fraud.flag_table(ledger, [
        fraud.large_transactions(ledger.with_tables(txns=postings), owners=False),
        fraud.foreign_transaction_flags(edges, owners=False),
        fraud.dormant_account_flags(edges, owners=False),
        fraud.rule_rows(by_months).distinct()], as_of)
