"""Current quote per symbol, kept up to date as quote payloads land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import market
from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.schemas import RAW_PAYLOADS
from ledgerlens.streaming.sinks import append_batch, latest_by_key

QUOTE_COLUMNS = ["price", "change", "change_pct", "volume", "prev_close"]


def start_latest_quotes(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 1,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Start the quote stream: a stateful max per symbol, plus a rejects stream.

    The state store keeps one row per symbol; a payload replaces the kept
    quote only with a greater (fetched_at, payload_id), so late or repeated
    payloads never overwrite newer data. Each batch's changed symbols are
    appended to ``{out_dir}/latest_quotes`` and unreadable payloads to
    ``{out_dir}/payload_rejects``.
    """
    raw = (spark.readStream.schema(RAW_PAYLOADS).option("maxFilesPerTrigger", files_per_batch)
           .parquet(landing))
    ledger = Ledger(spark=spark).with_tables(raw_payloads=raw)
    quotes = market.parse_stock_quotes(ledger)
    latest = quotes.groupBy("symbol").agg(F.max(F.struct("fetched_at", "payload_id", *QUOTE_COLUMNS)).alias("_m")) \
        .select("symbol", "_m.*")
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{out_dir}/latest_quotes", batch_id)

    q1 = (latest.writeStream.outputMode("update").foreachBatch(write_changed)
          .option("checkpointLocation", f"{out_dir}/_checkpoints/latest_quotes").trigger(**trigger).start())
    q2 = (market.payload_rejects(ledger).writeStream.outputMode("append").format("parquet")
          .option("path", f"{out_dir}/payload_rejects")
          .option("checkpointLocation", f"{out_dir}/_checkpoints/payload_rejects").trigger(**trigger).start())
    return [q1, q2]


def current_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-quote table: each symbol's greatest (fetched_at, payload_id) emitted so far."""
    rows = spark.read.parquet(f"{out_dir}/latest_quotes").drop("batch_id")
    return latest_by_key(rows, ["symbol"], ["fetched_at", "payload_id"]).select(
        "symbol", "payload_id", "fetched_at", *QUOTE_COLUMNS)
