"""The ledger bundle: typed, lazily read DataFrames of every table."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.schemas import TABLES


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               schema: StructType | None = None, options: dict | None = None) -> DataFrame:
    """Read one table with its declared schema.

    Parquet, ORC, JSON and CSV tables live at ``{path}/{name}.{fmt}``; a JDBC
    source takes ``path`` as the URL and ``name`` as the table.
    """
    schema = schema or TABLES[name]
    if fmt == "jdbc":
        return (spark.read.format("jdbc").options(url=path, dbtable=name, **(options or {}))
                .load().select(*[f.name for f in schema.fields]))
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "csv":
        reader = (reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    return reader.format(fmt).load(f"{path.rstrip('/')}/{name}.{fmt}")


@dataclass
class Ledger:
    """The five ledger tables plus the market, review and run-log tables.

    Tables are read on first use, so a job touching two tables scans two.
    Any table may be replaced by a DataFrame (``Ledger.with_tables``) to run
    the same operators on derived or in-memory data.
    """

    spark: SparkSession
    path: str | None = None
    fmt: str = "parquet"
    frames: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.path is None:
                raise KeyError(f"table {name} was not supplied")
            self.frames[name] = read_table(self.spark, self.path, name, self.fmt)
        return self.frames[name]

    def with_tables(self, **frames: DataFrame) -> "Ledger":
        merged = dict(self.frames)
        merged.update(frames)
        if "txns" in frames:
            merged.pop("_postings", None)
            merged.pop("_screened", None)
        return replace(self, frames=merged)

    customers = property(lambda self: self.table("customers"))
    accounts = property(lambda self: self.table("accounts"))
    categories = property(lambda self: self.table("categories"))
    txns = property(lambda self: self.table("txns"))
    loan_payments = property(lambda self: self.table("loan_payments"))
    instruments = property(lambda self: self.table("instruments"))
    raw_payloads = property(lambda self: self.table("raw_payloads"))
    trades = property(lambda self: self.table("trades"))
    flag_reviews = property(lambda self: self.table("flag_reviews"))
    api_run_log = property(lambda self: self.table("api_run_log"))

    @property
    def postings(self) -> DataFrame:
        """Ledger postings (all columns) with repeated deliveries of a transaction_id removed."""
        if "_postings" in self.frames:
            return self.frames["_postings"]
        return self.txns.distinct()

    def postings_of(self, *columns: str) -> DataFrame:
        """Distinct postings narrowed to ``transaction_id`` and ``columns``.

        Repeated deliveries of a transaction are identical rows, so the dedup
        is a ``distinct`` over just the columns an operator reads: a hash
        aggregate combined map-side, shuffling only those columns and spread
        by all of them, so a busy account does not concentrate in one task.
        """
        cols = ["transaction_id"] + [c for c in columns if c != "transaction_id"]
        if "_postings" in self.frames:
            return self.frames["_postings"].select(*cols)
        return self.txns.select(*cols).distinct()


def with_postings(ledger: Ledger, postings: DataFrame) -> Ledger:
    """A ledger whose de-duplicated postings are ``postings`` (already one row per transaction_id)."""
    out = ledger.with_tables()
    out.frames["_postings"] = postings
    return out


def load_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> Ledger:
    """Bundle the tables stored under ``path``."""
    return Ledger(spark=spark, path=path, fmt=fmt)
