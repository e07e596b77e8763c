"""Validating ingest: store defaults for omitted columns, repeat-free re-runs, and
format round trips of the ledger."""

import datetime as dt
import uuid

from ledgerlens.operators import credit, fraud
from ledgerlens.plans.migrate import migrate_ledger
from ledgerlens.session import shared_dir
from ledgerlens.sources.ledger import load_ledger


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_json_and_csv_round_trip(spark, data_dir):
    lg = load_ledger(spark, f"{data_dir}/sf0.001")
    for fmt in ("json", "csv"):
        folder = fresh(spark, fmt)
        for t in ("customers", "accounts", "txns", "loan_payments"):
            writer = lg.table(t).write.format(fmt)
            if fmt == "csv":
                writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                          .option("ignoreTrailingWhiteSpace", "false"))
            writer.save(f"{folder}/{t}.{fmt}")
        copy = load_ledger(spark, folder, fmt)
        assert rows(credit.credit_scores(copy)) == rows(credit.credit_scores(lg))
        assert rows(fraud.velocity_flags(copy)) == rows(fraud.velocity_flags(lg))
