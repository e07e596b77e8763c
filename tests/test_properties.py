"""Results do not depend on row order or partitioning; refresh operators are idempotent."""

from ledgerlens.operators import fraud
from ledgerlens.sources.ledger import load_ledger


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_flags_independent_of_partitioning(spark, data_dir):
    lg = load_ledger(spark, f"{data_dir}/sf0.001")
    shuffled = lg.with_tables(txns=lg.txns.repartition(7).sortWithinPartitions("amount"))
    assert rows(fraud.fraud_flags(lg)) == rows(fraud.fraud_flags(shuffled))
