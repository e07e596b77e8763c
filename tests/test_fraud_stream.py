"""The fraud stream against the batch rules, with late, repeated and undated postings. All postings are made up for the test."""

from ledgerlens.operators import fraud
from ledgerlens.session import new_run_dir
from ledgerlens.streaming.fraud import current_flags, start_fraud_screening
from tests.ledgers import account, customer, frame, ledger, txn


def test_flags_follow_late_postings(spark):
    base = new_run_dir(spark, "fraud-stream-test")
    across_midnight = [txn(1, 1, "2024-01-31 23:55:00", 10.0), txn(2, 1, "2024-01-31 23:58:00", 10.0),
                       txn(3, 1, "2024-02-01 00:02:00", 10.0)]
    batches = [
        [*across_midnight[:2], txn(4, 1, "2024-06-01", 10.0), txn(5, 1, "2024-06-03", 90.0),
         txn(6, 2, "2024-03-05", 5.0, country="FR"), txn(7, 2, "2024-03-06", 100.0, "CREDIT"), txn(8, 2, "2024-03-07", 200.0),
         txn(9, None, "2024-03-07", 1.0), txn(10, 99, "2024-03-07", 1.0, country="DE")],
        [across_midnight[2], txn(8, 2, "2024-03-07", 200.0), txn(11, 2, "2024-03-04", 5.0, country="FR"),
         txn(12, 2, None, 5.0, country="FR"), txn(13, 2, "2024-03-08", 900.0, "CREDIT")],
        [txn(14, 1, "2024-04-10", 500.0, status="PENDING"), txn(15, 1, "2024-04-15", 400.0), txn(1, 1, "2024-01-31 23:55:00", 10.0)],
    ]
    owners = {"customers": [customer(1)], "accounts": [account(1, 1), account(2, 1)]}
    seen, states = [], []
    for batch in batches:
        frame(spark, "txns", batch).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        start_fraud_screening(spark, f"{base}/landing", f"{base}/out").awaitTermination()
        seen += batch
        whole = ledger(spark, txns=seen, **owners)
        found = sorted(map(str, current_flags(whole.accounts, f"{base}/out").collect()))
        assert found == sorted(map(str, fraud.fraud_flags(whole).collect()))
        states.append({r.flag_id for r in current_flags(whole.accounts, f"{base}/out").collect()})

    first, second, third = states
    assert {"SPENDING_EXCEEDS_INCOME||2|2024-03", "FOREIGN_TRANSACTION|6|2|"} <= first - second
    assert {f"VELOCITY_FRAUD|{i}|1|" for i in (1, 2, 3)} <= second - first
    assert {"LARGE_TRANSACTION|5|1|", "DORMANT_ACCOUNT_ACTIVITY|4|1|"} <= second - third
