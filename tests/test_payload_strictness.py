"""Payloads that look usable but are not. All bodies are made up for the test."""

from decimal import Decimal

from ledgerlens.operators import market
from tests.ledgers import account, customer, ledger, ts

INSTRUMENTS = [{"symbol": "ZPH", "asset_class": "CRYPTO", "merchant_name": "Zeph Exchange", "watch_order": 1}]


def test_broken_payloads_are_rejected_and_stop_nothing(spark):
    quote = '{"Global Quote": {"05. price": "1", "06. volume": "1", "08. previous close": "1", "09. change": "0", ' \
            '"10. change percent": "0%"}}'
    bodies = {
        1: ("history", '{"data": {"prices": [{"price": "5", "time": "1704110400000000"}]}}'),
        2: ("quote", quote + " trailing <html>"),
        3: ("quote", '{"Global Quote": "{\\"05. price\\": \\"1\\"}"}'),
        4: ("spot", '{"data": "{\\"amount\\": \\"1\\"}"}'),
        5: ("spot", '{"data": {"amount": "41000", "currency": "USD"}}'),
        6: ("quote", "[1, 2]"),
    }
    payloads = [{"payload_id": i, "kind": kind, "symbol": "ZPH", "fetched_at": ts("2024-01-01"), "payload": body}
                for i, (kind, body) in bodies.items()]
    trades = [{"trade_id": 1, "account_id": 1, "symbol": "ZPH", "side": "BUY", "quantity": 0.00123456,
               "traded_at": ts("2024-01-02"), "landed_at": ts("2024-01-02")}]
    feeds = ledger(spark, raw_payloads=payloads, instruments=INSTRUMENTS, trades=trades, customers=[customer(1)],
                   accounts=[account(1, 1)])
    rejects = {r.payload_id: r.reason for r in market.payload_rejects(feeds).collect()}
    assert rejects == {1: "bad_number", 2: "invalid_json", 3: "no_data", 4: "no_data", 6: "invalid_json"}
    assert [r.price for r in market.price_trades(feeds).collect()] == [Decimal("41000.000000")]
    posted = market.post_crypto_trades(feeds).collect()[0]
    assert posted.amount == Decimal("50.62") and posted.description == "BUY 0.00123456 ZPH @ $41,000.00"
