"""Payload parsing, rejects, as-of pricing and notes on hand-made payloads.

All payload bodies, symbols and prices below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import market
from tests.ledgers import account, customer, ledger, ts

QUOTE = '{"Global Quote": {"05. price": "%s", "06. volume": "1200", "08. previous close": "99.50", ' \
        '"09. change": "%s", "10. change percent": "%s"}}'
INSTRUMENTS = [{"symbol": "ABCX", "asset_class": "STOCK", "merchant_name": "Abcx Corp", "watch_order": 1},
               {"symbol": "DEFX", "asset_class": "STOCK", "merchant_name": "Defx Corp", "watch_order": 2},
               {"symbol": "ZPH", "asset_class": "CRYPTO", "merchant_name": "Zeph Exchange", "watch_order": 1}]


def payload(pid, kind, symbol, when, body):
    return {"payload_id": pid, "kind": kind, "symbol": symbol, "fetched_at": ts(when), "payload": body}


@pytest.fixture(scope="module")
def feeds(spark):
    rows = [
        payload(1, "quote", "ABCX", "2024-01-01 10:00:00", QUOTE % ("101.50", "2.00", " 2.0101% ")),
        payload(1, "quote", "ABCX", "2024-01-01 10:00:00", QUOTE % ("101.50", "2.00", " 2.0101% ")),
        payload(2, "quote", "ABCX", "2024-01-03 10:00:00", QUOTE % ("105.00", "0.00", "0.0000%")),
        payload(3, "quote", "DEFX", "2024-01-02 10:00:00", QUOTE % ("", "1", "1%")),
        payload(4, "quote", "DEFX", "2024-01-02 11:00:00", QUOTE % ("N/A", "1", "1%")),
        payload(5, "quote", "DEFX", "2024-01-02 12:00:00", '{"Global Quote": {"05. price": "12.0"'),
        payload(6, "quote", "DEFX", "2024-01-02 13:00:00", '{"Note": "rate limit reached"}'),
        payload(7, "quote", "DEFX", "2024-01-02 14:00:00", None),
        payload(8, "quote", "DEFX", "2024-01-04 09:00:00", QUOTE % ("50.25", "-1.60", "-3.0857%")),
        payload(9, "weather", "ABCX", "2024-01-02 14:00:00", "{}"),
        payload(10, "intraday", "ABCX", "2024-01-02 15:00:00",
                '{"Time Series (60min)": {"2024-01-02 15:00:00": {"1. open": "2", "2. high": "3", "3. low": "1", '
                '"4. close": "2.5"}, "2024-01-02 14:00:00": {"1. open": "1", "2. high": "2", "3. low": "1", '
                '"4. close": "2"}}}'),
        payload(11, "intraday", "ABCX", "2024-01-02 15:00:00", '{"Time Series (5min)": {}}'),
        payload(12, "intraday", "ABCX", "2024-01-02 15:00:00",
                '{"Time Series (60min)": {"2024-01-02 15:00:00": {"1. open": "x", "2. high": "3", "3. low": "1", '
                '"4. close": "2.5"}}}'),
        payload(13, "overview", "ABCX", "2024-01-02 15:00:00", '{"Symbol": "ABCX", "Sector": null, "PERatio": 7.5}'),
        payload(14, "overview", "ABCX", "2024-01-02 15:00:00", '{"Sector": "Energy"}'),
        payload(15, "spot", "ZPH", "2024-01-01 00:00:00", '{"data": {"amount": "41000.1", "currency": "USD"}}'),
        payload(16, "spot", "ZPH", "2024-01-05 00:00:00", '{"data": {"amount": "bad"}}'),
        payload(17, "history", "ZPH", "2024-01-03 00:00:00",
                '{"data": {"prices": [{"price": "40000.00", "time": "2024-01-02T12:00:00Z"}, '
                '{"price": "39000.00", "time": "1704110400"}]}}'),
        payload(18, "history", "ZPH", "2024-01-03 00:00:00", '{"data": {"prices": [{"price": "1"}]}}'),
        payload(19, "history", "ZPH", "2024-01-03 00:00:00", '{"data": {}}'),
    ]
    trades = [
        {"trade_id": 1, "account_id": 1, "symbol": "ABCX", "side": "BUY", "quantity": 2.5, "traded_at": ts("2024-01-02 00:00:00"), "landed_at": ts("2024-01-02 00:00:00")},
        {"trade_id": 2, "account_id": 1, "symbol": "ABCX", "side": "SELL", "quantity": 1.0, "traded_at": ts("2024-01-03 10:00:00"), "landed_at": ts("2024-01-03 10:00:00")},
        {"trade_id": 3, "account_id": 1, "symbol": "ABCX", "side": "BUY", "quantity": 1.0, "traded_at": ts("2023-12-31 00:00:00"), "landed_at": ts("2024-01-03 10:00:00")},
        {"trade_id": 4, "account_id": 1, "symbol": "ZPH", "side": "SELL", "quantity": 0.0125, "traded_at": ts("2024-01-02 13:00:00"), "landed_at": ts("2024-01-03 10:00:00")},
        {"trade_id": 5, "account_id": 1, "symbol": "ZPH", "side": "BUY", "quantity": 0.5, "traded_at": ts("2024-01-01 06:00:00"), "landed_at": ts("2024-01-03 10:00:00")},
        {"trade_id": 6, "account_id": 2, "symbol": "ABCX", "side": "buy", "quantity": 1.0, "traded_at": ts("2024-01-03 10:00:00"), "landed_at": ts("2024-01-03 10:00:00")},
    ]
    txns = [
        {"transaction_id": 1, "account_id": 1, "txn_date": ts("2025-01-01 09:00:00"), "amount": 600.0, "txn_type": "DEBIT", "merchant_name": "Abcx Corp", "status": "COMPLETED"},
        {"transaction_id": 2, "account_id": 1, "txn_date": ts("2025-01-01 09:00:00"), "amount": 600.0, "txn_type": "DEBIT", "merchant_name": "Abcx Corp", "market_notes": "kept", "status": "COMPLETED"},
        {"transaction_id": 3, "account_id": 1, "txn_date": ts("2025-01-01 09:00:00"), "amount": 500.0, "txn_type": "DEBIT", "merchant_name": "Shop", "status": "PENDING"},
        {"transaction_id": 4, "account_id": 1, "txn_date": ts("2025-01-01 09:00:00"), "amount": 500.01, "txn_type": "DEBIT", "merchant_name": "Shop", "status": "FAILED"},
        {"transaction_id": 5, "account_id": 1, "txn_date": ts("2024-12-31 09:00:00"), "amount": 900.0, "txn_type": "DEBIT", "merchant_name": "ABCX CORP", "status": "COMPLETED"},
        {"transaction_id": 6, "account_id": 1, "txn_date": ts("2024-12-31 09:00:00"), "amount": 5.0, "txn_type": "DEBIT", "merchant_name": "Zeph Exchange", "status": "COMPLETED"},
    ]
    return ledger(spark, raw_payloads=rows, instruments=INSTRUMENTS, trades=trades, txns=txns,
                  customers=[customer(1), customer(2)],
                  accounts=[account(1, 1, "CHECKING"), account(2, 2, "LOAN")])


def test_quotes_and_rejects(feeds):
    quotes = {r.payload_id: r for r in market.parse_stock_quotes(feeds).collect()}
    assert sorted(quotes) == [1, 2, 8]
    assert quotes[1].change_pct == Decimal("2.0101") and quotes[1].volume == 1200
    rejects = {r.payload_id: r.reason for r in market.payload_rejects(feeds).collect()}
    assert rejects == {3: "no_data", 4: "bad_number", 5: "invalid_json", 6: "no_data", 7: "null_payload",
                       9: "unknown_kind", 11: "no_data", 12: "bad_number", 14: "no_data", 16: "bad_number",
                       18: "bad_number", 19: "no_data"}


def test_every_payload_accepted_or_rejected_once(feeds):
    accepted = {r.payload_id for r in market.parse_stock_quotes(feeds).collect()}
    accepted |= {r.payload_id for r in market.parse_intraday_bars(feeds).collect()}
    accepted |= {r.payload_id for r in market.parse_company_overviews(feeds).collect()}
    accepted |= {r.payload_id for r in market.parse_crypto_spots(feeds).collect()}
    accepted |= {r.payload_id for r in market.parse_crypto_history(feeds).collect()}
    rejected = [r.payload_id for r in market.payload_rejects(feeds).collect()]
    assert len(rejected) == len(set(rejected)) and not accepted & set(rejected)
    assert accepted | set(rejected) == set(range(1, 20))


def test_bars_history_overview(feeds):
    bars = market.parse_intraday_bars(feeds).collect()
    assert [(b.bar_index, b.bar_time.hour, b.close) for b in bars] == [(1, 15, Decimal("2.5000")),
                                                                       (2, 14, Decimal("2.0000"))]
    points = sorted(market.parse_crypto_history(feeds).collect(), key=lambda p: p.position)
    assert [(p.position, p.price_time, p.price) for p in points] == [
        (1, dt.datetime(2024, 1, 2, 12), Decimal("40000.000000")), (2, dt.datetime(2024, 1, 1, 12), Decimal("39000.000000"))]
    ov = market.parse_company_overviews(feeds).collect()[0]
    assert (ov.sector, ov.industry, ov.market_cap, ov.pe_ratio) == ("Technology", "", "N/A", "7.5")


def test_asof_pricing_and_posting(feeds):
    priced = {r.trade_id: (r.price, r.price_source) for r in market.price_trades(feeds).collect()}
    assert priced == {1: (Decimal("101.500000"), "quote"), 2: (Decimal("105.000000"), "quote"),
                      4: (Decimal("40000.000000"), "history"), 5: (Decimal("41000.100000"), "spot"),
                      6: (Decimal("105.000000"), "quote")}
    stock = {r.trade_id: r for r in market.post_stock_trades(feeds).collect()}
    assert sorted(stock) == [1, 2]
    assert stock[1].description == "BUY 2.5 shares of ABCX @ $101.50" and stock[1].amount == Decimal("253.75")
    assert (stock[2].txn_type, stock[2].category_name) == ("CREDIT", "Dividends")
    coin = {r.trade_id: r for r in market.post_crypto_trades(feeds).collect()}
    assert coin[4].description == "SELL 0.0125 ZPH @ $40,000.00" and coin[4].category_name == "Crypto Sale"
    assert coin[5].description == "BUY 0.5 ZPH @ $41,000.10"


def test_notes_precedence(feeds):
    notes = {r.transaction_id: r.market_notes for r in market.enrich_market_notes(feeds).collect()}
    assert notes[1] == "ABCX live: $105.00 (↓0.00% today)"
    assert notes[2] == "kept"
    assert notes[3] is None
    assert notes[4] == "High market volatility day — DEFX moved >1.5%"
    assert notes[5] is None
    assert notes[6] == "ZPH live spot: $41,000.10 USD"
    again = market.enrich_market_notes(feeds.with_tables(txns=market.with_market_notes(feeds).drop()))
    assert {r.transaction_id: r.market_notes for r in again.collect()} == notes


def test_prices_are_taken_without_parsing_payloads_twice(spark):
    whole = ledger(spark, instruments=INSTRUMENTS, raw_payloads=[
        payload(1, "quote", "ABCX", "2024-01-01", QUOTE % ("90000.00", "2.00", "2.01%")), payload(2, "quote", "ABCX", "2024-01-02", "{"),
        payload(3, "spot", "ZPH", "2024-01-01", '{"data": {"amount": "41000", "currency": "USD"}}'),
        payload(4, "history", "ZPH", "2024-01-02", '{"data": {"prices": [{"time": "2024-01-01T00:00:00Z", "price": "40000"}]}}')])
    points = market.price_points(whole)
    assert sorted((r.feed, r.payload_id, int(r.price)) for r in points.collect()) == [("history", 4, 40000), ("quote", 1, 90000), ("spot", 3, 41000)]
    plan = points._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "from_json" in line]
