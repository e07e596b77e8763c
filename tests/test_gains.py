"""Sales matched to the oldest purchases still held, on trades made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from ledgerlens.operators import holdings, market
from tests.ledgers import account, customer, ledger, ts
from tests.test_market import INSTRUMENTS, QUOTE, payload


def rounded(value: Fraction) -> Decimal:
    exact = Decimal(value.numerator) / Decimal(value.denominator)
    return exact.quantize(Decimal("0.01"), ROUND_HALF_UP)


def queue_gains(trades, amounts, owner):
    """The definition, one trade at a time: each owner's purchases wait in a queue."""
    queues, found = defaultdict(list), {}
    for t in sorted(trades, key=lambda t: (t["traded_at"], t["trade_id"])):
        if t["trade_id"] not in amounts:
            continue
        queue, amount = queues[owner[t["account_id"]]], Fraction(amounts[t["trade_id"]])
        units = Fraction(str(t["quantity"]))
        if t["side"] == "BUY":
            queue.append([units, amount / units])
            continue
        left, cost = units, Fraction(0)
        while left and queue:
            used = min(left, queue[0][0])
            cost += used * queue[0][1]
            left -= used
            queue[0][0] -= used
            if not queue[0][0]:
                queue.pop(0)
        proceeds = rounded(amount * (units - left) / units)
        found[t["trade_id"]] = (float(units - left), proceeds, rounded(cost), proceeds - rounded(cost))
    return found


def bank_of(spark, trades, quotes):
    return ledger(spark, trades=trades, instruments=INSTRUMENTS, customers=[customer(1), customer(2)],
                  accounts=[account(1, 1), account(2, 1, "SAVINGS"), account(3, 2)], raw_payloads=quotes)


def test_gains_equal_a_queue_of_purchases(spark):
    pick = random.Random(11)
    quotes = [payload(i, "quote", "ABCX", f"2024-01-{i + 1:02d}", QUOTE % (f"{90 + 7.37 * i:.2f}", "2.00", "2.01%")) for i in range(9)]
    trades = [{"trade_id": i, "account_id": pick.choice([1, 1, 2, 3]), "symbol": "ABCX", "side": pick.choice(["BUY", "SELL"]),
               "quantity": pick.choice([0.0001, 1.0, 2.5, 3.3333, 7.0, 40.0]), "landed_at": ts("2024-02-01"),
               "traded_at": ts("2024-01-02") + dt.timedelta(hours=6 * pick.randrange(30))} for i in range(160)]
    bank = bank_of(spark, [*trades, *trades[:20]], quotes)  # some are delivered twice
    amounts = {r.trade_id: r.amount for r in market.post_stock_trades(bank).collect()}
    expected = queue_gains(trades, amounts, {1: 1, 2: 1, 3: 2})
    for per_part in (100_000, 5):
        found = {r.trade_id: (float(r.matched_quantity), r.proceeds, r.cost, r.gain)
                 for r in holdings.realised_gains(bank, per_part).collect()}
        assert found == expected and len(found) > 50


def test_later_purchases_do_not_cover_a_sale(spark):
    quote = [payload(1, "quote", "ABCX", "2024-01-01", QUOTE % ("10.00", "2.00", "2.01%"))]
    trades = [{"trade_id": i, "account_id": 1, "symbol": "ABCX", "side": side, "quantity": float(units), "landed_at": ts("2024-01-09"),
               "traded_at": ts(f"2024-01-0{day}")} for i, (side, units, day) in
              enumerate([("SELL", 4, 2), ("BUY", 3, 3), ("SELL", 5, 4), ("BUY", 2, 5), ("SELL", 1, 5)])]
    found = {r.trade_id: (float(r.matched_quantity), float(r.proceeds), float(r.cost))
             for r in holdings.realised_gains(bank_of(spark, trades, quote)).collect()}
    assert found == {0: (0, 0, 0), 2: (3, 30, 30), 4: (1, 10, 10)}
    assert holdings.realised_gains(bank_of(spark, [], quote)).count() == 0
