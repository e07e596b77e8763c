"""What customers hold in stocks and coins, and what they gained by selling, from their posted trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import BIG_MONEY, PRICE6, idiv
from ledgerlens.operators import market
from ledgerlens.plans.io import write_and_read
from ledgerlens.session import new_run_dir
from ledgerlens.sources.ledger import Ledger

#: Units to twelve places, exact for every quantity that a posting's text shows.
UNITS = DecimalType(24, 12)


def posted_trades(ledger: Ledger) -> DataFrame:
    """Every posted trade with its symbol, its customer and its exact quantity."""
    priced = write_and_read(market.priced(ledger), new_run_dir(ledger.spark, "priced"))
    posted = market.post_trades(ledger, priced)
    orders = priced.select("trade_id", "symbol", "side", F.col("quantity").try_cast(UNITS).alias("quantity"))
    return posted.select("trade_id", "account_id", "txn_date", "amount").join(orders, "trade_id").join(
        ledger.accounts.select("account_id", "customer_id"), "account_id")


def investment_positions(ledger: Ledger) -> DataFrame:
    """Per customer and symbol: units held, net cost, and value and gain at the current price.

    More units sold than bought make a negative position; without a current price, value and gain are NULL.
    """
    sign = F.when(F.col("side") == "BUY", 1).otherwise(-1)
    held = posted_trades(ledger).groupBy("customer_id", "symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(sign * F.col("quantity")).try_cast(UNITS).alias("_units"),
        F.sum(sign * F.col("amount")).cast(BIG_MONEY).alias("net_cost"))
    prices = F.broadcast(market.market_snapshot(ledger).select("symbol", "price"))  # one row per watched instrument
    # at most 38 digits in all, so the product keeps every place before it is rounded once
    exact = F.col("_units").try_cast(DecimalType(22, 12)) * F.col("price").try_cast(DecimalType(15, 6))
    value = F.coalesce(F.round(exact, 2).try_cast(BIG_MONEY), F.round(F.col("_units") * F.col("price"), 2).try_cast(BIG_MONEY))
    return held.join(prices, "symbol", "left").withColumn("market_value", value).select(
        "customer_id", "symbol", "trades", F.round("_units", 6).cast(DecimalType(24, 6)).alias("quantity"), "net_cost",
        F.col("price").cast(PRICE6).alias("price"), "market_value",
        (F.col("market_value") - F.col("net_cost")).try_cast(BIG_MONEY).alias("gain"))


def _share(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` for a part no greater than the whole, to fourteen places of the ratio."""
    return amount * (part.cast(UNITS) / whole.cast(UNITS)).cast(DecimalType(16, 14))


def _shown(value: Column) -> Column:
    """Rounded half-up to cents; the first rounding only removes what division left beyond the seventh place."""
    return F.round(F.round(value, 7), 2).cast(BIG_MONEY)


def _unit_ledger(trades: DataFrame) -> DataFrame:
    """Each trade with the running totals of its customer and symbol, from totals per day carried into the next one.

    All units ever bought lie on one line, oldest first. ``_bought`` and ``_spent`` count up to and including the trade.
    ``_net`` is bought less sold; wherever it falls to a new low, units were sold that nobody had bought, so
    ``_net - _low`` is what the customer holds.
    """
    key = ["customer_id", "symbol"]
    buy = F.col("side") == "BUY"
    in_day = Window.partitionBy(*key, "_day").orderBy("txn_date", "trade_id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    walked = trades.withColumn("_day", F.to_date("txn_date")).select(
        "*", F.sum(F.when(buy, F.col("quantity")).otherwise(-F.col("quantity"))).over(so_far).alias("_net"),
        F.sum(F.when(buy, F.col("quantity")).otherwise(0)).over(so_far).alias("_bought"),
        F.sum(F.when(buy, F.col("amount")).otherwise(0)).over(so_far).alias("_spent"))
    days = walked.groupBy(*key, "_day").agg(
        F.max_by("_net", F.struct("txn_date", "trade_id")).alias("_day_net"), F.min("_net").alias("_day_low"),
        F.max("_bought").alias("_day_bought"), F.max("_spent").alias("_day_spent"), F.count(F.lit(1)).alias("_day_trades"))
    every = Window.partitionBy(*key)
    earlier = every.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        *key, "_day", "_day_low", *[F.coalesce(F.sum(f"_day_{c}").over(earlier), F.lit(0)).alias(f"_{c}_0")
                                    for c in ("net", "bought", "spent")],
        F.sum("_day_bought").over(every).alias("_all_bought"), F.sum("_day_trades").over(every).alias("_trades"))
    carried = carried.withColumn("_low_0", F.least(F.lit(0), F.min(F.col("_net_0") + F.col("_day_low")).over(earlier)))
    return (walked.withColumn("_low", F.min("_net").over(so_far))
            .withColumn("_low_before", F.min("_net").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
            .join(carried.drop("_day_low"), [*key, "_day"])
            .select(*trades.columns, "_all_bought", "_trades",
                    *[(F.col(f"_{c}") + F.col(f"_{c}_0")).alias(f"_{c}") for c in ("net", "bought", "spent")],
                    *[F.least(F.col("_low_0"), F.col(c) + F.col("_net_0")).alias(c) for c in ("_low", "_low_before")]))


def realised_gains(ledger: Ledger, trades_per_part: int = 100_000) -> DataFrame:
    """Per sale: what the units sold had cost, taking the customer's oldest unsold units of the symbol first.

    Units that were never bought stay unmatched and bring no proceeds; later purchases do not cover them. A sale takes a
    stretch of the line of all units bought. What the line costs up to a point follows from the purchase at that point, so
    two lookups per sale replace pairing sales with purchases. The line of a busy customer is cut into parts of about
    ``trades_per_part`` trades, and each purchase is known to every part it reaches into.
    """
    key = ["customer_id", "symbol"]
    trades = posted_trades(ledger).select(*key, "trade_id", "txn_date", "side", "quantity", "amount")
    lined = write_and_read(_unit_ledger(trades), new_run_dir(ledger.spark, "unit_ledger"))

    def part(point: Column) -> Column:
        return idiv(point * F.ceil(F.col("_trades") / trades_per_part), F.col("_all_bought"))

    start = F.col("_bought") - F.col("quantity")
    purchases = lined.where("side = 'BUY'").select(
        *key, F.explode(F.sequence(part(start), part(F.col("_bought")))).alias("_part"), start.alias("_point"),
        F.struct(start.alias("start"), "quantity", "amount", (F.col("_spent") - F.col("amount")).alias("spent")).alias("_purchase"),
        F.lit(None).cast("long").alias("trade_id"), F.lit(0).alias("_sign"))
    sales = lined.where("side = 'SELL'").withColumn("_matched", F.col("quantity") - F.col("_low_before") + F.col("_low"))
    end = F.col("_bought") - F.col("_net") + F.col("_low")
    points = sales.where("_matched > 0").select("*", F.explode(F.array(
        F.struct((end - F.col("_matched")).alias("point"), F.lit(-1).alias("sign")),
        F.struct(end.alias("point"), F.lit(1).alias("sign")))).alias("_end")).select(
        *key, part(F.col("_end.point")).alias("_part"), F.col("_end.point").alias("_point"),
        F.lit(None).cast(purchases.schema["_purchase"].dataType).alias("_purchase"), "trade_id", F.col("_end.sign").alias("_sign"))
    along = Window.partitionBy(*key, "_part").orderBy("_point", F.col("trade_id").isNotNull())
    at = purchases.unionByName(points).withColumn("_purchase", F.last("_purchase", ignorenulls=True).over(along)) \
        .where("trade_id IS NOT NULL")
    paid = F.col("_purchase.spent") + _share(F.col("_purchase.amount"), F.col("_point") - F.col("_purchase.start"),
                                             F.col("_purchase.quantity"))
    costs = at.groupBy("trade_id").agg(F.sum(F.col("_sign") * paid.cast(DecimalType(28, 10))).alias("_cost"))
    shown = sales.join(costs, "trade_id", "left").select(
        "trade_id", *key, F.col("txn_date").alias("sold_at"), F.round("quantity", 6).cast(DecimalType(24, 6)).alias("quantity"),
        F.round("_matched", 6).cast(DecimalType(24, 6)).alias("matched_quantity"),
        _shown(_share(F.col("amount"), F.col("_matched"), F.col("quantity"))).alias("proceeds"),
        _shown(F.coalesce("_cost", F.lit(0))).alias("cost"))
    return shown.withColumn("gain", (F.col("proceeds") - F.col("cost")).cast(BIG_MONEY))
