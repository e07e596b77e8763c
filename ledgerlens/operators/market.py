"""Market feeds: parse landed payloads, price and post trades, enrich ledger notes.

Payloads are JSON text landed with the symbol of the request. Each body is
read as a map of text values (which keeps document order and tolerates any
value type), and nested parts are read the same way. A payload is accepted by
its kind's parser or rejected with a reason; nothing raises, so one bad
response never stops a run. Lookups against the watch list (46 fixed
instruments, and per-instrument latest prices) are broadcast; trade pricing is
an as-of join bucketed by time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.asof import Lookup, asof_lookup
from ledgerlens.functions.money import MONEY, PRICE4, PRICE6, cents, fixed, grouped, plain_number
from ledgerlens.operators.common import as_of_lit
from ledgerlens.sources.ledger import Ledger

TEXT_MAP = "map<string,string>"
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
KINDS = ["quote", "intraday", "overview", "spot", "history"]

# Categories that trade posting needs, in creation order, with their types.
TRADE_CATEGORIES = [("Investments", "EXPENSE"), ("Dividends", "INCOME"), ("Crypto", "EXPENSE"),
                    ("Crypto Sale", "INCOME")]
# Note texts: arrows for a stock's day move, and the volatility tag (em dash U+2014).
UP, DOWN = "↑", "↓"
BOARD_UP, BOARD_DOWN = "▲", "▼"
# Last second of the year 9999; a greater number is no time in seconds.
LAST_SECOND = 253_402_300_799
VOLATILE_PREFIX = "High market volatility day — "


def _num(text: Column, dtype) -> Column:
    """A decimal numeral (surrounding white space allowed) as ``dtype``; NULL if unreadable."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(dtype))


def _int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("long"))


def _landed(ledger: Ledger, kind: str) -> DataFrame:
    rows = ledger.raw_payloads.where(F.col("kind") == kind)
    if not rows.isStreaming:
        # on a stream, repeats are harmless downstream and dropping them would keep unbounded state
        rows = rows.distinct()
    return rows.withColumn("_obj", F.when(_one_object(F.col("payload")), F.from_json("payload", TEXT_MAP)))


def _one_object(payload: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    The reader stops after the first value, so the text is read as the sole element of a list.
    """
    elements = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>")
    return (F.size(elements) == 1) & elements[0].startswith("{")


def _member(name: str, kind: str = TEXT_MAP) -> Column:
    """A member of the payload's object, NULL unless it has the JSON type ``kind``; text that holds JSON does not count."""
    return F.from_json("payload", f"struct<`{name}`: {kind}>")[name]


def _readable(parsed: DataFrame, values: Column) -> DataFrame:
    """The elements of the array ``values`` as ``_p``, of payloads without a reason to reject them.

    A filter on the reason would move below the parsing, and Spark would read each text once to filter and once more for
    its values. A filter on exploded rows stays where it is.
    """
    return parsed.select("payload_id", "symbol", "fetched_at", F.explode_outer(F.when(F.col("reason").isNull(), values)).alias("_p")) \
        .where(F.col("_p").isNotNull())


def _reason(no_data: Column, bad_number: Column) -> Column:
    return (F.when(F.col("payload").isNull(), "null_payload")
            .when(F.col("_obj").isNull(), "invalid_json")
            .when(no_data, "no_data")
            .when(bad_number, "bad_number"))


def _quotes(ledger: Ledger) -> DataFrame:
    d = _landed(ledger, "quote")
    q = _member("Global Quote")
    d = d.withColumn("_q", q)
    price_text = F.col("_q").getItem("05. price")
    pct_text = F.regexp_replace(F.col("_q").getItem("10. change percent"), r"^[\s%]+|[\s%]+$", "")
    d = d.select(
        "payload_id", "kind", "symbol", "fetched_at", "payload", "_obj", "_q", price_text.alias("_price_text"),
        _num(price_text, PRICE4).alias("price"),
        _num(F.col("_q").getItem("09. change"), PRICE4).alias("change"),
        _num(pct_text, PRICE4).alias("change_pct"),
        _int(F.col("_q").getItem("06. volume")).alias("volume"),
        _num(F.col("_q").getItem("08. previous close"), PRICE4).alias("prev_close"))
    no_data = F.col("_q").isNull() | F.col("_price_text").isNull() | (F.col("_price_text") == "")
    bad = F.col("price").isNull() | F.col("change").isNull() | F.col("change_pct").isNull() \
        | F.col("volume").isNull() | F.col("prev_close").isNull()
    return d.withColumn("reason", _reason(no_data, bad))


def parse_stock_quotes(ledger: Ledger) -> DataFrame:
    """Typed stock quotes: price, change, percent change, volume, previous close."""
    return _quotes(ledger).where(F.col("reason").isNull()).select(
        "payload_id", "symbol", "fetched_at", "price", "change", "change_pct", "volume", "prev_close")


def _intraday(ledger: Ledger, interval: str = "60min", n: int = 20) -> DataFrame:
    d = _landed(ledger, "intraday")
    series = _member(f"Time Series ({interval})")
    d = d.withColumn("_series", series)
    taken = F.slice(F.map_entries("_series"), 1, n)

    def bar(entry, i):
        values = F.from_json(entry["value"], TEXT_MAP)
        return F.struct(
            (i + 1).cast("int").alias("bar_index"),
            F.try_to_timestamp(entry["key"], F.lit("yyyy-MM-dd HH:mm:ss")).alias("bar_time"),
            _num(values.getItem("1. open"), PRICE4).alias("open"),
            _num(values.getItem("2. high"), PRICE4).alias("high"),
            _num(values.getItem("3. low"), PRICE4).alias("low"),
            _num(values.getItem("4. close"), PRICE4).alias("close"))

    d = d.withColumn("_bars", F.transform(taken, bar))
    complete = F.forall("_bars", lambda b: b["bar_time"].isNotNull() & b["open"].isNotNull()
                        & b["high"].isNotNull() & b["low"].isNotNull() & b["close"].isNotNull())
    return d.withColumn("reason", _reason(F.col("_series").isNull(), ~complete))


def parse_intraday_bars(ledger: Ledger, interval: str = "60min", n: int = 20) -> DataFrame:
    """The first ``n`` bars of the requested interval's series, in document order."""
    d = _intraday(ledger, interval, n).where(F.col("reason").isNull())
    return d.select("payload_id", "symbol", F.explode("_bars").alias("_b")).select(
        "payload_id", "symbol", "_b.bar_index", "_b.bar_time", "_b.open", "_b.high", "_b.low", "_b.close")


def _overviews(ledger: Ledger) -> DataFrame:
    d = _landed(ledger, "overview")
    has_symbol = F.coalesce(F.map_contains_key("_obj", "Symbol") & F.col("_obj").getItem("Symbol").isNotNull(),
                            F.lit(False))
    return d.withColumn("reason", _reason(~has_symbol, F.lit(False)))


def parse_company_overviews(ledger: Ledger) -> DataFrame:
    """Sector, industry, description (first 120 characters), market cap and P/E as text."""
    o = F.col("_obj")
    return _overviews(ledger).where(F.col("reason").isNull()).select(
        "payload_id", "symbol",
        F.coalesce(o.getItem("Sector"), F.lit("Technology")).alias("sector"),
        F.coalesce(o.getItem("Industry"), F.lit("")).alias("industry"),
        F.substring(F.coalesce(o.getItem("Description"), F.lit("")), 1, 120).alias("description"),
        F.coalesce(o.getItem("MarketCapitalization"), F.lit("N/A")).alias("market_cap"),
        F.coalesce(o.getItem("PERatio"), F.lit("N/A")).alias("pe_ratio"))


def _spots(ledger: Ledger) -> DataFrame:
    d = _landed(ledger, "spot")
    d = d.withColumn("_data", _member("data"))
    d = d.withColumn("price", _num(F.col("_data").getItem("amount"), PRICE6))
    return d.withColumn("reason", _reason(F.col("_data").isNull(), F.col("price").isNull()))


def parse_crypto_spots(ledger: Ledger) -> DataFrame:
    """Coin spot prices with their currency."""
    return _spots(ledger).where(F.col("reason").isNull()).select(
        "payload_id", F.col("symbol").alias("coin"), "fetched_at", "price",
        F.col("_data").getItem("currency").alias("currency"))


def _history(ledger: Ledger, n: int = 30) -> DataFrame:
    d = _landed(ledger, "history")
    d = d.withColumn("_prices", _member("data", "struct<prices: array<string>>")["prices"])

    def point(element, i):
        m = F.from_json(element, TEXT_MAP)
        t = m.getItem("time")
        seconds = t.try_cast("long")
        when = (F.when(t.rlike(r"^\d+$"), F.timestamp_seconds(F.when(seconds <= LAST_SECOND, seconds)))
                .otherwise(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))
        return F.struct((i + 1).cast("int").alias("position"), when.alias("price_time"),
                        _num(m.getItem("price"), PRICE6).alias("price"))

    d = d.withColumn("_points", F.transform(F.slice("_prices", 1, n), point))
    complete = F.forall("_points", lambda p: p["price_time"].isNotNull() & p["price"].isNotNull())
    return d.withColumn("reason", _reason(F.col("_prices").isNull(), ~complete))


def parse_crypto_history(ledger: Ledger, n: int = 30) -> DataFrame:
    """The first ``n`` timed price points of each coin history payload."""
    return _readable(_history(ledger, n), F.col("_points")).select(
        "payload_id", F.col("symbol").alias("coin"), "_p.position", "_p.price_time", "_p.price")


def payload_rejects(ledger: Ledger) -> DataFrame:
    """Every distinct landed payload no parser accepts, with the first failing reason."""
    cols = ["payload_id", "kind", "symbol", "fetched_at", "reason"]
    parts = [_quotes(ledger), _intraday(ledger), _overviews(ledger), _spots(ledger), _history(ledger)]
    unknown = ledger.raw_payloads.where(~F.col("kind").isin(*KINDS) | F.col("kind").isNull())
    if not unknown.isStreaming:
        unknown = unknown.distinct()
    out = unknown.withColumn("reason", F.lit("unknown_kind")).select(*cols)
    for part in parts:
        out = out.unionByName(part.where(F.col("reason").isNotNull()).select(*cols))
    return out


def _latest(frame: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (an aggregate, combined map-side)."""
    packed = frame.groupBy(key).agg(F.max(F.struct(*order, *cols)).alias("_m"))
    return packed.select(key, *[F.col(f"_m.{c}").alias(c) for c in order + cols])


def latest_stock_quotes(ledger: Ledger) -> DataFrame:
    """Each symbol's most recently fetched readable quote (ties: greater payload_id)."""
    q = parse_stock_quotes(ledger)
    return _latest(q, "symbol", ["fetched_at", "payload_id"],
                   ["price", "change", "change_pct", "volume", "prev_close"]).select(
        "symbol", "payload_id", "fetched_at", "price", "change", "change_pct", "volume", "prev_close")


def latest_crypto_spots(ledger: Ledger) -> DataFrame:
    s = parse_crypto_spots(ledger)
    return _latest(s, "coin", ["fetched_at", "payload_id"], ["price", "currency"])


def eligible_accounts(ledger: Ledger) -> DataFrame:
    """Active CHECKING or SAVINGS accounts of existing customers."""
    acc = ledger.accounts.where(F.col("account_type").isin("CHECKING", "SAVINGS") & (F.col("is_active") == 1))
    return acc.join(ledger.customers.select("customer_id"), "customer_id", "left_semi").select(
        "account_id", "customer_id", "account_type", cents("balance").alias("balance"))


def _watch(ledger: Ledger) -> DataFrame:
    return F.broadcast(ledger.instruments.select("symbol", "asset_class", "merchant_name", "watch_order"))


def price_points(ledger: Ledger) -> DataFrame:
    """Every readable price that a trade can take, by ``feed``: quotes, points of a coin's history and coin spots.

    ``priced_at`` is the time from which a price holds; at equal times the greater ``fetched_at``, ``payload_id`` and
    ``_neg_position`` wins. Repeated rows change nothing.
    """
    def points(parsed: DataFrame, feed: str, values: Column, priced_at: str, position: Column) -> DataFrame:
        return _readable(parsed, values).select(
            "symbol", F.lit(feed).alias("feed"), F.col(priced_at).alias("priced_at"), "fetched_at", "payload_id",
            position.alias("_neg_position"), F.col("_p.price").cast(PRICE6).alias("price"))

    one = F.array(F.struct("price"))
    return (points(_quotes(ledger), "quote", one, "fetched_at", F.lit(0))
            .unionByName(points(_history(ledger), "history", F.col("_points"), "_p.price_time", -F.col("_p.position")))
            .unionByName(points(_spots(ledger), "spot", one, "fetched_at", F.lit(0))))


def priced(ledger: Ledger, bucket_seconds: int = 86_400, points: DataFrame | None = None) -> DataFrame:
    """Distinct trades on watched symbols with the price as of their trade time.

    Stocks take the latest readable quote fetched at or before the trade;
    coins take the latest history point at or before it, else the latest
    spot. All three lookups run in one bucketed as-of pass over all trades.
    ``points`` may hold stored rows of ``price_points``.
    """
    trades = ledger.trades.distinct().join(_watch(ledger), "symbol")
    points = points if points is not None else price_points(ledger)

    def lookup(feed: str, out: str) -> Lookup:
        return Lookup(points.where(F.col("feed") == feed), "priced_at", out, ["price", "priced_at"],
                      ["fetched_at", "payload_id", "_neg_position"])

    looked = asof_lookup(trades, "symbol", "traded_at", [lookup("quote", "_q"), lookup("history", "_h"), lookup("spot", "_s")],
                         bucket_seconds)
    stock = F.col("asset_class") == "STOCK"
    coin = F.col("asset_class") == "CRYPTO"
    return looked.select(
        *trades.columns,
        F.when(stock, F.col("_q.price")).when(coin, F.coalesce(F.col("_h.price"), F.col("_s.price"))).alias("price"),
        F.when(stock & F.col("_q").isNotNull(), "quote").when(coin & F.col("_h").isNotNull(), "history")
        .when(coin & F.col("_s").isNotNull(), "spot").alias("price_source"),
        F.when(stock, F.col("_q.priced_at"))
        .when(coin, F.coalesce(F.col("_h.priced_at"), F.col("_s.priced_at"))).alias("priced_at")
    ).where(F.col("price").isNotNull())


def price_trades(ledger: Ledger) -> DataFrame:
    """Each watched trade's price as of its trade time, and where the price came from."""
    return priced(ledger).select("trade_id", "symbol", "asset_class", F.col("price").cast(PRICE6),
                                  "price_source", "priced_at")


def post_trades(ledger: Ledger, trades: DataFrame | None = None, asset_classes: tuple[str, ...] = ("STOCK", "CRYPTO")) -> DataFrame:
    """Priced orders of the given asset classes as ledger postings, all in one pass.

    ``trades`` may hold the rows of ``priced`` from an earlier pass. An order worth more than the ledger's money type
    holds is not posted.
    """
    wanted = (trades if trades is not None else priced(ledger)).where(F.col("asset_class").isin(*asset_classes) & F.col("side").isin("BUY", "SELL")
                                   & F.col("quantity").isNotNull() & (F.col("quantity") > 0))
    posted = wanted.join(eligible_accounts(ledger).select("account_id"), "account_id", "left_semi")
    # twelve decimals times the price's six are exact; quantities too large for them keep six
    fine, coarse = F.col("quantity").try_cast(DecimalType(20, 12)), F.col("quantity").try_cast(PRICE6)
    value = F.coalesce(F.round(fine * F.col("price").try_cast(DecimalType(16, 6)), 2).try_cast(MONEY),
                       F.round(coarse * F.col("price"), 2).try_cast(MONEY))
    buy, stock = F.col("side") == "BUY", F.col("asset_class") == "STOCK"
    return posted.select(
        "trade_id", "account_id",
        F.when(stock & buy, "Investments").when(stock, "Dividends").when(buy, "Crypto").otherwise("Crypto Sale").alias("category_name"),
        F.when(buy, "DEBIT").otherwise("CREDIT").alias("txn_type"),
        F.col("traded_at").alias("txn_date"),
        value.alias("amount"),
        F.concat(F.col("side"), F.lit(" "), F.coalesce(plain_number(fine), plain_number(coarse)),
                 F.when(stock, " shares of ").otherwise(" "), F.col("symbol"),
                 F.lit(" @ $"), F.when(stock, fixed("price", 2)).otherwise(grouped("price", 2))).alias("description"),
        "merchant_name", F.when(stock, "New York").otherwise("Online").alias("merchant_city"), F.lit("US").alias("merchant_country"),
        F.lit("ONLINE").alias("channel"), F.lit("COMPLETED").alias("status"), "asset_class").where("amount IS NOT NULL")


def post_stock_trades(ledger: Ledger, trades: DataFrame | None = None) -> DataFrame:
    """Priced stock orders as ledger postings: buys debit Investments, sells credit Dividends."""
    return post_trades(ledger, trades, ("STOCK",)).drop("asset_class")


def post_crypto_trades(ledger: Ledger, trades: DataFrame | None = None) -> DataFrame:
    """Priced coin orders as ledger postings: buys debit Crypto, sells credit Crypto Sale."""
    return post_trades(ledger, trades, ("CRYPTO",)).drop("asset_class")


def _stock_notes(ledger: Ledger) -> DataFrame:
    q = latest_stock_quotes(ledger)
    w = _watch(ledger).where(F.col("asset_class") == "STOCK")
    arrow = F.when(F.col("change_pct") > 0, UP).otherwise(DOWN)
    note = F.concat(F.col("symbol"), F.lit(" live: $"), fixed("price", 2), F.lit(" ("), arrow,
                    fixed(F.abs(F.col("change_pct")), 2), F.lit("% today)"))
    notes = w.join(q, "symbol").select("merchant_name", "watch_order", note.alias("_note"))
    return notes.groupBy("merchant_name").agg(F.min_by("_note", "watch_order").alias("_stock_note"))


def _coin_notes(ledger: Ledger) -> DataFrame:
    s = latest_crypto_spots(ledger).withColumnRenamed("coin", "symbol")
    w = _watch(ledger).where(F.col("asset_class") == "CRYPTO")
    note = F.concat(F.col("symbol"), F.lit(" live spot: $"), grouped("price", 2), F.lit(" USD"))
    notes = w.join(s, "symbol").select("merchant_name", "watch_order", note.alias("_note"))
    return notes.groupBy("merchant_name").agg(F.min_by("_note", "watch_order").alias("_coin_note"))


def volatile_symbols(ledger: Ledger, threshold: Decimal | str = "1.5") -> DataFrame:
    """Watched stocks whose latest quote moved strictly more than ``threshold`` percent."""
    q = latest_stock_quotes(ledger)
    w = _watch(ledger).where(F.col("asset_class") == "STOCK")
    return w.join(q, "symbol").where(F.abs(F.col("change_pct")) > F.lit(Decimal(str(threshold)))) \
        .select("symbol", "change_pct", F.col("watch_order").cast("int"))


def _volatility_note(ledger: Ledger, threshold="1.5") -> Column:
    """The volatility tag as a scalar (computed once), NULL on a calm day.

    The watch list is at most a few dozen symbols, so listing them in one
    aggregate is bounded.
    """
    v = volatile_symbols(ledger, threshold)
    listed = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("watch_order", "symbol"))),
                                      lambda s: s["symbol"]), ", ")
    note = F.when(F.count(F.lit(1)) > 0,
                  F.concat(F.lit(VOLATILE_PREFIX), listed, F.lit(f" moved >{threshold}%")))
    return v.agg(note).scalar()


def _volatile_day_note(note: Column, as_of, min_amount) -> Column:
    on_day = F.to_date("txn_date") == F.to_date(as_of_lit(as_of))
    large = (F.col("txn_type") == "DEBIT") & (cents("amount") > F.lit(Decimal(str(min_amount))))
    return F.when(on_day & large, note)


NOTE_COLUMNS = ["merchant_name", "market_notes", "txn_type", "amount", "txn_date"]


def _note_frame(ledger: Ledger, txns: DataFrame | None = None) -> DataFrame:
    return txns if txns is not None else ledger.postings_of(*NOTE_COLUMNS)


def enrich_stock_notes(ledger: Ledger, txns: DataFrame | None = None) -> DataFrame:
    """Stored note, else the latest quote of a watched company the posting names exactly."""
    t = _note_frame(ledger, txns).join(F.broadcast(_stock_notes(ledger)), "merchant_name", "left")
    return t.select("transaction_id", F.coalesce("market_notes", "_stock_note").alias("market_notes"))


def enrich_crypto_notes(ledger: Ledger, txns: DataFrame | None = None) -> DataFrame:
    """Stored note, else the latest spot of a watched coin exchange the posting names exactly."""
    t = _note_frame(ledger, txns).join(F.broadcast(_coin_notes(ledger)), "merchant_name", "left")
    return t.select("transaction_id", F.coalesce("market_notes", "_coin_note").alias("market_notes"))


def tag_volatile_day(ledger: Ledger, as_of=None, min_amount=500, txns: DataFrame | None = None) -> DataFrame:
    """On a volatile day, tag un-noted debits above ``min_amount`` dated that day (any status)."""
    t = _note_frame(ledger, txns)
    return t.select("transaction_id", F.coalesce(
        F.col("market_notes"), _volatile_day_note(_volatility_note(ledger), as_of, min_amount)).alias("market_notes"))


def with_market_notes(ledger: Ledger, as_of=None, min_amount=500, txns: DataFrame | None = None) -> DataFrame:
    """Postings with ``market_notes`` = stored, else stock, else coin, else volatility note."""
    t = (_note_frame(ledger, txns)
         .join(F.broadcast(_stock_notes(ledger)), "merchant_name", "left")
         .join(F.broadcast(_coin_notes(ledger)), "merchant_name", "left"))
    note = F.coalesce(F.col("market_notes"), F.col("_stock_note"), F.col("_coin_note"),
                      _volatile_day_note(_volatility_note(ledger), as_of, min_amount))
    return t.withColumn("market_notes", note).drop("_stock_note", "_coin_note")


def note_board(ledger: Ledger) -> DataFrame:
    """What notes currently say: one row per watched merchant with a price, and the volatility tag under a NULL merchant."""
    notes = _stock_notes(ledger).join(_coin_notes(ledger), "merchant_name", "full").select(
        "merchant_name", F.coalesce("_stock_note", "_coin_note").alias("note"))
    tag = ledger.spark.range(1).select(F.lit(None).cast("string").alias("merchant_name"), _volatility_note(ledger).alias("note"))
    return notes.unionByName(tag)


def with_board_notes(txns: DataFrame, board: DataFrame, as_of=None, min_amount=500) -> DataFrame:
    """Postings with ``market_notes`` as ``with_market_notes`` gives them, taken from the stored rows of a ``note_board``."""
    notes = board.where("merchant_name IS NOT NULL").select("merchant_name", F.col("note").alias("_note"))
    tag = board.where("merchant_name IS NULL").agg(F.max("note")).scalar()
    note = F.coalesce(F.col("market_notes"), F.col("_note"), _volatile_day_note(tag, as_of, min_amount))
    return txns.join(F.broadcast(notes), "merchant_name", "left").withColumn("market_notes", note).drop("_note")


def enrich_market_notes(ledger: Ledger, as_of=None, min_amount=500) -> DataFrame:
    """Every posting's final market note after stock, coin and volatility notes."""
    return with_market_notes(ledger, as_of, min_amount).select("transaction_id", "market_notes")


def market_snapshot(ledger: Ledger) -> DataFrame:
    """Price board: latest stock quotes with direction and move, and latest coin spots."""
    w = _watch(ledger)
    stocks = w.where(F.col("asset_class") == "STOCK").join(latest_stock_quotes(ledger), "symbol").select(
        "symbol", "asset_class", F.col("price").cast(PRICE6).alias("price"),
        F.when(F.col("change") > 0, BOARD_UP).otherwise(BOARD_DOWN).alias("arrow"),
        F.abs(F.col("change")).cast(PRICE4).alias("abs_change"), F.col("change_pct").cast(PRICE4))
    coins = w.where(F.col("asset_class") == "CRYPTO").join(
        latest_crypto_spots(ledger).withColumnRenamed("coin", "symbol"), "symbol").select(
        "symbol", "asset_class", F.col("price").cast(PRICE6).alias("price"), F.lit(None).cast("string").alias("arrow"),
        F.lit(None).cast(PRICE4).alias("abs_change"), F.lit(None).cast(PRICE4).alias("change_pct"))
    return stocks.unionByName(coins)


def recent_runs(ledger: Ledger, k: int = 5) -> DataFrame:
    """The k latest run-log rows by log_id."""
    return ledger.api_run_log.orderBy(F.col("log_id").desc()).limit(k).select(
        "log_id", "run_time", "data_source", "records_added", "records_enriched", "notes")


