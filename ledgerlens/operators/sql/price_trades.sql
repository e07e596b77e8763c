-- each watched trade priced as of its trade time (latest quote; else latest history point, else latest spot)
WITH t AS (SELECT x.*, i.asset_class FROM (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id) = 1) x
           JOIN instruments i ON i.symbol = x.symbol),
q AS ({parse_stock_quotes}), h AS ({_history_points}), s AS ({parse_crypto_spots}),
p AS (SELECT t.trade_id, t.symbol, t.asset_class,
             (SELECT arg_max(CAST(price AS DECIMAL(18,6)), (fetched_at, payload_id)) FROM q WHERE q.symbol = t.symbol AND q.fetched_at <= t.traded_at) AS qp,
             (SELECT max(fetched_at) FROM q WHERE q.symbol = t.symbol AND q.fetched_at <= t.traded_at) AS qt,
             (SELECT arg_max(price, (price_time, fetched_at, payload_id, -position)) FROM h WHERE h.coin = t.symbol AND h.price_time <= t.traded_at) AS hp,
             (SELECT max(price_time) FROM h WHERE h.coin = t.symbol AND h.price_time <= t.traded_at) AS ht,
             (SELECT arg_max(price, (fetched_at, payload_id)) FROM s WHERE s.coin = t.symbol AND s.fetched_at <= t.traded_at) AS sp,
             (SELECT max(fetched_at) FROM s WHERE s.coin = t.symbol AND s.fetched_at <= t.traded_at) AS st
      FROM t)
SELECT trade_id, symbol, asset_class,
       CASE WHEN asset_class = 'STOCK' THEN qp ELSE coalesce(hp, sp) END AS price,
       CASE WHEN asset_class = 'STOCK' THEN 'quote' WHEN hp IS NOT NULL THEN 'history' ELSE 'spot' END AS price_source,
       CASE WHEN asset_class = 'STOCK' THEN qt WHEN hp IS NOT NULL THEN ht ELSE st END AS priced_at
FROM p WHERE CASE WHEN asset_class = 'STOCK' THEN qp ELSE coalesce(hp, sp) END IS NOT NULL
