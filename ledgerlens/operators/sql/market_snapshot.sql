-- price board of the watch list
SELECT i.symbol, i.asset_class, CAST(q.price AS DECIMAL(18,6)) AS price, CASE WHEN q.change > 0 THEN '▲' ELSE '▼' END AS arrow,
       CAST(abs(q.change) AS DECIMAL(18,4)) AS abs_change, q.change_pct
FROM instruments i JOIN ({latest_stock_quotes}) q ON q.symbol = i.symbol WHERE i.asset_class = 'STOCK'
UNION ALL
SELECT i.symbol, i.asset_class, s.price, NULL, NULL, NULL
FROM instruments i JOIN ({_latest_spots}) s ON s.coin = i.symbol WHERE i.asset_class = 'CRYPTO'
