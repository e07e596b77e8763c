-- stock note per watched company name
SELECT i.merchant_name, arg_min(q.symbol || ' live: $' || CAST(round(q.price, 2) AS DECIMAL(18,2))::VARCHAR || ' ('
       || CASE WHEN q.change_pct > 0 THEN '↑' ELSE '↓' END || CAST(round(abs(q.change_pct), 2) AS DECIMAL(18,2))::VARCHAR
       || '% today)', i.watch_order) AS note
FROM instruments i JOIN ({latest_stock_quotes}) q ON q.symbol = i.symbol WHERE i.asset_class = 'STOCK' GROUP BY 1
