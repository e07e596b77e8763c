-- watched stocks whose latest move exceeds 1.5 percent
SELECT q.symbol, q.change_pct, i.watch_order::INTEGER AS watch_order
FROM ({latest_stock_quotes}) q JOIN instruments i ON i.symbol = q.symbol
WHERE i.asset_class = 'STOCK' AND abs(q.change_pct) > 1.5
