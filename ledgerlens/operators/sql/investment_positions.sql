-- Signed quantities of posted trades at the price board's prices.
WITH posted AS (SELECT trade_id, account_id, amount FROM ({post_stock_trades}) UNION ALL
                SELECT trade_id, account_id, amount FROM ({post_crypto_trades})),
orders AS (SELECT DISTINCT trade_id, symbol, CASE WHEN side = 'BUY' THEN 1 ELSE -1 END AS sign,
                  CAST(CAST(quantity AS VARCHAR) AS DECIMAL(22,12)) AS quantity FROM trades),
held AS (SELECT customer_id, symbol, count(*) AS trades, sum(sign * quantity) AS units, sum(sign * amount) AS net_cost
         FROM posted JOIN orders USING (trade_id) JOIN accounts USING (account_id) GROUP BY 1, 2),
valued AS (SELECT h.*, m.price, round(CAST(units AS DECIMAL(22,12)) * CAST(m.price AS DECIMAL(15,6)), 2) AS market_value
           FROM held h LEFT JOIN ({market_snapshot}) m USING (symbol))
SELECT customer_id, symbol, trades, round(units, 6) AS quantity, net_cost, price, market_value, market_value - net_cost AS gain
FROM valued
