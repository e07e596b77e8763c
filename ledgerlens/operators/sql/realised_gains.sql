-- Every sale paired with the purchases whose units it uses, oldest first.
WITH posted AS (SELECT trade_id, account_id, txn_date, amount FROM ({post_stock_trades}) UNION ALL
                SELECT trade_id, account_id, txn_date, amount FROM ({post_crypto_trades})),
orders AS (SELECT DISTINCT trade_id, symbol, side, CAST(CAST(quantity AS VARCHAR) AS DECIMAL(22,12)) AS quantity FROM trades),
walk AS (SELECT customer_id, symbol, trade_id, txn_date, side, quantity, amount,
                sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) OVER w AS bought,
                sum(CASE WHEN side = 'BUY' THEN quantity ELSE -quantity END) OVER w AS net
         FROM posted JOIN orders USING (trade_id) JOIN accounts USING (account_id)
         WINDOW w AS (PARTITION BY customer_id, symbol ORDER BY txn_date, trade_id)),
used AS (SELECT *, bought - net + least(0, min(net) OVER w) AS used
         FROM walk WINDOW w AS (PARTITION BY customer_id, symbol ORDER BY txn_date, trade_id)),
sales AS (SELECT *, used - used_before AS matched FROM (
            SELECT *, coalesce(lag(used) OVER (PARTITION BY customer_id, symbol ORDER BY txn_date, trade_id), 0) AS used_before
            FROM used) WHERE side = 'SELL'),
costs AS (SELECT s.trade_id, sum(CAST(b.amount AS DOUBLE) * CAST(least(s.used, b.bought) - greatest(s.used_before, b.bought - b.quantity) AS DOUBLE)
                                 / CAST(b.quantity AS DOUBLE)) AS cost
          FROM sales s JOIN walk b ON b.side = 'BUY' AND b.customer_id = s.customer_id AND b.symbol = s.symbol
                                   AND b.bought > s.used_before AND b.bought - b.quantity < s.used
          GROUP BY 1),
shown AS (SELECT trade_id, customer_id, symbol, txn_date AS sold_at, round(quantity, 6) AS quantity, round(matched, 6) AS matched_quantity,
                 round(CAST(CAST(amount AS DOUBLE) * CAST(matched AS DOUBLE) / CAST(quantity AS DOUBLE) AS DECIMAL(24,7)), 2) AS proceeds,
                 round(CAST(coalesce(cost, 0) AS DECIMAL(24,7)), 2) AS cost
          FROM sales LEFT JOIN costs USING (trade_id))
SELECT *, proceeds - cost AS gain FROM shown
