-- priced, well-formed trades on eligible accounts
SELECT t.*, p.price, p.asset_class, i.merchant_name, CAST(t.quantity AS DECIMAL(20,12)) AS qty
FROM (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id) = 1) t
JOIN ({price_trades}) p USING (trade_id) JOIN instruments i ON i.symbol = t.symbol
WHERE t.side IN ('BUY', 'SELL') AND t.quantity > 0 AND t.account_id IN (SELECT account_id FROM ({eligible_accounts}))
