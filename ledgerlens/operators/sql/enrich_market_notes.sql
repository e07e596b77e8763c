-- final market note: stored, stock, coin, then volatility
SELECT transaction_id, coalesce(stored, stock_note, coin_note, vol_note) AS market_notes FROM ({_market_notes})
