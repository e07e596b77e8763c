-- stored note, else the watched company's latest quote
SELECT transaction_id, coalesce(stored, stock_note) AS market_notes FROM ({_market_notes})
