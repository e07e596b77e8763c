-- stored note, else the watched coin's latest spot
SELECT transaction_id, coalesce(stored, coin_note) AS market_notes FROM ({_market_notes})
