-- stored note, else the volatility tag on large debits of the as-of day
SELECT transaction_id, coalesce(stored, vol_note) AS market_notes FROM ({_market_notes})
