-- each symbol's latest readable quote
SELECT symbol, payload_id, fetched_at, price, change, change_pct, volume, prev_close FROM ({parse_stock_quotes})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
