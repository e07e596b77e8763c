-- each coin's latest spot
SELECT * FROM ({parse_crypto_spots}) QUALIFY row_number() OVER (PARTITION BY coin ORDER BY fetched_at DESC, payload_id DESC) = 1
