-- coin spot prices from spot payloads
WITH o AS (SELECT * FROM ({_payload_objects}) WHERE kind = 'spot'),
d AS (SELECT payload_id, symbol, fetched_at, payload -> '$.data' AS d FROM o)
SELECT payload_id, symbol AS coin, fetched_at, CAST(trim(d ->> '$.amount') AS DECIMAL(18,6)) AS price, d ->> '$.currency' AS currency
FROM d WHERE json_type(d) = 'OBJECT' AND regexp_full_match(d ->> '$.amount', '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
