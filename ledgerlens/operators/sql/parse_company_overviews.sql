-- sector, industry, short description, market cap and P/E text of overview payloads
WITH o AS (SELECT * FROM ({_payload_objects}) WHERE kind = 'overview')
SELECT payload_id, symbol, coalesce(payload ->> '$.Sector', 'Technology') AS sector, coalesce(payload ->> '$.Industry', '') AS industry,
       substring(coalesce(payload ->> '$.Description', ''), 1, 120) AS description,
       coalesce(payload ->> '$.MarketCapitalization', 'N/A') AS market_cap, coalesce(payload ->> '$.PERatio', 'N/A') AS pe_ratio
FROM o WHERE payload ->> '$.Symbol' IS NOT NULL
