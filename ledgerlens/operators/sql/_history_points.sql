-- timed price points (first thirty per payload) of history payloads whose points are all readable
WITH o AS (SELECT * FROM ({_payload_objects}) WHERE kind = 'history' AND json_type(payload -> '$.data') = 'OBJECT'
             AND json_type(payload -> '$.data.prices') = 'ARRAY'),
e AS (SELECT payload_id, symbol, fetched_at, unnest(range(1, least(json_array_length(payload -> '$.data.prices'), 30)::BIGINT + 1)) AS position, payload FROM o),
v AS (SELECT payload_id, symbol, fetched_at, position,
             json_extract(payload, '$.data.prices[' || (position - 1) || ']') ->> '$.price' AS p,
             json_extract(payload, '$.data.prices[' || (position - 1) || ']') ->> '$.time' AS t FROM e),
x AS (SELECT *, CASE WHEN regexp_full_match(t, '\d+') THEN to_timestamp(CAST(t AS BIGINT))
                     WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN CAST(strptime(t, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS price_time,
             CASE WHEN regexp_full_match(p, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN CAST(trim(p) AS DECIMAL(18,6)) END AS price FROM v)
SELECT payload_id, symbol AS coin, fetched_at, position, price_time, price FROM x
WHERE payload_id NOT IN (SELECT payload_id FROM x WHERE price_time IS NULL OR price IS NULL)
