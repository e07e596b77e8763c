-- typed stock quotes from quote payloads
WITH o AS (SELECT * FROM ({_payload_objects}) WHERE kind = 'quote'),
q AS (SELECT payload_id, symbol, fetched_at, payload -> '$."Global Quote"' AS g FROM o),
t AS (SELECT payload_id, symbol, fetched_at, g ->> '$."05. price"' AS p, g ->> '$."09. change"' AS c,
             regexp_replace(g ->> '$."10. change percent"', '^[\s%]+|[\s%]+$', '', 'g') AS cp,
             g ->> '$."06. volume"' AS v, g ->> '$."08. previous close"' AS pc
      FROM q WHERE json_type(g) = 'OBJECT')
SELECT payload_id, symbol, fetched_at, CAST(trim(p) AS DECIMAL(18,4)) AS price, CAST(trim(c) AS DECIMAL(18,4)) AS change,
       CAST(trim(cp) AS DECIMAL(18,4)) AS change_pct, CAST(trim(v) AS BIGINT) AS volume, CAST(trim(pc) AS DECIMAL(18,4)) AS prev_close
FROM t
WHERE p <> '' AND regexp_full_match(p, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') AND regexp_full_match(c, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
  AND regexp_full_match(cp, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') AND regexp_full_match(v, '\s*[+-]?\d+\s*')
  AND regexp_full_match(pc, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
