-- distinct account types held and mix score
SELECT customer_id, count(DISTINCT account_type)::BIGINT AS account_types_count,
       string_agg(DISTINCT account_type, ',' ORDER BY account_type COLLATE "binary") AS account_types,
       (CASE WHEN count(DISTINCT account_type) >= 4 THEN 100 WHEN count(DISTINCT account_type) = 3 THEN 80
             WHEN count(DISTINCT account_type) = 2 THEN 60 ELSE 40 END)::INTEGER AS mix_score
FROM accounts GROUP BY customer_id
