-- completed postings of the last 90 days and activity score
WITH p AS ({_postings}),
r AS (SELECT a.customer_id,
             count(p.transaction_id) AS n,
             coalesce(sum(CASE WHEN p.txn_type = 'DEBIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS d,
             coalesce(sum(CASE WHEN p.txn_type = 'CREDIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS c
      FROM accounts a LEFT JOIN p ON p.account_id = a.account_id AND p.status = 'COMPLETED'
           AND p.txn_date >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
      GROUP BY a.customer_id)
SELECT customer_id, n::BIGINT AS txns_last_90_days, CAST(d AS DECIMAL(15,2)) AS total_debits_90d,
       CAST(c AS DECIMAL(15,2)) AS total_credits_90d,
       (CASE WHEN n = 0 THEN 50 WHEN c = 0 THEN 40
             WHEN (c > 0 AND d <= 0.6 * c) OR (c < 0 AND d >= 0.6 * c) THEN 100
             WHEN (c > 0 AND d <= 0.8 * c) OR (c < 0 AND d >= 0.8 * c) THEN 85
             WHEN (c > 0 AND d <= c) OR (c < 0 AND d >= c) THEN 65 ELSE 40 END)::INTEGER AS activity_score
FROM r
