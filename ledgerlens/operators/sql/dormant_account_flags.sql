-- completed postings after more than sixty days of silence (latest strictly earlier posting)
WITH p AS ({_postings}),
c AS (SELECT transaction_id, account_id, epoch_us(txn_date) AS t FROM p WHERE status = 'COMPLETED' AND txn_date IS NOT NULL),
g AS (SELECT r.transaction_id, r.account_id, r.t - (SELECT max(e.t) FROM c e WHERE e.account_id = r.account_id AND e.t < r.t) AS gap
      FROM c r)
SELECT g.transaction_id, g.account_id, a.customer_id, 'DORMANT_ACCOUNT_ACTIVITY' AS flag_type, 'MEDIUM' AS severity,
       ((2 * gap + 86400000000) // (2 * 86400000000))::INTEGER AS gap_days,
       'Transaction after ' || ((2 * gap + 86400000000) // (2 * 86400000000))::INTEGER || ' days of inactivity' AS description
FROM g JOIN accounts a ON a.account_id = g.account_id
WHERE gap > 60 * 86400000000
